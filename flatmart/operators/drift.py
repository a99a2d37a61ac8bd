"""Distribution drift between two tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, lit, row_number, try_divide, when

from flatmart.functions.columns import column
from flatmart.functions.numbers import is_number
from flatmart.operators.distributions import exact_quantiles
from flatmart.operators.profiling import unpivot_columns
from flatmart.operators.reshaping import union_with_label


def compare_distributions(
    extract_df: DataFrame,
    stored_df: DataFrame,
    categorical_cols: Sequence[str],
    numeric_cols: Sequence[str],
    num_buckets: int = 10,
) -> DataFrame:
    """Return `extract_count` and `stored_count` per column and `value`, largest extract count first.

    Categorical columns are compared as strings. Numeric columns are bucketed: a value's zero-based
    bucket is the number of exact quantiles of `stored_df` below it. Null and NaN both map to null.
    `column_shift` is the total variation distance between a column's two distributions, from 0
    (identical) to 1 (disjoint), or null if either table is empty.
    """
    numeric_df = unpivot_columns(stored_df, numeric_cols, "double").where(
        is_number(col("value"))
    )
    quantiles = exact_quantiles(numeric_df, ["column_name"], "value", num_buckets)
    edges = dict(quantiles.select("column_name", "quantiles").collect())
    buckets = {
        name: _bucketize(column(name), edges.get(name, [])) for name in numeric_cols
    }
    sides = {
        side: unpivot_columns(
            df.withColumns(buckets), [*categorical_cols, *numeric_cols], "string"
        )
        for side, df in {"extract": extract_df, "stored": stored_df}.items()
    }

    column_window = Window.partitionBy("column_name")
    counts = [col(f"{side}_count") for side in sides]
    proportions = [
        try_divide(count, F.sum(count).over(column_window)) for count in counts
    ]
    position = row_number().over(column_window.orderBy(desc("extract_count"), "value"))
    return (
        union_with_label(sides, "side")
        .groupBy("column_name", "value")
        .agg(*(count_if(col("side") == side).alias(f"{side}_count") for side in sides))
        .withColumn("gap", F.abs(proportions[0] - proportions[1]))
        .select(
            "column_name",
            "value",
            position.cast("bigint").alias("position"),
            "extract_count",
            "stored_count",
            (F.sum("gap").over(column_window) / 2).alias("column_shift"),
        )
        .orderBy("column_name", "position")
    )


def _bucketize(value: Column, edges: Sequence[float]) -> Column:
    bucket = sum(((value > edge).cast("int") for edge in edges), lit(0))
    return when(is_number(value), bucket)
