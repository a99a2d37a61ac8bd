"""Schema-agnostic data profiling. Each profile takes one scan, regardless of the column count."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    count,
    desc,
    first,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    lower,
    spark_partition_id,
    stddev_samp,
    struct,
    trim,
    when,
)
from pyspark.sql.types import NumericType

from flatmart.functions.columns import column, hash_columns, quoted
from flatmart.operators.distributions import exact_quartiles

# A KLL sketch of this size keeps the quartile rank error below 0.02%.
_QUANTILE_SKETCH_SIZE = 16384

# 2^16 HyperLogLog registers give distinct counts a standard error of about 0.4%.
_DISTINCT_SKETCH_BITS = 16

_MERGE_BUCKETS = 512
_QUARTILES = [0.25, 0.5, 0.75]
_SUMMARY_COLUMNS = ("min_value", "q1", "median", "q3", "max_value")


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def preview(df: DataFrame, num_rows: int, order_by: Sequence[str] = ()) -> DataFrame:
    """Return the first `num_rows` rows by `order_by`, or arbitrary rows if no order is given."""
    return (df.orderBy(*map(quoted, order_by)) if order_by else df).limit(num_rows)


def table_shape(df: DataFrame) -> DataFrame:
    """Return a single row with `row_count` and `column_count`."""
    return df.agg(
        count("*").alias("row_count"), lit(len(df.columns)).alias("column_count")
    )


def schema_report(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, its data type and the table's shape."""
    numeric_cols = numeric_columns(df)
    fields = [
        struct(
            lit(name).alias("column_name"),
            lit(position).alias("position"),
            lit(data_type).alias("data_type"),
            lit(name in numeric_cols).alias("is_numeric"),
        )
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    ]
    return table_shape(df).select(inline(array(*fields)), "*")


def null_counts(df: DataFrame) -> DataFrame:
    """Return the `null_count` of each column. NaN and empty strings do not count as null."""
    row_count = count("*")
    return _aggregate_per_column(
        df, df.columns, lambda value: {"null_count": row_count - count(value)}
    )


def unpivot_columns(df: DataFrame, columns: Sequence[str], data_type: str) -> DataFrame:
    """Unpivot `columns` into rows of `column_name` and `value`, casting values to `data_type`."""
    structs = _column_structs(columns, lambda value: {"value": value.cast(data_type)})
    return df.select(inline(structs))


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the `row_count` per column and `value` (cast to string), including nulls."""
    unpivoted_df = unpivot_columns(df, columns, "string")
    return unpivoted_df.groupBy("column_name", "value").agg(
        count("*").alias("row_count")
    )


def spelling_variants(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find values that differ from their most frequent spelling only in case or surrounding spaces.

    Strings are compared exactly everywhere else, so each variant forms a separate group. Returns
    the `value_counts` columns plus `usual_value` and `usual_count`. Ties between equally frequent
    spellings go to the first in code point order.
    """
    normalized = lower(trim("value"))
    window = Window.partitionBy("column_name", normalized).orderBy(
        desc("row_count"), "value"
    )
    return (
        value_counts(df, columns)
        .select(
            "*",
            first("value").over(window).alias("usual_value"),
            first("row_count").over(window).alias("usual_count"),
        )
        .where(F.col("value") != F.col("usual_value"))
    )


def describe_numeric(df: DataFrame) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min and max of each numeric column."""

    def build_aggregates(value: Column) -> dict[str, Column]:
        double_value = value.cast("double")
        return {
            "value_count": count(double_value),
            "mean": avg(double_value),
            "stddev": stddev_samp(double_value),
            "min_value": F.min(double_value),
            "max_value": F.max(double_value),
        }

    return _aggregate_per_column(df, numeric_columns(df), build_aggregates)


def five_number_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the counts, min, max and approximate quartiles of `columns`.

    Quartiles are not interpolated. Counts, min and max are exact.
    """
    numeric_df = df.select(*(column(name).cast("double") for name in columns))
    return column_summaries(numeric_df, columns).drop("position", "data_type")


def column_summaries(df: DataFrame, numeric_cols: Sequence[str] = ()) -> DataFrame:
    """Return each column's position, type and counts, plus a five-number summary of `numeric_cols`."""
    # Aggregates are aliased by position so that any column name is supported.
    partial_aggs = [count("*").alias("rows")]
    structs = []
    for position, (name, data_type) in enumerate(df.dtypes, start=1):
        count_col, sketch_col = f"values_{position}", f"sketch_{position}"
        partial_aggs.append(count(column(name)).alias(count_col))
        stats = [lit(None).cast("double")] * len(_SUMMARY_COLUMNS)
        if name in numeric_cols:
            partial_aggs.append(
                _build_quantile_sketch(column(name).cast("double")).alias(sketch_col)
            )
            stats = _summarize_sketches(F.col(sketch_col))
        value_count, row_count = (
            coalesce(F.sum(col), lit(0)) for col in (count_col, "rows")
        )
        structs.append(
            struct(
                lit(name).alias("column_name"),
                lit(position).alias("position"),
                lit(data_type).alias("data_type"),
                value_count.alias("value_count"),
                (row_count - value_count).alias("null_count"),
                *(stat.alias(label) for stat, label in zip(stats, _SUMMARY_COLUMNS)),
            )
        )
    merged = (
        _group_by_merge_bucket(df)
        .agg(*partial_aggs)
        .agg(array(*structs).alias("records"))
    )
    return merged.select(inline("records"))


def summary_row_count(summaries: DataFrame) -> Column:
    """Return the source row count of a `column_summaries` result as a scalar subquery."""
    return summaries.agg(F.max(F.col("value_count") + F.col("null_count"))).scalar()


def exact_five_number_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, min, max and exact quartiles of `columns`, omitting all-null columns."""
    return exact_quartiles(
        unpivot_columns(df, columns, "double"), ["column_name"], "value"
    )


def approx_distinct_rows(
    df: DataFrame, column_sets: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return a single row with `input_rows` and the approximate distinct count of each column set.

    Null counts as a value.
    """
    sketches = (
        hll_sketch_agg(hash_columns(columns), _DISTINCT_SKETCH_BITS).alias(label)
        for label, columns in column_sets.items()
    )
    estimates = (
        hll_sketch_estimate(hll_union_agg(column(label))).alias(label)
        for label in column_sets
    )
    partial_df = _group_by_merge_bucket(df).agg(count("*").alias("_rows"), *sketches)
    return partial_df.agg(
        coalesce(F.sum("_rows"), lit(0)).alias("input_rows"), *estimates
    )


def _group_by_merge_bucket(df: DataFrame) -> GroupedData:
    """Group whole partitions into at most `_MERGE_BUCKETS` buckets for two-stage aggregation.

    A global aggregate would force a single task to merge the sketches from all other tasks.
    """
    return df.withColumn("_lane", spark_partition_id() % _MERGE_BUCKETS).groupBy(
        "_lane"
    )


def _build_quantile_sketch(value: Column) -> Column:
    sketch = kll_sketch_agg_double(value, _QUANTILE_SKETCH_SIZE)
    return struct(
        F.min(value).alias("min"), F.max(value).alias("max"), sketch.alias("kll")
    )


def _summarize_sketches(sketches: Column) -> list[Column]:
    merged = kll_merge_agg_double(sketches["kll"], _QUANTILE_SKETCH_SIZE)
    has_values = kll_sketch_get_n_double(merged) > 0
    quartiles = when(
        has_values, kll_sketch_get_quantile_double(merged, lit(_QUARTILES))
    )
    return [
        F.min(sketches["min"]),
        *(quartiles[k] for k in range(3)),
        F.max(sketches["max"]),
    ]


def _aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    build_aggregates: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Aggregate all `columns` in one pass and unpivot the result to one row per column."""
    return df.agg(_column_structs(columns, build_aggregates).alias("records")).select(
        inline("records")
    )


def _column_structs(
    columns: Sequence[str], build_fields: Callable[[Column], dict[str, Column]]
) -> Column:
    """Build an array with one struct per column: `column_name` plus the `build_fields` output."""

    def build_struct(name: str, value: Column) -> Column:
        fields = (field.alias(label) for label, field in build_fields(value).items())
        return struct(lit(name).alias("column_name"), *fields)

    if not columns:
        # An empty array still needs an element type.
        return F.slice(array(build_struct("", lit(None))), 1, 0)
    return array(*(build_struct(name, column(name)) for name in columns))
