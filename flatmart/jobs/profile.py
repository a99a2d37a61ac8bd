"""Profile a table of any schema: shape, nulls, duplicates, frequencies and numeric summaries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, when

from flatmart.jobs.publishing import publish
from flatmart.operators import profiling
from flatmart.operators.duplicates import (
    DUPLICATE_COUNT,
    count_duplicates,
    duplicate_count,
    duplicate_examples,
)
from flatmart.operators.reshaping import union_with_label
from flatmart.operators.validation import require_columns
from flatmart.runtime.scratch import materialize, scratch_scope

PREVIEW_ROWS = 10


def profile_table(
    df: DataFrame,
    output: str,
    categories: Sequence[str] | None = None,
    counted: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Write and return the CSV reports `schema`, `preview`, `duplicates` and `figures`.

    `figures` has one row per statistic: `section`, `column_name`, `item` and `value`. Value
    frequencies cover the `categories` columns (by default all string columns), in descending order
    per column. Frequencies and numeric summaries are computed after deduplication.

    If `count_duplicates(df)` is already materialized, pass it as `counted` to reuse it.
    """
    if categories is None:
        categories = [name for name, data_type in df.dtypes if data_type == "string"]
    with scratch_scope(df.sparkSession):
        require_columns(df, categories)
        if counted is None:
            counted = materialize(count_duplicates(df))
        reports = {
            "figures": _compute_profile_stats(df, counted, categories),
            "schema": profiling.schema_report(df),
            "preview": profiling.preview(df, PREVIEW_ROWS),
            "duplicates": duplicate_examples(counted),
        }
        return publish(reports, output)


def _compute_profile_stats(
    df: DataFrame, counted: DataFrame, categories: Sequence[str]
) -> DataFrame:
    distinct_df = counted.drop(DUPLICATE_COUNT)
    shape = (
        duplicate_count(counted)
        .withColumnRenamed("total_rows", "rows")
        .withColumn("columns", lit(len(df.columns)))
    )
    numeric_stats = profiling.describe_numeric(distinct_df).withColumnsRenamed(
        {"value_count": "count", "min_value": "min", "max_value": "max"}
    )
    frequencies = profiling.value_counts(distinct_df, categories)
    sections = {
        "shape": shape.unpivot([], None, "item", "value"),
        "nulls_before": profiling.null_counts(df).toDF("column_name", "value"),
        "nulls_after": profiling.null_counts(distinct_df).toDF("column_name", "value"),
        "frequency": frequencies.toDF("column_name", "item", "value"),
        "describe": numeric_stats.unpivot("column_name", None, "item", "value"),
    }
    frequency_desc = when(col("section") == "frequency", col("value")).desc()
    return (
        union_with_label(sections, "section")
        .select("section", "column_name", "item", "value")
        .orderBy(desc("section"), "column_name", frequency_desc, "item")
    )
