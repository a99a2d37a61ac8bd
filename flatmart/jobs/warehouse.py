"""Build a star schema from an extract, or merge into, restate or repair an existing one."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit

from flatmart.functions.calendar import parse_month
from flatmart.jobs.publishing import publish, validate_no_input_overwrite
from flatmart.operators.duplicates import drop_duplicates
from flatmart.operators.profiling import (
    column_summaries,
    summary_row_count,
    table_shape,
)
from flatmart.operators.reshaping import union_with_label
from flatmart.operators.validation import conform_to_schema
from flatmart.runtime.concurrency import run_concurrently
from flatmart.runtime.scratch import materialize, scratch_scope
from flatmart.schemas import RAW_SALES
from flatmart.warehouse.build import build_star
from flatmart.warehouse.merge import compute_star_inserts
from flatmart.warehouse.repair import repair_star
from flatmart.warehouse.restatement import restate
from flatmart.warehouse.star import SCHEMAS, Star


def build_warehouse(
    sales: DataFrame, output: str, file_format: str = "csv"
) -> dict[str, DataFrame]:
    """Write and return the five tables of a new star schema, along with the build reports.

    The reports go under `reports/`: `nulls` (null count per extract column), `repeats` (duplicate
    counts before and after deduplication) and `sizes` (shape of each written table).
    """

    def write_star() -> dict[str, DataFrame]:
        return publish(build_star(sales).tables(), output, file_format)

    spark = sales.sparkSession
    with scratch_scope(spark):
        steps = {
            "star": write_star,
            "columns": lambda: materialize(column_summaries(sales)),
        }
        tables, column_stats = run_concurrently(spark, steps).values()
        shapes = {name: table_shape(table) for name, table in tables.items()}
        null_counts = column_stats.select("column_name", "null_count")
        reports = {
            "nulls": null_counts.orderBy(desc("null_count"), "column_name"),
            "repeats": _count_duplicates(column_stats, tables["resale"]),
            "sizes": union_with_label(shapes, "table_name"),
        }
        return tables | publish(reports, f"{output}/reports")


def merge_into_warehouse(
    star: Star, sales: DataFrame, output: str, file_format: str = "parquet"
) -> Star:
    """Write `star` plus any sales not already in it to `output`, and return the written star.

    `output` must differ from the location of `star`. The inputs are never modified, so an
    interrupted run can safely be retried.
    """
    validate_no_input_overwrite(output, SCHEMAS, [*star.tables().values(), sales])
    with scratch_scope(sales.sparkSession):
        merged = star.union(compute_star_inserts(star, sales))
        return Star(**publish(merged.tables(), output, file_format))


def restate_warehouse(
    star: Star, sales: DataFrame, output: str, file_format: str = "parquet"
) -> dict[str, DataFrame]:
    """Write `star` to a separate location with the months in `sales` restated; see `restate`.

    Returns the five written tables, the `changes` log, and a `quarantine` table of the distinct
    rows without a valid month. The inputs are never modified, so an interrupted run can safely be
    retried.
    """
    validate_no_input_overwrite(
        output, [*SCHEMAS, "changes", "quarantine"], [*star.tables().values(), sales]
    )
    sales = conform_to_schema(sales, RAW_SALES)
    has_valid_month = parse_month(col("month")).isNotNull()
    quarantine = drop_duplicates(sales.where(~has_valid_month)).withColumn(
        "reason", lit("no valid month")
    )
    with scratch_scope(sales.sparkSession):
        restated, changes = restate(star, sales.where(has_valid_month))
        tables = restated.tables() | {"changes": changes, "quarantine": quarantine}
        return publish(tables, output, file_format)


def repair_warehouse(
    star: Star, output: str, file_format: str = "parquet"
) -> dict[str, DataFrame]:
    """Write a repaired `star` and its `quarantine` to a separate location; see `repair_star`."""
    validate_no_input_overwrite(
        output, [*SCHEMAS, "quarantine"], star.tables().values()
    )
    with scratch_scope(star.resale.sparkSession):
        repaired, quarantine = repair_star(star)
        return publish(
            repaired.tables() | {"quarantine": quarantine}, output, file_format
        )


def _count_duplicates(column_stats: DataFrame, fact: DataFrame) -> DataFrame:
    """Return row and duplicate counts before and after the build.

    The maximum transaction id equals the number of distinct sales, so a nonzero `repeats_after`
    indicates fan-out in a dimension join.
    """
    rows_before = col("rows_before")
    rows_after = col("rows_after")
    distinct_rows = col("distinct_rows")
    return (
        fact.agg(
            count("*").alias("rows_after"),
            coalesce(F.max("transaction_id"), lit(0)).alias("distinct_rows"),
        )
        .withColumn("rows_before", summary_row_count(column_stats))
        .select(
            rows_before,
            (rows_before - distinct_rows).alias("repeats_before"),
            rows_after,
            (rows_after - distinct_rows).alias("repeats_after"),
        )
    )
