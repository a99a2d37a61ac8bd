"""Check a new extract for data drift against the stored sales before loading it."""

from functools import partial

from pyspark.sql import DataFrame

from flatmart.jobs.profile import profile_table
from flatmart.operators.drift import compare_distributions
from flatmart.operators.duplicates import count_duplicates, drop_duplicates
from flatmart.operators.validation import conform_to_schema
from flatmart.runtime.concurrency import run_concurrently
from flatmart.runtime.scratch import materialize, scratch_scope
from flatmart.schemas import RAW_SALES
from flatmart.sources.tables import write_table
from flatmart.warehouse.star import Star

CATEGORICAL_COLUMNS = (
    "town",
    "flat_type",
    "flat_model",
    "storey_range",
    "lease_commence_date",
)
MEASURES = ("floor_area_sqm", "resale_price")


def report_drift(sales: DataFrame, star: Star, output_path: str) -> DataFrame:
    """Write the `extract` and `stored` profiles, and write and return the drift `comparison`.

    The deduplicated extract is compared with the stored sales that match all four dimensions,
    by value for `CATEGORICAL_COLUMNS` and by decile for `MEASURES`; see `compare_distributions`.
    """
    spark = sales.sparkSession
    extract_df = conform_to_schema(sales, RAW_SALES)
    with scratch_scope(spark):
        staging_tasks = {
            "stored": lambda: materialize(star.denormalize().select(RAW_SALES.names)),
            "counted": lambda: materialize(count_duplicates(extract_df)),
        }
        stored_df, duplicate_counts = run_concurrently(spark, staging_tasks).values()

        def write_comparison() -> DataFrame:
            comparison_df = compare_distributions(
                drop_duplicates(extract_df, duplicate_counts),
                stored_df,
                CATEGORICAL_COLUMNS,
                MEASURES,
            )
            return write_table(comparison_df, f"{output_path}/comparison", "csv")

        report_tasks = {
            "comparison": write_comparison,
            "extract": partial(
                profile_table,
                extract_df,
                f"{output_path}/extract",
                CATEGORICAL_COLUMNS,
                duplicate_counts,
            ),
            "stored": partial(
                profile_table, stored_df, f"{output_path}/stored", CATEGORICAL_COLUMNS
            ),
        }
        return run_concurrently(spark, report_tasks)["comparison"]
