"""Data quality queries: nulls, duplicates, frequencies and ranges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from flatmart.jobs.drift import report_drift
from flatmart.jobs.preprocess import RAW_MEASURES
from flatmart.jobs.profile import profile_table
from flatmart.operators import duplicates, profiling
from flatmart.operators.reshaping import union_with_label
from flatmart.runtime.scratch import scratch_path
from flatmart.sources.tables import load_table
from flatmart.warehouse.star import load_star

# Categorical columns used for value counts, in the bookings and in the sales extract.
BOOKING_CATEGORIES = (
    "hotel",
    "arrival_date_month",
    "children",
    "babies",
    "market_segment",
    "distribution_channel",
    "reserved_room_type",
    "assigned_room_type",
    "deposit_type",
    "reservation_status",
    "customer_type",
)
SALE_CATEGORIES = (
    "month",
    "town",
    "flat_type",
    "block",
    "street_name",
    "storey_range",
    "flat_model",
    "lease_commence_date",
)


def bookings_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all profiling metrics for the bookings, a table unrelated to the sales."""
    bookings = load_table(spark, data_dir, "hotel_bookings")
    return profile_table(bookings, scratch_path(spark, "profile"), BOOKING_CATEGORIES)[
        "figures"
    ]


def extract_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare value frequencies in the extract and the stored sales to measure data drift."""
    star = load_star(spark, data_dir)
    return report_drift(
        _load_sales(spark, data_dir), star, scratch_path(spark, "drift")
    )


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per column of the extract and of the training set, in descending order."""
    counts = {
        name: profiling.null_counts(load_table(spark, data_dir, name))
        for name in ("raw_resales", "model_train")
    }
    return union_with_label(counts, "table_name").orderBy(
        "table_name", desc("null_count"), "column_name"
    )


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that deduplication would remove from the extract."""
    return duplicates.duplicate_count(
        duplicates.count_duplicates(_load_sales(spark, data_dir))
    )


def duplicate_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return two copies of each duplicated booking."""
    bookings = load_table(spark, data_dir, "hotel_bookings")
    return duplicates.duplicate_examples(duplicates.count_duplicates(bookings))


def drop_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the sales in the extract."""
    return duplicates.drop_duplicates(_load_sales(spark, data_dir))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct sales for each value of the categorical and address columns."""
    counts = profiling.value_counts(drop_duplicates(spark, data_dir), SALE_CATEGORIES)
    return counts.orderBy("column_name", desc("row_count"), "value")


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inconsistent spellings in the extract that would form separate groups in a report."""
    group_cols = ("town", "street_name", "flat_type", "flat_model", "storey_range")
    return profiling.spelling_variants(_load_sales(spark, data_dir), group_cols)


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min and max of the extract's numeric columns."""
    return profiling.describe_numeric(_load_sales(spark, data_dir))


def five_number_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute min, max and approximate quartiles of price, area and lease year to spot outliers."""
    return profiling.five_number_summary(
        _load_sales(spark, data_dir), RAW_MEASURES
    ).drop("null_count")


def exact_five_number_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five-number summary with exact quartiles, for published statistics."""
    return profiling.exact_five_number_summary(
        _load_sales(spark, data_dir), RAW_MEASURES
    )


def _load_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "raw_resales")
