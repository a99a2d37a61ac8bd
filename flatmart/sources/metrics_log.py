"""The append-only CSV log of evaluation runs, shared by all models."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from flatmart.schemas import METRICS_LOG
from flatmart.sources.csv_files import read_export, write_csv

# Maps each logged metric name to its source column in the metrics DataFrame.
LOGGED_METRICS = {
    "rmse": "rmse",
    "mse": "mse",
    "mae": "mae",
    "r2": "r2",
    "mape": "mape",
    "count": "pair_count",
}

# A run ID is the run's UTC timestamp to the second, such as 20260131T120000Z.
_RUN_ID_FORMAT = "%Y%m%dT%H%M%SZ"


def unpivot_metrics(metrics: DataFrame, run_at: datetime | None = None) -> DataFrame:
    """Unpivot per-model metrics into log rows timestamped with `run_at` (default: now)."""
    if run_at is not None and run_at.tzinfo is None:
        raise ValueError("run_at needs a time zone")
    run_at_utc = (run_at or datetime.now(timezone.utc)).astimezone(timezone.utc)
    values = [
        col(source).cast("double").alias(name)
        for name, source in LOGGED_METRICS.items()
    ]
    return metrics.unpivot("model", values, "metric", "value").select(
        lit(run_at_utc.strftime(_RUN_ID_FORMAT)).alias("run_id"),
        lit(run_at_utc.isoformat()).alias("created_at_utc"),
        "*",
    )


def append_to_log(df: DataFrame, path: str) -> None:
    """Append rows to the log as new files, leaving existing files unchanged."""
    write_csv(df.select(METRICS_LOG.names), path, append=True)


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the full metrics log."""
    return read_export(spark, path, METRICS_LOG)
