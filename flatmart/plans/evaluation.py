"""Model evaluation queries over the predictions in `price_estimates` and the metrics log."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from flatmart.jobs.evaluation import evaluate_and_log
from flatmart.modeling import comparison, evaluation
from flatmart.runtime.scratch import scratch_path
from flatmart.sources.metrics_log import append_to_log, read_log
from flatmart.sources.tables import load_table

# A fixed default timestamp keeps the named query deterministic.
DEFAULT_RUN_AT = datetime(2026, 1, 31, 12, tzinfo=timezone.utc)


def evaluate_and_log_job(
    spark: SparkSession, data_dir: str, run_at: datetime = DEFAULT_RUN_AT
) -> DataFrame:
    """Append every model's metrics to a CSV copy of the metrics log and return that copy."""
    log_path = scratch_path(spark, "metrics")
    append_to_log(load_table(spark, data_dir, "metrics_log"), log_path)
    evaluate_and_log(_load_predictions(spark, data_dir), log_path, run_at)
    return read_log(spark, log_path)


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's error metrics and the number of rows that could not be evaluated."""
    predictions = evaluation.require_pairs(_load_predictions(spark, data_dir))
    return evaluation.regression_metrics(predictions, ["model"])


def errors_by_town_and_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each model's prediction error and bias by town and flat type."""
    return evaluation.error_breakdown(
        _load_predictions(spark, data_dir), ["model", "town", "flat_type"]
    )


def largest_percentage_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's 20 predictions with the largest percentage error."""
    return evaluation.largest_percentage_errors(_load_predictions(spark, data_dir))


def latest_run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the models in the metrics log by the results of their latest run."""
    return comparison.latest_run_leaderboard(load_table(spark, data_dir, "metrics_log"))


def _load_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "price_estimates")
