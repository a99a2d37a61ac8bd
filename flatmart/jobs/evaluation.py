"""Evaluate price predictions from multiple models and append their metrics to the shared log."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from flatmart.modeling.evaluation import (
    LABEL,
    PREDICTION,
    complete_pairs,
    regression_metrics,
    require_pairs,
)
from flatmart.runtime.scratch import materialize
from flatmart.sources.metrics_log import append_to_log, unpivot_metrics


def evaluate_models(
    predictions: DataFrame,
    run_at: datetime | None = None,
    label: str = LABEL,
    prediction: str = PREDICTION,
) -> DataFrame:
    """Return six timestamped metric rows per non-null `model` with a valid label/prediction pair.

    Raises if no row has both a label and a prediction.
    """
    valid_df = complete_pairs(predictions, label, prediction).where(
        col("model").isNotNull()
    )
    metrics = materialize(regression_metrics(valid_df, ["model"], label, prediction))
    if metrics.isEmpty():
        require_pairs(predictions, label, prediction)
    return unpivot_metrics(metrics, run_at)


def evaluate_and_log(
    predictions: DataFrame,
    metrics_path: str,
    run_at: datetime | None = None,
    label: str = LABEL,
    prediction: str = PREDICTION,
) -> DataFrame:
    """Append the metrics from `evaluate_models` to the log at `metrics_path` and return them."""
    metrics = evaluate_models(predictions, run_at, label, prediction)
    append_to_log(metrics, metrics_path)
    return metrics
