"""Train a price model, save it, evaluate it and log its metrics."""

import logging
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from flatmart.jobs.evaluation import evaluate_models
from flatmart.modeling.features import (
    PRICE_FEATURES,
    FeatureSpec,
    prepare_training_data,
)
from flatmart.modeling.regressors import Regressor, fit_model, predict
from flatmart.runtime.concurrency import run_concurrently
from flatmart.runtime.scratch import materialize
from flatmart.runtime.sizing import repartition_to_cores
from flatmart.sources.metrics_log import append_to_log

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingRun:
    """A fitted model, its predictions on the evaluation set, and its six metrics log rows."""

    model: PipelineModel
    predictions: DataFrame
    metrics: DataFrame
    evaluated_on_training_data: bool


def train_model(
    train: DataFrame,
    test: DataFrame | None,
    regressor: Regressor,
    model_path: str,
    metrics_path: str | None = None,
    spec: FeatureSpec = PRICE_FEATURES,
    run_at: datetime | None = None,
) -> TrainingRun:
    """Fit on the complete rows of `train` and overwrite the model at `model_path`.

    The model is evaluated on the complete rows of `test`, whose extra columns are passed through.
    Without a test set it is evaluated on the training data, which gives optimistic metrics. Once
    the model is saved, its metrics are appended to the log at `metrics_path`, if one is given.
    """
    if test is None:
        _log.warning(
            "No test set was given: %s is evaluated on its training data",
            regressor.name,
        )
    eval_df = train if test is None else test
    passthrough_cols = [name for name in eval_df.columns if name not in spec.columns]
    eval_df = prepare_training_data(eval_df, spec, carry=passthrough_cols)

    _log.info("Training %s, to be saved at %s", regressor.name, model_path)
    model = fit_model(prepare_training_data(train, spec), regressor, spec)

    def score() -> tuple[DataFrame, DataFrame]:
        scored = materialize(predict(model, repartition_to_cores(eval_df), spec))
        estimates = scored.withColumn("model", lit(regressor.name))
        return scored, evaluate_models(estimates, run_at, spec.label)

    actions = {
        "save": partial(model.write().overwrite().save, model_path),
        "score": score,
    }
    predictions, metrics = run_concurrently(train.sparkSession, actions)["score"]
    if metrics_path is not None:
        append_to_log(metrics, metrics_path)
    return TrainingRun(
        model, predictions, metrics, evaluated_on_training_data=test is None
    )
