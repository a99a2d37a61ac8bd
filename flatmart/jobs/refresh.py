"""Retrain a saved price model from an extract, and replace it only if holdout RMSE improves."""

import logging
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, desc, lit, when

from flatmart.jobs.preprocess import report_quality
from flatmart.modeling.evaluation import ERROR_METRICS, regression_metrics
from flatmart.modeling.features import model_table, prepare_training_data
from flatmart.modeling.regressors import RIDGE, Regressor, fit_model, predict
from flatmart.operators.duplicates import drop_duplicates
from flatmart.operators.reshaping import union_with_label
from flatmart.operators.validation import conform_to_schema
from flatmart.runtime.scratch import materialize, scratch_path, scratch_scope
from flatmart.schemas import RAW_SALES
from flatmart.sources.metrics_log import append_to_log, unpivot_metrics
from flatmart.sources.tables import write_table

HOLDOUT_MONTHS = 6

_log = logging.getLogger(__name__)


def refresh_model(
    sales: DataFrame,
    model_path: str,
    metrics_path: str,
    reports_path: str,
    regressor: Regressor = RIDGE,
    holdout_months: int = HOLDOUT_MONTHS,
    run_at: datetime | None = None,
) -> DataFrame:
    """Compare a `candidate` with the `saved` model on a holdout of the extract's latest months.

    The candidate is trained on all earlier complete sales, and overwrites the model at
    `model_path` if its RMSE is strictly lower. Both models' error metrics are logged, and
    `report_quality` writes to `reports_path`. Returns one row per `role` with `holdout_rows`, the
    error metrics, an `in_service` flag and, for the candidate, `train_rows`.
    """
    spark = sales.sparkSession
    sales = conform_to_schema(sales, RAW_SALES)
    saved_model = PipelineModel.load(model_path)
    result_path = scratch_path(spark, "errors")
    with scratch_scope(spark):
        features = materialize(model_table(drop_duplicates(sales)))
        report_quality(sales, features, reports_path)
        train, holdout = _split_holdout(prepare_training_data(features), holdout_months)
        models = {"saved": saved_model, "candidate": fit_model(train, regressor)}
        errors = {
            role: regression_metrics(predict(model, holdout))
            for role, model in models.items()
        }
        metrics = write_table(union_with_label(errors, "role"), result_path, "parquet")
        train_count = train.count()

    model_name = concat(lit(f"{regressor.name} ("), "role", lit(")"))
    append_to_log(
        unpivot_metrics(metrics.withColumn("model", model_name), run_at), metrics_path
    )
    rmse = dict(metrics.select("role", "rmse").collect())
    best_role = "candidate" if rmse["candidate"] < rmse["saved"] else "saved"
    _log.info("Held-out RMSE is %s, so the %s model serves", rmse, best_role)
    if best_role == "candidate":
        models[best_role].write().overwrite().save(model_path)
    return metrics.select(
        "role",
        when(col("role") == "candidate", train_count)
        .cast("bigint")
        .alias("train_rows"),
        col("pair_count").alias("holdout_rows"),
        *ERROR_METRICS,
        (col("role") == best_role).alias("in_service"),
    )


def _split_holdout(df: DataFrame, holdout_months: int) -> tuple[DataFrame, DataFrame]:
    month_index = (12 * col("transaction_year") + col("transaction_month")).alias(
        "month"
    )
    latest_months = (
        df.select(month_index).distinct().orderBy(desc("month")).take(holdout_months)
    )
    if not latest_months:
        raise ValueError("There is no complete row to evaluate")
    is_holdout = month_index >= latest_months[-1].month
    return df.where(~is_holdout), df.where(is_holdout)
