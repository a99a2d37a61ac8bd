"""Model comparison: test-set rankings, backtests, boosting curves and logged-run leaderboards."""

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    asc_nulls_last,
    avg,
    col,
    count,
    dense_rank,
    lit,
    row_number,
    sqrt,
    struct,
    when,
)

from flatmart.modeling.evaluation import ERROR_METRICS, regression_metrics
from flatmart.modeling.features import (
    PRICE_FEATURES,
    FeatureSpec,
    prepare_training_data,
)
from flatmart.modeling.regressors import (
    BOOSTED_TREES,
    REGRESSORS,
    RIDGE,
    Regressor,
    fit_model,
    fit_models,
    predict,
)
from flatmart.operators.reshaping import union_with_label
from flatmart.runtime.concurrency import run_concurrently
from flatmart.sources.metrics_log import LOGGED_METRICS

BASELINE = "Training Mean"


def compare_regressors(
    train: DataFrame,
    test: DataFrame,
    regressors: Iterable[Regressor] = tuple(REGRESSORS.values()),
    spec: FeatureSpec = PRICE_FEATURES,
) -> DataFrame:
    """Train the regressors together and rank them by test RMSE against a training-mean baseline."""
    train, test = prepare_training_data(train, spec), prepare_training_data(test, spec)
    regressors_by_name = {regressor.name: regressor for regressor in regressors}
    models = (
        fit_models(train, list(regressors_by_name.values()), spec)
        if regressors_by_name
        else []
    )
    predictions = {
        name: predict(model, test, spec)
        for name, model in zip(regressors_by_name, models)
    }
    predictions[BASELINE] = test.withColumn(
        "prediction", train.agg(avg(spec.label)).scalar()
    )

    rank = row_number().over(Window.orderBy("rmse", "model"))
    return (
        _compare_error_metrics(predictions, "model", spec)
        .select("model", rank.alias("rank"), "test_rows", *ERROR_METRICS)
        .orderBy("rank")
    )


def latest_year_backtest(
    train: DataFrame,
    test: DataFrame,
    regressor: Regressor = RIDGE,
    spec: FeatureSpec = PRICE_FEATURES,
) -> DataFrame:
    """Hold out the latest year and return test errors by `period`: that year and earlier years.

    A random split evaluates on years seen in training, but a deployed model scores later sales.
    The gap between the two rows shows how optimistic the random-split metrics are.
    """
    train = prepare_training_data(train, spec)
    test = prepare_training_data(test, spec)
    (latest_year,) = test.agg(F.max("transaction_year")).first()
    if latest_year is None:
        raise ValueError("There is no complete row to evaluate")
    is_earlier = col("transaction_year") < latest_year
    predictions = predict(
        fit_model(train.where(is_earlier), regressor, spec), test, spec
    )
    by_period = {
        "earlier years": predictions.where(is_earlier),
        "latest year": predictions.where(~is_earlier),
    }
    return _compare_error_metrics(by_period, "period", spec).select(
        "period",
        lit(int(latest_year)).alias("latest_year"),
        "test_rows",
        *ERROR_METRICS
    )


def boosting_error_curve(
    train: DataFrame,
    test: DataFrame,
    regressor: Regressor = BOOSTED_TREES,
    spec: FeatureSpec = PRICE_FEATURES,
) -> DataFrame:
    """Return `train_rmse` and `test_rmse` after each boosting iteration (`tree_count`).

    Use more trees if the test error is still decreasing at the end, and fewer if it starts to rise.
    """
    train = prepare_training_data(train, spec)
    test = prepare_training_data(test, spec)
    if test.isEmpty():
        raise ValueError("There is no complete row to evaluate")
    *encoders, gbt_model = fit_model(train, regressor, spec).stages

    def compute_mse_curve(df: DataFrame) -> list[float]:
        return gbt_model.evaluateEachIteration(
            PipelineModel(encoders).transform(df), "squared"
        )

    spark = train.sparkSession
    mse = run_concurrently(
        spark,
        {
            "train": partial(compute_mse_curve, train),
            "test": partial(compute_mse_curve, test),
        },
    )
    mse_by_iteration = arrays_zip(
        lit(mse["train"]).alias("train"), lit(mse["test"]).alias("test")
    )
    return spark.tvf.posexplode(mse_by_iteration).select(
        (col("pos") + 1).alias("tree_count"),
        sqrt("col.train").alias("train_rmse"),
        sqrt("col.test").alias("test_rmse"),
    )


def latest_run_leaderboard(metrics_log: DataFrame) -> DataFrame:
    """Return each model's latest logged run and its run count, ranked by RMSE.

    If a run logged a metric more than once, the maximum value is used, so appending the same run
    twice does not change the result.
    """
    metric_aggs = [
        F.max(when(col("metric") == name, col("value"))).alias(output_col)
        for name, output_col in LOGGED_METRICS.items()
    ]
    runs = metrics_log.groupBy("model", "created_at_utc", "run_id").agg(*metric_aggs)
    latest_run = F.max(struct("created_at_utc", "run_id", *LOGGED_METRICS.values()))
    rank = dense_rank().over(Window.orderBy(asc_nulls_last("rmse")))
    return (
        runs.groupBy("model")
        .agg(count("*").alias("run_count"), latest_run.alias("latest"))
        .select("model", "run_count", "latest.*")
        .withColumn("rank", rank)
        .select(
            "model",
            "rank",
            "run_count",
            "run_id",
            "created_at_utc",
            *LOGGED_METRICS.values()
        )
        .orderBy("rank", "model")
    )


def _compare_error_metrics(
    predictions: Mapping[str, DataFrame], group_col: str, spec: FeatureSpec
) -> DataFrame:
    metrics = {
        name: regression_metrics(df, label=spec.label)
        for name, df in predictions.items()
    }
    return union_with_label(metrics, group_col).withColumnRenamed(
        "pair_count", "test_rows"
    )
