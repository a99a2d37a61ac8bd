"""Commands for price model preprocessing, training, scoring and evaluation."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from flatmart.cli.options import (
    Tables,
    add_command,
    add_format,
    read_command_input,
    read_staged_input,
)
from flatmart.jobs.evaluation import evaluate_and_log
from flatmart.jobs.preprocess import preprocess_and_split
from flatmart.jobs.refresh import HOLDOUT_MONTHS, refresh_model
from flatmart.jobs.scoring import score_sales
from flatmart.jobs.training import train_model
from flatmart.jobs.tuning import tune_and_save
from flatmart.jobs.valuation import estimate_prices_and_log
from flatmart.modeling.comparison import compare_regressors, latest_run_leaderboard
from flatmart.modeling.evaluation import LABEL, PREDICTION
from flatmart.modeling.importance import importance_report
from flatmart.modeling.regressors import REGRESSORS
from flatmart.modeling.tuning import CANDIDATES, FOLDS
from flatmart.operators.splitting import SEED, TRAIN_SHARE
from flatmart.runtime.storage import require_safe_overwrite
from flatmart.schemas import RAW_SALES
from flatmart.sources.metrics_log import read_log


def add_commands(subparsers) -> None:
    """Register the model subcommands and their options."""
    preprocess = add_command(subparsers, "preprocess", _preprocess, "input", "output")
    preprocess.add_argument("--train-share", type=float, default=TRAIN_SHARE)
    preprocess.add_argument("--seed", type=int, default=SEED)

    train = add_command(subparsers, "train", _train, "train-path")
    train.add_argument("regressor", choices=REGRESSORS)
    train.add_argument(
        "--test-path", metavar="PATH", help="default: evaluate on the training set"
    )
    train.add_argument("--model-root", metavar="PATH", help="the folder of all models")
    train.add_argument(
        "--model-path", metavar="PATH", help="default: MODEL_ROOT/lr, rf or gbt_v2"
    )
    train.add_argument(
        "--metrics-path", metavar="PATH", help="default: MODEL_ROOT/metrics"
    )
    train.add_argument(
        "--no-save-metrics", action="store_true", help="leave the log as it is"
    )

    compare = add_command(subparsers, "compare", _compare, "train-path", "test-path")

    score = add_command(subparsers, "score", _score, "model", "input", "output")
    add_format(score, "output", default="parquet")

    evaluate = add_command(subparsers, "evaluate", _evaluate, "input", "metrics-path")
    evaluate.add_argument("--label", default=LABEL, metavar="COLUMN")
    evaluate.add_argument("--prediction", default=PREDICTION, metavar="COLUMN")
    evaluate.add_argument("--model-name", help="for a table without a column model")
    add_command(subparsers, "leaderboard", _leaderboard, "metrics-path")

    tune = add_command(subparsers, "tune", _tune, "train-path", "model-root")
    for name, regressor in REGRESSORS.items():
        tune.add_argument(f"--{name}", type=float, nargs="+", metavar=regressor.tuned)
    tune.add_argument("--folds", type=int, default=FOLDS)
    tune.add_argument("--fold-by", metavar="COLUMN", help="default: a hash of each row")

    refresh = add_command(
        subparsers, "refresh", _refresh, "model", "input", "output", "metrics-path"
    )
    refresh.add_argument("regressor", choices=REGRESSORS)
    refresh.add_argument("--holdout-months", type=int, default=HOLDOUT_MONTHS)

    add_command(subparsers, "importance", _importance, "model")

    comparables = add_command(
        subparsers, "comparables", _comparables, "input", "output", "metrics-path"
    )
    add_format(comparables, "output", default="parquet")

    for parser in (
        preprocess,
        train,
        compare,
        score,
        evaluate,
        tune,
        refresh,
        comparables,
    ):
        add_format(parser, "input")


def _preprocess(spark: SparkSession, args: Namespace) -> Tables:
    """Validate an extract, derive the model features and write the train and test sets."""
    sales = read_staged_input(spark, args, RAW_SALES)
    return preprocess_and_split(sales, args.output, args.train_share, args.seed)


def _train(spark: SparkSession, args: Namespace) -> Tables:
    """Train a price model, save it, evaluate it and log its metrics."""
    regressor = REGRESSORS[args.regressor]
    model_path = args.model_path
    metrics_path = args.metrics_path
    if args.model_root:
        model_path = model_path or f"{args.model_root}/{regressor.folder}"
        metrics_path = metrics_path or f"{args.model_root}/metrics"
    if not model_path or not (metrics_path or args.no_save_metrics):
        raise ValueError("Give --model-root, or both --model-path and --metrics-path")
    require_safe_overwrite(
        spark, model_path, [args.train_path, args.test_path, metrics_path]
    )
    run = train_model(
        train=_read_model_dataset(spark, args.train_path, args),
        test=(
            _read_model_dataset(spark, args.test_path, args) if args.test_path else None
        ),
        regressor=regressor,
        model_path=model_path,
        metrics_path=None if args.no_save_metrics else metrics_path,
    )
    eval_split = "training" if run.evaluated_on_training_data else "test"
    return {f"metrics on the {eval_split} data": run.metrics}


def _compare(spark: SparkSession, args: Namespace) -> Tables:
    """Train all three price models and rank them against a mean-price baseline."""
    train_df, test_df = (
        _read_model_dataset(spark, path, args)
        for path in (args.train_path, args.test_path)
    )
    return {"ranking": compare_regressors(train_df, test_df)}


def _score(spark: SparkSession, args: Namespace) -> Tables:
    """Predict the price of every sale in an extract with a saved model."""
    sales = read_command_input(spark, args, RAW_SALES)
    return {"scored": score_sales(sales, args.model, args.output, args.output_format)}


def _evaluate(spark: SparkSession, args: Namespace) -> Tables:
    """Log error metrics for each model in a table of actual and predicted prices."""
    predictions = read_command_input(spark, args, infer_types=False)
    if args.model_name:
        predictions = predictions.withColumn("model", lit(args.model_name))
    columns = {"label": args.label, "prediction": args.prediction}
    return {"metrics": evaluate_and_log(predictions, args.metrics_path, **columns)}


def _tune(spark: SparkSession, args: Namespace) -> Tables:
    """Tune hyperparameters by cross-validation and save the best model for each regressor."""
    param_grids = {
        regressor: getattr(args, name)
        for name, regressor in REGRESSORS.items()
        if getattr(args, name)
    }
    train_df = _read_model_dataset(spark, args.train_path, args)
    trials = tune_and_save(
        train_df, args.model_root, param_grids or CANDIDATES, args.folds, args.fold_by
    )
    return {"trials": trials}


def _refresh(spark: SparkSession, args: Namespace) -> Tables:
    """Retrain on an extract and replace the saved model if holdout performance improves."""
    paths = (args.model, args.metrics_path, args.output)
    sales = read_staged_input(spark, args, RAW_SALES)
    regressor = REGRESSORS[args.regressor]
    return {"contest": refresh_model(sales, *paths, regressor, args.holdout_months)}


def _importance(spark: SparkSession, args: Namespace) -> Tables:
    """Show feature importances for a saved random forest or gradient-boosted model."""
    return {"importance": importance_report(spark, {args.model: args.model})}


def _comparables(spark: SparkSession, args: Namespace) -> Tables:
    """Estimate prices from recent comparable sales and log the error metrics as a baseline."""
    sales = read_command_input(spark, args, RAW_SALES)
    return estimate_prices_and_log(
        sales, args.output, args.metrics_path, args.output_format
    )


def _leaderboard(spark: SparkSession, args: Namespace) -> Tables:
    """Rank the models in the metrics log by their latest run."""
    return {"leaderboard": latest_run_leaderboard(read_log(spark, args.metrics_path))}


def _read_model_dataset(spark: SparkSession, path: str, args: Namespace) -> DataFrame:
    return read_staged_input(spark, args, infer_types=False, path=path)
