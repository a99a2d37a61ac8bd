"""Tests for evaluation metrics, the metrics log and the leaderboard."""

from datetime import datetime, timedelta, timezone

import pytest

from flatmart.jobs.evaluation import evaluate_and_log, evaluate_models
from flatmart.modeling.comparison import latest_run_leaderboard
from flatmart.schemas import METRICS_LOG
from flatmart.sources.metrics_log import read_log
from tests.helpers import assert_rows_equal, table

NAN = float("nan")
SCHEMA = "model string, resale_price double, prediction double"


def test_each_run_appends_six_metrics_per_model_with_utc_timestamps(spark, tmp_path):
    model_name = 'O\'Neil, "the valuer"'
    predictions_df = table(
        spark, [(model_name, 0.0, 2.0), (None, 1.0, 1.0), ("idle", 1.0, None)], SCHEMA
    )
    timezone_by_run = {
        ("20240131T120000Z", "2024-01-31T12:00:00+00:00"): timezone.utc,
        ("20240131T040000Z", "2024-01-31T04:00:00+00:00"): timezone(timedelta(hours=8)),
    }
    for tz in timezone_by_run.values():
        evaluate_and_log(
            predictions_df, str(tmp_path), datetime(2024, 1, 31, 12, tzinfo=tz)
        )

    metrics = {
        "rmse": 2.0,
        "mse": 4.0,
        "mae": 2.0,
        "r2": None,
        "mape": None,
        "count": 1.0,
    }
    expected = [
        (*run, model_name, *metric)
        for run in timezone_by_run
        for metric in metrics.items()
    ]
    assert_rows_equal(read_log(spark, str(tmp_path)), expected)


def test_evaluation_requires_a_valid_label_prediction_pair(spark):
    with pytest.raises(ValueError, match="No row has both"):
        evaluate_models(table(spark, [("a", NAN, 1.0), ("a", 1.0, None)], SCHEMA))


def test_evaluation_rejects_naive_datetime(spark):
    with pytest.raises(ValueError, match="time zone"):
        evaluate_models(table(spark, [("a", 1.0, 1.0)], SCHEMA), datetime(2024, 1, 31))


def test_leaderboard_ignores_metrics_from_earlier_runs(spark):
    rows = [
        ("1", "day 1", "stopped", "rmse", 1.0),
        ("2", "day 2", "stopped", "mae", 4.0),
        *[("3", "day 1", "twice", "rmse", 5.0)] * 2,
        ("3", "day 1", "tied", "rmse", 5.0),
    ]
    leaderboard_df = latest_run_leaderboard(table(spark, rows, METRICS_LOG))
    expected = [
        ("tied", 1, 1, 5.0, None),
        ("twice", 1, 1, 5.0, None),
        ("stopped", 2, 2, None, 4.0),
    ]
    assert_rows_equal(
        leaderboard_df.select("model", "rank", "run_count", "rmse", "mae"),
        expected,
        ordered=True,
    )
