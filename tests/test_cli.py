"""End-to-end CLI tests. Commands run in pipeline order, each reading the previous one's output."""

import csv
import re
from collections import Counter
from pathlib import Path

import pytest

from flatmart import cli
from flatmart.schemas import RAW_SALES
from flatmart.streaming.versions import read_current
from tests.helpers import assert_rows_equal, read_report, make_sale

SALES = [
    make_sale(
        month=f"{2019 + n % 3}-{1 + n % 12:02}",
        town=town,
        floor_area_sqm=40.0 + n,
        resale_price=1000.0 * (40 + n) + premium,
    )
    for n in range(60)
    for town, premium in (("NORTH", 0), ('SOUTH, "OLD"', 139_000))
]


@pytest.fixture(scope="module")
def root(tmp_path_factory) -> Path:
    """Create a working directory with one delivery CSV that contains a few duplicate sales."""
    work_dir = tmp_path_factory.mktemp("commands")
    (work_dir / "delivery").mkdir()
    with open(work_dir / "delivery" / "sales.csv", "w", newline="") as file:
        csv.writer(file).writerows([RAW_SALES.names, *SALES, *SALES[:5]])
    return work_dir


@pytest.fixture(scope="module")
def flatmart(spark, root):
    """Return a CLI runner that expands @NAME to a path in the working directory."""

    def run(command: str) -> None:
        argv = [arg.replace("@", f"{root}/") for arg in command.split()]
        cli.run(spark, cli.build_parser().parse_args(argv))

    return run


def test_market_insights_pipeline_end_to_end(flatmart, root, capsys):
    flatmart("check-delivery --input @delivery --output @check --strict --show 0")
    flatmart("ingest --input @delivery --output @raw --show 0")
    flatmart("export --input @raw/outcome=loaded --output @extract")
    flatmart("build-star --input @extract --output @star --show 0")
    flatmart("merge-star --star @star --input @delivery --output @merged --show 0")
    flatmart("insights --star @merged --output @answers --show 0")

    shares = read_report(root / "answers" / "town_market_share")
    assert [(row["town"], row["market_share_pct"]) for row in shares] == [
        ('SOUTH, "OLD"', "75.0"),
        ("NORTH", "25.0"),
    ]

    (root / "count.sql").write_text(
        "SELECT count(*) AS n FROM resale JOIN time USING (time_id)"
    )
    flatmart("sql --star @merged @count.sql")
    assert f"|{len(SALES)}|" in capsys.readouterr().out


def test_training_and_scoring_pipeline_end_to_end(flatmart, spark, root, capsys):
    dataset_args = "--train-path @sets/train --test-path @sets/test"
    flatmart("preprocess --input @delivery --output @sets --show 0")
    flatmart(f"train linear {dataset_args} --model-root @models --show 0")
    flatmart(
        f"train linear {dataset_args} --model-path @models/lr --show 0 --no-save-metrics"
    )
    flatmart("score --model @models/lr --input @delivery --output @scored --show 0")
    flatmart("leaderboard --metrics-path @models/metrics")

    assert len(read_report(root / "models" / "metrics")) == 6
    assert "Linear Regression" in capsys.readouterr().out
    scored_rows = spark.read.parquet(str(root / "scored")).collect()
    assert len(scored_rows) == len(SALES)
    assert all(
        row.prediction == pytest.approx(row.resale_price, abs=1) for row in scored_rows
    )


def test_profile_infers_csv_schema(flatmart, root):
    flatmart("profile --input @delivery --output @profile --categories town --show 0")
    types = {
        row["column_name"]: row["data_type"]
        for row in read_report(root / "profile/schema")
    }
    assert (types["lease_commence_date"], types["resale_price"]) == ("int", "double")
    assert len(read_report(root / "profile/duplicates")) == 10


def test_stream_sales_ingests_available_csv_files(flatmart, spark, root):
    flatmart("stream-sales --input @delivery --output @streamed --checkpoint @progress")
    assert_rows_equal(
        spark.read.parquet(str(root / "streamed")).select(RAW_SALES.names), SALES
    )


def test_evaluates_predictions_in_batch_and_streaming_modes(flatmart, spark, root):
    (root / "estimates").mkdir()
    (root / "estimates" / "day.csv").write_text(
        "model,town,flat_type,resale_price,prediction\nvaluer,A,B,100,97\nvaluer,A,B,100,\n"
    )
    flatmart("evaluate --input @estimates --metrics-path @log --show 0")
    flatmart(
        "stream-errors --input @estimates --output @running --checkpoint @running-progress"
    )
    assert {row["metric"]: row["value"] for row in read_report(root / "log")}[
        "rmse"
    ] == "3.0"
    assert read_current(spark, str(root / "running")).first().rmse == 3.0


def test_evaluate_accepts_custom_label_and_prediction_columns(flatmart, root):
    (root / "guesses.csv").write_text("paid,guess,prediction\n100,96,0\n")
    options = "--label paid --prediction guess --model-name agent --no-multi-line"
    flatmart(
        f"evaluate --input @guesses.csv --metrics-path @guess-log {options} --show 0"
    )
    metric_rows = read_report(root / "guess-log")
    metrics = {(row["model"], row["metric"]): row["value"] for row in metric_rows}
    assert metrics["agent", "rmse"] == "4.0"


def test_star_schema_append_compact_repair_restate_and_drift(flatmart, root):
    flatmart("append-star --input @delivery --output @grown")
    flatmart("compact-star --input @grown --output @compact")
    flatmart(
        "repair-star --star @compact --star-format parquet --output @mended --show 0"
    )
    flatmart(
        "restate-star --star @mended --input @delivery --output @restated --show 0"
    )
    flatmart("drift --star @restated --input @delivery --output @drift --show 0")

    assert len(read_report(root / "restated/resale")) == len(SALES)
    assert read_report(root / "restated/changes") == []
    assert {row["column_shift"] for row in read_report(root / "drift/comparison")} == {
        "0.0"
    }
    for dataset, expected_count in {
        "extract": len(SALES) + 5,
        "stored": len(SALES),
    }.items():
        profile = read_report(root / "drift" / dataset / "figures")
        stats = {row["item"]: row["value"] for row in profile}
        assert float(stats["rows"]) == expected_count


def test_model_tuning_importance_refresh_and_comparables_baseline(
    flatmart, root, capsys
):
    flatmart("preprocess --input @delivery --output @folds --show 0")
    flatmart(
        "tune --train-path @folds/train --model-root @tuned --linear 9e4 --forest 2 --folds 2"
    )
    flatmart("importance --model @tuned/rf --show 1")
    assert re.search(r"town\|.*\| +1\|", capsys.readouterr().out)

    common_args = "--input @delivery --metrics-path @tuned/metrics --show 0"
    flatmart(f"refresh linear --model @tuned/lr --output @refreshed {common_args}")
    flatmart(f"comparables --output @valued {common_args}")
    assert Counter(row["model"] for row in read_report(root / "tuned/metrics")) == {
        "Linear Regression (saved)": 6,
        "Linear Regression (candidate)": 6,
        "Comparable Sales": 6,
    }


def test_named_query_writes_all_rows(flatmart, root, small_dir):
    flatmart(f"query fact_preview --input {small_dir} --output @first-rows")
    assert len(read_report(root / "first-rows")) == 50


def test_train_requires_metrics_location(flatmart):
    with pytest.raises(ValueError, match="Give --model-root"):
        flatmart("train forest --train-path @delivery --model-path @forest")


@pytest.mark.parametrize(
    "command",
    [
        "ingest --input @delivery/sales.csv --output @delivery",
        "train linear --train-path @delivery --model-root @models --model-path @delivery",
        "train linear --train-path @delivery --model-root @models --model-path @models",
        "stream-errors --input @delivery --output @errors --checkpoint @errors/progress",
    ],
)
def test_rejects_output_path_that_would_overwrite_a_dependency(flatmart, command):
    with pytest.raises(ValueError, match="would replace"):
        flatmart(command)
