"""Test that streaming jobs match a single batch run across micro-batches, restarts and replays."""

import os
from dataclasses import replace
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.functions import raise_error
from pyspark.sql.types import StructType

from flatmart import schemas
from flatmart.jobs.publishing import publish
from flatmart.modeling.features import PRICE_FEATURES, prepare_training_data
from flatmart.plans.streams import stream_price_scoring, stream_star_load
from flatmart.sources.tables import write_table
from flatmart.streaming import warehouse
from flatmart.streaming.arrivals import process_available_files, read_file_stream
from flatmart.streaming.loads import append_load, read_loads
from flatmart.streaming.market import raise_price_alerts, track_monthly_revenue
from flatmart.streaming.sales import (
    append_sales,
    append_when_first_seen,
    compact_sales,
    read_candidate_matches,
    find_new_sales,
)
from flatmart.streaming.versions import read_current
from flatmart.warehouse.star import DIMENSIONS, read_star
from tests import matrices
from tests.helpers import (
    assert_rows_equal,
    connect_duckdb,
    collect_rows,
    make_sale,
    make_sales_df,
    settings,
    make_star,
    table,
    make_random_sales,
)


class StreamingJobHarness:
    """Manage a streaming job's input, output and checkpoint directories and simulate failures."""

    def __init__(self, spark, root: Path):
        self.spark, self.inbox = spark, root / "inbox"
        self.output = str(root / "output")
        self.checkpoint = str(root / "checkpoint")
        self.inbox.mkdir()

    def deliver(self, df: DataFrame) -> Path:
        path = self.inbox / f"{len(list(self.inbox.iterdir()))}.parquet"
        pq.write_table(df.toArrow(), path)
        return path

    def run(self, job, schema, *job_args, file_format="parquet") -> None:
        stream = read_file_stream(self.spark, str(self.inbox), schema, file_format, 1)
        process_available_files(job(stream, *job_args, self.output, self.checkpoint))

    def forget_last_batch(self) -> None:
        """Delete the last commit to simulate a crash between writing and committing a batch."""
        commits_dir = Path(self.checkpoint, "commits")
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for path in (
            commits_dir / str(last_batch_id),
            *commits_dir.glob(f"*{last_batch_id}.crc*"),
        ):
            path.unlink()

    def run_with_replay(self, job, batch_dfs: list[DataFrame], *job_args) -> None:
        *initial_dfs, last_df = batch_dfs
        for df in initial_dfs:
            self.deliver(df)
        self.run(job, last_df.schema, *job_args)
        self.forget_last_batch()
        self.deliver(last_df)
        self.run(job, last_df.schema, *job_args)


@pytest.fixture
def feed(spark, tmp_path) -> StreamingJobHarness:
    return StreamingJobHarness(spark, tmp_path)


def split_into_three_batches(spark, df: DataFrame) -> list[DataFrame]:
    rows = collect_rows(df)
    return [table(spark, rows[start::3], df.schema) for start in range(3)]


def read_joined_star(spark, root: str) -> DataFrame:
    return warehouse.read_grown_star(spark, root).denormalize()


def assert_surrogate_keys_one_to_one(joined_df: DataFrame):
    rows = joined_df.collect()
    assert len({row.transaction_id for row in rows}) == len(rows)
    for dim in DIMENSIONS:
        pairs = {
            (row[dim.key], tuple(row[name] for name in dim.natural_key)) for row in rows
        }
        assert (
            len(pairs)
            == len(dict(pairs))
            == len({natural_key for _, natural_key in pairs})
        )


def test_sales_are_deduplicated_across_batches_and_replays(spark, feed, either_join):
    batches = [
        make_random_sales(300, seed=1),
        [],
        make_random_sales(300, seed=2),
        make_random_sales(400, 1),
    ]
    feed.run_with_replay(
        append_when_first_seen, [make_sales_df(spark, rows) for rows in batches]
    )
    assert_rows_equal(
        read_loads(spark, feed.output, schemas.RAW_SALES), set().union(*batches)
    )


def test_late_file_with_old_mtime_is_ingested(spark, feed):
    feed.deliver(make_sales_df(spark, [make_sale()]))
    feed.run(append_when_first_seen, schemas.RAW_SALES)
    os.utime(feed.deliver(make_sales_df(spark, [make_sale(town="LATE")])), (1e9, 1e9))
    feed.run(append_when_first_seen, schemas.RAW_SALES)
    assert_rows_equal(
        read_loads(spark, feed.output, schemas.RAW_SALES),
        [make_sale(), make_sale(town="LATE")],
    )


def test_batch_reads_full_rows_only_from_loads_with_matching_hash(
    spark, feed, either_join
):
    loads = [
        [make_sale(), make_sale(town="SOUTH")],
        [make_sale(town="EAST")],
        [make_sale(month=None)],
    ]
    for rows in loads:
        append_sales(make_sales_df(spark, rows), feed.output)
    batch_df = make_sales_df(
        spark, [make_sale(), make_sale(town="WEST"), make_sale(month="pending")]
    )
    assert_rows_equal(
        read_candidate_matches(batch_df, feed.output).select(batch_df.columns), loads[0]
    )


def test_deduplicates_against_sales_stored_without_hashes(spark, feed, either_join):
    make_sales_df(spark, [make_sale()]).write.parquet(feed.output)
    new_sales_df = find_new_sales(
        make_sales_df(spark, [make_sale(), make_sale(town="EAST")]), feed.output
    )
    assert_rows_equal(new_sales_df, [make_sale(town="EAST")])


@pytest.mark.parametrize(
    ("job", "folder"), [(append_when_first_seen, ""), (warehouse.grow_star, "resale")]
)
def test_batch_prunes_partitions_of_other_months(spark, feed, job, folder):
    feed.deliver(make_sales_df(spark, [make_sale()]))
    feed.run(job, schemas.RAW_SALES)
    sales_dir = Path(feed.output, folder)
    target_month_files = set(sales_dir.glob("period=*/*/*.parquet"))
    other_batches = [
        [make_sale(month=f"{year}-{month:02}") for month in range(1, 13)]
        for year in (2017, 2018)
    ]
    for rows in (*other_batches, [make_sale(month="2017-01", town="LATE")]):
        feed.deliver(make_sales_df(spark, rows))
    feed.run(job, schemas.RAW_SALES)

    # Deliberately corrupt the other months' files so that any attempt to read them fails.
    other_month_files = set(sales_dir.glob("period=*/*/*.parquet")) - target_month_files
    original_contents = {path: path.read_bytes() for path in other_month_files}
    assert len(original_contents) == 25
    for path, content in original_contents.items():
        path.write_bytes(bytes(len(content)))
    feed.deliver(make_sales_df(spark, [make_sale(), make_sale(town="NEW")]))
    feed.run(job, schemas.RAW_SALES)

    for path, content in original_contents.items():
        path.write_bytes(content)
    assert spark.read.parquet(str(sales_dir)).count() == 27


@pytest.mark.parametrize(
    ("job", "compact", "read"),
    [
        (
            append_when_first_seen,
            compact_sales,
            partial(read_loads, schema=schemas.RAW_SALES),
        ),
        (warehouse.grow_star, warehouse.compact_star, read_joined_star),
    ],
    ids=["sales", "star"],
)
def test_compaction_retry_preserves_rows_and_ids(
    spark, feed, tmp_path, job, compact, read
):
    loads = [
        [make_sale(town=town), make_sale(town=town, month=None)] for town in ("A", "B")
    ]
    for rows in loads:
        feed.deliver(make_sales_df(spark, rows))
    feed.run(job, schemas.RAW_SALES)
    rows_before = collect_rows(read(spark, feed.output))
    compacted_dir = tmp_path / "compacted"

    compact(spark, feed.output, str(compacted_dir))
    # Simulate a compaction that was interrupted before writing this file.
    next(compacted_dir.rglob("period=*/*/*.parquet")).unlink()
    compact(spark, feed.output, str(compacted_dir))

    assert len(list(compacted_dir.rglob("period=*/*/*.parquet"))) == 2
    assert_rows_equal(read(spark, feed.output), rows_before)
    with pytest.raises(ValueError, match="would replace"):
        compact(spark, feed.output, feed.output)

    feed.output = str(compacted_dir)
    feed.deliver(make_sales_df(spark, [*loads[0], make_sale(town="C")]))
    feed.run(job, schemas.RAW_SALES)
    rows_after = collect_rows(read(spark, feed.output))
    assert (
        set(rows_before) < set(rows_after) and len(rows_after) == len(rows_before) + 1
    )


def test_malformed_csv_lines_are_quarantined_and_valid_lines_load_once(spark, feed):
    # The malformed lines are synthetic test data.
    header = ",".join(schemas.RAW_SALES.names)
    valid_line = ",".join(map(str, make_sale()))
    high_price_line = valid_line.replace("100.0", "1.0E7")
    lines = [
        header,
        valid_line,
        valid_line.replace("50.0", "67 sqm"),
        "cut,short",
        high_price_line,
        valid_line,
    ]
    (feed.inbox / "sales.csv").write_text("\n".join(lines))
    (feed.inbox / "other.csv").write_text(f"{header.upper()}\n{valid_line.lower()}\n")

    feed.run(append_when_first_seen, schemas.RAW_SALES, file_format="csv")
    feed.forget_last_batch()
    feed.run(append_when_first_seen, schemas.RAW_SALES, file_format="csv")

    assert_rows_equal(
        read_loads(spark, feed.output, schemas.RAW_SALES),
        [make_sale(), make_sale(resale_price=1e7)],
    )
    header_errors = [(line_no, "file refused: unexpected header") for line_no in (1, 2)]
    assert_rows_equal(
        spark.read.parquet(f"{feed.checkpoint}/quarantine").select("line_no", "reason"),
        [
            (3, "unreadable floor_area_sqm"),
            (4, "2 fields instead of 11"),
            *header_errors,
        ],
    )


@pytest.mark.parametrize(
    ("town", "multi_line"), [("A, B", False), ("TWO\nLINES", True)]
)
def test_streamed_csv_is_split_into_partitions_unless_multi_line(
    spark, feed, town, multi_line
):
    (feed.inbox / "large.csv").write_text("town,price\n" + f'"{town}",1\n' * 2000)
    schema = StructType.fromDDL("town string, price double")
    recorded_batches = []

    def record_batch(batch_df: DataFrame, _batch_id: int) -> None:
        recorded_batches.append(
            (batch_df.rdd.getNumPartitions(), collect_rows(batch_df))
        )

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        stream = read_file_stream(
            spark, str(feed.inbox), schema, "csv", multi_line=multi_line
        )
        process_available_files(stream.for_each_batch(record_batch, feed.checkpoint))
    [(num_partitions, rows)] = recorded_batches
    assert rows == [(town, 1.0)] * 2000
    assert num_partitions == 1 if multi_line else num_partitions > 5


def test_streaming_star_load_preserves_surrogate_keys_after_crash(
    spark, feed, monkeypatch
):
    def fail_on_fact_write(df, path, period=None):
        if path.endswith("/resale"):
            raise OSError("disk full")
        append_load(df, path, period)

    first_batch = make_random_sales(5, seed=1)
    second_batch = make_random_sales(200, seed=1)
    feed.deliver(make_sales_df(spark, first_batch))
    feed.run(warehouse.grow_star, schemas.RAW_SALES)
    rows_before = collect_rows(
        warehouse.read_grown_star(spark, feed.output).denormalize()
    )

    feed.deliver(make_sales_df(spark, second_batch))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="disk full"
    ):
        patch.setattr(warehouse, "append_load", fail_on_fact_write)
        feed.run(warehouse.grow_star, schemas.RAW_SALES)
    feed.run(warehouse.grow_star, schemas.RAW_SALES)

    recovered_df = warehouse.read_grown_star(spark, feed.output).denormalize()
    assert set(rows_before) < set(collect_rows(recovered_df))
    assert_rows_equal(
        recovered_df.select(schemas.RAW_SALES.names), {*first_batch, *second_batch}
    )
    assert_surrogate_keys_one_to_one(recovered_df)


def test_stream_appends_to_batch_built_star(spark, feed):
    initial_rows = [make_sale(), make_sale(town="SOUTH")]
    streamed_rows = [make_sale(), make_sale(town="EAST")]
    publish(make_star(spark, initial_rows).tables(), feed.output, "parquet")
    feed.deliver(make_sales_df(spark, streamed_rows))
    feed.run(warehouse.grow_star, schemas.RAW_SALES)

    for read in (warehouse.read_grown_star, partial(read_star, file_format="parquet")):
        joined_df = read(spark, feed.output).denormalize()
        assert_rows_equal(
            joined_df.select(schemas.RAW_SALES.names), {*initial_rows, *streamed_rows}
        )


def test_streaming_star_load_matches_deduplicated_extract(spark, messy_dir):
    joined_df = stream_star_load(spark, messy_dir)
    distinct_sales = (
        connect_duckdb(messy_dir).table("raw_resales").distinct().fetchall()
    )
    assert_rows_equal(joined_df.select(schemas.RAW_SALES.names), distinct_sales)
    assert_surrogate_keys_one_to_one(joined_df)


def test_late_sales_are_counted_once_in_event_month(spark, feed):
    star = make_star(
        spark, [make_sale(month="2020-01"), make_sale(month="2022-06", town=None)]
    )
    batches = [
        [(1, 1, 1, 1, 1, 10.0)],
        [(2, 2, 2, 1, 1, None), (3, 1, 1, 1, 1, 5.0), (4, 99, 1, 1, 1, 7.0)],
        [(5, 1, 1, 99, 99, 1.0)],
    ]
    batch_dfs = [table(spark, rows, schemas.RESALE_FACT) for rows in batches]
    feed.run_with_replay(track_monthly_revenue, batch_dfs, star)
    expected = [("NORTH", 2020, 1, 3, 16.0), (None, 2022, 6, 1, None)]
    assert_rows_equal(read_current(spark, feed.output), expected)


def test_failed_write_leaves_previous_totals_readable(spark, feed, monkeypatch):
    def fail_on_output_write(df, path, file_format):
        failing_df = df.withColumn("year", raise_error("disk full").cast("int"))
        return write_table(
            failing_df if path.startswith(feed.output) else df, path, file_format
        )

    star = make_star(spark, [make_sale()])
    fact_df = table(spark, [(1, 1, 1, 1, 1, 1.0)], schemas.RESALE_FACT)
    for _ in range(4):
        feed.deliver(fact_df)
    feed.run(track_monthly_revenue, fact_df.schema, star)

    feed.deliver(fact_df)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="disk full"
    ):
        patch.setattr("flatmart.streaming.versions.write_table", fail_on_output_write)
        feed.run(track_monthly_revenue, fact_df.schema, star)
    assert_rows_equal(read_current(spark, feed.output), [("NORTH", 2020, 1, 4, 4.0)])
    feed.run(track_monthly_revenue, fact_df.schema, star)
    assert_rows_equal(read_current(spark, feed.output), [("NORTH", 2020, 1, 5, 5.0)])


def test_duplicate_sales_raise_single_price_alert(spark, feed):
    history = [make_sale(resale_price=price) for price in (90.0, 100.0, 110.0)]
    star = make_star(spark, [*history, make_sale(town="FLAT"), make_sale(town="FLAT")])
    outlier = make_sale(resale_price=130.0)
    extreme_outlier = make_sale(resale_price=200.0, month=None)
    no_alert_rows = [
        make_sale(resale_price=124.0),
        *(make_sale(town=t, resale_price=1e6) for t in ("FLAT", None)),
    ]
    batch_dfs = [
        make_sales_df(spark, rows)
        for rows in (no_alert_rows, [outlier, outlier], [outlier, extreme_outlier])
    ]

    feed.run_with_replay(raise_price_alerts, batch_dfs, star)

    alerts_df = read_loads(spark, feed.output, schemas.PRICE_ALERTS)
    assert_rows_equal(
        alerts_df, [(*outlier, 100.0, 10.0, 3.0), (*extreme_outlier, 100.0, 10.0, 10.0)]
    )


def test_restart_with_new_price_baseline_does_not_duplicate_alerts(spark, feed):
    star = make_star(
        spark, [make_sale(resale_price=price) for price in (90.0, 100.0, 110.0)]
    )
    for baseline_star in (
        star,
        replace(star, resale=star.resale.where("resale_price > 90")),
    ):
        feed.deliver(make_sales_df(spark, [make_sale(resale_price=200.0)]))
        feed.run(raise_price_alerts, schemas.RAW_SALES, baseline_star)
    alerts_df = read_loads(spark, feed.output, schemas.PRICE_ALERTS)
    assert_rows_equal(alerts_df, [(*make_sale(resale_price=200.0), 100.0, 10.0, 10.0)])


def test_streaming_scoring_does_not_require_price_label(spark, messy_dir):
    train, test = matrices.load_train_test_sets(messy_dir)
    test = test.dropna(subset=PRICE_FEATURES.inputs)
    assert test.resale_price.isna().any()
    row_ids, predictions = zip(
        *sorted(collect_rows(stream_price_scoring(spark, messy_dir)))
    )
    assert list(row_ids) == list(test.index)
    np.testing.assert_allclose(
        predictions, matrices.predict_ridge(train, test), atol=10
    )
