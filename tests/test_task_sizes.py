"""Test partition sizing: no task should have to hold every distinct sale in its input files."""

import re
import shutil
from collections import Counter

import pytest

from flatmart.modeling.features import model_table
from flatmart.operators.duplicates import count_duplicates, plan_partitions
from flatmart.operators.numbering import assign_surrogate_keys
from flatmart.plans import equivalent_sql, named_queries
from tests.helpers import (
    assert_rows_equal,
    connect_duckdb,
    get_executed_plan,
    largest_partition_share,
    nulls_first,
    get_physical_plan,
    make_sale,
    make_sales_df,
    make_star,
    table,
    make_random_sales,
)

SALES = [
    *(
        make_sale(month=f"2020-{n % 12 + 1:02}", resale_price=float(n))
        for n in range(6000)
    ),
    *make_random_sales(200),
]
QUERIES_ON_DISTINCT_SALES = [
    "duplicate_count",
    "number_transactions",
    "model_table",
    "drop_duplicates",
    "preprocess_and_split_job",
    "star_build_job",
    "raw_to_market_share",
    "join_fanout_report",
]
QUERIES_ON_REDELIVERED_SALES = [
    "model_table",
    "drop_duplicates",
    "star_build_job",
    "raw_to_market_share",
    "join_fanout_report",
]
PARTIAL_AGG_BEFORE_SHUFFLE = (
    r"Exchange .*\n.*partial_count.*\n.*struct\(month, .*resale_price"
)


@pytest.fixture(scope="module")
def sales_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("sales")
    sales_df = make_sales_df(spark, SALES)
    flats_df = make_star(spark, SALES).flat
    tables = {
        "raw_resales": sales_df,
        "model_train": model_table(sales_df),
        "dim_flat": flats_df,
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def redelivered_dir(spark, sales_dir, tmp_path_factory) -> str:
    """Copy the `sales_dir` tables and append 500 duplicates of each of the first 12 sales."""
    data_dir = shutil.copytree(
        sales_dir, tmp_path_factory.mktemp("redelivered") / "tables"
    )
    duplicates_df = make_sales_df(spark, SALES[:12] * 500)
    duplicates_df.coalesce(1).write.parquet(
        f"{data_dir}/raw_resales.parquet", mode="append"
    )
    return str(data_dir)


@pytest.fixture
def tight_tasks(small_tasks, monkeypatch):
    """Extend `small_tasks` with a limit of 1,000 rows per task."""
    monkeypatch.setattr("flatmart.runtime.sizing.MAX_ROWS_PER_TASK", 1000)


def test_distinct_rows_are_shuffled_once_into_bounded_partitions(spark, small_tasks):
    counts_df = count_duplicates(spark.range(40_000))
    assert largest_partition_share(counts_df) * 40_000 < 750
    assert get_executed_plan(counts_df).count("Exchange") == 1


def test_hot_key_is_preaggregated_and_all_duplicates_are_counted(spark, small_tasks):
    rows = [*(("lone", float(n)) for n in range(6000)), *[(None, 1.0)] * 6000]
    rows += [("zero", 0.0), ("zero", -0.0), (None, None), (None, None)]
    amounts_df = table(
        spark, [*rows, *[("nan", float("nan"))] * 2], "name string, amount double"
    )
    assert len(plan_partitions(amounts_df, amounts_df.columns).common) == 1
    expected = [(*row, count) for row, count in Counter(rows).items()]
    assert_rows_equal(
        count_duplicates(amounts_df), [*expected, ("nan", float("nan"), 2)]
    )


def test_hot_key_that_fits_in_one_task_avoids_second_scan(spark, monkeypatch):
    monkeypatch.setattr("flatmart.runtime.sizing.SMALL_TABLE_BYTES", 0)
    monkeypatch.setattr("flatmart.operators.duplicates.tasks_for", lambda *_: 4)
    counts_df = count_duplicates(
        spark.range(-4999, 60_000).selectExpr("greatest(id, 0) AS id")
    )
    assert get_executed_plan(counts_df).count("Range") == 1
    assert_rows_equal(counts_df, [(0, 5000), *((n, 1) for n in range(1, 60_000))])


def test_low_cardinality_or_empty_input_is_not_repartitioned(spark, small_tasks):
    low_cardinality_df = spark.range(40_000).selectExpr("id % 100 AS id")
    assert plan_partitions(low_cardinality_df, ["id"]) is None
    assert_rows_equal(count_duplicates(low_cardinality_df.where("id < 0")), [])


def test_surrogate_key_sort_scales_partition_count_with_input_size(
    spark, small_tasks, written_plans
):
    rows = [(str(n % 7) if n % 5 else None, str(n)) for n in range(12_000)]
    keyed_df = assign_surrogate_keys(
        table(spark, rows, "kind string, name string"), "id"
    )
    assert_rows_equal(
        keyed_df, [(n, *row) for n, row in enumerate(sorted(rows, key=nulls_first), 1)]
    )
    assert int(re.search(r"rangepartitioning\(.*, (\d+)\)", written_plans[0])[1]) >= 16


@pytest.mark.parametrize("name", QUERIES_ON_DISTINCT_SALES)
def test_sales_are_repartitioned_before_aggregation(
    spark, sales_dir, small_tasks, written_plans, name
):
    result_df = named_queries()[name](spark, sales_dir)
    plans = "\n".join([*written_plans, get_physical_plan(result_df)])
    assert not re.search(PARTIAL_AGG_BEFORE_SHUFFLE, plans)
    assert re.search(r"Exchange .*_lot", plans)
    if statement := equivalent_sql().get(name):
        assert_rows_equal(
            result_df, connect_duckdb(sales_dir).sql(statement).fetchall()
        )


@pytest.mark.parametrize(("distinct", "dealt_out"), [(400, False), (4000, True)])
def test_duplicate_rows_are_repartitioned_when_cardinality_exceeds_task_limit(
    spark, tight_tasks, distinct, dealt_out
):
    duplicates_df = spark.range(100 * distinct).selectExpr(f"id % {distinct} AS id")
    assert (plan_partitions(duplicates_df, ["id"]) is not None) == dealt_out
    assert_rows_equal(
        count_duplicates(duplicates_df), [(n, 100) for n in range(distinct)]
    )


@pytest.mark.parametrize("name", QUERIES_ON_REDELIVERED_SALES)
def test_distinct_sales_are_repartitioned_despite_redelivered_duplicates(
    spark, sales_dir, redelivered_dir, tight_tasks, written_plans, name
):
    query = named_queries()[name]
    result_df = query(spark, redelivered_dir)
    plans = "\n".join([*written_plans, get_physical_plan(result_df)])
    assert not re.search(PARTIAL_AGG_BEFORE_SHUFFLE, plans)
    assert re.search(r"Exchange .*_lot", plans)
    assert result_df.count() == query(spark, sales_dir).count()
    if statement := equivalent_sql().get(name):
        assert_rows_equal(
            result_df, connect_duckdb(redelivered_dir).sql(statement).fetchall()
        )
