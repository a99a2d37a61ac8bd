"""Tests for the physical plan properties that keep queries efficient on large tables."""

import re

from flatmart.plans import evaluation, market, profiling, warehouse
from tests.helpers import get_physical_plan


def get_scanned_columns(plan: str) -> list[set[str]]:
    scans = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    return [set(re.findall(r"(\w+)#", scan)) for scan in scans]


def test_query_scans_only_required_tables_and_columns(spark, small_dir):
    plan = get_physical_plan(market.town_market_share(spark, small_dir))
    assert get_scanned_columns(plan) == [
        {"location_id", "resale_price"},
        {"location_id", "town"},
    ]


def test_sales_are_aggregated_by_location_before_shuffle_join(
    spark, small_dir, no_broadcast
):
    plan = get_physical_plan(market.town_market_share(spark, small_dir))
    assert re.search(
        r"HashAggregate\(keys=\[location_id#\w+\], functions=\[partial_sum", plan
    )
    assert "Broadcast" not in plan


def test_adhoc_sql_aggregates_by_location_before_join(spark, small_dir, no_broadcast):
    lines = get_physical_plan(warehouse.star_adhoc_sql(spark, small_dir)).splitlines()
    exchange_re = re.compile(r"Exchange hashpartitioning\(location_id#\w+, \d+\)")
    shuffle_input = next(
        child for line, child in zip(lines, lines[1:]) if exchange_re.search(line)
    )
    assert "HashAggregate(keys=[location_id" in shuffle_input


def test_ranking_shuffles_sales_once(spark, small_dir, no_broadcast, monkeypatch):
    monkeypatch.setattr("flatmart.operators.ranking.checkpoint", lambda df: df)
    assert (
        get_physical_plan(market.sales_ranked_by_price(spark, small_dir)).count(
            "Exchange"
        )
        == 1
    )


def test_filters_are_pushed_down_to_scan(spark, small_dir):
    plan = get_physical_plan(market.large_flat_count(spark, small_dir))
    assert "GreaterThanOrEqual(floor_area_sqm,200.0)" in plan


def test_top_n_queries_avoid_shuffle(spark, small_dir):
    for query in (market.dearest_sales, warehouse.fact_preview):
        plan = get_physical_plan(query(spark, small_dir))
        assert "TakeOrderedAndProject" in plan
        assert "- Exchange" not in plan


def test_multi_column_summaries_use_single_scan(spark, small_dir):
    for query in (
        profiling.value_counts,
        profiling.describe_numeric,
        profiling.five_number_summary,
        warehouse.approx_dimension_sizes,
        evaluation.regression_metrics,
    ):
        assert len(get_scanned_columns(get_physical_plan(query(spark, small_dir)))) == 1
