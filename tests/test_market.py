"""Tests for market queries on small datasets with hand-calculated expected results."""

from dataclasses import replace

import pytest

from flatmart.jobs.market import market_insights, market_overview
from flatmart.market import anomalies, demand, prices, shares, top_sales, trends
from flatmart.market.comparables import value_by_comparables
from flatmart.market.totals import Market, mean_unit_price
from tests.helpers import (
    assert_rows_equal,
    list_checkpoints,
    read_report,
    make_sale,
    make_sales_df,
    make_star,
)


@pytest.fixture
def market(spark):
    """Return a factory that builds a Market from sales with the given columns overridden."""

    def make_market(columns: str, *rows: tuple, orphans=()) -> Market:
        sales = [
            make_sale(**dict(zip(columns.split(), row, strict=True))) for row in rows
        ]
        return Market(make_star(spark, sales, orphans))

    return make_market


def test_town_ranking_treats_null_price_as_lowest_and_breaks_ties_by_name(market):
    town_market = market(
        "town resale_price", ("B", 2.0), ("A", 2.004), ("C", None), (None, 1.0)
    )
    assert_rows_equal(
        prices.dearest_towns(town_market, 3),
        [("A", 2.0), ("B", 2.0), (None, 1.0)],
        ordered=True,
    )
    assert_rows_equal(
        prices.cheapest_towns(town_market, 2), [("C", None), (None, 1.0)], ordered=True
    )


def test_streets_are_ranked_before_rounding(market):
    street_market = market(
        "street_name resale_price", ("A", 2.001), ("B", 2.002), ("C", None)
    )
    assert_rows_equal(
        prices.dearest_street_per_town(street_market), [("B", "NORTH", 2.0)]
    )


def test_unit_price_is_mean_of_ratios_excluding_zero_areas(market):
    area_market = market("floor_area_sqm", (1.0,), (4.0,), (0.0,), (None,))
    assert_rows_equal(prices.unit_price_by_town(area_market), [("NORTH", 62.5)])


def test_empty_floor_band_has_null_price(market):
    storey_market = market(
        "town storey_range", ("A", "13 TO 15"), ("A", "7"), ("B", None)
    )
    assert_rows_equal(
        prices.storey_premium(storey_market),
        [("A", None, 2.0, 2.0), ("B", None, None, None)],
    )


def test_orphan_sale_is_excluded_only_when_query_needs_missing_dimension(
    market, either_join
):
    orphan_market = market("town", ("A",), orphans=[(2, 1, 99, 1, 1, 700.0)])
    assert_rows_equal(demand.town_liquidity(orphan_market), [("A", 1)])
    assert_rows_equal(prices.price_range_by_area(orphan_market), [("< 70 sqm", 600.0)])


def test_rollups_are_reused_only_for_queries_on_same_dimensions(market):
    orphan_market = market("town", ("A",), orphans=[(2, 1, 1, 99, 1, 1.0)])
    rollup_market = orphan_market.with_rollups({"types": ("town", "flat_type")})
    assert_rows_equal(demand.town_liquidity(rollup_market), [("A", 2)])
    assert_rows_equal(
        demand.commonest_type_per_town(rollup_market), [("A", "3 ROOM", 1)]
    )


def test_yearly_growth_spans_missing_years_and_uses_rounded_means(market):
    yearly_market = market("month resale_price", ("2019-01", 1.104), ("2017-05", 0.996))
    expected = [(2017, 1.0, None, None), (2019, 1.1, 1.0, 10.0)]
    assert_rows_equal(trends.yearly_price_growth(yearly_market), expected, ordered=True)


def test_like_for_like_growth_ignores_town_mix_shift(market):
    base_year_sales = [("2020-01", "CHEAP", 100.0)] * 3 + [("2020-01", "DEAR", 200.0)]
    next_year_sales = [("2021-01", "CHEAP", 110.0)] + [("2021-01", "DEAR", 220.0)] * 3
    unmatched_sales = [
        ("2021-01", "NEW", 999.0),
        ("2023-01", "DEAR", 999.0),
        ("2021-01", "DEAR", None),
    ]
    mix_shift_market = market(
        "month town resale_price", *base_year_sales, *next_year_sales, *unmatched_sales
    )
    assert_rows_equal(trends.like_for_like_growth(mix_shift_market), [(2021, 4, 10.0)])


def test_growth_from_zero_revenue_is_null(market):
    monthly_market = market(
        "month resale_price", ("2020-01", 100.0), ("2020-02", 0.0), ("2020-10", 50.0)
    )
    expected = [(2020, 2, 1, 0.0, 100.0, -100.0), (2020, 10, 1, 50.0, 0.0, None)]
    assert_rows_equal(
        trends.monthly_revenue_growth(monthly_market), expected, ordered=True
    )


def test_tied_revenues_share_dense_rank(market):
    town_market = market(
        "town resale_price", ("B", 40.0), ("A", 40.0), ("C", 20.0), ("D", None)
    )
    ranked_df = shares.town_market_share(town_market).select(
        "rank", "town", "market_share_pct"
    )
    expected = [(1, "A", 40.0), (1, "B", 40.0), (2, "C", 20.0), (3, "D", None)]
    assert_rows_equal(ranked_df, expected, ordered=True)
    cumulative_df = shares.town_revenue_pareto(town_market).select(
        "town", "cumulative_share_pct"
    )
    assert_rows_equal(
        cumulative_df, [("A", 40.0), ("B", 80.0), ("C", 100.0)], ordered=True
    )


def test_anomalies_require_high_price_and_enough_peers(market, either_join):
    prices_by_town = {
        "NINE": [1000.0] + [100.0] * 8,
        "EIGHT": [1000.0] + [100.0] * 7,
        "LOW": [1.0] + [100.0] * 20,
        "EQUAL": [0.1] * 30,
        "SINGLE": [1000.0],
        None: [1000.0] + [100.0] * 8,
    }
    rows = [
        (town, price)
        for town, town_prices in prices_by_town.items()
        for price in town_prices
    ]
    anomalies_df = anomalies.price_anomalies(market("town resale_price", *rows))
    assert_rows_equal(anomalies_df, [(1, "NINE", "3 ROOM", 1000.0, 200.0, 300.0, 2.67)])


@pytest.mark.parametrize("orphan_count", [3, top_sales.SPARE_CANDIDATES + 1])
def test_expensive_orphan_sales_do_not_displace_valid_top_sales(
    market, no_broadcast, orphan_count
):
    orphans = [(100 + n, 1, 99, 1, 1, 1e6) for n in range(orphan_count)]
    rows = [("2020-01", 5.0), ("2020-02", 7.0), ("2020-03", 5.0), ("2021-01", None)]
    orphan_market = market("month resale_price", *rows, orphans=orphans)

    top_df = top_sales.dearest_sales(orphan_market, 2).select("transaction_id")
    assert_rows_equal(top_df, [(2,), (1,)], ordered=True)
    top_per_year_df = top_sales.dearest_sales_per_year(orphan_market).select(
        "year", "resale_price"
    )
    assert_rows_equal(
        top_per_year_df, [(2020, 7.0), (2020, 5.0), (2021, None)], ordered=True
    )


def test_large_flat_count_uses_distinct_configurations(market):
    area_market = market(
        "floor_area_sqm", (200.0,), (200.0,), (199.9,), (0.0,), (None,)
    )
    assert_rows_equal(demand.large_flat_count(area_market), [(1,)])
    assert_rows_equal(demand.area_extent(area_market), [(0.0, 200.0)])


def test_foreign_key_rollup_supports_each_dimension_independently(market):
    orphan_market = market(
        "floor_area_sqm", (50.0,), (50.0,), orphans=[(3, 1, 1, 99, 1, 400.0)]
    )
    rollup_market = orphan_market.with_rollups({"ids": ("time_id", "flat_id")})
    rollup_only_market = replace(
        rollup_market, star=replace(rollup_market.star, resale=None)
    )
    assert_rows_equal(
        trends.yearly_price_growth(rollup_only_market), [(2020, 200.0, None, None)]
    )
    assert_rows_equal(
        rollup_only_market.totals("area_group").select("sale_count", mean_unit_price()),
        [(2, 2.0)],
    )


def test_overview_previews_each_table_without_checkpointing_results(
    market, tmp_path, monkeypatch
):
    monkeypatch.setattr("flatmart.operators.numbering.checkpoint", None)
    star = market("block", *((str(block),) for block in range(60))).star
    market_overview(star, str(tmp_path))
    for name, df in star.tables().items():
        preview_rows = read_report(tmp_path / "previews" / name)
        assert [list(row) for row in preview_rows] == [df.columns] * min(df.count(), 50)
        assert df.sparkSession.table(name).count() == df.count()


def test_insights_report_schemas_without_leaking_checkpoints(spark, market, tmp_path):
    star = market("town", ("A",)).star
    initial_checkpoints = list_checkpoints(spark)
    market_insights(star, str(tmp_path))
    reported_columns = {
        (row["table_name"], row["column_name"])
        for row in read_report(tmp_path / "schemas")
    }
    assert reported_columns == {
        (name, column) for name, df in star.tables().items() for column in df.columns
    }
    assert list_checkpoints(spark) == initial_checkpoints


def test_comparables_use_trailing_year_street_sales_with_town_fallback(
    spark, either_join
):
    street_sales = [
        make_sale(resale_price=price) for price in (100.0, 200.0, 300.0, 400.0, 5000.0)
    ]
    null_street_sales = [make_sale(street_name=None, resale_price=50.0)]
    invalid_sales = [
        make_sale(resale_price=price) for price in (0.0, float("inf"), None)
    ]
    expected_valuations = {
        make_sale(month="2021-01", floor_area_sqm=10.0, resale_price=None): (
            "street",
            5,
            60.0,
        ),
        make_sale(month="2020-02", street_name=None, resale_price=None): (
            "town",
            6,
            250.0,
        ),
        make_sale(month="2020-02", floor_area_sqm=0.0): ("street", 5, None),
    }
    unmatched_sales = [
        make_sale(month="2021-02"),
        make_sale(month="2020-13"),
        make_sale(month="2020-02", town=None),
    ]
    expected_valuations |= dict.fromkeys(
        street_sales + null_street_sales + invalid_sales + unmatched_sales,
        (None, 0, None),
    )
    result = value_by_comparables(make_sales_df(spark, expected_valuations))
    assert_rows_equal(
        result, [row + valuation for row, valuation in expected_valuations.items()]
    )
