"""Deliver a whole set of market answers from a stored star in one run."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from flatmart.jobs.publishing import publish
from flatmart.market import anomalies, demand, prices, shares, top_sales, trends
from flatmart.market.totals import Market
from flatmart.operators.numbering import (
    add_row_numbers_single_partition,
    add_row_numbers,
)
from flatmart.operators.profiling import preview, schema_report
from flatmart.operators.reshaping import union_with_label, unpivot_to_cells
from flatmart.runtime.concurrency import run_concurrently
from flatmart.runtime.scratch import scratch_scope
from flatmart.sources.tables import write_table
from flatmart.warehouse.star import FLAT, TIME, Star

MarketReport = Callable[[Market], DataFrame]

OVERVIEW_REPORTS: tuple[MarketReport, ...] = (
    prices.dearest_towns,
    prices.cheapest_towns,
    top_sales.dearest_sales,
    top_sales.dearest_sales_per_year,
    demand.commonest_type_per_town,
    demand.commonest_floor_per_town,
    prices.price_by_town_and_type,
    prices.dearest_street_per_town,
    trends.yearly_price_growth,
    prices.price_range_by_area,
    demand.area_extent,
    demand.large_flat_count,
    demand.sales_by_area,
    demand.town_liquidity,
    prices.unit_price_by_town,
    demand.commonest_type_per_year,
)

INSIGHT_REPORTS: tuple[MarketReport, ...] = (
    trends.monthly_revenue_growth,
    shares.town_market_share,
    prices.storey_premium,
    prices.lease_depreciation,
    anomalies.price_anomalies,
)

# Twelve of the overview's answers come from these three sets of totals.
_OVERVIEW_ROLLUPS = {
    "streets": ("town", "street_name"),
    "flats_per_town": ("town", "flat_type", "floor_group"),
    "flats_per_month": (TIME.key, FLAT.key),
}

# The other answers have a few rows per town, type or period.
_UNBOUNDED_REPORTS = (anomalies.price_anomalies,)

PREVIEW_ROWS = 50


def market_overview(star: Star, output: str) -> dict[str, DataFrame]:
    """Write and return the `OVERVIEW` answers. A preview of each table goes under `previews/`."""
    star.register_views()
    previews = {
        name: preview(table, PREVIEW_ROWS) for name, table in star.tables().items()
    }
    spark = star.resale.sparkSession
    with scratch_scope(spark):
        first_steps = {
            "market": partial(Market(star).with_rollups, _OVERVIEW_ROLLUPS),
            "previews": partial(publish, previews, f"{output}/previews"),
        }
        return _write_reports(
            run_concurrently(spark, first_steps)["market"], OVERVIEW_REPORTS, output
        )


def market_insights(star: Star, output: str) -> dict[str, DataFrame]:
    """Write and return the `INSIGHTS` answers. The tables' columns go under `schemas/`."""
    star.register_views()
    schemas = {name: schema_report(table) for name, table in star.tables().items()}
    publish({"schemas": union_with_label(schemas, "table_name")}, output)
    with scratch_scope(star.resale.sparkSession):
        return _write_reports(Market(star), INSIGHT_REPORTS, output)


def unpivot_reports(answers: Mapping[str, DataFrame]) -> DataFrame:
    """Delivered answers as one table, with a row per `report`, `row_no` and `column_name`."""
    cells = {name: unpivot_to_cells(rows, "row_no") for name, rows in answers.items()}
    return union_with_label(cells, "report")


def _write_reports(
    market: Market, questions: Sequence[MarketReport], output: str
) -> dict[str, DataFrame]:
    """Write each answer whole as CSV under its question's name, in order and led by `row_no`."""

    def deliver(question: MarketReport) -> DataFrame:
        if question in _UNBOUNDED_REPORTS:
            answer = add_row_numbers(question(market), "row_no", keep_order=True)
        else:
            answer = add_row_numbers_single_partition(question(market), "row_no")
        return write_table(answer, f"{output}/{question.__name__}", "csv")

    deliveries = {
        question.__name__: partial(deliver, question) for question in questions
    }
    return run_concurrently(market.star.resale.sparkSession, deliveries)
