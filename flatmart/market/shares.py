"""Revenue share by town. Window functions here run on aggregated data with one row per town."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dense_rank, desc, row_number

from flatmart.functions.numbers import percent_of, round_amount
from flatmart.market.totals import Market
from flatmart.operators.duplicates import drop_duplicates


def town_market_share(market: Market) -> DataFrame:
    """Return each town's revenue, dense rank and market share percentage, largest first."""
    return _ranked_shares(_town_revenues(market))


def market_share_of_sales(sales: DataFrame) -> DataFrame:
    """Compute town market shares directly from a denormalised extract after deduplicating it."""
    sales_by_town = drop_duplicates(sales).groupBy("town")
    return _ranked_shares(
        sales_by_town.agg(F.sum("resale_price").alias("town_revenue"))
    )


def town_revenue_pareto(market: Market) -> DataFrame:
    """Return the cumulative revenue share by descending town revenue to show market concentration."""
    revenue_window = Window.orderBy(desc("town_revenue"), "town")
    running_window = revenue_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = revenue_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_total, grand_total = (
        F.sum("town_revenue").over(window) for window in (running_window, full_window)
    )
    return (
        _town_revenues(market)
        .where(col("town_revenue").isNotNull())
        .select(
            row_number().over(revenue_window).alias("position"),
            "town",
            "town_revenue",
            running_total.alias("cumulative_revenue"),
            percent_of(running_total, grand_total).alias("cumulative_share_pct"),
        )
        .orderBy("position")
    )


def _town_revenues(market: Market) -> DataFrame:
    return market.totals("town").select("town", col("revenue").alias("town_revenue"))


def _ranked_shares(revenues: DataFrame) -> DataFrame:
    share = percent_of(col("town_revenue"), col("grand_total"))
    return (
        revenues.select(
            dense_rank().over(Window.orderBy(desc("town_revenue"))).alias("rank"),
            "town",
            "town_revenue",
            F.sum("town_revenue").over(Window.partitionBy()).alias("grand_total"),
        )
        .withColumn("market_share_pct", round_amount(share))
        .orderBy("rank", "town")
    )
