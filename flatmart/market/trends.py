"""Price and revenue trends over time.

Unless documented otherwise, growth is relative to the most recent earlier period with sales, even
across a gap. Window functions here run on aggregated data with one row per period.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag

from flatmart.functions.numbers import percent_change, round_amount
from flatmart.market.totals import Market, mean_price


def yearly_price_growth(market: Market) -> DataFrame:
    """Return each year's mean price and its percent change, computed from the rounded means."""
    pct_change = percent_change(col("avg_price"), col("prev_year_avg_price"))
    return (
        market.totals("year")
        .select("year", round_amount(mean_price()).alias("avg_price"))
        .withColumn(
            "prev_year_avg_price", lag("avg_price").over(Window.orderBy("year"))
        )
        .withColumn("pct_change", round_amount(pct_change))
        .orderBy("year")
    )


def like_for_like_growth(market: Market) -> DataFrame:
    """Return yearly price growth adjusted for changes in the mix of towns and flat types.

    Each year's priced sales are revalued at the previous calendar year's mean price for their town
    and type. `growth_pct` is the percent change from that value to actual revenue (a Paasche index).
    Sales with no previous-year mean are excluded; `compared_sales` counts the rest.
    """
    prev_year_window = (
        Window.partitionBy("town", "flat_type").orderBy("year").rangeBetween(-1, -1)
    )
    revenue_at_prev_prices = F.sum(col("priced_count") * col("earlier_mean"))
    return (
        market.totals("town", "flat_type", "year")
        .where(col("year").isNotNull() & (col("priced_count") > 0))
        .withColumn("earlier_mean", F.max(mean_price()).over(prev_year_window))
        .where(col("earlier_mean").isNotNull())
        .groupBy("year")
        .agg(
            F.sum("priced_count").alias("compared_sales"),
            percent_change(F.sum("revenue"), revenue_at_prev_prices).alias(
                "growth_pct"
            ),
        )
        .orderBy("year")
    )


def monthly_revenue_growth(market: Market) -> DataFrame:
    """Return monthly sale count, revenue and growth, excluding months with no previous revenue."""
    period_cols = ["year", "month_num"]
    return (
        _add_revenue_growth(sales_and_revenue(market, *period_cols), period_cols)
        .where(col("prev_revenue").isNotNull())
        .withColumn("revenue_growth_pct", round_amount(col("revenue_growth_pct")))
        .orderBy(period_cols)
    )


def quarterly_town_trend(market: Market) -> DataFrame:
    """Return sale count, revenue and unrounded revenue growth by town and non-null quarter."""
    period_cols = ["year", "quarter"]
    quarterly_totals = sales_and_revenue(market, "town", *period_cols).dropna(
        subset=period_cols
    )
    return _add_revenue_growth(quarterly_totals, period_cols, within=["town"])


def sales_and_revenue(market: Market, *by: str) -> DataFrame:
    """Return `total_transactions` and `total_revenue` grouped by the attributes in `by`."""
    return market.totals(*by).select(
        *by,
        col("sale_count").alias("total_transactions"),
        col("revenue").alias("total_revenue"),
    )


def _add_revenue_growth(
    totals: DataFrame, period_cols: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    prev_revenue = lag("total_revenue").over(
        Window.partitionBy(*within).orderBy(*period_cols)
    )
    growth = percent_change(col("total_revenue"), col("prev_revenue"))
    return totals.withColumn("prev_revenue", prev_revenue).withColumn(
        "revenue_growth_pct", growth
    )
