"""Resale price statistics by location, flat type, size, storey and lease."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when

from flatmart.functions.numbers import round_amount
from flatmart.market.totals import Market, mean_price, mean_unit_price, price_range
from flatmart.operators.distributions import exact_quartiles
from flatmart.operators.ranking import best_per_group, top_n_per_group
from flatmart.warehouse.star import FLAT, LOCATION


def dearest_towns(market: Market, k: int = 10) -> DataFrame:
    """Return the `k` towns with the highest mean price."""
    return _mean_prices(market, "town").orderBy(desc("avg_price"), "town").limit(k)


def cheapest_towns(market: Market, k: int = 10) -> DataFrame:
    """Return the `k` towns with the lowest mean price. Towns with a null mean sort first."""
    return _mean_prices(market, "town").orderBy("avg_price", "town").limit(k)


def price_by_town_and_type(market: Market) -> DataFrame:
    """Return the mean price by town and flat type."""
    return _mean_prices(market, "town", "flat_type").orderBy("town", "flat_type")


def dearest_street_per_town(market: Market) -> DataFrame:
    """Return each town's street with the highest unrounded mean price, regardless of sale count."""
    street_totals = market.totals("town", "street_name").withColumn(
        "mean_price", mean_price()
    )
    return (
        best_per_group(street_totals, ["town"], "street_name", "mean_price")
        .select(
            "street_name", "town", round_amount(col("mean_price")).alias("avg_price")
        )
        .orderBy(desc("avg_price"), "town")
    )


def unit_price_by_town(market: Market) -> DataFrame:
    """Return each town's mean price per square metre (a mean of ratios, not a ratio of sums)."""
    return (
        market.totals("town", matching=[FLAT])
        .select("town", round_amount(mean_unit_price()).alias("avg_price_per_sqm"))
        .orderBy(desc("avg_price_per_sqm"), "town")
    )


def storey_premium(market: Market) -> DataFrame:
    """Return the mean price per square metre for low, middle and high floors in each town."""
    band_aggs = [
        F.max(when(col("storey_band") == band, round_amount(mean_unit_price()))).alias(
            f"{band}_floor_sqm_price"
        )
        for band in ("low", "mid", "high")
    ]
    return (
        market.totals("town", "storey_band")
        .groupBy("town")
        .agg(*band_aggs)
        .orderBy("town")
    )


def lease_depreciation(market: Market) -> DataFrame:
    """Return sale count and mean price per square metre by remaining-lease band, longest first."""
    return (
        market.totals("lease_status", matching=[FLAT])
        .select(
            "lease_status",
            col("sale_count").alias("total_sales"),
            round_amount(mean_unit_price()).alias("avg_price_per_sqm"),
        )
        .orderBy("lease_status")
    )


def price_range_by_area(market: Market) -> DataFrame:
    """Return the price range (max minus min) for each floor-area band, widest first."""
    return (
        market.totals("area_group")
        .select("area_group", price_range().alias("price_range"))
        .orderBy(desc("price_range"), "area_group")
    )


def widest_range_towns_by_area(market: Market, n: int = 2) -> DataFrame:
    """Return the `n` towns with the widest price range in each floor-area band."""
    price_ranges = (
        market.totals("area_group", "town")
        .withColumn("price_range", price_range())
        .where(col("price_range").isNotNull())
    )
    return (
        top_n_per_group(price_ranges, ["area_group"], [desc("price_range"), "town"], n)
        .select("area_group", "rank", "town", "price_range")
        .orderBy("area_group", "rank")
    )


def town_price_quartiles(market: Market) -> DataFrame:
    """Return the exact quartiles, minimum and maximum of the non-null prices in each town."""
    quartiles = exact_quartiles(market.star.join(LOCATION), ["town"], "resale_price")
    return quartiles.withColumnRenamed("value_count", "sale_count")


def _mean_prices(market: Market, *by: str) -> DataFrame:
    return market.totals(*by).select(*by, round_amount(mean_price()).alias("avg_price"))
