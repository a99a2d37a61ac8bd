"""Supply and demand metrics: counts by town, flat type, floor and size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from flatmart.market.totals import Market
from flatmart.operators.ranking import best_per_group


def town_liquidity(market: Market) -> DataFrame:
    """Count sales per town, ordered by descending count."""
    return _count_sales_by(market, "town", "transaction_count")


def sales_by_area(market: Market) -> DataFrame:
    """Count sales per floor-area band, ordered by descending count."""
    return _count_sales_by(market, "area_group", "num_transactions")


def commonest_type_per_town(market: Market) -> DataFrame:
    """Return the flat type with the most sales in each town."""
    return _top_selling_per_group(
        market, "flat_type", per="town", count_name="flat_count"
    )


def commonest_floor_per_town(market: Market) -> DataFrame:
    """Return the floor band with the most sales in each town."""
    return _top_selling_per_group(
        market, "floor_group", per="town", count_name="count_flat"
    )


def commonest_type_per_year(market: Market) -> DataFrame:
    """Return the flat type with the most sales in each year."""
    return _top_selling_per_group(
        market, "flat_type", per="year", count_name="transaction_count"
    )


def area_extent(market: Market) -> DataFrame:
    """Return the minimum and maximum floor area across all flat configurations, sold or not."""
    return market.star.flat.agg(
        F.min("floor_area_sqm").alias("min_area"),
        F.max("floor_area_sqm").alias("max_area"),
    )


def large_flat_count(market: Market, min_area: float = 200) -> DataFrame:
    """Count flat configurations (not sales) of at least `min_area` square metres."""
    large_flats = market.star.flat.where(col("floor_area_sqm") >= min_area)
    return large_flats.agg(count("*").alias("total_flats"))


def _count_sales_by(market: Market, attribute: str, count_name: str) -> DataFrame:
    return (
        market.totals(attribute)
        .select(attribute, col("sale_count").alias(count_name))
        .orderBy(desc(count_name), attribute)
    )


def _top_selling_per_group(
    market: Market, attribute: str, per: str, count_name: str
) -> DataFrame:
    return (
        best_per_group(market.totals(per, attribute), [per], attribute, "sale_count")
        .select(per, attribute, col("sale_count").alias(count_name))
        .orderBy(per)
    )
