"""Market analytics queries, which read the stored star schema unless noted otherwise."""

from pyspark.sql import DataFrame, SparkSession

from flatmart.jobs.market import unpivot_reports, market_insights, market_overview
from flatmart.jobs.valuation import estimate_prices_and_log
from flatmart.market import anomalies, demand, prices, shares, top_sales, trends
from flatmart.market.totals import Market
from flatmart.runtime.scratch import scratch_path
from flatmart.sources.tables import load_table
from flatmart.warehouse.star import load_star


def market_overview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and unpivot the 16 overview reports on prices, towns, flat types and areas."""
    star = load_star(spark, data_dir)
    return unpivot_reports(market_overview(star, scratch_path(spark, "overview")))


def market_insight_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue trend, market share, storey premium, depreciation and anomalies, unpivoted."""
    star = load_star(spark, data_dir)
    return unpivot_reports(market_insights(star, scratch_path(spark, "insights")))


def comparable_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each distinct raw sale's price from nearby same-type sales in the preceding year."""
    sales = load_table(spark, data_dir, "raw_resales")
    output_dir = scratch_path(spark, "valuation")
    return estimate_prices_and_log(
        sales, f"{output_dir}/valued", f"{output_dir}/metrics"
    )["valued"]


def most_expensive_towns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten towns with the highest mean price."""
    return prices.dearest_towns(_load_market(spark, data_dir))


def cheapest_towns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten towns with the lowest mean price."""
    return prices.cheapest_towns(_load_market(spark, data_dir))


def price_by_town_and_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean price by town and flat type."""
    return prices.price_by_town_and_type(_load_market(spark, data_dir))


def most_expensive_street_per_town(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the street with the highest mean price in each town."""
    return prices.dearest_street_per_town(_load_market(spark, data_dir))


def unit_price_by_town(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean price per square metre by town."""
    return prices.unit_price_by_town(_load_market(spark, data_dir))


def storey_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price per square metre of low, middle and high floors in each town."""
    return prices.storey_premium(_load_market(spark, data_dir))


def lease_depreciation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the price per square metre declines with the remaining lease."""
    return prices.lease_depreciation(_load_market(spark, data_dir))


def price_range_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price range in each floor-area band."""
    return prices.price_range_by_area(_load_market(spark, data_dir))


def widest_range_towns_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two towns with the widest price range in each floor-area band."""
    return prices.widest_range_towns_by_area(_load_market(spark, data_dir))


def town_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, max and exact quartiles of price by town."""
    return prices.town_price_quartiles(_load_market(spark, data_dir))


def town_liquidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales by town."""
    return demand.town_liquidity(_load_market(spark, data_dir))


def sales_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales by floor-area band."""
    return demand.sales_by_area(_load_market(spark, data_dir))


def most_common_type_per_town(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flat type with the most sales in each town."""
    return demand.commonest_type_per_town(_load_market(spark, data_dir))


def most_common_floor_per_town(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the floor band with the most sales in each town."""
    return demand.commonest_floor_per_town(_load_market(spark, data_dir))


def most_common_type_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flat type with the most sales in each year."""
    return demand.commonest_type_per_year(_load_market(spark, data_dir))


def area_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the min and max floor area across flat configurations."""
    return demand.area_extent(_load_market(spark, data_dir))


def large_flat_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the flat configurations of 200 square metres or more."""
    return demand.large_flat_count(_load_market(spark, data_dir))


def yearly_price_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly mean price and its percent change."""
    return trends.yearly_price_growth(_load_market(spark, data_dir))


def like_for_like_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly price growth with the mix of towns and flat types held constant."""
    return trends.like_for_like_growth(_load_market(spark, data_dir))


def monthly_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly sales and revenue, with the percent change in revenue."""
    return trends.monthly_revenue_growth(_load_market(spark, data_dir))


def quarterly_town_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales, revenue and revenue growth by town and quarter."""
    return trends.quarterly_town_trend(_load_market(spark, data_dir))


def town_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank towns by revenue and compute their market share."""
    return shares.town_market_share(_load_market(spark, data_dir))


def town_revenue_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative revenue share of towns, in descending order of revenue."""
    return shares.town_revenue_pareto(_load_market(spark, data_dir))


def dearest_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 highest-priced sales with all their attributes."""
    return top_sales.dearest_sales(_load_market(spark, data_dir))


def most_expensive_sales_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two highest-priced sales of each year."""
    return top_sales.dearest_sales_per_year(_load_market(spark, data_dir))


def sales_ranked_by_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sales ordered by price, with their row number and price rank."""
    return top_sales.sales_ranked_by_price(_load_market(spark, data_dir))


def price_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales that are high price outliers for their town and flat type."""
    return anomalies.price_anomalies(_load_market(spark, data_dir))


def sale_versus_peer_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each sale with the price statistics of its town and flat type."""
    return anomalies.sale_versus_peer_group(_load_market(spark, data_dir))


def iterative_outlier_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price statistics by town and flat type after iteratively removing high outliers."""
    return anomalies.trimmed_price_norms(_load_market(spark, data_dir))


def raw_to_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market share by town directly from the extract, without a stored star schema."""
    return shares.market_share_of_sales(load_table(spark, data_dir, "raw_resales"))


def _load_market(spark: SparkSession, data_dir: str) -> Market:
    return Market(load_star(spark, data_dir))
