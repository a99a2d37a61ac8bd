"""Price anomaly detection within peer groups: sales with the same town and flat type.

Sales with an unknown town or flat type have no peer group and are excluded.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, stddev_samp, when

from flatmart.functions.numbers import round_amount
from flatmart.market.totals import Market
from flatmart.operators.joins import join_lookup
from flatmart.operators.trimming import trim_high_outliers
from flatmart.runtime.scratch import materialize
from flatmart.warehouse.star import FLAT, LOCATION

PEER_GROUP = ["town", "flat_type"]

# A price is anomalous if it is more than this many standard deviations above its peer group mean.
ANOMALY_THRESHOLD = 2.5


def peer_sales(market: Market) -> DataFrame:
    """Return the ids, peer group and price of every sale that has a peer group."""
    return (
        market.star.join(LOCATION, FLAT, attributes=PEER_GROUP)
        .where(col("town").isNotNull() & col("flat_type").isNotNull())
        .select("transaction_id", "flat_id", *PEER_GROUP, "resale_price")
    )


def compute_price_baselines(sales: DataFrame) -> DataFrame:
    """Eagerly compute `peer_count`, `mean_price` and sample `std_price` for each peer group."""
    price = col("resale_price")
    # Merging partial variances can leave floating-point error even when all prices are equal.
    all_equal = (count(price) > 1) & (F.max(price) - F.min(price) == 0)
    return materialize(
        sales.groupBy(PEER_GROUP).agg(
            count(price).alias("peer_count"),
            avg(price).alias("mean_price"),
            when(all_equal, 0.0).otherwise(stddev_samp(price)).alias("std_price"),
        )
    )


def filter_above_baseline(
    sales: DataFrame, baselines: DataFrame, threshold: float
) -> DataFrame:
    """Return sales whose `z_score` exceeds `threshold`, with their baseline statistics.

    `baselines` is the output of `compute_price_baselines`.
    """
    price = col("resale_price")
    mean = col("mean_price")
    stddev = col("std_price")
    return (
        join_lookup(sales, baselines.where(stddev > 0), PEER_GROUP)
        .where(price > mean + threshold * stddev)
        .select(
            *sales.columns, mean, stddev, ((price - mean) / stddev).alias("z_score")
        )
    )


def price_anomalies(market: Market, threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Return high-price outliers by descending z-score. Baselines include the outliers."""
    sales = peer_sales(market).drop("flat_id")
    rounded_cols = {
        name: round_amount(col(name)) for name in ("mean_price", "std_price", "z_score")
    }
    anomalies = filter_above_baseline(
        sales, compute_price_baselines(sales), threshold
    ).withColumns(rounded_cols)
    # A global sort reads its input twice. Shuffle first so it rereads only the anomalies, not all sales.
    return anomalies.hint("rebalance").orderBy(desc("z_score"), *sales.columns)


def sale_versus_peer_group(market: Market) -> DataFrame:
    """Join each sale, including those with null prices, to its unrounded peer group statistics."""
    sales = peer_sales(market)
    return join_lookup(sales, compute_price_baselines(sales), PEER_GROUP).select(
        *sales.columns, "peer_count", "mean_price", "std_price"
    )


def trimmed_price_norms(
    market: Market, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Compute robust price baselines by iteratively removing high outliers until none remain."""
    trimmed_stats = trim_high_outliers(
        peer_sales(market), PEER_GROUP, "resale_price", threshold
    )
    return trimmed_stats.withColumnsRenamed(
        {"mean": "mean_price", "stddev": "std_price", "max_value": "max_price"}
    )
