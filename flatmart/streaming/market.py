"""Streaming market analytics: monthly totals and price alerts."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from flatmart.market.anomalies import (
    ANOMALY_THRESHOLD,
    filter_above_baseline,
    peer_sales,
    compute_price_baselines,
)
from flatmart.market.totals import Market
from flatmart.market.trends import sales_and_revenue
from flatmart.streaming.arrivals import FileStream
from flatmart.streaming.sales import append_sales, find_new_sales
from flatmart.streaming.versions import maintain_running_totals
from flatmart.warehouse.star import Star

_TOWN_MONTH = ("town", "year", "month_num")


def track_monthly_revenue(
    facts: FileStream, star: Star, output: str, checkpoint: str
) -> DataStreamWriter:
    """Maintain sales counts and revenue per town and month at `output`.

    Read the results with `versions.read_current`.
    """

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return sales_and_revenue(Market(replace(star, resale=batch_df)), *_TOWN_MONTH)

    def merge_totals(left: DataFrame, right: DataFrame) -> DataFrame:
        sums = [
            F.sum(name).alias(name) for name in ("total_transactions", "total_revenue")
        ]
        return left.unionByName(right).groupBy(*_TOWN_MONTH).agg(*sums)

    return maintain_running_totals(
        facts, aggregate_batch, merge_totals, output, checkpoint
    )


def raise_price_alerts(
    sales: FileStream,
    star: Star,
    output: str,
    checkpoint: str,
    threshold: float = ANOMALY_THRESHOLD,
) -> DataStreamWriter:
    """Append an alert to `output` for each distinct sale priced anomalously above its baseline.

    Baselines are computed from `star` once at job startup and are not updated by incoming sales.
    """
    baselines = compute_price_baselines(peer_sales(Market(star)))

    def write_alerts(batch_df: DataFrame, _batch_id: int) -> None:
        # Deduplicate alerts on the sale columns only, as baselines may change after a restart.
        anomalies = filter_above_baseline(batch_df, baselines, threshold).select(
            batch_df.columns
        )
        append_sales(
            filter_above_baseline(
                find_new_sales(anomalies, output), baselines, threshold
            ),
            output,
        )

    return sales.for_each_batch(write_alerts, checkpoint)
