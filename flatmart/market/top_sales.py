"""Individual sales ranked by price. Null prices sort last, and ids break ties."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, desc, lit

from flatmart.market.totals import Market
from flatmart.operators.ranking import rank_all_rows, top_n_by_score, top_n_per_group
from flatmart.operators.reshaping import union_all
from flatmart.runtime.scratch import materialize
from flatmart.runtime.sizing import fits_broadcast
from flatmart.warehouse.star import DIMENSIONS, FLAT, LOCATION, TIME, Dimension, Star

TIE_BREAKERS = ("transaction_id", "flat_id")

# Number of unmatched candidates allowed per group before falling back to joining all sales.
SPARE_CANDIDATES = 40


def dearest_sales(market: Market, k: int = 20) -> DataFrame:
    """Return the `k` highest-priced sales with all attributes from the four dimensions."""
    return (
        _top_sale_candidates(market.star, DIMENSIONS, [], k)
        .orderBy(_price_sort_order())
        .limit(k)
    )


def dearest_sales_per_year(market: Market, n: int = 2) -> DataFrame:
    """Return the `n` highest-priced sales in each year."""
    sales = _top_sale_candidates(market.star, (LOCATION, FLAT, TIME), ["year"], n)
    return (
        top_n_per_group(sales, ["year"], _price_sort_order(), n)
        .orderBy("year", "rank")
        .select("year", "town", "flat_type", "floor_area_sqm", "resale_price")
    )


def sales_ranked_by_price(market: Market) -> DataFrame:
    """Rank all fact rows by price, adding `position` and a dense `price_rank`."""
    sales = market.star.resale.select(*TIE_BREAKERS, "resale_price")
    return rank_all_rows(sales, "resale_price", TIE_BREAKERS, rank="price_rank")


def _price_sort_order() -> list[Column | str]:
    return [desc("resale_price"), *TIE_BREAKERS]


def _top_sale_candidates(
    star: Star, dimensions: Sequence[Dimension], group_cols: Sequence[str], n: int
) -> DataFrame:
    """Return joined sales guaranteed to include the `n` highest-priced in each group.

    `group_cols` must be time attributes. For a large fact table, only the top candidates are joined
    to avoid shuffling it. If too few candidates match, fall back to joining the entire table.
    """
    if fits_broadcast(star.resale):
        return star.join(*dimensions)

    candidate_limit = n + SPARE_CANDIDATES
    if group_cols:
        dated_sales = star.join(TIME, attributes=group_cols)
        candidates = materialize(
            top_n_by_score(
                dated_sales, group_cols, "resale_price", TIE_BREAKERS, candidate_limit
            )
        )
    else:
        candidates = materialize(
            star.resale.orderBy(_price_sort_order()).limit(candidate_limit)
        )
    matched_df = materialize(
        replace(star, resale=candidates.select(star.resale.columns)).join(*dimensions)
    )

    match_counts = (
        union_all(
            [
                candidates.withColumn("listed", lit(1)),
                matched_df.withColumn("found", lit(1)),
            ]
        )
        .groupBy(*group_cols)
        .agg(count("listed").alias("listed"), count("found").alias("found"))
    )
    incomplete_groups = match_counts.where(
        (col("listed") == candidate_limit) & (col("found") < n)
    )
    return matched_df if incomplete_groups.isEmpty() else star.join(*dimensions)
