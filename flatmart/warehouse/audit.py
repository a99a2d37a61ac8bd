"""Key integrity checks for the star schema, since the storage layer enforces no constraints."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from flatmart.operators.reshaping import union_with_label, union_all
from flatmart.warehouse.star import DIMENSIONS, STORED_NAMES, Dimension, Star


def audit_star(star: Star) -> DataFrame:
    """Return referential integrity metrics for the fact table, one row per `dimension`.

    `orphan_rows` and `orphan_ids` count fact rows and distinct foreign keys with no matching
    dimension member. `unused_members` counts members that no sale references, and
    `conflicting_transactions` counts transaction IDs mapped to multiple keys of the dimension.
    """
    key_usage = union_with_label(
        {STORED_NAMES[dim.name]: _key_usage(star, dim) for dim in DIMENSIONS},
        "dimension",
    )
    return key_usage.join(_count_key_conflicts(star.resale), "dimension")


def _key_usage(star: Star, dimension: Dimension) -> DataFrame:
    """Compare fact and dimension keys by union and aggregation, avoiding join skew on hot keys."""
    fact_keys = star.resale.select(dimension.key, lit(True).alias("in_fact"))
    dim_keys = star.members(dimension).select(
        dimension.key, lit(True).alias("in_dimension")
    )
    key_counts = (
        union_all([fact_keys, dim_keys])
        .groupBy(dimension.key)
        .agg(count("in_fact").alias("sales"), count("in_dimension").alias("members"))
    )
    is_orphan = col("members") == 0
    return key_counts.agg(
        count_if(~is_orphan).alias("member_count"),
        coalesce(F.sum(when(is_orphan, col("sales"))), lit(0)).alias("orphan_rows"),
        count_if(is_orphan).alias("orphan_ids"),
        count_if(col("sales") == 0).alias("unused_members"),
    )


def _count_key_conflicts(fact_df: DataFrame) -> DataFrame:
    keys = {STORED_NAMES[dim.name]: dim.key for dim in DIMENSIONS}
    return (
        fact_df.groupBy("transaction_id")
        .agg(*((F.min(key) != F.max(key)).alias(name) for name, key in keys.items()))
        .agg(*(count_if(name).alias(name) for name in keys))
        .unpivot([], list(keys), "dimension", "conflicting_transactions")
    )
