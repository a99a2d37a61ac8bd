"""Per-group and global row ranking."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    dense_rank,
    desc,
    from_json,
    get,
    lag,
    lit,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from flatmart.operators.joins import join_null_safe
from flatmart.operators.numbering import lookup_by_partition
from flatmart.runtime.scratch import checkpoint, materialize
from flatmart.runtime.sizing import fits_broadcast, shuffle_partitions

_SAMPLE_FRACTION = 0.01
_SAMPLES_PER_RANGE = 50
_RANGE = "_range"


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top `n` rows of each group, with a one-based `rank` column.

    For `n` up to `spark.sql.optimizer.windowGroupLimitThreshold` (1000), each task keeps only its
    local top `n` rows per group before the shuffle, so group size does not matter.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", row_number).where(col("rank") <= n)


def top_n_by_score(
    df: DataFrame,
    keys: Sequence[str],
    score_col: str,
    tie_breakers: Sequence[str],
    n: int,
) -> DataFrame:
    """Run `top_n_per_group` by descending score, optimized for large tables with few groups.

    A window makes each task sort all of its rows. Rows scoring below the `n`-th highest score in a
    sample of their group cannot qualify, so they are filtered out first. The result is unchanged.
    """
    candidates = df
    if not fits_broadcast(df):
        sample = df.select(*keys, score_col).sample(_SAMPLE_FRACTION, seed=0)
        nth_rows = top_n_per_group(sample, keys, [desc(score_col)], n).where(
            col("rank") == n
        )
        thresholds = materialize(nth_rows.select(*keys, col(score_col).alias("_bar")))
        if fits_broadcast(thresholds):
            meets_threshold = col("_bar").isNull() | (col(score_col) >= col("_bar"))
            candidates = (
                join_null_safe(df, thresholds, keys, "left")
                .where(meets_threshold)
                .drop("_bar")
            )
    return top_n_per_group(candidates, keys, [desc(score_col), *tie_breakers], n)


def best_per_group(
    df: DataFrame, keys: Sequence[str], item_col: str, score_col: str
) -> DataFrame:
    """Return the highest-scoring row in each group, breaking ties by `item_col` ascending."""
    return top_n_per_group(df, keys, [desc(score_col), item_col], 1).drop("rank")


def rank_all_rows(
    df: DataFrame, value_col: str, tie_breakers: Sequence[str], rank: str
) -> DataFrame:
    """Sort by `value_col` descending, nulls last, and prepend `position` and the dense `rank`.

    Rows are range-partitioned in a single shuffle, ranked within each range, then offset by the
    totals of the preceding ranges. The tie breakers spread a frequent value across many ranges.
    """
    rank_window = Window.partitionBy(_RANGE).orderBy(desc(value_col))
    position_window = Window.partitionBy(_RANGE).orderBy(desc(value_col), *tie_breakers)
    ranked_df = checkpoint(
        _partition_by_range(df, value_col, tie_breakers)
        .withColumn("_position", F.row_number().over(position_window))
        .withColumn("_rank", dense_rank().over(rank_window))
    )

    # The windows below process only one row per range. Wrapping in a struct makes nulls comparable.
    range_window = Window.orderBy(_RANGE)
    value_key = struct(value_col)
    row_count = count("*")
    rank_count = F.max("_rank")
    boundary_tie = (
        F.max(value_key)
        .eqNullSafe(lag(F.min(value_key)).over(range_window))
        .cast("int")
    )
    range_stats = ranked_df.groupBy(_RANGE).agg(
        (F.sum(row_count).over(range_window) - row_count).alias("_position"),
        rank_count.alias("_ranks"),
        (rank_count - boundary_tie).alias("_new_ranks"),
    )
    rank_offset = F.sum("_new_ranks").over(range_window) - col("_ranks")
    offsets = range_stats.withColumn("_rank", rank_offset).collect()

    def add_offset(name: str) -> Column:
        return col(name) + lookup_by_partition(
            {row[_RANGE]: row[name] for row in offsets}, col(_RANGE)
        )

    ranking_cols = [
        add_offset("_position").alias("position"),
        add_offset("_rank").alias(rank),
    ]
    return ranked_df.select(*ranking_cols, *df.columns)


def _partition_by_range(
    df: DataFrame, value_col: str, tie_breakers: Sequence[str]
) -> DataFrame:
    """Range-partition on sampled bounds, as a sort does, but keep the range ID as a column.

    A window partitioned by that column then needs no additional shuffle.
    """
    num_partitions = shuffle_partitions(df.sparkSession)
    value_key = struct(value_col)
    tie_key = struct(*tie_breakers)
    fraction = min(1.0, _SAMPLES_PER_RANGE * num_partitions / max(df.count(), 1))
    row_number = F.row_number().over(Window.orderBy(desc(value_col), *tie_breakers))
    sample = (
        df.sample(fraction, seed=0)
        .select(row_number, value_key, tie_key)
        .toDF("place", "value", "ties")
    )
    sorted_bounds = sort_array(collect_list(struct("*")))
    bounds_df = sample.where(col("place") % _SAMPLES_PER_RANGE == 0)
    bounds_json, bound_count = bounds_df.agg(to_json(sorted_bounds), count("*")).first()
    bounds = from_json(lit(bounds_json), ArrayType(sample.schema))

    # Binary search for the number of bounds that sort before the row.
    ranged_df = df.withColumn(_RANGE, lit(0))
    for step in (1 << bit for bit in reversed(range(bound_count.bit_length()))):
        bound = get(bounds, col(_RANGE) + step - 1)
        is_after = (value_key < bound["value"]) | (
            (value_key == bound["value"]) & (tie_key > bound["ties"])
        )
        ranged_df = ranged_df.withColumn(
            _RANGE, col(_RANGE) + when(is_after, step).otherwise(0)
        )
    return ranged_df.repartitionById(bound_count + 1, _RANGE)
