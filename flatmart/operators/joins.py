"""Null-safe and skew-tolerant joins. None of them forces a broadcast."""

from collections.abc import Mapping, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from flatmart.functions.columns import column, hash_columns
from flatmart.runtime.sizing import (
    fits_broadcast,
    shuffle_partitions,
    materialize_for_join,
)

# Maximum number of hot keys to salt. The rest are joined unsalted, so results are unaffected.
MAX_HOT_KEYS = 2000

_SAMPLE_FRACTION = 0.01
_MIN_SAMPLE_COUNT = 10
_MIN_SALTS = 64
_SALTS_PER_FILLED_PARTITION = 4
_SALT = "_salt"


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left join. The join keys appear once in the result."""
    aliases = {name: f"_right_{index}" for index, name in enumerate(on)}
    conditions = [
        column(name).eqNullSafe(col(alias)) for name, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def join_lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
    keys_from: DataFrame | None = None,
    counted_in: str | None = None,
) -> DataFrame:
    """Inner or left join `rows` to a lookup `table` that has one row per join key.

    If either side is small, this is a regular join. Otherwise hot keys are salted across many
    tasks, and their lookup rows are replicated once per salt. Adaptive query execution detects skew
    by compressed size, so on its own it can miss a hot key whose rows compress well.

    Hot keys are sampled from `rows`, or from `keys_from` if a cheaper source is available. If that
    source already has one row per key with a count, pass the column as `counted_in` to skip sampling.
    """

    def join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
        return (
            join_null_safe(left, right, keys, how)
            if null_safe
            else left.join(right, keys, how)
        )

    key_source = rows if keys_from is None else keys_from
    if fits_broadcast(table) or fits_broadcast(rows if counted_in else key_source):
        return join(rows, table, list(on))
    hot_keys = find_hot_keys(key_source, on, counted_in)
    if not hot_keys:
        return join(rows, table, list(on))
    return join(*_add_salt(rows, table, on, hot_keys), [*on, _SALT]).drop(_SALT)


def find_hot_keys(
    df: DataFrame,
    on: Sequence[str],
    counted_in: str | None = None,
    partitions: int | None = None,
) -> dict[int, float]:
    """Find keys that would skew a shuffle partition, as a map of key hash to fraction of rows."""
    partitions = partitions or shuffle_partitions(df.sparkSession)
    sample = df if counted_in else df.sample(_SAMPLE_FRACTION, seed=0)
    keys = sample.select(hash_columns(on), counted_in or lit(1)).toDF("key", "rows")
    # The rollup adds the total sample size under a null key.
    frequent_keys = keys.rollup("key").agg(F.sum("rows").alias("count"))
    frequent_keys = frequent_keys.where(col("count") >= _MIN_SAMPLE_COUNT)
    counts = dict(
        frequent_keys.orderBy(desc("count")).limit(MAX_HOT_KEYS + 1).collect()
    )
    total = counts.pop(None, 0)
    return {
        key: count / total
        for key, count in counts.items()
        if count * partitions > total
    }


def join_group_stats(
    df: DataFrame, keys: Sequence[str], stats: Sequence[Column]
) -> DataFrame:
    """Join each group's aggregates back onto its rows. Rows with a null key are dropped.

    Unlike a window function, this does not require a whole group to fit in one task.
    """
    return join_lookup(df, materialize_for_join(df.groupBy(*keys).agg(*stats)), keys)


def join_fanout(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the per-key fan-out of a null-safe left join from row counts, without running it.

    Returns the keys, `left_rows`, `right_rows` and `joined_rows`.
    """
    left_counts = left.groupBy(*keys).agg(F.count("*").alias("left_rows"))
    right_counts = right.groupBy(*keys).agg(F.count("*").alias("right_rows"))
    return (
        join_null_safe(left_counts, right_counts, keys, "left")
        .fillna({"right_rows": 0})
        .withColumn("joined_rows", col("left_rows") * greatest("right_rows", lit(1)))
    )


def _add_salt(
    rows: DataFrame, table: DataFrame, on: Sequence[str], hot_keys: Mapping[int, float]
) -> tuple[DataFrame, DataFrame]:
    salt_factor = _SALTS_PER_FILLED_PARTITION * shuffle_partitions(rows.sparkSession)
    entries = (
        f"{key}L, {max(_MIN_SALTS, ceil(fraction * salt_factor))}"
        for key, fraction in hot_keys.items()
    )
    salts_by_key = expr(f"map({', '.join(entries)})")

    def get_salt_count(key_hash: Column) -> Column:
        return when(key_hash.isin(*hot_keys), salts_by_key[key_hash]).otherwise(1)

    # Salting by input partition ID also spreads identical rows and is stable across task retries.
    salt = spark_partition_id() % get_salt_count(hash_columns(on))
    # Equal values hash identically only if they have the same type.
    cast_keys = [column(name).try_cast(rows.schema[name].dataType) for name in on]
    all_salts = sequence(lit(0), get_salt_count(hash_columns(cast_keys)) - 1)
    return rows.withColumn(_SALT, salt), table.withColumn(_SALT, explode(all_salts))
