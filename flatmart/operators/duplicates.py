"""Repeated rows. Rows are equal when all their columns are, null equalling null.

Everything here is an aggregation. Rows with many copies collapse in each task before they are
shuffled. Many distinct rows would only fill that task's memory, so they are dealt out first.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from flatmart.functions.columns import column, hash_columns, quoted
from flatmart.operators.reshaping import union_all
from flatmart.runtime.sizing import (
    fits_broadcast,
    fits_single_task,
    exceeds_task_capacity,
    tasks_for,
)

DUPLICATE_COUNT = "_copies"

# The most 8-byte row fingerprints that are ever broadcast.
MAX_BROADCAST_FINGERPRINTS = 2_000_000

# A sample chooses the plan, and no result depends on it. A row is common if it is sampled so often.
# The others are mostly distinct if this share of them is sampled just once.
_SAMPLE_FRACTION = 0.01
_HOT_ROW_MIN_SAMPLE_COUNT = 20
_MAX_HOT_ROWS = 2000
_SINGLETON_FRACTION = 0.8


class PartitionPlan(NamedTuple):
    """The `tasks` that a table's distinct rows need, and the fingerprints of its `common` rows."""

    tasks: int
    common: list[int]


def plan_partitions(df: DataFrame, names: Sequence[str]) -> PartitionPlan | None:
    """How to deal out the rows of `df`; None if in these columns they come down to few."""
    if fits_single_task(df):
        return None
    seen = col("count")
    tallies = (
        df.sample(_SAMPLE_FRACTION, seed=0)
        .groupBy(hash_columns(names).alias("key"))
        .count()
        .groupBy(when(seen >= _HOT_ROW_MIN_SAMPLE_COUNT, col("key")).alias("common"))
        .agg(
            F.sum(seen).alias("rows"),
            count("*").alias("distinct"),
            count_if(seen == 1).alias("lone"),
            count_if(seen == 2).alias("twice"),
        )
        .orderBy(col("common").isNotNull(), desc("rows"))
        .take(_MAX_HOT_ROWS + 1)
    )
    if not tallies:
        return None
    rare, *common = tallies
    if rare.lone < _SINGLETON_FRACTION * rare.rows and not exceeds_task_capacity(
        _estimate_distinct_count(rare)
    ):
        return None
    tasks = tasks_for(df.sparkSession, round(rare.rows / _SAMPLE_FRACTION))
    # Setting common rows apart takes another scan, which pays only beyond one task's share of rows.
    if sum(each.rows for each in common) < rare.rows / tasks:
        return PartitionPlan(tasks, [])
    return PartitionPlan(tasks, [each.common for each in common])


def aggregate_duplicates(
    df: DataFrame,
    names: Sequence[str],
    often_repeated: bool = False,
    dealt_by: Sequence[str] = (),
    **aggregates: Column,
) -> DataFrame:
    """A `groupBy(names).agg(...)` for many columns, whose tasks do not grow with the table.

    A large `df` is sampled at once, so store it first if it is costly to compute. That scan is
    spared if its rows are `often_repeated`. If it is already partitioned by some of the `names`,
    give them as `dealt_by`; it is then neither sampled nor shuffled, and stays so partitioned.

    As one struct the columns are compared as a block. Should a task spill, a hash in front of the
    struct lets the spills be sorted without reading the rows.
    """
    row = struct(*(quoted(name) for name in names if name not in dealt_by))

    def aggregated(rows: DataFrame, *within: str) -> DataFrame:
        return (
            rows.groupBy(F.hash(row), *map(quoted, within), row.alias("_row"))
            .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
            .select(*map(quoted, dealt_by), "_row.*", *aggregates)
            .select(*map(quoted, names), *aggregates)
        )

    spread = None if often_repeated or dealt_by else plan_partitions(df, names)
    if spread is None:
        return aggregated(df, *dealt_by)
    key = hash_columns(names)
    is_common = key.isin(spread.common)
    lots = df.where(~is_common).withColumn(
        "_lot", pmod(key, lit(spread.tasks)).cast("int")
    )
    rare = aggregated(lots.repartitionById(spread.tasks, "_lot"), "_lot")
    return rare.union(aggregated(df.where(is_common))) if spread.common else rare


def count_duplicates(
    df: DataFrame, often_repeated: bool = False, dealt_by: Sequence[str] = ()
) -> DataFrame:
    """The distinct rows, each with the number of its copies in the column `COPIES`."""
    return aggregate_duplicates(
        df, df.columns, often_repeated, dealt_by, **{DUPLICATE_COUNT: count("*")}
    )


def drop_duplicates(
    df: DataFrame, counted: DataFrame | None = None, dealt_by: Sequence[str] = ()
) -> DataFrame:
    """One copy of each row. Give the `count_copies` of `df` as `counted` if they are stored."""
    return (
        count_duplicates(df, dealt_by=dealt_by) if counted is None else counted
    ).drop(DUPLICATE_COUNT)


def duplicate_count(counted: DataFrame) -> DataFrame:
    """One row with the total, distinct and surplus rows of a `count_copies` result."""
    total = coalesce(F.sum(DUPLICATE_COUNT), lit(0))
    distinct = count("*")
    return counted.agg(
        total.alias("total_rows"),
        distinct.alias("distinct_rows"),
        (total - distinct).alias("duplicate_rows"),
    )


def duplicate_examples(counted: DataFrame, copies: int = 2) -> DataFrame:
    """Up to `copies` copies of every repeated row of a `count_copies` result."""
    shown = sequence(lit(1), least(col(DUPLICATE_COUNT), lit(copies)))
    return (
        counted.where(col(DUPLICATE_COUNT) > 1)
        .withColumn(DUPLICATE_COUNT, explode(shown))
        .drop(DUPLICATE_COUNT)
    )


def find_new_rows(
    arrived: DataFrame, stored: DataFrame, arrived_count: int | None = None
) -> DataFrame:
    """The distinct rows of `arrived` that `stored` does not hold in the same columns.

    Values are compared in the wider of their two types. Only the `possible_matches` are shuffled.
    Give `arrived_count` if it is known, to save counting.
    """
    stored = find_candidate_matches(
        stored.select(*map(quoted, arrived.columns)), arrived, arrived_count
    )
    both = union_all([arrived, stored.withColumn("_stored", lit(True))])
    tallied = aggregate_duplicates(both, arrived.columns, _stored=count("_stored"))
    return tallied.where(col("_stored") == 0).drop("_stored")


def find_candidate_matches(
    stored: DataFrame, arrived: DataFrame, arrived_count: int | None = None
) -> DataFrame:
    """At least the rows of `stored` that equal a row of `arrived` in that table's columns.

    When few rows arrive at a large table, their fingerprints sift that table where it lies.
    """
    if fits_broadcast(stored):
        return stored
    if (
        arrived.count() if arrived_count is None else arrived_count
    ) > MAX_BROADCAST_FINGERPRINTS:
        return stored
    # Equal values have equal fingerprints only if they have the same type.
    widened = arrived.union(stored.select(*map(quoted, arrived.columns))).schema
    row_hash = hash_columns(
        column(field.name).cast(field.dataType) for field in widened
    )
    wanted = broadcast(arrived.select(row_hash.alias("_fingerprint")))
    return stored.join(wanted, row_hash == col("_fingerprint"), "left_semi")


def _estimate_distinct_count(tally: Row) -> float:
    """The distinct rows behind a sample: those in it, and those that it missed.

    The rows sampled once or twice tell how many it missed, however often other rows repeat. If even
    they have many copies, this is Chao's estimate.
    """
    if tally.lone >= _SINGLETON_FRACTION * (tally.lone + 2 * tally.twice):
        return tally.distinct + tally.lone * (1 / _SAMPLE_FRACTION - 1)
    return tally.distinct + tally.lone**2 / (2 * tally.twice)
