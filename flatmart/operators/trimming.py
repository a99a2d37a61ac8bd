"""Iterative removal of high outliers, in one scan of the data regardless of the iteration count.

Only high values are removed, so what remains of a group is always "every value up to v" for some
cutoff v. Cumulative sums give the mean, standard deviation and upper limit of all cutoffs at once.
A cutoff is stable if v is within its own limit. Including values above a stable cutoff never pushes
v beyond the limit, so trimming cannot skip a stable cutoff and converges on the highest one.
Iterations are then counted by following the limits through the few cutoffs above it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    desc,
    first,
    lead,
    lit,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from flatmart.operators.distributions import (
    GROUP_ROWS,
    SLICE,
    running_totals,
    sliced_histogram,
)
from flatmart.operators.duplicates import DUPLICATE_COUNT
from flatmart.operators.joins import join_group_stats
from flatmart.operators.ranking import top_n_per_group
from flatmart.runtime.scratch import materialize

# Maximum number of cutoffs collected per group in one pass. Any remaining need another pass.
CUTOFFS_PER_PASS = 1000


def trim_high_outliers(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    threshold: float,
    cutoffs_per_pass: int = CUTOFFS_PER_PASS,
) -> DataFrame:
    """Remove values above mean + `threshold` standard deviations per group, until convergence.

    Rows with a null key or value are excluded. Returns the keys, `rounds` (the number of iterations
    that removed rows), `kept_count`, `removed_count`, and the `mean`, sample `stddev` and
    `max_value` of the retained values.
    """
    if threshold < 0:
        raise ValueError(f"threshold must not be negative, not {threshold}")
    keys = list(keys)
    cutoffs = materialize(_candidate_cutoffs(df, keys, value_col, threshold))
    final_stats = F.max(
        struct("max_value", "kept_count", "removed_count", "mean", "stddev")
    )
    initial = struct(lit(float("inf")).alias("limit"), lit(0).alias("steps"))
    groups = (
        cutoffs.where("stable")
        .groupBy(keys)
        .agg(final_stats.alias("kept"), initial.alias("walk"))
    )

    def get_remaining_cutoffs(groups: DataFrame) -> DataFrame:
        max_value = col("max_value")
        return cutoffs.join(groups, keys).where(
            (max_value > col("kept.max_value")) & (max_value <= col("walk.limit"))
        )

    while True:
        cutoffs_desc = sort_array(collect_list(struct("max_value", "limit")), asc=False)
        updated_states = (
            top_n_per_group(
                get_remaining_cutoffs(groups),
                keys,
                [desc("max_value")],
                cutoffs_per_pass,
            )
            .groupBy(keys)
            .agg(
                aggregate(cutoffs_desc, first("walk"), _advance_cutoff).alias(
                    "advanced"
                )
            )
        )
        groups = materialize(
            groups.join(updated_states, keys, "left").select(
                *keys, "kept", coalesce("advanced", "walk").alias("walk")
            )
        )
        if get_remaining_cutoffs(groups).isEmpty():
            break

    return groups.select(*keys, col("walk.steps").alias("rounds"), "kept.*").select(
        *keys, "rounds", "kept_count", "removed_count", "mean", "stddev", "max_value"
    )


def _candidate_cutoffs(
    df: DataFrame, keys: Sequence[str], value_col: str, threshold: float
) -> DataFrame:
    """Return the cutoffs that trimming can reach, with their statistics."""
    histogram = sliced_histogram(df, keys, value_col)
    # Sums of squares lose precision far from zero, so shift values by the group minimum.
    with_group_min = join_group_stats(
        histogram, keys, [F.min(value_col).alias("lowest")]
    )
    freq = col(DUPLICATE_COUNT)
    offset = col(value_col).cast("double") - col("lowest")
    sum_terms = {"n": freq, "sum": freq * offset, "squares": freq * offset * offset}

    n, total = col("n"), col("sum")
    mean = col("lowest") + total / n
    stddev = sqrt(try_divide(col("squares") - total * total / n, n - 1))
    next_is_stable = lead("stable", default=False).over(
        Window.partitionBy(*keys, SLICE).orderBy("max_value")
    )
    return (
        running_totals(with_group_min, keys, value_col, sum_terms)
        .select(
            *keys,
            SLICE,
            col(value_col).alias("max_value"),
            n.alias("kept_count"),
            (col(GROUP_ROWS) - n).alias("removed_count"),
            mean.alias("mean"),
            stddev.alias("stddev"),
            (mean + threshold * stddev).alias("limit"),
        )
        .withColumn("stable", coalesce(col("max_value") <= col("limit"), lit(True)))
        .withColumn("reachable", ~next_is_stable)
        .where("reachable")
        .drop(SLICE, "reachable")
    )


def _advance_cutoff(walk: Column, cutoff: Column) -> Column:
    """If `cutoff` is within the current limit, adopt its limit and increment the step count."""
    next_state = struct(
        cutoff["limit"].alias("limit"), (walk["steps"] + 1).alias("steps")
    )
    return when(cutoff["max_value"] <= walk["limit"], next_state).otherwise(walk)
