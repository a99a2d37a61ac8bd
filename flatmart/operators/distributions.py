"""Exact cumulative statistics per group, for groups too large for one task.

Values are first aggregated into a histogram, which is range-partitioned into slices of similar
size. Each window then covers one slice of one group, offset by the totals of the preceding slices.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    avg,
    col,
    collect_list,
    exists,
    explode,
    flatten,
    floor,
    get,
    lit,
    pmod,
    sort_array,
    spark_partition_id,
    transform,
    when,
)

from flatmart.functions.columns import hash_columns
from flatmart.operators.duplicates import DUPLICATE_COUNT, count_duplicates
from flatmart.operators.reshaping import union_all
from flatmart.runtime.scratch import materialize

SLICE = "_slice"
GROUP_ROWS = "_group_rows"

# Hash buckets for splitting a run of equal values. A full row hash would not compress.
_NUM_BUCKETS = 4096


def sliced_histogram(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return one row per group and non-null value, with its `DUPLICATE_COUNT` and `SLICE`."""
    non_null_df = df.select(*keys, value_col).where(col(value_col).isNotNull())
    histogram = count_duplicates(non_null_df, often_repeated=True)
    # Range bounds are sampled, so materialize the result to keep slice assignments stable.
    return materialize(
        histogram.repartitionByRange(*keys, value_col).withColumn(
            SLICE, spark_partition_id()
        )
    )


def running_totals(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add each measure's cumulative sum per group, ordered by value, to a `sliced_histogram`.

    Also adds `GROUP_ROWS`, the total number of source rows in the group.
    """
    measures_df = histogram.withColumns(dict(measures))
    group_window = Window.partitionBy(*keys)
    preceding_slices = group_window.orderBy(SLICE).rowsBetween(
        Window.unboundedPreceding, -1
    )
    # Offset rows have a null value, so each one sorts first within its slice.
    offsets = measures_df.groupBy(*keys, SLICE).agg(
        F.sum(F.sum(DUPLICATE_COUNT)).over(group_window).alias(GROUP_ROWS),
        *(F.sum(F.sum(name)).over(preceding_slices).alias(name) for name in measures),
    )
    running_window = (
        Window.partitionBy(*keys, SLICE)
        .orderBy(asc_nulls_first(value_col))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        measures_df.unionByName(offsets, allowMissingColumns=True)
        .withColumns(
            {name: F.sum(name).over(running_window) for name in (*measures, GROUP_ROWS)}
        )
        .where(col(value_col).isNotNull())
    )


def exact_quartiles(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the count, min, max and exact quartiles of each group's non-null values.

    For n sorted values, quartile k is the value at position ceil(k * n / 4), without interpolation.
    Groups with only nulls are omitted. Returns the keys, `value_count`, `min_value`, `q1`,
    `median`, `q3` and `max_value`.
    """
    quartiles = (
        col("quantiles")[k].alias(name) for k, name in enumerate(["q1", "median", "q3"])
    )
    quantiles_df = exact_quantiles(df, keys, value_col, parts=4)
    return quantiles_df.select(
        *keys, "value_count", "min_value", *quartiles, "max_value"
    )


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, parts: int
) -> DataFrame:
    """Like `exact_quartiles`, but return `parts - 1` cut points in a `quantiles` array."""
    histogram = sliced_histogram(df, keys, value_col)
    cumulative_df = running_totals(
        histogram, keys, value_col, {"_reached": col(DUPLICATE_COUNT)}
    )

    def quantile(k: int) -> Column:
        return F.min(
            when(parts * col("_reached") >= k * col(GROUP_ROWS), col(value_col))
        )

    return cumulative_df.groupBy(*keys).agg(
        F.max(GROUP_ROWS).alias("value_count"),
        F.min(value_col).alias("min_value"),
        array(*map(quantile, range(1, parts))).alias("quantiles"),
        F.max(value_col).alias("max_value"),
    )


def trailing_medians(
    df: DataFrame, keys: Sequence[str], period_col: str, value_col: str, span: int
) -> DataFrame:
    """Compute each group's `value_count` and exact `median` over the preceding `span` periods.

    Periods are integers. Returns one row per group and period in `df`, excluding null keys and
    periods whose trailing window is empty. For an even count, the two middle values are averaged.

    To avoid replicating each value for every window that contains it, per-slice counts are used to
    locate the slice and index of each middle value. Only the values in that slice are sorted.
    """
    slice_keys = [*keys, SLICE]
    valid_df = df.dropna(subset=[*keys, period_col])
    non_null_df = valid_df.where(col(value_col).isNotNull())
    bucket = pmod(hash_columns(df.columns), lit(_NUM_BUCKETS))
    slices = materialize(
        # The hash bucket splits runs of equal values, which could otherwise skew a slice.
        non_null_df.select(*keys, period_col, value_col, bucket.alias("_lot"))
        .repartitionByRange(*keys, value_col, "_lot")
        .withColumn(SLICE, spark_partition_id())
        .groupBy(*slice_keys, period_col)
        .agg(collect_list(value_col).alias("_values"), F.count("*").alias("_size"))
    )
    trailing_window = (
        Window.partitionBy(*slice_keys).orderBy(period_col).rangeBetween(-span, -1)
    )
    period_window = Window.partitionBy(*keys, period_col)

    spine = (
        valid_df.select(*keys, period_col)
        .distinct()
        .join(slices.select(slice_keys).distinct(), list(keys))
    )
    count = col("value_count")
    slice_count = col("_held")
    offset = F.sum(slice_count).over(period_window.orderBy(SLICE)) - slice_count
    median_indices = array(floor((count - 1) / 2), floor(count / 2))
    median_slices = (
        union_all([spine, slices.drop("_values")])
        .withColumn("_held", F.sum("_size").over(trailing_window))
        .where(col("_size").isNull() & (slice_count > 0))
        .withColumns(
            {"value_count": F.sum(slice_count).over(period_window), "_before": offset}
        )
        .withColumn(
            "_places", transform(median_indices, lambda index: index - col("_before"))
        )
        .where(exists("_places", lambda index: index.between(0, slice_count - 1)))
    )

    sorted_values = sort_array(flatten("_past"))
    return (
        union_all([median_slices, slices])
        .withColumn("_past", collect_list("_values").over(trailing_window))
        .where(col("_places").isNotNull())
        .withColumn("_past", sorted_values)
        .select(
            *keys,
            period_col,
            count,
            explode(_elements_at("_past", "_places")).alias("_middle"),
        )
        .groupBy(*keys, period_col, count)
        .agg(avg("_middle").alias("median"))
    )


def _elements_at(array_col: str, indices_col: str) -> Column:
    """Return the array elements at the given zero-based indices, or null where out of bounds."""
    return transform(indices_col, lambda index: get(array_col, index.cast("int")))
