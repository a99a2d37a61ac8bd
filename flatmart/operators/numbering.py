"""Gapless row numbers without a single-partition window."""

from collections.abc import Mapping
from itertools import accumulate, takewhile

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    get,
    monotonically_increasing_id,
    shiftright,
)
from pyspark.sql.types import StringType

from flatmart.functions.columns import quoted, text_sort_key
from flatmart.operators.duplicates import drop_duplicates, plan_partitions
from flatmart.runtime.scratch import checkpoint, materialize

# `monotonically_increasing_id` stores the row index within a partition in this many low bits,
# and the partition ID in the upper bits.
_ROW_INDEX_BITS = 33


def add_row_numbers(
    df: DataFrame, output_col: str, first: int = 1, keep_order: bool = False
) -> DataFrame:
    """Prepend `output_col`, numbering the rows consecutively from `first` in their current order.

    Sort `df` beforehand for deterministic numbering. Rows are numbered within each partition, then
    offset by the sizes of the preceding partitions. The intermediate result is materialized, so
    numbers stay stable even after executor loss. `keep_order` also preserves the output row order.
    """
    persist = checkpoint if keep_order else materialize
    indexed_df = persist(df.withColumn("_place", monotonically_increasing_id()))
    partition_id = shiftright("_place", _ROW_INDEX_BITS).cast("int")
    row_in_partition = col("_place").bitwiseAND((1 << _ROW_INDEX_BITS) - 1)

    # Only one count per partition is collected to the driver.
    sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    partition_ids = sorted(sizes)
    offsets = dict(
        zip(partition_ids, accumulate(map(sizes.get, partition_ids), initial=first))
    )
    row_number = lookup_by_partition(offsets, partition_id) + row_in_partition
    return indexed_df.select(row_number.alias(output_col), *map(quoted, df.columns))


def add_row_numbers_single_partition(df: DataFrame, output_col: str) -> DataFrame:
    """Like `add_row_numbers`, but without materializing, for an aggregate that fits in one task."""
    indexed_df = df.withColumn("_place", monotonically_increasing_id())
    row_number = F.row_number().over(Window.orderBy("_place")).cast("bigint")
    return indexed_df.select(row_number.alias(output_col), *map(quoted, df.columns))


def lookup_by_partition(values: Mapping[int, int], partition_id: Column) -> Column:
    """Return a bigint expression that looks up `partition_id` in `values`."""
    literals = (
        f"{values.get(index, 0)}L" for index in range(max(values, default=0) + 1)
    )
    return get(expr(f"array({', '.join(literals)})"), partition_id)


def assign_surrogate_keys(df: DataFrame, key_col: str) -> DataFrame:
    """Deduplicate the rows and number them from 1, sorted ascending by all columns, nulls first."""
    plan = plan_partitions(df, df.columns)
    num_tasks = plan.tasks if plan else None
    return add_row_numbers(
        _sort_by_all_columns(drop_duplicates(df), num_tasks), key_col
    )


def _sort_by_all_columns(df: DataFrame, num_tasks: int | None) -> DataFrame:
    """Sort globally. Leading string columns often tie, so they compare faster as one sort key."""
    columns = [quoted(name) for name in df.columns]
    string_cols = [
        field.name
        for field in takewhile(lambda f: f.dataType == StringType(), df.schema)
    ]
    partitioned_df = (
        df.repartitionByRange(num_tasks, *columns)
        if num_tasks
        else df.repartitionByRange(*columns)
    )
    if len(string_cols) < 2:
        return partitioned_df.sortWithinPartitions(columns)
    return (
        partitioned_df.withColumn("_texts", text_sort_key(string_cols))
        .sortWithinPartitions("_texts", *columns[len(string_cols) :])
        .drop("_texts")
    )
