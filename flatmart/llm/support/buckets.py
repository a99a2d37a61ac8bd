"""Find rows that share a bucket and compare them pairwise in tiles of bounded size."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from flatmart.llm.support.arrays import run_offsets
from flatmart.llm.support.tables import store
from flatmart.operators.joins import join_lookup

_TILE_KEYS = ["bucket", "low_block", "high_block"]


def find_shared_buckets(hashed_df: DataFrame) -> DataFrame:
    """Return the ids that share at least one bucket with another row.

    Output columns: `id`, `buckets` (shared buckets only), `busiest` (the largest of them) and
    `company` (the sum of their sizes). `hashed_df` must have `id` and `buckets` columns, and should
    be materialised because it is scanned several times.
    """
    members = hashed_df.select("id", explode("buckets").alias("bucket"))
    bucket_sizes = store(members.groupBy("bucket").count().where("count > 1"))
    return (
        join_lookup(members, bucket_sizes, ["bucket"])
        .groupBy("id")
        .agg(
            collect_list("bucket").alias("buckets"),
            F.max(struct("count", "bucket"))["bucket"].alias("busiest"),
            F.sum("count").alias("company"),
        )
    )


def compare_in_tiles(
    members: DataFrame,
    payloads: DataFrame,
    target_block_load: int,
    compare_fn: Callable[[pa.Table, list[slice]], Iterable[pa.RecordBatch]],
    output_schema: str,
) -> DataFrame:
    """Compare all pairs of bucket members with different `party` values, tile by tile.

    `members` has columns `id`, `bucket`, `party` and `load`; `payloads` has `id` and the columns to
    compare. Each bucket is split into blocks of about `target_block_load`, and a tile consists of
    one or two blocks. Blocks of the largest `party` group are never paired with each other, so a
    bucket dominated by one group takes linear work. `compare_fn` receives a table and one slice per
    tile; `tile_pair_mask` identifies the pairs to compare within a tile.
    """

    def process_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[pa.RecordBatch] = []
        for batch in batches:
            rows = pa.Table.from_batches([*pending, batch])
            starts = run_offsets(*(rows[key].to_numpy() for key in _TILE_KEYS))[
                :-1
            ].tolist()
            yield from compare_fn(
                rows[: starts[-1]], [slice(*span) for span in pairwise(starts)]
            )
            pending = rows[starts[-1] :].to_batches()
        if pending:
            rows = pa.Table.from_batches(pending)
            yield from compare_fn(rows, [slice(0, len(rows))])

    return (
        _assign_tiles(members, target_block_load)
        .join(payloads, "id")
        .repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS, "id")
        .mapInArrow(process_tiles, output_schema)
    )


def tile_pair_mask(tile: pa.Table) -> np.ndarray:
    """Return a symmetric mask of the row pairs assigned to this tile within its bucket."""
    party = tile["party"].to_numpy()
    block = tile["block"].to_numpy()
    is_single_block = tile["low_block"][0] == tile["high_block"][0]
    return (party[:, None] != party) & (is_single_block | (block[:, None] != block))


def _assign_tiles(members: DataFrame, target_block_load: int) -> DataFrame:
    """Explode each bucket member into one row per tile that it belongs to."""
    party_loads = members.groupBy("bucket", "party").agg(F.sum("load").alias("load"))
    major_load = when(col("total") > target_block_load, col("largest.load")).otherwise(
        0
    )
    block_layout = (
        party_loads.groupBy("bucket")
        .agg(
            F.sum("load").alias("total"),
            F.max(struct("load", "party")).alias("largest"),
        )
        .where("total > largest.load")
        .select(
            "bucket",
            when(major_load > 0, col("largest.party")).alias("major_party"),
            ceil(major_load / target_block_load).alias("major_blocks"),
            ceil((col("total") - major_load) / target_block_load).alias("minor_blocks"),
        )
    )
    is_major = col("party") == col("major_party")
    num_major = col("major_blocks")
    num_minor = col("minor_blocks")
    id_hash = xxhash64("id")
    block = when(is_major, num_minor + pmod(id_hash, num_major)).otherwise(
        pmod(id_hash, num_minor)
    )
    paired_blocks = sequence(
        lit(0), when(is_major, num_minor).otherwise(num_minor + num_major) - 1
    )
    return (
        join_lookup(members, store(block_layout), ["bucket"])
        .select(
            "id",
            "bucket",
            "party",
            block.alias("block"),
            explode(paired_blocks).alias("met"),
        )
        .withColumn("low_block", least("block", "met"))
        .withColumn("high_block", greatest("block", "met"))
        .drop("met")
    )
