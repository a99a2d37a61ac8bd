"""Corpus-wide aggregation for keys too numerous to shuffle as one row each.

Texts are hash-partitioned into shards of bounded size. Each shard pre-aggregates by key and sends
one message (a row of arrays) to each key range, with as many ranges as shards. Each range responds
with the global totals. A key is emitted once per shard regardless of its frequency, so no task
receives every occurrence of a hot key.
"""

from collections.abc import Callable
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from flatmart.llm.support.arrays import Ragged, run_offsets

# A task needs about 50x the shard size in memory. Larger shards produce fewer, larger messages.
SHARD_BYTES = 4 << 20

ROUTING_KEYS = ["shard", "range"]
ROUTING_SCHEMA = "shard bigint, range bigint"
DEFLATED_SCHEMA = "records bigint, size bigint, data binary"

Reducer = Callable[[np.ndarray, np.ndarray], np.ndarray]


def shard_count(df: DataFrame, shard_bytes: int) -> int:
    """Return the number of shards of about `shard_bytes` needed for the `text` column."""
    total_bytes = df.agg(F.sum(octet_length("text"))).first()[0]
    return ceil((total_bytes or 1) / shard_bytes)


def shard_by(num_shards: int, *col_names: str) -> Column:
    """Hash the given columns to a shard id, which is deterministic across task retries."""
    return pmod(xxhash64(*col_names), lit(num_shards))


def partition_keys_by_range(
    shard_id: int, keys: np.ndarray, num_ranges: int
) -> tuple[dict, np.ndarray]:
    """Range-partition ascending 64-bit keys; return the messages' routing columns and offsets."""
    range_ids = ((keys >> 32) * num_ranges >> 32).astype(np.int64)
    offsets = run_offsets(range_ids)
    return {
        "shard": np.full(len(offsets) - 1, shard_id),
        "range": range_ids[offsets[:-1]],
    }, offsets


def deflate(int_fields: np.ndarray, payloads: Ragged, offsets: np.ndarray) -> dict:
    """Compress records into messages and return the `DEFLATED_SCHEMA` columns.

    Each record consists of one column of the 64-bit `int_fields` matrix and a byte payload.
    Spark's default shuffle codec has no entropy coding and compresses short text poorly.
    Zstandard halves its size, and works best on integers whose bytes are grouped by significance.
    """
    planes = (
        int_fields.view(np.uint8).reshape(len(int_fields), -1, 8).transpose(0, 2, 1)
    )
    texts = payloads.merged(offsets)
    codec = pa.Codec("zstd")
    compressed = [
        b"".join(
            codec.compress(part.tobytes(), asbytes=True)
            for part in (planes[..., start:end], text)
        )
        for (start, end), text in zip(pairwise(offsets.tolist()), texts)
    ]
    sizes = 8 * len(int_fields) * np.diff(offsets) + texts.lengths
    return {
        "records": np.diff(offsets),
        "size": sizes,
        "data": pa.array(compressed, pa.binary()),
    }


def inflate(messages: pa.Table, num_fields: int) -> tuple[np.ndarray, np.ndarray]:
    """Decompress messages from `deflate` into their integer fields and concatenated payloads."""
    planes, texts, codec = [], [], pa.Codec("zstd")
    for message in messages.to_pylist():
        decompressed = np.frombuffer(
            codec.decompress(message["data"], message["size"]), np.uint8
        )
        int_fields, text = np.split(decompressed, [8 * num_fields * message["records"]])
        planes.append(int_fields.reshape(num_fields, 8, -1))
        texts.append(text)
    int_fields = np.concatenate(planes, axis=2).transpose(0, 2, 1).copy().view(np.int64)
    return int_fields[..., 0], np.concatenate(texts)


def unpack_responses(responses: pa.Table, col_name: str) -> np.ndarray:
    """Flatten one column of a shard's responses, in the order in which its keys were sent."""
    return Ragged.of_lists(
        responses[col_name].take(np.argsort(responses["range"].to_numpy()))
    ).values


def aggregate_across_shards(
    sharded_df: DataFrame,
    num_shards: int,
    map_fn: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
    reduce_fn: Reducer,
) -> DataFrame:
    """Return response messages with the global total of each shard's keys; see `lookup_totals`.

    `map_fn` returns a shard's 64-bit hash keys and an integer value for each.
    `reduce_fn(values, starts)` aggregates runs of those values. Keys are truncated to 32 bits
    within a range, so colliding keys occasionally share a total: use totals only as a prefilter.
    """

    def pre_aggregate(shard: pa.Table) -> pa.Table:
        keys, totals, _ = _reduce_by_key(*map_fn(shard), reduce_fn)
        routing, offsets = partition_keys_by_range(
            shard["shard"][0].as_py(), keys, num_shards
        )
        truncated_keys = Ragged(keys.astype(np.int32), offsets).to_lists()
        return pa.table(
            routing
            | {"key": truncated_keys, "total": Ragged(totals, offsets).to_lists()}
        )

    def aggregate_range(messages: pa.Table) -> pa.Table:
        keys = Ragged.of_lists(messages["key"])
        values = Ragged.of_lists(messages["total"])
        _, totals, inverse = _reduce_by_key(keys.values, values.values, reduce_fn)
        response_totals = keys.holding(totals[inverse]).to_lists()
        return messages.select(ROUTING_KEYS).append_column("total", response_totals)

    return (
        sharded_df.groupBy("shard")
        .applyInArrow(
            pre_aggregate, f"{ROUTING_SCHEMA}, key array<int>, total array<bigint>"
        )
        .groupBy("range")
        .applyInArrow(aggregate_range, f"{ROUTING_SCHEMA}, total array<bigint>")
    )


def lookup_totals(keys: np.ndarray, responses: pa.Table) -> np.ndarray:
    """Look up the global total of each key that a shard emitted in `aggregate_across_shards`."""
    return unpack_responses(responses, "total")[np.unique(keys, return_inverse=True)[1]]


def _reduce_by_key(
    keys: np.ndarray, values: np.ndarray, reduce_fn: Reducer
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct keys, their totals, and each input key's index among them."""
    order = np.argsort(keys)
    offsets = run_offsets(keys[order])
    inverse = np.empty(len(keys), np.int64)
    inverse[order] = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    return keys[order[offsets[:-1]]], reduce_fn(values[order], offsets[:-1]), inverse
