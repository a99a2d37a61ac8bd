"""Pack token ids into training sequences using best-fit decreasing bin packing.

Follows Ding et al., "Fewer Truncations Improve Language Modeling" (2024): a document is split only
if it exceeds the sequence length, and the resulting segments are packed to reduce padding.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from flatmart.functions.columns import column
from flatmart.llm.byte_bpe import ByteBpe
from flatmart.llm.support.arrays import (
    Ragged,
    lengths_to_offsets,
    parent_row_indices,
    concat_ranges,
    run_offsets,
)
from flatmart.llm.support.batches import iter_row_slices
from flatmart.llm.support.corpus import sanitize_text
from flatmart.llm.support.shards import SHARD_BYTES, shard_by, shard_count

_SEQUENCES = (
    "shard bigint, sequence bigint, n_tokens bigint, input_ids binary, position_ids binary, "
    "cu_seqlens array<int>, doc_ids array<bigint>, doc_offsets array<bigint>"
)


def pack_sequences(
    docs: DataFrame,
    tokenizer: ByteBpe,
    length: int = 2048,
    end_token: str = "<|endoftext|>",
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Pack documents into rows of `length` token ids, keyed by `shard` and `sequence`.

    Each document is terminated with `end_token` and split into segments of at most `length` tokens.
    Segments are hash-partitioned into shards of about `shard_bytes` of text. Each shard is packed
    independently, so the result does not depend on the input partitioning.

    - `input_ids`: `n_tokens` segment tokens, right-padded with `end_token`.
    - `position_ids`: restart at 0 for each segment, and are 0 for padding.
    - `cu_seqlens`: cumulative segment lengths starting at 0, for variable-length attention.
    - `doc_ids`, `doc_offsets`: each segment's document id and token offset within that document.
    - `dtype`: the NumPy dtype of the two binary columns; see `as_matrix`.

    Texts are never truncated. A null or empty text yields only the end token. All rows are packed,
    including duplicates and rows with a null id. Empty input yields no sequences, and other
    columns are ignored.
    """
    if length < 1 or end_token not in tokenizer.added_tokens:
        raise ValueError(
            "length must be positive, and end_token one of the tokenizer's own"
        )
    end_id = tokenizer.added_tokens[end_token]
    dtype = tokenizer.id_type if length <= 1 << 16 else np.dtype("<u4")

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_row_slices(batch["text"], 2 << 20):
                token_ids = tokenizer.encode(batch["text"][row_slice])
                terminated = np.insert(
                    token_ids.values.astype(dtype), token_ids.offsets[1:], end_id
                )
                tokens = Ragged(terminated, lengths_to_offsets(token_ids.lengths + 1))
                yield _split_into_segments(batch["id"][row_slice], tokens, length)

    def pack_segments(segments: pa.Table) -> pa.Table:
        return _pack_shard(segments, length, end_id, dtype)

    texts = docs.select(
        column(id_col).cast("bigint").alias("id"), sanitize_text(text_col).alias("text")
    )
    return (
        texts.mapInArrow(
            tokenize_and_split, "id bigint, offset bigint, size bigint, tokens binary"
        )
        .withColumn(
            "shard", shard_by(shard_count(texts, shard_bytes), "id", "offset", "tokens")
        )
        .groupBy("shard")
        .applyInArrow(pack_segments, _SEQUENCES)
        .withColumn("dtype", lit(dtype.str))
    )


def write_sequences(sequences: DataFrame, path: str) -> DataFrame:
    """Write packed sequences to a new Parquet directory and read them back."""
    parquet_options = {
        "parquet.block.size": 32 << 20,
        "parquet.enable.dictionary": False,
    }
    sequences.write.options(**parquet_options).parquet(path, compression="zstd")
    return sequences.sparkSession.read.schema(sequences.schema).parquet(path)


def as_matrix(sequences: pa.Table, col_name: str = "input_ids") -> np.ndarray:
    """Decode `input_ids` or `position_ids` into a matrix with one row per sequence."""
    if not len(sequences):
        return np.empty((0, 0), np.uint16)
    values = Ragged.of_bytes(sequences[col_name]).values.view(
        sequences["dtype"][0].as_py()
    )
    return values.reshape(len(sequences), -1)


def pack_best_fit(sizes: Iterable[int], capacity: int) -> list[int]:
    """Assign each item, in order, to the fullest bin it fits in and return the bin indices."""
    tree = _BinCapacityTree(capacity)
    assignments = []
    n_bins = 0
    for size in sizes:
        if remaining := tree.tightest(size):
            bin_id = tree.take(remaining)
        else:
            bin_id = n_bins
            remaining = capacity
            n_bins = n_bins + 1
        if remaining > size:
            tree.put(bin_id, remaining - size)
        assignments.append(bin_id)
    return assignments


class _BinCapacityTree:
    """Bins indexed by remaining capacity, with a max segment tree for best-fit lookups."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._bins: dict[int, list[int]] = defaultdict(list)

    def tightest(self, size: int) -> int:
        """Return the smallest remaining capacity of at least `size`, or 0 if no bin fits."""
        if self._largest[1] < size:
            return 0
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < size)
        return node - self._leaves

    def put(self, bin_id: int, remaining: int) -> None:
        self._bins[remaining].append(bin_id)
        self._update(remaining)

    def take(self, remaining: int) -> int:
        bin_id = self._bins[remaining].pop()
        self._update(remaining)
        return bin_id

    def _update(self, remaining: int) -> None:
        largest = self._largest
        node = self._leaves + remaining
        largest[node] = remaining if self._bins[remaining] else 0
        while node := node // 2:
            largest[node] = max(largest[2 * node], largest[2 * node + 1])


def _split_into_segments(
    doc_ids: pa.Array, tokens: Ragged, length: int
) -> pa.RecordBatch:
    segment_counts = -(-tokens.lengths // length)
    doc_idx = parent_row_indices(segment_counts)
    offset = concat_ranges(0, segment_counts) * length
    segments = Ragged(
        tokens.values, np.append(tokens.starts[doc_idx] + offset, len(tokens.values))
    )
    columns = [doc_ids.take(doc_idx), offset, segments.lengths, segments.to_binary()]
    return pa.record_batch(columns, ["id", "offset", "size", "tokens"])


def _pack_shard(
    segments: pa.Table, length: int, pad_id: int, dtype: np.dtype
) -> pa.Table:
    tie_breakers = [(name, "ascending") for name in ("id", "offset", "tokens")]
    segments = segments.sort_by([("size", "descending"), *tie_breakers])
    bin_ids = np.array(pack_best_fit(segments["size"].to_pylist(), length))
    segments = segments.take(np.argsort(bin_ids, kind="stable"))
    sizes = Ragged(segments["size"].to_numpy(), run_offsets(np.sort(bin_ids)))

    tokens = iter(segments["tokens"].to_pylist())
    input_ids = np.full((len(sizes), length), pad_id, dtype)
    position_ids = np.zeros_like(input_ids)
    cu_seqlens = [lengths_to_offsets(row).tolist() for row in sizes]
    for row, boundaries in enumerate(cu_seqlens):
        for start, end in zip(boundaries, boundaries[1:]):
            input_ids[row, start:end] = np.frombuffer(next(tokens), dtype)
            position_ids[row, start:end] = np.arange(end - start)

    def group_by_sequence(col_name: str) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            sizes.offsets, segments[col_name].combine_chunks()
        )

    row_offsets = np.arange(len(sizes) + 1) * length
    return pa.table(
        {
            "shard": segments["shard"][: len(sizes)],
            "sequence": np.arange(len(sizes)),
            "n_tokens": sizes.reduce(np.add),
            "input_ids": Ragged(input_ids.ravel(), row_offsets).to_binary(),
            "position_ids": Ragged(position_ids.ravel(), row_offsets).to_binary(),
            "cu_seqlens": pa.array(cu_seqlens, pa.list_(pa.int32())),
            "doc_ids": group_by_sequence("id"),
            "doc_offsets": group_by_sequence("offset"),
        }
    )
