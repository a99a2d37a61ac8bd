"""Exact substring deduplication using a distributed suffix array.

1. Split each shard's texts into spans such that identical windows of `min_length` bytes fall in
   spans with the same key. Count the keys to filter out text that cannot repeat.
2. Deduplicate the remaining spans within each shard and shuffle them by key range. Index each range
   with a suffix array, whose LCP interval tree gives the maximal repeats.
3. Send the repeats back to the source shards, which expand them into all their local occurrences.

Hashes are used only for routing; equality is always checked on the bytes.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flatmart.functions.columns import column
from flatmart.llm.anchors import find_anchored_spans
from flatmart.llm.suffix_array import maximal_repeats
from flatmart.llm.support.arrays import (
    Ragged,
    lengths_to_offsets,
    parent_row_indices,
    concat_ranges,
    run_offsets,
    slice_by_size,
    struct_lists,
    window_hashes,
)
from flatmart.llm.support.corpus import select_with_id
from flatmart.llm.support.shards import (
    ROUTING_KEYS,
    ROUTING_SCHEMA,
    DEFLATED_SCHEMA,
    SHARD_BYTES,
    partition_keys_by_range,
    aggregate_across_shards,
    deflate,
    inflate,
    shard_by,
    shard_count,
    lookup_totals,
    unpack_responses,
)

# Keys with more spans than this would skew their range partition, so their windows are routed
# individually by content hash.
CROWDED = 20_000

_SPANS_PER_BATCH = 10_000
_ITEMS_PER_BATCH = 1 << 19

_SPAN_FIELDS = ("key", "size", "first_id", "first_start", "copies")
_REPEAT_FIELDS = ("offset", "length", "first_id", "first_start", "n_occurrences")

Columns = dict[str, np.ndarray]


def find_repeat_groups(
    docs: DataFrame,
    min_length: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return one row per occurrence of each maximal repeat of at least `min_length` UTF-8 bytes.

    Each row has the document id and the occurrence's `start` byte offset. Its group is identified
    by `length` and the earliest occurrence (`first_id`, `first_start`), and has `n_occurrences`.

    Repeats are maximal within their spans, which are at most 1.5 times `min_length` long, so a
    longer passage appears as a chain of overlapping groups. This keeps the output linear in the
    text size, whereas unbounded maximal repeats over many near-duplicates grow cubically. Any two
    identical windows of `min_length` bytes have the same offset in two occurrences of one group.

    Repeats may occur within one document but never cross document boundaries. Edge cases are
    handled as in `remove_repeats`.
    """
    names = ["id", "start", *_REPEAT_FIELDS[1:]]

    def list_occurrences(shard: _Shard, responses: pa.Table) -> pa.Table:
        batches = [
            pa.record_batch(batch).select(names)
            for batch in shard.occurrences(responses)
        ]
        return pa.Table.from_batches(
            batches, pa.schema(dict.fromkeys(names, pa.int64()))
        )

    texts = select_with_id(docs, id_col, text=column(text_col).cast("binary"))
    schema = ", ".join(f"{name} bigint" for name in names)
    groups = _map_shards_with_repeats(
        texts, min_length, shard_bytes, _REPEAT_FIELDS, list_occurrences, schema
    )
    return groups.withColumnRenamed("id", id_col)


def remove_repeats(
    docs: DataFrame,
    min_length: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove from each text the repeats that also occur in a document with a smaller id.

    Returns the id, `n_bytes`, the merged `removed` byte ranges (`start`, `end`) and the `kept`
    bytes. Matching uses the full original texts, not what remains after removal. A range boundary
    may split a multi-byte character, so `kept` is binary.

    Null text is treated as empty. Rows that share an id each produce an output row and are not
    deduplicated against each other. Rows with a null id cannot be ordered and are dropped. Empty
    input yields no rows, and other columns are ignored.
    """

    def deduplicate(shard: _Shard, responses: pa.Table) -> pa.Table:
        max_ends = np.zeros(len(shard.texts.values), np.int64)
        for batch in shard.occurrences(responses):
            is_duplicate = batch["id"] > batch["first_id"]
            position = batch["position"][is_duplicate]
            np.maximum.at(max_ends, position, position + batch["length"][is_duplicate])
        removed = np.maximum.accumulate(max_ends, out=max_ends) > np.arange(
            len(max_ends)
        )
        return pa.table({"id": shard.ids} | _remove_byte_ranges(shard.texts, removed))

    texts = select_with_id(docs, id_col, text=column(text_col).cast("binary"))
    schema = "id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    cleaned = _map_shards_with_repeats(
        texts, min_length, shard_bytes, _REPEAT_FIELDS[:3], deduplicate, schema
    )
    return cleaned.withColumnRenamed("id", id_col)


class _Shard:
    """A shard's candidate spans, along with the distinct spans sorted by key.

    Rebuilding this from the same rows and key counts gives the same order and is cheaper than
    shuffling it.
    """

    def __init__(
        self, rows: pa.Table, responses: pa.Table, min_length: int, skew_threshold: int
    ) -> None:
        self.ids, self.texts = _get_sorted_texts(rows)
        starts, window_counts, keys = find_anchored_spans(self.texts, min_length)
        key_counts = lookup_totals(keys, responses)
        fanout = np.where(key_counts > skew_threshold, window_counts, key_counts > 1)
        source_idx = parent_row_indices(fanout)
        is_skewed = key_counts[source_idx] > skew_threshold
        self._positions = concat_ranges(starts, fanout)
        self._documents = (
            np.searchsorted(self.texts.offsets, self._positions, "right") - 1
        )

        sizes = np.where(is_skewed, 1, window_counts[source_idx]) + min_length - 1
        codes, distinct = _deduplicate_spans(self.texts.values, self._positions, sizes)
        first_idx = np.unique(codes, return_index=True)[1]
        keys = keys[source_idx[first_idx]]
        skewed_idx = np.flatnonzero(is_skewed[first_idx])
        for batch in slice_by_size(sizes[first_idx[skewed_idx]], _ITEMS_PER_BATCH):
            windows = distinct.take(skewed_idx[batch])
            keys[skewed_idx[batch]] = window_hashes(windows.values, min_length)[
                windows.starts
            ]

        order = np.argsort(keys, kind="stable")
        self._keys = keys[order]
        self._distinct = distinct
        self._order = order
        self._first = first_idx[order]
        self._codes = np.argsort(order)[codes]

    def parcels(self, shard_id: int, count: int) -> pa.Table:
        """Build per-range requests with each distinct span, its first occurrence and its count."""
        routing, offsets = partition_keys_by_range(shard_id, self._keys, count)
        doc_idx = self._documents[self._first]
        spans = Ragged.of_bytes(self._distinct.to_binary().take(self._order))
        fields = (
            (self._keys & 0xFFFFFFFF).view(np.int64),
            spans.lengths,
            self.ids[doc_idx],
            self._positions[self._first] - self.texts.starts[doc_idx],
            np.bincount(self._codes),
        )
        return pa.table(routing | deflate(np.array(fields), spans, offsets))

    def occurrences(self, responses: pa.Table) -> Iterator[Columns]:
        """Expand the repeats reported for the distinct spans into batches of occurrences."""
        counts = unpack_responses(responses, "repeats")
        offsets = lengths_to_offsets(counts)
        names = [name for name in _REPEAT_FIELDS if name in responses.column_names]
        repeats = {name: unpack_responses(responses, name) for name in names}
        for batch in slice_by_size(counts[self._codes], _ITEMS_PER_BATCH):
            codes = self._codes[batch]
            repeat_idx = concat_ranges(offsets[codes], counts[codes])
            fields = {name: values[repeat_idx] for name, values in repeats.items()}
            doc_idx = np.repeat(self._documents[batch], counts[codes])
            position = (
                np.repeat(self._positions[batch], counts[codes]) + fields["offset"]
            )
            start = position - self.texts.starts[doc_idx]
            yield fields | {
                "id": self.ids[doc_idx],
                "position": position,
                "start": start,
            }


def _map_shards_with_repeats(
    texts: DataFrame,
    min_length: int,
    shard_bytes: int,
    repeat_fields: tuple[str, ...],
    shard_fn: Callable[[_Shard, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `shard_fn` to each shard and the selected `repeat_fields` of its repeats."""
    if not 1 <= min_length <= 1000:
        raise ValueError("min_length must lie between 1 and 1000")
    n_shards = shard_count(texts, shard_bytes)
    skew_threshold = CROWDED
    sharded = texts.withColumn("shard", shard_by(n_shards, "id"))

    def emit_anchor_keys(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        keys = find_anchored_spans(Ragged.of_bytes(rows["text"]), min_length).keys
        return keys, np.ones(len(keys), np.int64)

    def build_requests(rows: pa.Table, responses: pa.Table) -> pa.Table:
        return _Shard(rows, responses, min_length, skew_threshold).parcels(
            rows["shard"][0].as_py(), n_shards
        )

    def find_repeats(requests: pa.Table) -> pa.Table:
        return _search_range(requests, min_length)

    def map_shard(rows: pa.Table, responses: pa.Table) -> pa.Table:
        return shard_fn(_Shard(rows, responses, min_length, skew_threshold), responses)

    repeat_schema = ", ".join(
        f"{name} array<bigint>" for name in ("repeats", *_REPEAT_FIELDS)
    )
    key_counts = aggregate_across_shards(
        sharded, n_shards, emit_anchor_keys, np.add.reduceat
    )
    repeats = (
        sharded.groupBy("shard")
        .cogroup(key_counts.groupBy("shard"))
        .applyInArrow(build_requests, f"{ROUTING_SCHEMA}, {DEFLATED_SCHEMA}")
        .groupBy("range")
        .applyInArrow(find_repeats, f"{ROUTING_SCHEMA}, {repeat_schema}")
        .select(*ROUTING_KEYS, "repeats", *repeat_fields)
    )
    all_responses = key_counts.unionByName(repeats, allowMissingColumns=True)
    return (
        sharded.groupBy("shard")
        .cogroup(all_responses.groupBy("shard"))
        .applyInArrow(map_shard, schema)
    )


def _search_range(requests: pa.Table, min_length: int) -> pa.Table:
    """Return one response per request with the maximal repeats found in its spans."""
    field_values, data = inflate(requests, len(_SPAN_FIELDS))
    span_fields = dict(zip(_SPAN_FIELDS, field_values))
    spans = Ragged(data, lengths_to_offsets(span_fields["size"]))

    # Deduplicate spans across shards, keeping the earliest occurrence.
    order = np.lexsort(
        (span_fields["first_start"], span_fields["first_id"], span_fields["key"])
    )
    encoded = spans.to_binary().take(order).dictionary_encode()
    distinct = Ragged.of_bytes(encoded.dictionary)
    codes = np.empty(len(order), np.int64)
    codes[order] = encoded.indices.to_numpy()
    first_idx = order[np.unique(codes[order], return_index=True)[1]]
    merged = {name: values[first_idx] for name, values in span_fields.items()}
    merged["copies"] = np.bincount(codes, span_fields["copies"]).astype(np.int64)

    key_offsets = run_offsets(merged["key"])
    results = []
    for key_slice in slice_by_size(np.diff(key_offsets), _SPANS_PER_BATCH):
        batch = slice(key_offsets[key_slice.start], key_offsets[key_slice.stop])
        fields = {name: values[batch] for name, values in merged.items()}
        results.append(_find_span_repeats(distinct.take(batch), fields, min_length))
    repeats = {
        name: np.concatenate([result[name] for result in results])
        for name in results[0]
    }

    counts = Ragged(
        repeats["repeats"][codes], lengths_to_offsets(requests["records"].to_numpy())
    )
    repeat_idx = concat_ranges(
        lengths_to_offsets(repeats["repeats"])[codes], counts.values
    )
    offsets = lengths_to_offsets(counts.values)[counts.offsets]
    return pa.table(
        {name: requests[name] for name in ROUTING_KEYS}
        | {"repeats": counts.to_lists()}
        | {
            name: Ragged(repeats[name][repeat_idx], offsets).to_lists()
            for name in _REPEAT_FIELDS
        }
    )


def _find_span_repeats(spans: Ragged, fields: Columns, min_length: int) -> Columns:
    """Return the number of `repeats` per span and the fields of each repeat, in span order."""
    # A span with a unique key can only repeat in full.
    key_counts = np.diff(run_offsets(fields["key"]))
    n_suffixes = np.where(
        np.repeat(key_counts, key_counts) > 1, spans.lengths - min_length + 1, 1
    )
    lengths, occurrences = maximal_repeats(
        spans, n_suffixes, fields["copies"] > 1, min_length
    )

    group_idx = parent_row_indices(occurrences.lengths)
    span_idx = np.searchsorted(spans.offsets, occurrences.values, "right") - 1
    offset = occurrences.values - spans.starts[span_idx]
    ids = fields["first_id"][span_idx]
    starts = fields["first_start"][span_idx] + offset
    first_idx = np.lexsort((starts, ids, group_idx))[occurrences.starts]
    order = np.argsort(span_idx, kind="stable")
    group_idx = group_idx[order]
    return {
        "repeats": np.bincount(span_idx, minlength=len(spans)),
        "offset": offset[order],
        "length": lengths[group_idx],
        "first_id": ids[first_idx][group_idx],
        "first_start": starts[first_idx][group_idx],
        "n_occurrences": occurrences.holding(fields["copies"][span_idx]).reduce(np.add)[
            group_idx
        ],
    }


def _get_sorted_texts(rows: pa.Table) -> tuple[np.ndarray, Ragged]:
    rows = rows.sort_by([("id", "ascending"), ("text", "ascending")])
    return rows["id"].to_numpy(), Ragged.of_bytes(rows["text"])


def _deduplicate_spans(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, Ragged]:
    """Dictionary-encode spans of `data`, returning their codes and the distinct spans."""
    chunks = [pa.array([], pa.binary()).dictionary_encode()]
    for batch in slice_by_size(sizes, _ITEMS_PER_BATCH):
        chunks.append(
            Ragged.cut(data, starts[batch], sizes[batch])
            .to_binary()
            .dictionary_encode()
        )
    encoded = pa.concat_arrays(chunks)
    return encoded.indices.to_numpy(), Ragged.of_bytes(encoded.dictionary)


def _remove_byte_ranges(texts: Ragged, removed: np.ndarray) -> dict:
    """Apply the `removed` mask and return each text's size, removed ranges and remaining bytes."""
    is_boundary = texts.borders()
    padded = np.pad(removed, 1)
    starts = texts.places(removed & (is_boundary[:-1] | ~padded[:-2]))
    ends = np.flatnonzero(removed & (is_boundary[1:] | ~padded[2:])) + 1
    doc_starts = np.repeat(texts.starts, starts.lengths)
    kept_lengths = texts.lengths - starts.holding(ends - starts.values).reduce(np.add)
    return {
        "n_bytes": texts.lengths,
        "removed": struct_lists(
            starts.offsets, start=starts.values - doc_starts, end=ends - doc_starts
        ),
        "kept": Ragged(
            texts.values[~removed], lengths_to_offsets(kept_lengths)
        ).to_binary(),
    }
