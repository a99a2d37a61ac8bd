"""Detect benchmark contamination in documents with size-partitioned MinHash containment search.

As in LSH Ensemble (Zhu et al., 2016), benchmark items are partitioned by size. Each partition's
upper size bound converts the containment threshold into a Jaccard threshold that MinHash can test.
A short item has low similarity to a long document, so each partition scans documents in overlapping
windows of twice its size bound. Candidate pairs are then verified on all shingles of both texts.
"""

from dataclasses import dataclass
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    inline,
    pmod,
    struct,
    xxhash64,
)

from flatmart.functions.columns import column
from flatmart.llm.support.arrays import (
    Ragged,
    mix64,
    lengths_to_offsets,
    parent_row_indices,
    concat_ranges,
)
from flatmart.llm.support.batches import map_slices
from flatmart.llm.support.bloom import BloomFilter, build_bloom_filter
from flatmart.llm.support.corpus import semi_join_keys, anti_join_keys, sanitize_text
from flatmart.llm.support.tables import store
from flatmart.llm.support.words import code_points, shingles, word_hashes
from flatmart.operators.joins import join_lookup

# Approximate number of candidate items verified against a document in one batch.
_ITEMS_PER_BATCH = 1000


@dataclass(frozen=True)
class ContainmentSettings:
    """Match threshold and recall settings for containment search.

    `threshold` is the minimum fraction of an item's distinct shingles that a document must contain.
    Each item requires as many of its `hashes` to match as possible (at least one) while keeping
    the false negative probability for a passage at the threshold below `miss_chance`.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    hashes: int = 64
    miss_chance: float = 1e-6

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or min(self.shingle_words, self.hashes) < 1:
            raise ValueError(
                "threshold must lie in (0, 1], and the counts must be positive"
            )


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    settings: ContainmentSettings = ContainmentSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the document id, `item_id` and exact `containment` of each document-item match.

    `items` must have `item_id` and `text` columns. Words are case-insensitive alphanumeric runs,
    so differences in punctuation or line breaks do not affect matching. Texts are not truncated.

    Null texts and texts without words never match, on either side. An item shorter than one shingle
    is too weak a signal, so it only matches a document consisting of exactly its words. Null ids
    are preserved. Each row is evaluated on its own text, and duplicate rows count once. The result
    is empty if either input is empty. Other columns are ignored.
    """
    matches = _find_matches(docs, items, settings, id_col, text_col)
    return matches.select(col("id").alias(id_col), "item_id", "containment")


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    settings: ContainmentSettings = ContainmentSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop rows flagged by `find_contamination`, keeping all columns and any clean duplicates."""
    contaminated_keys = (
        _find_matches(docs, items, settings, id_col, text_col).select("row").distinct()
    )
    return anti_join_keys(docs, _row_key(id_col, text_col), contaminated_keys)


def _row_key(id_col: str, text_col: str) -> Column:
    return xxhash64(column(id_col), column(text_col))


def _find_matches(
    docs: DataFrame,
    items: DataFrame,
    settings: ContainmentSettings,
    id_col: str,
    text_col: str,
) -> DataFrame:
    def select_with_row_key(df: DataFrame, id_name: str, text_name: str) -> DataFrame:
        return df.select(
            _row_key(id_name, text_name), column(id_name), sanitize_text(text_name)
        )

    texts = select_with_row_key(docs, id_col, text_col).toDF("row", "id", "text")
    items = select_with_row_key(items, "item_id", "text").toDF(
        "item", "item_id", "wanted"
    )
    items = store(items.distinct())
    candidates = store(_find_candidate_pairs(texts, items, settings))
    scored_pairs = _compute_containment(candidates, texts, items, settings)
    return scored_pairs.where(col("containment") >= settings.threshold)


def _compute_containment(
    candidates: DataFrame,
    texts: DataFrame,
    items: DataFrame,
    settings: ContainmentSettings,
) -> DataFrame:
    """Return `row`, `id`, `item_id` and the exact `containment` for each candidate pair.

    Items are batched so that a document containing a whole benchmark is not copied once per item.
    """

    def score_batches(batches: pa.StructArray) -> pa.Array:
        doc_texts, item_texts = batches.flatten()
        doc_shingles, item_shingles = (
            _shingles(arr, settings).tally()[0]
            for arr in (doc_texts, item_texts.flatten())
        )
        batch_offsets = lengths_to_offsets(item_texts.value_lengths().to_numpy())
        in_doc = np.concatenate(
            [*map(np.isin, item_shingles.merged(batch_offsets), doc_shingles)]
        )
        scores = (
            item_shingles.holding(in_doc).reduce(np.add, np.int64)
            / item_shingles.lengths
        )
        return Ragged(scores, batch_offsets).to_lists()

    num_batches = ceil(count("*") / _ITEMS_PER_BATCH).alias("lots")
    batch_counts = store(candidates.groupBy("row").agg(num_batches))
    candidate_docs = semi_join_keys(
        texts, col("row"), batch_counts.select("row")
    ).distinct()
    pairs_with_counts = join_lookup(candidates, batch_counts, ["row"])
    containment = map_slices(
        struct("text", "items.wanted"), score_batches, "array<double>"
    )
    return (
        join_lookup(pairs_with_counts, items, ["item"], keys_from=candidates)
        .groupBy("row", pmod("item", "lots"))
        .agg(collect_list(struct("item_id", "wanted")).alias("items"))
        .join(candidate_docs, "row")
        .select("row", "id", "items.item_id", containment.alias("containment"))
        .transform(store)
        .select("row", "id", inline(arrays_zip("item_id", "containment")))
    )


def _find_candidate_pairs(
    texts: DataFrame, items: DataFrame, settings: ContainmentSettings
) -> DataFrame:
    """Return the (`row`, `item`) pairs that have the required number of matching hashes."""
    sketch_schema = "struct<bound: bigint, needed: bigint, keys: array<bigint>>"
    sketch = map_slices(
        col("wanted"), lambda batch: _sketch_items(batch, settings), sketch_schema
    )
    index = store(
        items.select("item", sketch.alias("sketch")).select(
            "item", "sketch.bound", "sketch.needed", explode("sketch.keys").alias("key")
        )
    )
    # Size bounds are powers of two, so there are only a few to collect.
    size_bounds = sorted(
        row.bound for row in index.select("bound").distinct().collect()
    )
    bloom_filter = build_bloom_filter(index.select("key"))

    def compute_probe_keys(batch: pa.Array) -> pa.Array:
        return _window_keys(
            _shingles(batch, settings), size_bounds, bloom_filter, settings
        ).to_lists()

    keys = map_slices(col("text"), compute_probe_keys, "array<bigint>")
    hits = store(
        texts.select("row", explode_outer(keys).alias("key")).dropna().distinct()
    )
    return (
        join_lookup(hits, index, ["key"])
        .groupBy("row", "item", "needed")
        .count()
        .where("count >= needed")
        .select("row", "item")
    )


def _shingles(texts: pa.Array, settings: ContainmentSettings) -> Ragged:
    return shingles(
        word_hashes(code_points(texts), skip_punctuation=True), settings.shingle_words
    )


def _multipliers(settings: ContainmentSettings) -> np.ndarray:
    """Return odd multipliers, each defining a permutation of the shingle hashes."""
    return mix64(np.arange(1, settings.hashes + 1, dtype=np.uint64)) | 1


def _sketch_items(texts: pa.Array, settings: ContainmentSettings) -> pa.StructArray:
    """Compute each item's partition size bound, required match count and MinHash keys."""
    item_shingles = _shingles(texts, settings)
    size_bounds = 1 << np.ceil(np.log2(np.maximum(item_shingles.lengths, 1))).astype(
        np.int64
    )
    sizes = item_shingles.tally()[0].lengths
    min_similarities = (
        settings.threshold
        * sizes
        / (2 * size_bounds + (1 - settings.threshold) * sizes)
    )
    min_matches = [
        _min_hash_matches(similarity, settings)
        for similarity in min_similarities.tolist()
    ]

    min_hashes = [
        item_shingles.holding(item_shingles.values * m).reduce(np.minimum)
        for m in _multipliers(settings)
    ]
    keys = mix64(np.array(min_hashes) + size_bounds.view(np.uint64)).T[sizes > 0]
    key_lists = Ragged(
        keys.ravel(), lengths_to_offsets((sizes > 0) * settings.hashes)
    ).to_lists()
    return pa.StructArray.from_arrays(
        [size_bounds, min_matches, key_lists], ["bound", "needed", "keys"]
    )


def _min_hash_matches(similarity: float, settings: ContainmentSettings) -> int:
    n = settings.hashes
    binomial_pmf = (
        comb(n, k) * similarity**k * (1 - similarity) ** (n - k) for k in range(n)
    )
    return max(1, sum(cdf <= settings.miss_chance for cdf in accumulate(binomial_pmf)))


def _window_keys(
    doc_shingles: Ragged,
    size_bounds: list[int],
    bloom_filter: BloomFilter,
    settings: ContainmentSettings,
) -> Ragged:
    """Return each document's distinct window keys that pass the Bloom filter of item keys.

    A window spans two adjacent blocks, each as long as the size bound, so it fully contains any
    passage within that bound that starts in the first block. MinHash values are computed for the
    smallest blocks and then merged.
    """
    block_size = min(size_bounds, default=1)
    block_counts = -(-doc_shingles.lengths // block_size)
    doc_idx = parent_row_indices(block_counts)
    block_starts = concat_ranges(0, block_counts) * block_size
    positions = (
        doc_shingles.starts[doc_idx] + block_starts + np.arange(block_size)[:, None]
    )
    blocks = doc_shingles.values[
        np.minimum(positions, doc_shingles.offsets[doc_idx + 1] - 1)
    ]

    levels = []
    for level in range((max(size_bounds, default=0) // block_size).bit_length()):
        bound = block_size << level
        next_blocks = np.arange(len(doc_idx)) + (np.diff(doc_idx, append=-1) == 0)
        even_blocks = np.flatnonzero(block_starts % (2 * bound) == 0)
        levels.append((bound, doc_idx, next_blocks, even_blocks))
        doc_idx = doc_idx[even_blocks]
        block_starts = block_starts[even_blocks]

    key_doc_idx = [np.empty(0, np.int64)]
    keys = [np.empty(0, np.uint64)]
    for multiplier in _multipliers(settings):
        block_minima = (blocks * multiplier).min(axis=0)
        for bound, doc_idx, next_blocks, even_blocks in levels:
            window_minima = np.minimum(block_minima, block_minima[next_blocks])
            if bound in size_bounds:
                window_keys = mix64(window_minima + bound)
                is_hit = bloom_filter.may_hold(window_keys)
                key_doc_idx.append(doc_idx[is_hit])
                keys.append(window_keys[is_hit])
            block_minima = window_minima[even_blocks]

    key_doc_idx = np.concatenate(key_doc_idx)
    keys = np.concatenate(keys)
    doc_offsets = lengths_to_offsets(
        np.bincount(key_doc_idx, minlength=len(doc_shingles))
    )
    return Ragged(keys[np.argsort(key_doc_idx)], doc_offsets).tally()[0]
