"""Find near-duplicate documents with DartMinHash LSH banding and exact similarity verification.

Each document is a multiset of word shingles. Two documents are linked if their weighted Jaccard
similarity meets the threshold, and clusters are the resulting connected components. Buckets are
never truncated or exploded into all pairs:

1. Deduplicate exact copies, keeping one representative.
2. Compare each bucket's members with its leader, the member with the most collisions overall.
3. In buckets that still span multiple clusters, prune members that share too few shingles with
   other clusters to be linked, such as those with only one passage in common.
4. Compare the remaining members across clusters in bounded-size tiles.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    first,
    min_by,
    octet_length,
    sha2,
    struct,
    unhex,
)

from flatmart.functions.columns import column, quoted
from flatmart.llm.dart_minhash import compute_signatures
from flatmart.llm.support.arrays import (
    GOLDEN_RATIO_64,
    Ragged,
    mix64,
    parent_row_indices,
    concat_ranges,
    run_offsets,
)
from flatmart.llm.support.batches import iter_row_slices, map_slices
from flatmart.llm.support.buckets import (
    compare_in_tiles,
    tile_pair_mask,
    find_shared_buckets,
)
from flatmart.llm.support.components import (
    connected_components,
    local_connected_components,
    relabel,
)
from flatmart.llm.support.corpus import (
    select_with_id,
    semi_join_keys,
    anti_join_keys,
    sanitize_text,
)
from flatmart.llm.support.shards import (
    SHARD_BYTES,
    aggregate_across_shards,
    shard_by,
    shard_count,
    lookup_totals,
)
from flatmart.llm.support.tables import store
from flatmart.llm.support.words import (
    code_points,
    intersection_sizes,
    shingles,
    word_hashes,
)
from flatmart.operators.joins import join_lookup

# Per-document overhead added to its byte size in a block, which caps the documents per tile.
_DOCUMENT_LOAD = 2048
_MATRIX_COLUMNS = 2048
_MULTIPLE_CLUSTERS = np.iinfo(np.int64).max


@dataclass(frozen=True)
class MinHashSettings:
    """Similarity threshold and LSH settings for near-duplicate detection.

    A pair with similarity s shares no bucket with probability (1 - s ** band_rows) ** bands: by
    default 1 in 20,000 at the threshold, and 1 in 5 billion at 0.9. `block_bytes` limits the amount
    of text per tile and does not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_rows: int = 5
    block_bytes: int = 1 << 20

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_rows) < 1
        ):
            raise ValueError(
                "threshold must lie in (0, 1], and the counts must be positive"
            )


def find_duplicate_clusters(
    docs: DataFrame,
    settings: MinHashSettings = MinHashSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each id with its cluster's smallest id (`class_id`) and whether they match (`kept`).

    Words are split on whitespace and compared case-insensitively. Texts are not truncated, and a
    text shorter than one shingle counts as a single shingle. Null text is treated as empty, and
    texts without words only match exact duplicates. Duplicate ids are collapsed to the text with
    the lowest SHA-256. Rows with a null id are dropped, empty input gives an empty result, and
    other columns are ignored.
    """
    clusters = _assign_clusters(
        select_with_id(docs, id_col, text=sanitize_text(text_col)), settings
    )
    is_representative = col("id") == col("class_id")
    return clusters.select(
        col("id").alias(id_col), "class_id", is_representative.alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: MinHashSettings = MinHashSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one full row per cluster from `find_duplicate_clusters`, plus rows with a null id."""
    clusters = store(
        _assign_clusters(
            select_with_id(docs, id_col, text=sanitize_text(text_col)), settings
        )
    )
    join_key = column(id_col).cast("bigint")
    unique_docs = anti_join_keys(
        docs, join_key, clusters.where("id != class_id OR rows > 1").select("id")
    )
    duplicate_ids = clusters.where("id = class_id AND rows > 1").select("id")
    if duplicate_ids.isEmpty():
        return unique_docs
    row = min_by(struct(*map(quoted, docs.columns)), _digest(sanitize_text(text_col)))
    deduplicated = (
        semi_join_keys(docs, join_key, duplicate_ids)
        .groupBy(join_key.alias("id"))
        .agg(row.alias("row"))
    )
    return unique_docs.union(deduplicated.select("row.*"))


def _assign_clusters(texts: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Return each `id` with its cluster id (`class_id`) and input row count (`rows`)."""
    band_keys = map_slices(
        col("text"), lambda batch: _band_keys(batch, settings), "array<bigint>"
    )
    hashed_docs = store(
        texts.select(
            "id", _digest(col("text")).alias("digest"), band_keys.alias("buckets")
        )
        .groupBy("id")
        .agg(F.min(struct("digest", "buckets")).alias("text"), count("*").alias("rows"))
        .select("id", "text.*", "rows")
    )
    distinct_docs = store(
        hashed_docs.groupBy("digest").agg(
            F.min("id").alias("id"), first("buckets").alias("buckets")
        )
    )
    non_leaders = store(_get_non_leader_members(distinct_docs))
    candidate_ids = non_leaders.select(explode(array("id", "leader"))).distinct()
    candidates = store(
        semi_join_keys(texts, col("id"), candidate_ids)
        .groupBy("id")
        .agg(min_by("text", _digest(col("text"))).alias("text"))
    )

    leader_clusters = connected_components(
        _link_to_leaders(non_leaders, candidates, settings)
    )
    representatives = distinct_docs.select("digest", col("id").alias("class_id"))
    members = join_lookup(hashed_docs, representatives, ["digest"])
    members = relabel(
        members.select("id", "class_id", "rows"), "class_id", leader_clusters
    )
    unresolved = _find_unresolved_members(
        non_leaders, leader_clusters, candidates, settings
    )
    if unresolved.isEmpty():
        return members
    merged_clusters = connected_components(
        _find_cross_cluster_links(unresolved, candidates, settings)
    )
    return relabel(members, "class_id", merged_clusters)


def _get_non_leader_members(distinct_docs: DataFrame) -> DataFrame:
    """Return `bucket`, `id` and the bucket's `leader` for every member except the leader."""
    colliding_docs = store(find_shared_buckets(distinct_docs))
    members = colliding_docs.select("id", "company", explode("buckets").alias("bucket"))
    leader_id = min_by("id", struct(-col("company"), "id"))
    leaders = store(members.groupBy("bucket").agg(leader_id.alias("leader")))
    return join_lookup(members.drop("company"), leaders, ["bucket"]).where(
        "id != leader"
    )


def _link_to_leaders(
    non_leaders: DataFrame, candidates: DataFrame, settings: MinHashSettings
) -> DataFrame:
    def jaccard_similarity(batch: pa.StructArray) -> pa.Array:
        left, right = (_expand_multisets(texts, settings) for texts in batch.flatten())
        overlap = intersection_sizes(left, right)
        return pa.array(overlap / (left.lengths + right.lengths - overlap))

    pairs = non_leaders.select("id", "leader").distinct().join(candidates, "id")
    text_pairs = join_lookup(
        pairs, candidates.toDF("leader", "other"), ["leader"], keys_from=non_leaders
    )
    score = map_slices(struct("text", "other"), jaccard_similarity, "double")
    return text_pairs.where(score >= settings.threshold).select("id", "leader")


def _find_unresolved_members(
    non_leaders: DataFrame,
    clusters: DataFrame,
    candidates: DataFrame,
    settings: MinHashSettings,
) -> DataFrame:
    """Return `bucket`, `id` and cluster id (`party`) of non-leaders that may link two clusters."""
    unlabelled = non_leaders.select("bucket", "id", col("id").alias("party"))
    members = _filter_mixed_buckets(store(relabel(unlabelled, "party", clusters)))
    if members.isEmpty():
        return members
    texts = candidates.join(members.select("id", "party").distinct(), "id")
    overlapping_ids = _filter_by_shared_shingles(
        texts, shard_count(candidates, SHARD_BYTES), settings
    )
    return _filter_mixed_buckets(
        semi_join_keys(members.drop("first"), col("id"), overlapping_ids)
    )


def _filter_mixed_buckets(members: DataFrame) -> DataFrame:
    """Keep members of buckets spanning multiple clusters, adding the bucket's min id as `first`."""
    is_mixed = (F.min("party") != F.max("party")).alias("mixed")
    mixed_buckets = (
        members.groupBy("bucket")
        .agg(F.min("id").alias("first"), is_mixed)
        .where("mixed")
    )
    return store(join_lookup(members, store(mixed_buckets.drop("mixed")), ["bucket"]))


def _filter_by_shared_shingles(
    texts: DataFrame, num_shards: int, settings: MinHashSettings
) -> DataFrame:
    """Return ids whose fraction of shingles shared with other clusters meets the threshold."""

    def extract_shingles(shard: pa.Table) -> Ragged:
        return _expand_multisets(shard["text"].combine_chunks(), settings)

    def map_shingles_to_clusters(shard: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        elements = extract_shingles(shard)
        return elements.values, np.repeat(shard["party"].to_numpy(), elements.lengths)

    def reduce_cluster_ids(cluster_ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        min_ids = np.minimum.reduceat(cluster_ids, starts)
        return np.where(
            min_ids == np.maximum.reduceat(cluster_ids, starts),
            min_ids,
            _MULTIPLE_CLUSTERS,
        )

    def filter_shard(shard: pa.Table, shard_totals: pa.Table) -> pa.Table:
        elements = extract_shingles(shard)
        shared = elements.places(
            lookup_totals(elements.values, shard_totals) == _MULTIPLE_CLUSTERS
        )
        return shard.select(["id"]).filter(
            shared.lengths / elements.lengths >= settings.threshold
        )

    sharded = texts.withColumn("shard", shard_by(num_shards, "id"))
    totals = aggregate_across_shards(
        sharded, num_shards, map_shingles_to_clusters, reduce_cluster_ids
    )
    return (
        sharded.groupBy("shard")
        .cogroup(totals.groupBy("shard"))
        .applyInArrow(filter_shard, "id long")
    )


def _find_cross_cluster_links(
    members: DataFrame, candidates: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Find links between clusters, merging overlapping buckets so each pair is compared once."""

    def compare_tiles(rows: pa.Table, tiles: list[slice]) -> Iterator[pa.RecordBatch]:
        for tile in map(rows.__getitem__, tiles):
            elements = _expand_multisets(tile["text"].combine_chunks(), settings)
            overlap = _overlap_matrix(elements)
            similarity = overlap / (
                elements.lengths[:, None] + elements.lengths - overlap
            )
            left, right = np.nonzero(
                (similarity >= settings.threshold) & tile_pair_mask(tile)
            )
            cluster_ids, node_idx = np.unique(
                tile["party"].to_numpy(), return_inverse=True
            )
            roots = cluster_ids[
                local_connected_components(
                    len(cluster_ids), node_idx[left], node_idx[right]
                )
            ]
            yield pa.record_batch({"party": cluster_ids, "root": roots})

    merged_buckets = connected_components(members.select("id", "first"))
    load = (octet_length("text") + _DOCUMENT_LOAD).alias("load")
    documents = (
        members.select("id", "party")
        .distinct()
        .join(candidates.select("id", load), "id")
    )
    bucketed = store(
        relabel(documents.withColumn("bucket", col("id")), "bucket", merged_buckets)
    )
    output_schema = "party bigint, root bigint"
    return compare_in_tiles(
        bucketed, candidates, settings.block_bytes, compare_tiles, output_schema
    )


def _digest(text: Column) -> Column:
    return unhex(sha2(text, 256))


def _count_shingles(
    texts: pa.Array, settings: MinHashSettings
) -> tuple[Ragged, np.ndarray]:
    return shingles(word_hashes(code_points(texts)), settings.shingle_words).tally()


def _band_keys(texts: pa.Array, settings: MinHashSettings) -> pa.ListArray:
    distinct, counts = _count_shingles(texts, settings)
    signatures = compute_signatures(
        distinct, counts, settings.bands * settings.band_rows
    )
    keys = signatures.reshape(-1, settings.band_rows).sum(axis=1)
    bands = Ragged(keys, np.arange(len(texts) + 1) * settings.bands)
    return bands.where(np.repeat(distinct.lengths > 0, settings.bands)).to_lists()


def _expand_multisets(texts: pa.Array, settings: MinHashSettings) -> Ragged:
    """Hash each shingle with its occurrence number so multiset overlap becomes set intersection."""
    parts = []
    for row_slice in iter_row_slices(texts):
        distinct, counts = _count_shingles(texts[row_slice], settings)
        occurrences = (
            np.repeat(distinct.values, counts)
            + concat_ranges(0, counts).view(np.uint64) * GOLDEN_RATIO_64
        )
        parts.append(
            Ragged(mix64(occurrences), np.append(0, counts.cumsum())).merged(
                distinct.offsets
            )
        )
    return Ragged.stacked(parts)


def _overlap_matrix(sets: Ragged) -> np.ndarray:
    """Compute pairwise set intersection sizes as a product of incidence matrices."""
    order = np.argsort(sets.values)
    inverted_index = Ragged(
        parent_row_indices(sets.lengths)[order], run_offsets(sets.values[order])
    )
    shared_idx = np.flatnonzero(inverted_index.lengths > 1)
    overlap = np.zeros((len(sets), len(sets)))
    for start in range(0, len(shared_idx), _MATRIX_COLUMNS):
        batch = inverted_index.take(shared_idx[start : start + _MATRIX_COLUMNS])
        incidence = np.zeros((len(batch), len(sets)), np.float32)
        incidence[parent_row_indices(batch.lengths), batch.values] = 1
        overlap += incidence.T @ incidence
    return overlap
