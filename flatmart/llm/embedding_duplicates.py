"""Find near-duplicate embeddings with spherical-cap filters and exact cosine verification.

Vectors that pass the same filter are compared in bounded-size tiles, and each pair is counted only
in its first shared filter. Links are never materialized: tiles emit counts and connectivity.
Vectors within half the threshold angle of a pivot form a clique, whose links are counted without
pairwise comparison, so even a very large group of duplicates takes linear time.
"""

from collections.abc import Iterator
from math import acos, cos

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, min_by, struct, when, xxhash64

from flatmart.functions.columns import column
from flatmart.llm.cap_filters import CapFilters, ListDecoder
from flatmart.llm.support.arrays import Ragged, parent_row_indices
from flatmart.llm.support.batches import map_slices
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
from flatmart.llm.support.corpus import select_with_id
from flatmart.llm.support.tables import store
from flatmart.operators.joins import join_lookup
from flatmart.runtime.sizing import repartition_to_cores

# Well above the rounding error of a cosine, so every pair in a clique is guaranteed to be linked.
_CLIQUE_MARGIN = 1e-12


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.9,
    filters: CapFilters = CapFilters(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    block_rows: int = 512,
) -> DataFrame:
    """Cluster vectors by linking pairs with double-precision cosine similarity >= `threshold`.

    Returns one row per id with its link count (`n_links`), the smallest id in its connected
    component (`component_id`) and whether it is that id (`kept`). There are no false positives.
    `filters` controls recall, and its defaults suit thresholds of 0.9 and above. `block_rows`
    limits the tile size and does not affect the result.

    Null, empty and zero vectors, and those with null or non-finite components, have no links.
    Vectors of different dimensions are never linked. Duplicate ids are collapsed to the row with
    the greatest vector. Rows with a null id are dropped, empty input gives an empty result, and
    other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must lie in (0, 1]")
    vectors = repartition_to_cores(
        select_with_id(embeddings, id_col, vector=column(vector_col))
    )
    bucketed = store(
        vectors.withColumn("buckets", _matching_filter_keys(col("vector"), filters))
        .groupBy("id")
        .agg(F.max(struct("vector", "buckets")).alias("one"))
        .select("id", "one.*")
    )
    candidates = store(
        find_shared_buckets(bucketed).join(bucketed.select("id", "vector"), "id")
    )
    cliques = store(_assign_cliques(candidates, threshold))

    members = cliques.select("id", "party", explode("buckets").alias("bucket"))
    tile_links = compare_in_tiles(
        members.withColumn("load", lit(1)),
        candidates.select("id", "vector", "buckets"),
        block_rows,
        lambda rows, tiles: _find_tile_links(rows, tiles, threshold),
        "id bigint, root bigint, n_links bigint",
    )
    clique_sizes = store(cliques.groupBy("party").count().where("count > 1"))
    clique_links = join_lookup(cliques, clique_sizes, ["party"]).select(
        "id", "party", col("count") - 1
    )
    links = store(tile_links.union(clique_links))

    link_counts = (
        links.select("id", "n_links")
        .union(bucketed.select("id", lit(0)))
        .groupBy("id")
        .agg(F.sum("n_links").alias("n_links"))
        .withColumn("component_id", col("id"))
    )
    components = connected_components(links.select("id", "root"))
    ids = bucketed.select(col("id").alias("component_id"))
    return relabel(link_counts, "component_id", components, keys_from=ids).select(
        col("id").alias(id_col),
        "n_links",
        "component_id",
        (col("id") == col("component_id")).alias("kept"),
    )


def _matching_filter_keys(vector: Column, filters: CapFilters) -> Column:
    decoder_cache: dict[int, ListDecoder] = {}

    def decode(batch: pa.Array) -> pa.Array:
        unit_vectors = _normalize_vectors(batch)
        order = np.argsort(unit_vectors.lengths, kind="stable")
        parts = []
        for dim, count in zip(*np.unique(unit_vectors.lengths, return_counts=True)):
            if dim == 0:
                parts.append(
                    Ragged(np.empty(0, np.uint64), np.zeros(count + 1, np.int64))
                )
                continue
            if dim not in decoder_cache:
                decoder_cache.clear()
                decoder_cache[dim] = filters.decoder(int(dim))
            matrix = unit_vectors.take(unit_vectors.lengths == dim).values.reshape(
                count, dim
            )
            parts.append(decoder_cache[dim].decode(matrix))
        return Ragged.stacked(parts).take(np.argsort(order)).to_lists()

    return map_slices(vector, decode, "array<bigint>")


def _assign_cliques(candidates: DataFrame, threshold: float) -> DataFrame:
    """Return `id`, `buckets` and a clique id, `party`: the pivot's id if close enough, else `id`.

    One pivot is sampled per `busiest` filter, so it is likely to come from a large duplicate group.
    """

    def cosine_similarity(pairs: pa.StructArray) -> pa.Array:
        left, right = map(_normalize_vectors, pairs.flatten())
        return pa.array(left.holding(left.values * right.values).reduce(np.add))

    sampled_pivot = min_by(struct("id", "vector"), xxhash64("id"))
    pivots = store(candidates.groupBy("busiest").agg(sampled_pivot.alias("pivot")))
    vector_pair = struct("vector", col("pivot.vector").alias("other"))
    is_near_pivot = (
        map_slices(vector_pair, cosine_similarity, "double")
        >= cos(acos(threshold) / 2) + _CLIQUE_MARGIN
    )
    clique_id = when(is_near_pivot, col("pivot.id")).otherwise(col("id"))
    return join_lookup(candidates, pivots, ["busiest"]).select(
        "id", "buckets", clique_id.alias("party")
    )


def _find_tile_links(
    rows: pa.Table, tiles: list[slice], threshold: float
) -> Iterator[pa.RecordBatch]:
    """Yield the link count and local component root of each row with links assigned to its tile."""
    unit_vectors = _normalize_vectors(rows["vector"])
    ids = rows["id"].to_numpy()
    for tile in tiles:
        num_rows = tile.stop - tile.start
        start = unit_vectors.offsets[tile.start]
        end = unit_vectors.offsets[tile.stop]
        matrix = unit_vectors.values[start:end].reshape(num_rows, -1)
        is_similar = matrix @ matrix.T >= threshold
        if np.count_nonzero(is_similar) == np.count_nonzero(is_similar.diagonal()):
            continue
        adjacency = (
            is_similar
            & tile_pair_mask(rows[tile])
            & ~_shares_earlier_filter(rows[tile])
        )
        if adjacency.any():
            roots = ids[tile][
                local_connected_components(num_rows, *np.nonzero(adjacency))
            ]
            result = {"id": ids[tile], "root": roots, "n_links": adjacency.sum(axis=1)}
            yield pa.record_batch(result).filter(adjacency.any(axis=1))


def _shares_earlier_filter(tile: pa.Table) -> np.ndarray:
    """Return a mask of the pairs that also share a filter with a lower key than the tile's."""
    filter_keys = Ragged.of_lists(tile["buckets"])
    earlier_keys = filter_keys.where(filter_keys.values < tile["bucket"][0].as_py())
    unique_keys, column_idx = np.unique(earlier_keys.values, return_inverse=True)
    incidence = np.zeros((len(tile), len(unique_keys)), np.float32)
    incidence[parent_row_indices(earlier_keys.lengths), column_idx] = 1
    return incidence @ incidence.T > 0


def _normalize_vectors(array: pa.Array | pa.ChunkedArray) -> Ragged:
    """L2-normalize vectors in double precision. Null, zero and non-finite vectors become empty."""
    raw = Ragged.of_lists(array)
    values = raw.values.astype(np.float64)
    max_abs = raw.holding(np.abs(values)).reduce(np.maximum)
    vectors = raw.holding(values).where(
        np.repeat(np.isfinite(max_abs) & (max_abs > 0), raw.lengths)
    )
    # Scaling by a power of two avoids overflow and underflow when squaring, with no precision loss.
    scaled = np.ldexp(vectors.values, np.repeat(-np.frexp(max_abs)[1], vectors.lengths))
    norms = np.sqrt(vectors.holding(scaled**2).reduce(np.add))
    return vectors.holding(scaled / np.repeat(norms, vectors.lengths))
