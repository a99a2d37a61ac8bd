"""Connected components by iterative graph contraction, in a logarithmic number of steps."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, when, xxhash64

from flatmart.llm.support.tables import store
from flatmart.operators.joins import join_lookup
from flatmart.runtime.scratch import materialize

_LINKS_PER_BATCH = 1_000_000

# Number of initial steps that rank nodes by id, which gives duplicate clusters their final labels.
# Id ordering converges slowly on long chains, so later steps use a pseudorandom ranking.
_ID_ORDERED_STEPS = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `id` and `component` (the smallest reachable id) for each node linked to another.

    `edges` has two bigint columns. Each step merges nearby nodes and materialises the contracted
    graph. Merge targets are chosen by aggregation, so high-degree nodes do not overload a task.
    """
    edges = store(edges.toDF("a", "b")).where("a != b")
    mappings: list[DataFrame] = []
    while not edges.isEmpty():
        star_edges = materialize(
            edges.mapInArrow(_contract_local_links, "a bigint, b bigint")
        )
        mappings.append(_merge_neighbours(star_edges, step=len(mappings)))
        relabelled = relabel(
            relabel(star_edges, "a", mappings[-1]),
            "b",
            mappings[-1],
            keys_from=star_edges,
        )
        edges = store(relabelled.where("a != b"))
    if not mappings:
        return edges.toDF("id", "component")

    labels = mappings[-1]
    for mapping in reversed(mappings[:-1]):
        labels = store(relabel(mapping, "component", labels))
    if len(mappings) <= _ID_ORDERED_STEPS:
        return labels
    min_ids = store(labels.groupBy("component").agg(F.min("id").alias("smallest")))
    return store(relabel(labels, "component", min_ids))


def relabel(
    df: DataFrame, col_name: str, mapping: DataFrame, keys_from: DataFrame | None = None
) -> DataFrame:
    """Remap `col_name` using an (old, new) lookup table, leaving unmatched values unchanged."""
    joined = join_lookup(
        df, mapping.toDF(col_name, "_label"), [col_name], "left", keys_from=keys_from
    )
    return joined.withColumn(col_name, coalesce("_label", col_name)).select(*df.columns)


def local_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node from 0 to `num_nodes - 1` with the smallest node in its component."""
    parent = np.arange(num_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        unmerged = parent[src] != parent[dst]
        src = parent[src[unmerged]]
        dst = parent[dst[unmerged]]
    return parent


def _merge_neighbours(edges: DataFrame, step: int) -> DataFrame:
    """Map each node to its lowest-ranked neighbour, or to that neighbour's if it ranks lower."""

    def node_rank(col_name: str) -> Column:
        return (
            col(col_name) if step < _ID_ORDERED_STEPS else xxhash64(lit(step), col_name)
        )

    symmetric_edges = edges.union(edges.select("b", "a"))
    min_neighbours = store(
        symmetric_edges.groupBy("a").agg(min_by("b", node_rank("b")).alias("b"))
    )
    two_hop_paths = join_lookup(min_neighbours, min_neighbours.toDF("b", "c"), ["b"])
    label = when(node_rank("b") < node_rank("c"), col("b")).otherwise(col("c"))
    return store(two_hop_paths.select(col("a").alias("id"), label.alias("component")))


def _contract_local_links(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with edges from each node to its local component's minimum id."""

    def build_star_edges(buffered: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = np.concatenate(
            [batch[name].to_numpy() for name in "ab" for batch in buffered]
        )
        ids, node_indices = np.unique(endpoints, return_inverse=True)
        roots = ids[local_connected_components(len(ids), *np.split(node_indices, 2))]
        return pa.record_batch({"a": ids[ids != roots], "b": roots[ids != roots]})

    buffered, num_rows = [], 0
    for batch in batches:
        buffered.append(batch)
        num_rows += len(batch)
        if num_rows >= _LINKS_PER_BATCH:
            yield build_star_edges(buffered)
            buffered, num_rows = [], 0
    if buffered:
        yield build_star_edges(buffered)
