from math import inf, nan

import numpy as np
import pytest
from pyspark.sql.functions import lit

from flatmart.llm import queries
from flatmart.llm.cap_filters import CapFilters, find_directions_above_threshold
from flatmart.llm.embedding_duplicates import cluster_embeddings
from tests.llm.corpora import CONFLICTING_COLUMNS, connected_components, read_table_rows


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalize_vectors(
        noise - vectors * (noise * vectors).sum(axis=-1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_duplicates(rows: list[tuple]) -> dict[int, tuple]:
    arrays = {vec_id: np.array(vector or [], float) for vec_id, vector in rows}
    valid_ids = [
        vec_id
        for vec_id, array in arrays.items()
        if np.isfinite(array).all() and array.any()
    ]
    vectors = normalize_vectors(np.array([arrays[vec_id] for vec_id in valid_ids]))
    adjacency = (vectors @ vectors.T >= 0.9) & ~np.eye(len(valid_ids), dtype=bool)
    roots = connected_components(
        arrays, ((valid_ids[i], valid_ids[j]) for i, j in zip(*np.nonzero(adjacency)))
    )
    link_counts = dict(zip(valid_ids, adjacency.sum(axis=1).tolist()))
    return {
        vec_id: (link_counts.get(vec_id, 0), root, vec_id == root)
        for vec_id, root in roots.items()
    }


def make_embeddings_df(spark, rows):
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    return df.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMNS, "vector", "n_links"], lit("extra"))
    )


def collect_by_id(result) -> dict[int, tuple]:
    rows = result.collect()
    assert result.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1:] for row in rows}


def test_list_decoding_finds_exactly_the_directions_above_threshold():
    scores = list(np.random.default_rng(0).standard_normal((3, 20, 12)))
    sums = (
        scores[0][:, :, None, None]
        + scores[1][:, None, :, None]
        + scores[2][:, None, None, :]
    )
    expected = np.nonzero(sums.reshape(20, -1) > 4)
    assert len(expected[0]) > 50
    np.testing.assert_array_equal(find_directions_above_threshold(scores, 4), expected)


@pytest.mark.parametrize("dimensions", [2, 64, 768])
def test_pairs_at_similarity_threshold_share_a_filter(dimensions):
    rng = np.random.default_rng(1)
    decoder = CapFilters().decoder(dimensions)
    vectors = normalize_vectors(rng.standard_normal((2000, dimensions)))
    filter_pairs = zip(
        decoder.decode(vectors),
        decoder.decode(make_vectors_at_cosine(vectors, 0.9, rng)),
    )
    assert (
        np.mean([len(np.intersect1d(left, right)) > 0 for left, right in filter_pairs])
        > 0.99
    )


def test_sample_embedding_clusters_match_brute_force(spark, messy_dir):
    expected = brute_force_duplicates(
        read_table_rows(messy_dir, "embeddings", "vec_id", "embedding")
    )
    assert (
        collect_by_id(queries.near_duplicate_embeddings(spark, messy_dir)) == expected
    )


def test_links_are_counted_once_across_cliques_tiles_and_filters(spark, no_broadcast):
    rng = np.random.default_rng(2)
    base_vectors = normalize_vectors(rng.standard_normal((100, 32)))
    clusters = [
        make_vectors_at_cosine(
            np.tile(base_vectors[center_index], (size, 1)), cosine, rng
        )
        for center_index, size, cosine in [
            (0, 150, 0.995),
            (0, 20, 0.91),
            (1, 40, 0.95),
            (2, 60, 1.0),
        ]
    ]
    chain = [base_vectors[3]]
    for _ in range(15):
        chain.append(make_vectors_at_cosine(chain[-1], 0.93, rng))
    vectors = np.concatenate(
        [
            base_vectors,
            *clusters,
            chain,
            make_vectors_at_cosine(base_vectors[10:30], 0.8999, rng),
        ]
    )
    rows = list(enumerate((vectors * rng.uniform(0.1, 9, (len(vectors), 1))).tolist()))

    high_recall_filters = CapFilters(codes=64)
    result = cluster_embeddings(
        make_embeddings_df(spark, rows), filters=high_recall_filters, block_rows=32
    )
    assert collect_by_id(result) == brute_force_duplicates(rows)


def test_invalid_vectors_have_no_links_and_extreme_magnitudes_match_by_direction(spark):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, nan], [inf, 1.0]] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1e300, 2e300]),
        (21, [1e-300, 2e-300]),
        (22, [1.0, 2.0]),
        (22, [1.0, 2.0]),
        (23, [1.0, 2.0, 0.0]),
        (24, [-1.0, -2.0]),
        (None, [1.0, 2.0]),
    ]
    expected = {vec_id: (0, vec_id, True) for vec_id, _ in rows if vec_id is not None}
    expected |= {vec_id: (2, 20, vec_id == 20) for vec_id in (20, 21, 22)}
    assert (
        collect_by_id(cluster_embeddings(make_embeddings_df(spark, rows))) == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_by_id(cluster_embeddings(make_embeddings_df(spark, []))) == {}
