"""Tests for embedding deduplication against a brute-force pairwise comparison."""

import math

import numpy as np

from peakcast.llm import queries
from peakcast.llm.embedding_dedup import IndexSettings, find_embedding_duplicates
from peakcast.llm.quantizer import Quantizer
from tests.llm.corpus import normalize_rows, sample_rows
from tests.llm.graphs import find_component_roots
from tests.support import create_df, collect_sorted

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    ids, vectors, labels = map(np.array, zip(*rows))
    adjacency = (
        (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(ids), dtype=bool)
    )
    roots = find_component_roots(ids[np.argwhere(adjacency)].tolist())
    return [
        (n, degree, roots.get(n, n), roots.get(n, n) == n)
        for n, degree in zip(ids.tolist(), adjacency.sum(1).tolist())
    ]


def make_clustered_vectors(dimension: int) -> list[tuple]:
    """Generate vectors with a third in one cluster, and noise that puts typical pairs at the similarity threshold."""
    rng = np.random.default_rng(0)
    centroids = l2_normalize(rng.normal(size=(500, dimension)))
    cluster_ids = np.where(rng.random(1800) < 1 / 3, 0, rng.integers(0, 500, 1800))
    noise = rng.normal(0, 0.142 / math.sqrt(dimension), (1800, dimension))
    vectors = (centroids[cluster_ids] + noise) * rng.uniform(0.1, 9, (1800, 1))
    rows = [
        (n, vector, int(cluster_id % 2))
        for n, (vector, cluster_id) in enumerate(zip(vectors.tolist(), cluster_ids))
    ]
    return rows + [(2000 + n, *rows[n % 40][1:]) for n in range(100)]


def test_full_recall_across_inverted_list_boundaries_and_splits(spark):
    rows = make_clustered_vectors(24)
    settings = IndexSettings(probe_deviations=math.inf, block_rows=150)
    actual_df = find_embedding_duplicates(
        create_df(spark, rows, VECTORS_SCHEMA).repartition(3), settings
    )
    assert normalize_rows(actual_df) == normalize_rows(brute_force_dedup(rows))


def test_default_probes_have_high_recall_and_no_false_positives(spark):
    rows = make_clustered_vectors(128)
    actual = np.array(
        collect_sorted(
            find_embedding_duplicates(create_df(spark, rows, VECTORS_SCHEMA))
        )
    )[:, 1]
    expected = np.array(brute_force_dedup(rows))[:, 1]
    assert (actual <= expected).all() and actual.sum() >= 0.999 * expected.sum()


def test_default_probes_have_full_recall_on_low_rank_data(spark):
    rng = np.random.default_rng(2)
    basis = np.linalg.qr(rng.normal(size=(64, 3)))[0].T
    rows = [
        (n, vector, 0)
        for n, vector in enumerate((rng.normal(size=(600, 3)) @ basis).tolist())
    ]
    actual = collect_sorted(
        find_embedding_duplicates(create_df(spark, rows, VECTORS_SCHEMA))
    )
    expected = brute_force_dedup(rows)
    assert sum(row[1] for row in actual) == sum(row[1] for row in expected) > 0
    assert actual == expected


def test_sample_embeddings_match_brute_force(spark, sample_tables):
    expected = brute_force_dedup(
        sample_rows(sample_tables, "embeddings", "vec_id", "embedding", "label")
    )
    assert normalize_rows(
        queries.near_duplicate_embeddings(spark, sample_tables)
    ) == normalize_rows(expected)


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(10 + n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (1, [3.0, 4.0], 1),
        (1, [3.0, 4.0], 1),
        (2, [3e200, 4e200], 1),
        (3, [3.0, 4.0], 2),
        (None, [3.0, 4.0], 1),
    ]
    rows += [
        (4, [3.0, 4.0], None),
        (5, [3.0, 4.0], None),
        (6, [3.0, 4.0, 0.0], 1),
        (7, [3.0, 4.0, 0.1], 1),
    ]
    rows += [(8, [0.0, 0.0, 1.0], 1), (9, [0.0, 0.0, -1.0], 1)]
    actual_df = find_embedding_duplicates(
        create_df(spark, rows, VECTORS_SCHEMA).selectExpr(
            "*", "0 AS id", "'x' AS digest"
        )
    )
    duplicates = [
        (1, 2, 1, True),
        (1, 2, 1, True),
        (2, 2, 1, False),
        (6, 1, 6, True),
        (7, 1, 6, False),
    ]
    singletons = [(n, 0, n, True) for n in (None, 3, 4, 5, *range(8, 22))]
    assert normalize_rows(actual_df) == normalize_rows(duplicates + singletons)


def test_handles_input_without_valid_vectors(spark):
    assert find_embedding_duplicates(create_df(spark, [], VECTORS_SCHEMA)).isEmpty()
    assert collect_sorted(
        find_embedding_duplicates(create_df(spark, [(1, None, 1)], VECTORS_SCHEMA))
    ) == [(1, 0, 1, True)]


def test_approximate_distances_are_within_quantization_error_and_prune_most_pairs():
    vectors = l2_normalize(np.random.default_rng(1).normal(size=(3000, 32)))
    quantizer = Quantizer.fit(vectors, lists=16, subspaces=8)
    list_ids, probe_mask = quantizer.probe(vectors, radius=0.2, share=1)
    indexed_vectors = vectors[list_ids == 0]
    codes, errors = quantizer.encode(indexed_vectors, list_ids[list_ids == 0])
    approx_distances = quantizer.coded_distances(vectors[:100], 0, codes)
    assert (
        abs(
            approx_distances
            - np.linalg.norm(vectors[:100, None] - indexed_vectors, axis=2)
        )
        <= errors + 1e-9
    ).all()
    assert (approx_distances <= 0.2 + errors).mean() < 0.01 and probe_mask.mean() < 0.4
