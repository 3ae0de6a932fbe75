"""Test embedding deduplication and neighbour search against brute-force cosine similarity."""

import math

import numpy as np
import pytest

from tarnflow.llm.embedding_dedup import LshSettings, link_embeddings
from tarnflow.llm.neighbours import (
    SearchSettings,
    measure_recall,
    compute_pruning_thresholds,
    search,
)
from tarnflow.llm.vector_index import IndexSettings, build_index
from tarnflow.llm.vectors import normalize_rows
from tests.llm.support import make_dataframe, degrees_and_components
from tests.support import sorted_rows, rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"
INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, math.nan],
    [math.inf, 1.0],
    [-math.inf, 1.0],
]


def generate_clustered_vectors(
    count: int, n_clusters: int, noise: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return clustered vectors with varying norms (10% identical) and their cosine similarities."""
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(n_clusters, 40))[rng.integers(0, n_clusters, count)]
    vectors += noise * rng.normal(size=vectors.shape)
    vectors *= rng.uniform(0.1, 9, (count, 1))
    vectors[::10] = vectors[0]
    vectors = vectors.astype(np.float32)
    unit_vectors = normalize_rows(vectors.astype(float))
    return vectors, unit_vectors @ unit_vectors.T


def test_links_match_brute_force_across_cells_and_tiles(spark, no_broadcast):
    vectors, similarities = generate_clustered_vectors(600, 6, 0.27)
    labels = np.arange(600) % 2
    pairs = np.argwhere(
        np.triu((similarities >= 0.93) & (labels[:, None] == labels), 1)
    ).tolist()
    node_stats = degrees_and_components(range(600), pairs)
    df = make_dataframe(
        spark,
        zip(range(600), vectors.tolist(), labels.tolist(), strict=True),
        EMBEDDINGS_SCHEMA,
    )
    actual = link_embeddings(df, LshSettings(recall=1 - 1e-8, cell_rows=12))
    assert rows(actual) == sorted_rows(
        (n, *node_stats[n], node_stats[n][1] == n) for n in node_stats
    )


def test_lsh_meets_target_recall_at_similarity_threshold():
    rng = np.random.default_rng(0)
    settings = LshSettings(recall=0.9)
    base = normalize_rows(rng.normal(size=(2000, 64)))
    orthogonal = rng.normal(size=(2000, 64))
    orthogonal = normalize_rows(
        orthogonal - (orthogonal * base).sum(axis=1, keepdims=True) * base
    )
    rotated = 0.93 * base + math.sqrt(1 - 0.93**2) * orthogonal
    candidates = settings.colliding(
        np.vstack([base, rotated]), np.repeat([-1, 1], 2000)
    )
    left, right = np.hstack(list(candidates))
    shares_cell = (settings.cells(base, 6) == settings.cells(rotated, 6)).any(axis=1)
    assert 0.9 <= shares_cell[left[right == left + 2000]].sum() / 2000 < 1
    assert len(left) < 2100


def test_invalid_or_incomparable_embeddings_are_not_linked(spark):
    singletons = [*((vector, 1) for vector in INVALID_VECTORS), ([1, 2], None)] * 2 + [
        ([1, 2, 0], 1)
    ]
    records = [(n, *row) for n, row in enumerate(singletons, 10)]
    records += [(3, [1, 2], 1), (3, [1, 2], 1), (2, [1e30, 2e30], 1), (None, [1, 2], 1)]
    df = make_dataframe(spark, records, EMBEDDINGS_SCHEMA).selectExpr(
        "*", "0 AS n_links", "0 AS id"
    )
    expected = [(n, 0, n, True) for n in [*range(10, 10 + len(singletons)), None]]
    expected += [(2, 2, 2, True), (3, 2, 2, False), (3, 2, 2, False)]
    assert rows(link_embeddings(df)) == sorted_rows(expected)
    assert link_embeddings(df.limit(0), label=None).collect() == []


def test_search_meets_target_recall_with_exact_scores(spark, no_broadcast):
    vectors, similarities = generate_clustered_vectors(3000, 60, 1.0)
    np.fill_diagonal(similarities, -2)
    df = make_dataframe(
        spark,
        [(n, vector, 0) for n, vector in enumerate(vectors.tolist())],
        EMBEDDINGS_SCHEMA,
    )
    index = build_index(df, IndexSettings(sample_rows=1500, block_rows=64))
    queries_df = df.where("vec_id % 15 = 0")
    actual = search(index, queries_df).orderBy("query_id", "rank").collect()
    assert [(row.query_id, row.rank) for row in actual] == [
        (query_id, rank) for query_id in range(0, 3000, 15) for rank in range(1, 6)
    ]
    assert all(
        abs(row.score - similarities[row.query_id, row.vec_id]) < 1e-12
        for row in actual
    )
    assert [row.vec_id for row in actual if row.query_id == 30] == [0, 10, 20, 40, 50]
    true_neighbours = np.argsort(-similarities.round(12), axis=1, kind="stable")[:, :5]
    recall = np.mean([row.vec_id in true_neighbours[row.query_id] for row in actual])
    assert recall >= 0.95 and measure_recall(index, queries_df) == pytest.approx(recall)
    assert index.probes_for(0.98, 5) < len(index.layout.centroids)
    assert index.blocks.selectExpr(
        "sum(size(ids))", "max(size(ids)) < 100"
    ).first() == (3000, True)


def test_pruning_false_negative_rate_matches_significance_level():
    differences = normalize_rows(np.random.default_rng(0).normal(size=(40_000, 40)))
    partial_sq_distances = (differences**2).cumsum(axis=1)[:, [15, 31]]
    prune_rates = (
        partial_sq_distances > compute_pruning_thresholds([16, 16, 8], 0.01)[:2]
    ).mean(axis=0)
    assert prune_rates == pytest.approx([0.01, 0.01], abs=0.002)


def test_search_returns_k_neighbours_with_aggressive_pruning(spark):
    vectors = np.random.default_rng(0).normal(size=(6, 64)).tolist()
    df = make_dataframe(
        spark, [(n, vector, 0) for n, vector in enumerate(vectors)], EMBEDDINGS_SCHEMA
    )
    assert (
        search(build_index(df), df, SearchSettings(significance=0.9)).count() == 6 * 5
    )


def test_search_handles_invalid_rows_and_fewer_than_k_neighbours(spark):
    valid_records = [(1, [1, 0]), (1, [1, 0]), (2, [0, 5]), (3, [0, -1]), (4, [-2, 0])]
    records = [
        *valid_records,
        (None, [1, 0]),
        (5, [1, 0, 0]),
        *enumerate(INVALID_VECTORS, 10),
    ]
    df = make_dataframe(
        spark,
        [(*row, 0) for row in records],
        EMBEDDINGS_SCHEMA.replace("label", "score"),
    )
    actual = search(
        build_index(df), df.where("vec_id IS NULL OR vec_id NOT IN (2, 3, 4)")
    )
    assert rows(actual) == [(1, 1, 2, 0.0), (1, 2, 3, 0.0), (1, 3, 4, -1.0)]
    assert search(build_index(df.limit(0)), df).collect() == []
