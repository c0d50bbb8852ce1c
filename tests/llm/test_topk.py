"""Test that branch-and-bound top-k search matches brute force while scanning less data."""

import numpy as np
import pytest

from ratingloom.llm.topk import VerticalStore, top_k
from ratingloom.sources.tables import literal_table
from tests.helpers import assert_same_rows
from tests.llm.helpers import table


def brute_force_top_k(ids, vectors, query, k, metric, excluded_id) -> list[tuple]:
    scores = (
        -np.square(vectors - query).sum(axis=1)
        if metric == "euclidean"
        else vectors @ query
    )
    scored = [
        pair for pair in zip(ids.tolist(), scores.tolist()) if pair[0] != excluded_id
    ]
    return sorted(scored, key=lambda pair: (-pair[1], pair[0]))[:k]


@pytest.mark.parametrize("metric", ["inner_product", "euclidean"])
@pytest.mark.parametrize(
    "n, width, spread", [(3, 1, 5), (400, 50, 1), (400, 70, 100), (20_000, 20, 9)]
)
def test_store_matches_brute_force_with_and_without_ties(metric, n, width, spread):
    rng = np.random.default_rng(0)
    ids = rng.permutation(n)
    vectors = rng.integers(-spread, spread + 1, (n, width)).astype(float)
    vectors[::3], vectors[1] = vectors[0], 0
    rows, neighbor_ids, scores = VerticalStore(ids, vectors, metric).best(
        vectors[:40], 5, ids[:40]
    )
    for i, (query_id, query) in enumerate(zip(ids[:40], vectors)):
        hits = list(zip(neighbor_ids[rows == i], scores[rows == i]))
        assert hits == brute_force_top_k(ids, vectors, query, 5, metric, query_id)


def test_prunes_most_blocks_for_clustered_vectors():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(50, 128)).repeat(40, axis=0) + 0.1 * rng.normal(
        size=(2000, 128)
    )
    store = VerticalStore(
        np.arange(2000), vectors / np.linalg.norm(vectors, axis=1)[:, None]
    )
    assert all(neighbor_id < 40 for neighbor_id in store.best(vectors[:1], 5, None)[1])
    assert store.n_visited < 0.2 * 2000 * len(store.blocks)


def test_queries_from_different_clusters_use_separate_candidate_lists():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(50, 128)).repeat(40, axis=0) + 0.1 * rng.normal(
        size=(2000, 128)
    )
    store = VerticalStore(np.arange(2000), vectors, "euclidean")
    queries = vectors[::40]
    _, neighbor_ids, _ = store.best(queries, 5, None)
    distances = np.square(queries[:, None] - vectors).sum(axis=2)
    assert neighbor_ids.tolist() == distances.argsort(axis=1)[:, :5].ravel().tolist()
    assert store.n_visited < 0.2 * 50 * 2000 * len(store.blocks)


def test_merged_tile_results_match_brute_force(spark):
    vectors = np.random.default_rng(1).integers(-2, 3, (120, 20)) / 4
    df = table(spark, "embeddings", enumerate(vectors.tolist()))
    actual = top_k(df.filter("vec_id < 60"), df, 3, "euclidean", False, tile_values=900)
    hits = [
        brute_force_top_k(np.arange(120), vectors, q, 3, "euclidean", -1)
        for q in vectors[:60]
    ]
    expected = [
        (i, rank, *hit) for i in range(60) for rank, hit in enumerate(hits[i], 1)
    ]
    assert_same_rows(actual, expected)


def test_handles_edge_case_rows_and_integers_beyond_double_precision(spark):
    big = 2**60 + 1
    rows = [(0, [1, 1]), (0, [1, 1]), (1, [big, 2]), (2, [big, 1]), (3, [-7]), (4, [])]
    rows += [(5, [2**62, 2**62]), (6, None), (7, [9, None]), (None, [9, 9])]
    vectors = literal_table(spark, rows, "vec_id bigint, embedding array<bigint>")
    assert_same_rows(
        top_k(vectors.filter("vec_id = 0"), vectors, k=9),
        [
            (0, 1, 5, 2**63 - 1),
            (0, 2, 1, big + 2),
            (0, 3, 2, big + 1),
            (0, 4, 4, 0),
            (0, 5, 3, -7),
        ],
    )
