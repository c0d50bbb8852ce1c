"""Top-k search over many candidates uses bounded memory and still returns exact results."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from ratingloom.functions.linalg import to_list_array
from ratingloom.operators import matching
from ratingloom.operators.matching import TopKMatcher


def make_query_batch(
    ids: list[int], vectors: np.ndarray, excluded: list
) -> pa.RecordBatch:
    exclusions = pa.array(excluded, pa.list_(pa.int64()))
    return pa.record_batch(
        {"id": ids, "features": to_list_array(vectors), "excluded": exclusions}
    )


def test_peak_memory_does_not_grow_with_candidate_count():
    queries = make_query_batch(list(range(128)), np.ones((128, 1)), [[0]] * 128)

    def measure_peak_bytes(n_items: int) -> int:
        item_ids = np.arange(n_items)
        item_vectors = -np.arange(n_items, dtype=float)[None]
        tracemalloc.start()
        try:
            actual = TopKMatcher(3).best(queries, item_ids, item_vectors)
            _, peak = tracemalloc.get_traced_memory()
        finally:
            tracemalloc.stop()
        assert actual["match_id"].to_pylist() == [1, 2, 3] * 128
        return peak

    assert measure_peak_bytes(320_000) < 1.5 * measure_peak_bytes(32_000)


@pytest.mark.parametrize("strip_offers", [1, 7, 30, 100])
def test_chunking_preserves_ranking_tie_breaks_and_exclusions(
    monkeypatch, strip_offers
):
    monkeypatch.setattr(matching, "STRIP_OFFERS", strip_offers)
    rng, k = np.random.default_rng(1), 10
    item_ids = 3 * np.arange(60) - 20
    query_ids = [9, 4, 4, 7, 1, 2]
    # Integer values produce frequent ties, and the noise is too small to break them.
    item_vectors = rng.integers(-2, 3, (2, 60)) + rng.uniform(0, 1e-12, (2, 60))
    queries = rng.integers(-2, 3, (len(query_ids), 2)).astype(float)
    excluded = [None, [], [1000], item_ids[::2], item_ids[4:], item_ids]
    expected = []
    for query_id, scores, excluded_ids in zip(
        query_ids, np.rint(queries @ item_vectors), excluded
    ):
        allowed = ~np.isin(item_ids, [] if excluded_ids is None else excluded_ids)
        top_k = sorted(zip(-scores[allowed], item_ids[allowed]))[:k]
        expected += [
            (query_id, i + 1, item_id, -score)
            for i, (score, item_id) in enumerate(top_k)
        ]
    actual = TopKMatcher(k).best(
        make_query_batch(query_ids, queries, excluded), item_ids, item_vectors
    )
    rows = zip(*actual.to_pydict().values())
    assert [(*keys, round(score)) for *keys, score in rows] == expected
