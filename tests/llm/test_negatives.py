"""Test that shared-list search matches brute-force scoring and terminates early when possible."""

from fractions import Fraction

import numpy as np
import pytest

from ratingloom.llm.negatives import mine_hard_negatives
from ratingloom.llm.shared_lists import TopKCandidates, SharedListSearch
from ratingloom.sources.tables import literal_table
from tests.helpers import assert_same_rows
from tests.llm.helpers import table

INTEGER_EMBEDDING_SCHEMA = "vec_id bigint, embedding array<bigint>, label string"


def brute_force_triplets(
    rows, anchor_ids, n_positives, n_negatives, band
) -> list[tuple]:
    low, high = (Fraction(str(bound)) for bound in band)
    triplets = []
    for anchor_id, anchor, anchor_label in (
        row for row in rows if row[0] in anchor_ids
    ):
        scored = [
            (sum(x * y for x, y in zip(anchor, v)), vec_id, label)
            for vec_id, v, label in rows
        ]
        scored.sort(key=lambda candidate: (-candidate[0], candidate[1]))
        positives = [
            (s, vec_id)
            for s, vec_id, label in scored
            if label == anchor_label and vec_id != anchor_id
        ]
        for pos_score, positive_id in positives[:n_positives]:
            negatives = [
                c
                for c in scored
                if c[2] != anchor_label and low * pos_score <= c[0] <= high * pos_score
            ]
            for rank, (score, negative_id, _) in enumerate(negatives[:n_negatives], 1):
                triplets.append(
                    (anchor_id, positive_id, rank, negative_id, pos_score, score)
                )
    return triplets


def everything(members: np.ndarray, visited: np.ndarray) -> np.ndarray:
    return np.ones((len(members), len(visited)), bool)


@pytest.mark.parametrize("width, spread", [(1, 4), (2, 30), (12, 1), (40, 100)])
def test_top_k_per_score_window_is_exact_with_and_without_ties(width, spread):
    rng = np.random.default_rng(0)
    anchors, vectors = (
        rng.integers(-spread, spread + 1, (n, width)) for n in (400, 900)
    )
    vectors[::3], vectors[1], anchors[0] = vectors[0], 0, 0
    ids = rng.permutation(900)
    scores = anchors @ vectors.T
    min_scores, max_scores = scores[
        np.arange(400)[:, None], rng.integers(900, size=(2, 400, 3))
    ]
    top_k = TopKCandidates(min_scores, max_scores, 4)
    SharedListSearch(anchors, vectors, ids).search(top_k, everything)
    for i, window in np.ndindex(400, 3):
        in_window = (min_scores[i, window] <= scores[i]) & (
            scores[i] <= max_scores[i, window]
        )
        expected = ids[in_window][np.lexsort((ids[in_window], -scores[i, in_window]))][
            :4
        ]
        assert (
            top_k.ids[i, window][top_k.filled[i, window]].tolist() == expected.tolist()
        )


def test_search_terminates_early_for_clustered_anchors():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(10, 64)).repeat(600, axis=0) + 0.15 * rng.normal(
        size=(6000, 64)
    )
    anchors = vectors[::3]
    top_k = TopKCandidates(np.full((2000, 1), -np.inf), np.full((2000, 1), np.inf), 5)
    searcher = SharedListSearch(anchors, vectors, np.arange(6000))
    searcher.search(top_k, everything)
    assert (top_k.ids[:, 0] == np.argsort(-anchors @ vectors.T, axis=1)[:, :5]).all()
    assert searcher.n_scored < 0.25 * 2000 * 6000


def test_matches_brute_force_with_many_tiles_and_skewed_labels(spark, either_route):
    rng = np.random.default_rng(1)
    labels = [str(min(i % 12, 7)) for i in range(180)]
    rows = list(zip(range(-20, 160), rng.integers(-4, 5, (180, 10)).tolist(), labels))
    vectors = literal_table(spark, rows, INTEGER_EMBEDDING_SCHEMA)
    actual = mine_hard_negatives(
        vectors.filter("vec_id < 40"), vectors, 4, 2, tile_values=400
    )
    expected = brute_force_triplets(rows, range(-20, 40), 4, 2, (0.5, 0.95))
    assert len(expected) > 400
    assert_same_rows(actual, expected)


def test_handles_float_embeddings_and_extra_columns(spark):
    vectors = np.random.default_rng(2).integers(-8, 9, (50, 5)) / 8
    rows = [
        (vec_id, vector, vec_id % 3) for vec_id, vector in enumerate(vectors.tolist())
    ]
    embeddings = table(spark, "embeddings", rows + [(50, [float("nan")] * 5, 1)])
    actual = mine_hard_negatives(
        anchors=embeddings, candidates=embeddings, band=(0.25, 1.0)
    )
    assert_same_rows(actual, brute_force_triplets(rows, range(50), 5, 3, (0.25, 1.0)))


def test_handles_edge_case_rows_and_band_bounds_beyond_double_precision(spark):
    pos_score = 20 * (2**56 + 1)
    valid_rows = [
        (0, [1, 0], "a"),
        (1, [pos_score, 7], "a"),
        (2, [-5], "a"),
        (3, [], "a"),
        (4, [0, 9], "b"),
    ]
    neg_scores = (
        pos_score // 20 * 19 + 1,
        pos_score // 20 * 19,
        pos_score // 2,
        pos_score // 2 - 1,
        -3,
    )
    valid_rows += [(5 + i, [score, 1], "b") for i, score in enumerate(neg_scores)]
    invalid_rows = [
        (None, [pos_score // 2], "b"),
        (20, None, "b"),
        (21, [None], "b"),
        (22, [pos_score // 2], None),
    ]
    vectors = literal_table(
        spark,
        [*valid_rows, *invalid_rows, valid_rows[0], valid_rows[6]],
        INTEGER_EMBEDDING_SCHEMA,
    )
    assert_same_rows(
        mine_hard_negatives(vectors.filter("vec_id = 0"), vectors),
        [
            (0, 1, 1, 6, pos_score, neg_scores[1]),
            (0, 1, 2, 7, pos_score, neg_scores[2]),
            (0, 3, 1, 4, 0, 0),
        ],
    )
