"""Test pivot search against brute force, and product quantization against reference k-means."""

import math
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from ratingloom.llm.compression import (
    RING_SLACK,
    Codebooks,
    PivotSearch,
    compress_vectors,
    distances,
    select_pivots,
)
from ratingloom.llm.embeddings import quantize_embeddings
from ratingloom.llm.queries import vector_codes
from ratingloom.sources.tables import literal_table
from tests.helpers import assert_same_rows, to_sorted_rows
from tests.llm.helpers import read_column_by_id, table


def reference_nearest_centroids(
    subvectors: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    squared_distances = ((subvectors[:, None] - centroids) ** 2).sum(axis=2)
    return squared_distances.argmin(axis=1), squared_distances.min(axis=1)


def reference_pq_codes(
    vectors: np.ndarray, n_subvectors: int, n_centroids: int, n_iterations: int
) -> tuple:
    """Return the codes, squared errors and flattened centroids for vectors sorted by ID."""
    codes, errors, flat_centroids = [], 0, []
    for subvectors in np.hsplit(vectors, n_subvectors):
        centroids = subvectors[:n_centroids].copy()
        for _ in range(n_iterations):
            nearest, _ = reference_nearest_centroids(subvectors, centroids)
            for cluster in set(nearest):
                centroids[cluster] = subvectors[nearest == cluster].sum(axis=0) // int(
                    sum(nearest == cluster)
                )
        nearest, sub_errors = reference_nearest_centroids(subvectors, centroids)
        codes, errors, flat_centroids = (
            [*codes, nearest],
            errors + sub_errors,
            [*flat_centroids, *centroids.ravel()],
        )
    return (
        [bytes(code) for code in np.transpose(codes).tolist()],
        errors.tolist(),
        flat_centroids,
    )


@pytest.mark.parametrize("width, spread", [(1, 3), (3, 2), (16, 500), (4, 2**62)])
def test_pivot_search_is_exact_with_ties_and_large_values(width, spread):
    rng = np.random.default_rng(0)
    subvectors, centroids = (
        rng.integers(-spread, spread, (n, width)) for n in (700, 90)
    )
    subvectors[:30], centroids[60:] = centroids[:30] + 1, centroids[:30]
    pivots = select_pivots(centroids, 5)
    nearest, errors = PivotSearch(centroids, pivots).nearest(
        subvectors, distances(subvectors, pivots)
    )
    expected = reference_nearest_centroids(
        subvectors.astype(object), centroids.astype(object)
    )
    assert (nearest.tolist(), errors.tolist()) == tuple(
        arr.tolist() for arr in expected
    )


@settings(deadline=None)
@given(
    seed=st.integers(0, 1000),
    width=st.integers(1, 5),
    n_centroids=st.sampled_from([1, 8, 9, 25, 256]),
    spread=st.sampled_from([1, 4, 300]),
    # Near these centres, float32 and then float64 can no longer represent inner products exactly.
    centre=st.sampled_from([0, 2**11, 2**12, 2**13, 2**24, 2**25, 2**26, 2**50]),
)
def test_lower_bounds_hold_and_search_is_exact_at_any_scale(
    seed, width, n_centroids, spread, centre
):
    rng = np.random.default_rng(seed)
    subvectors, centroids = (
        centre + rng.integers(-spread, spread, (n, width)) for n in (40, n_centroids)
    )
    search = PivotSearch(centroids, pivots := select_pivots(centroids, 3))
    pivot_distances = distances(subvectors, pivots)
    lower_bounds = (search.bounds(pivot_distances) - RING_SLACK) * search.ring_width
    assert (
        lower_bounds < np.linalg.norm(subvectors[:, None] - centroids, axis=2)
    ).all()
    actual = search.nearest(subvectors, pivot_distances)
    expected = reference_nearest_centroids(subvectors, centroids)
    assert [arr.tolist() for arr in actual] == [arr.tolist() for arr in expected]


def test_outlier_centroid_does_not_degrade_pruning():
    centroids = np.random.default_rng(0).integers(-1000, 1000, (256, 16))
    centroids[7] = 10**6
    search = PivotSearch(centroids, pivots := select_pivots(centroids, 12))
    nearest, _ = search.nearest(centroids + 9, distances(centroids + 9, pivots))
    assert (
        nearest.tolist() == list(range(256)) and search.n_evaluated < 0.05 * 256 * 256
    )


def test_pivots_prune_most_distance_computations_on_clustered_data():
    rng = np.random.default_rng(0)
    centroids = rng.integers(-1000, 1000, (256, 16))
    subvectors = centroids.repeat(4, axis=0) + rng.integers(-60, 60, (1024, 16))
    search = PivotSearch(centroids, pivots := select_pivots(centroids, 12))
    nearest, _ = search.nearest(subvectors, distances(subvectors, pivots))
    assert nearest.tolist() == np.arange(256).repeat(4).tolist()
    assert search.n_evaluated < 0.05 * 1024 * 256


@pytest.mark.parametrize("folder", ["large_dir", "odd_corpus_dir"])
def test_vector_codes_match_reference_kmeans(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    vectors, labels = (
        read_column_by_id(data_dir, "embeddings", name)
        for name in ("embedding", "label")
    )
    ids = sorted(
        vec_id
        for vec_id, x in vectors.items()
        if x and np.isfinite(np.array(x, float)).all()
    )
    quantized = np.array(
        [[math.floor(1024 * x) for x in vectors[vec_id]] for vec_id in ids]
    )
    codes, errors, flat_centroids = reference_pq_codes(quantized, 4, 256, 4)
    label_errors = Counter()
    digest = sha256(",".join(map(str, flat_centroids)).encode()).hexdigest()
    for vec_id, error in zip(ids, errors):
        label_errors[labels[vec_id]] += error
    actual = vector_codes(spark, data_dir)
    assert actual.columns == [
        "vec_id",
        "code",
        "error",
        "label_error",
        "codebooks_sha256",
    ]
    rows = zip(ids, codes, errors)
    assert_same_rows(
        actual,
        [
            (vec_id, c.hex(), e, label_errors[labels[vec_id]], digest)
            for vec_id, c, e in rows
        ],
    )


def test_handles_edge_case_rows_and_int64_overflow(spark):
    big = 2**62 + 1
    valid_rows = [(0, [big, -3]), (1, [-1]), (1, [-1]), (2, [])]
    valid_rows += [(3, [big + 3, 0, 5]), (4, [big, 1, -9])]
    rows = [*valid_rows, (None, [1]), (5, None), (6, [1, None])]
    vectors = literal_table(
        spark, rows, "vec_id bigint, embedding array<bigint>"
    ).repartition(3)
    padded = np.array(
        [[*vector, *[0] * (4 - len(vector))] for _, vector in valid_rows], object
    )
    codes, errors, flat_centroids = reference_pq_codes(padded, 2, 2, 2)
    codebooks, actual = compress_vectors(vectors, n_parts=2, n_entries=2, n_rounds=2)
    assert codebooks.entries.ravel().tolist() == flat_centroids
    assert_same_rows(actual, zip([vec_id for vec_id, _ in valid_rows], codes, errors))
    outlier_df = literal_table(
        spark, [(9, [-big, big, big])], "vec_id bigint, embedding array<bigint>"
    )
    assert codebooks.encode(outlier_df).first().error == 2**63 - 1


def test_reconstruction_error_matches_reported_error(spark):
    vectors = np.random.default_rng(1).integers(-50, 50, (60, 6))
    quantized_df = quantize_embeddings(
        table(spark, "embeddings", enumerate(vectors.astype(float).tolist())), 1
    )
    codebooks, codes = compress_vectors(
        quantized_df, n_parts=3, n_entries=5, carry=["score"]
    )
    assert {row.score for row in codes.collect()} == {"extra"}
    decoded = dict(to_sorted_rows(codebooks.decode(codes)))
    errors = [
        (vec_id, int(((vectors[vec_id] - vector) ** 2).sum()))
        for vec_id, vector in decoded.items()
    ]
    assert_same_rows(codes.select("vec_id", "error"), errors)


def test_codebooks_round_trip_and_previous_versions_stay_readable(spark, tmp_path):
    vectors = np.random.default_rng(2).integers(-(2**40), 2**40, (30, 6))
    path = str(tmp_path)
    schema = "vec_id bigint, embedding array<bigint>"
    vectors_df = literal_table(spark, enumerate(vectors.tolist()), schema)
    first, codes = compress_vectors(
        vectors_df, n_parts=3, n_entries=5, n_rounds=1, n_pivots=2
    )
    second = Codebooks(first.entries + 1, first.pivots)
    for codebooks in (first, second):
        codebooks.save(spark, path)
    assert Codebooks.load(spark, path).entries.tolist() == second.entries.tolist()
    reloaded = Codebooks.load(spark, path, first.sha256())
    assert reloaded.pivots.tolist() == first.pivots.tolist()
    assert_same_rows(reloaded.encode(vectors_df), codes)
    with pytest.raises(FileNotFoundError):
        Codebooks.load(spark, path, "unknown")
    with pytest.raises(PythonException, match="at most 6 components"):
        reloaded.encode(literal_table(spark, [(1, [0] * 7)], schema)).collect()


def test_empty_input_returns_no_codes_and_float_vectors_are_rejected(
    spark, empty_corpus_dir
):
    assert vector_codes(spark, empty_corpus_dir).collect() == []
    with pytest.raises(TypeError, match="integer vectors"):
        compress_vectors(table(spark, "embeddings", [(1, [0.5])]))
