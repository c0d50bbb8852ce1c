"""Test singular values, nearest neighbours and user clustering against brute force."""

import numpy as np
import pytest

from ratingloom.operators import correlation
from ratingloom.plans import patterns, patterns_sql
from ratingloom.session import TASK_ROWS
from ratingloom.sources.tables import Tables
from tests.helpers import (
    assert_matches_sql,
    settings,
    compute_training_residuals,
    write_tables,
    read_output_table,
)


def collect_user_matrix(spark, data_dir) -> tuple[np.ndarray, np.ndarray]:
    rows = sorted(Tables(spark, data_dir).vectors("user").collect())
    return np.array([row.user_id for row in rows]), np.array(
        [row.features for row in rows]
    )


def write_vector_tables(data_dir, matrix: np.ndarray) -> str:
    return write_tables(data_dir, user_vectors=list(enumerate(matrix.tolist())))


def assert_matches_exact_spectrum(spark, data_dir) -> None:
    matrix = compute_training_residuals(data_dir).pivot_table(
        "res", "user_id", "movie_id", fill_value=0
    )
    values = np.linalg.svd(matrix.to_numpy(), compute_uv=False)
    actual = patterns.residual_spectrum(spark, data_dir).toPandas().sort_values("place")
    assert actual.place.tolist() == list(range(1, len(values[:30]) + 1))
    assert actual.singular_value.is_monotonic_decreasing
    assert actual.singular_value.to_numpy() == pytest.approx(
        values[:30], rel=0.01, abs=1e-6
    )
    variance_ratios = values[:30] ** 2 / np.square(values).sum()
    assert actual.share.to_numpy() == pytest.approx(variance_ratios, rel=0.01, abs=1e-6)


def compute_similar_users_recall(spark, data_dir) -> float:
    ids, matrix = collect_user_matrix(spark, data_dir)
    norms = np.linalg.norm(matrix, axis=1)
    ids = ids[norms > 0]
    unit_vectors = matrix[norms > 0] / norms[norms > 0, None]
    cosines = unit_vectors @ unit_vectors.T
    np.fill_diagonal(cosines, -np.inf)
    k = min(10, len(ids) - 1)

    actual = patterns.approx_similar_users(spark, data_dir).toPandas()
    actual = actual.sort_values(
        ["user_id", "cosine", "neighbour_id"], ascending=[True, False, True]
    )
    assert actual.user_id.tolist() == np.repeat(ids, k).tolist()
    assert actual.place.tolist() == list(range(1, k + 1)) * len(ids)
    assert not actual.duplicated(["user_id", "neighbour_id"]).any()
    users, neighbours = np.searchsorted(ids, [actual.user_id, actual.neighbour_id])
    assert np.allclose(actual.cosine, cosines[users, neighbours], rtol=0, atol=1e-8)
    return np.mean(actual.cosine >= np.sort(cosines)[users, -k] - 1e-6)


def test_spectrum_of_typical_ratings(spark, medium_dir):
    assert_matches_exact_spectrum(spark, medium_dir)


def test_spectrum_of_edge_case_ratings(spark, odd_dir, either_route):
    assert_matches_exact_spectrum(spark, odd_dir)


def test_spectrum_of_rank_one_matrix(spark, tmp_path):
    ratings = [(u, m, 3.0 + (-1) ** (u + m), 0) for u in range(4) for m in range(6)]
    assert_matches_exact_spectrum(spark, write_tables(tmp_path, ratings=ratings))


def test_spectrum_shares_are_null_when_residuals_are_zero(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, ratings=[(1, 1, 3.7, 0), (2, 2, 1.0, 0), (3, 2, 1.0, 0)]
    )
    assert patterns.residual_spectrum(spark, data_dir).collect() == [
        (1, 0, None),
        (2, 0, None),
    ]


def test_movie_neighbours_match_sql_across_blocks_and_shards(
    spark, small_dir, monkeypatch
):
    monkeypatch.setattr(correlation, "STRIP_MOVIES", 20)
    monkeypatch.setattr(correlation, "N_BANDS", 2)
    with settings(spark, {TASK_ROWS: 600}):
        neighbours = patterns.find_movie_residual_neighbours(spark, small_dir).persist()
    assert neighbours.count() > 100
    assert_matches_sql(neighbours, small_dir, patterns_sql.MOVIE_RESIDUAL_NEIGHBOURS)
    neighbours.unpersist()


def test_tree_aggregated_correlations_match_pandas(spark, small_dir, monkeypatch):
    monkeypatch.setattr(correlation, "FAN_IN", 2)
    with settings(spark, {TASK_ROWS: 500}):
        actual = patterns.find_movie_residual_neighbours(
            spark, small_dir, k=3
        ).toPandas()
    matrix = compute_training_residuals(small_dir).pivot_table(
        "res", "user_id", "movie_id"
    )
    exact_corr = matrix.loc[:, matrix.count() >= 20].corr(min_periods=20)
    expected = {
        movie: exact_corr[movie].drop(movie).dropna().nlargest(3)
        for movie in exact_corr
    }
    assert set(actual.movie_id) == {
        movie for movie, top_k in expected.items() if len(top_k)
    }
    for movie, group in actual.sort_values("place").groupby("movie_id"):
        assert group.neighbour_id.tolist() == expected[movie].index.tolist()
        assert group.correlation.tolist() == pytest.approx(expected[movie].tolist())


def test_similar_users_recall_on_clustered_vectors(spark, medium_dir):
    assert compute_similar_users_recall(spark, medium_dir) >= 0.93


def test_similar_users_recall_on_edge_case_vectors(spark, odd_dir, either_route):
    assert compute_similar_users_recall(spark, odd_dir) >= 0.93


def test_similar_users_recall_on_unclustered_vectors_with_duplicates(spark, tmp_path):
    matrix = np.random.default_rng(0).normal(size=(2400, 30))
    matrix[::3] = matrix[0]
    assert (
        compute_similar_users_recall(spark, write_vector_tables(tmp_path, matrix))
        >= 0.93
    )


@pytest.mark.parametrize("n_users", [2, 7, 17])
def test_similar_users_recall_with_few_users(spark, tmp_path, n_users):
    matrix = np.random.default_rng(0).normal(size=(n_users, 30))
    assert (
        compute_similar_users_recall(spark, write_vector_tables(tmp_path, matrix))
        >= 0.93
    )


@pytest.mark.parametrize("folder, most_left", [("medium_dir", 0.5), ("odd_dir", 1.0)])
def test_users_are_assigned_to_nearest_saved_centroid(
    spark, request, tmp_path, folder, most_left
):
    data_dir = request.getfixturevalue(folder)
    ids, matrix = collect_user_matrix(spark, data_dir)
    actual = (
        patterns.user_taste_groups(spark, data_dir, str(tmp_path))
        .orderBy("user_id")
        .toPandas()
    )
    centroids = (
        read_output_table(spark, tmp_path, "centres").orderBy("taste_group").toPandas()
    )
    distances = np.linalg.norm(matrix[:, None] - np.stack(centroids.centre), axis=2)
    assert actual.user_id.tolist() == ids.tolist()
    assert actual.taste_group.tolist() == distances.argmin(axis=1).tolist()
    assert np.allclose(actual.distance, distances.min(axis=1))
    assert (
        centroids.n_users.tolist()
        == np.bincount(actual.taste_group, minlength=10).tolist()
    )
    assert (
        np.square(actual.distance).sum()
        <= most_left * np.square(matrix - matrix.mean(0)).sum()
    )


def test_identical_vectors_are_assigned_to_same_cluster(spark, tmp_path):
    clusters = patterns.user_taste_groups(
        spark, write_vector_tables(tmp_path, np.ones((3, 30)))
    )
    assert clusters.select("taste_group", "distance").distinct().collect() == [(0, 0)]


@pytest.mark.parametrize(
    "job",
    [
        patterns.residual_spectrum,
        patterns.user_taste_groups,
        patterns.approx_similar_users,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
