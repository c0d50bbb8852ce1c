"""Tests that samples are exactly sized, uniform, and determined only by the data and seed."""

import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import settings as search
from pyspark.sql import functions as F

from ratingloom.operators import sampling
from ratingloom.operators.sampling import (
    Stratum,
    mark_sample,
    number_duplicates,
    quartile_strata,
)
from ratingloom.plans import exploration, splitting
from ratingloom.sources.tables import Tables
from tests.helpers import (
    assert_same_rows,
    make_ratings_df,
    to_sorted_rows,
    write_tables,
)


def stars(values):
    return [(user_id, 1, float(value)) for user_id, value in enumerate(values)]


def assign_strata(ratings: np.ndarray) -> np.ndarray:
    bin_edges = np.unique(np.quantile(ratings, [0, 0.25, 0.5, 0.75, 1]))
    return np.searchsorted(bin_edges[1:], ratings)


def assert_ten_percent_per_stratum(ratings: np.ndarray, is_sampled: np.ndarray) -> None:
    strata = assign_strata(ratings)
    for stratum, n in Counter(strata).items():
        assert is_sampled[strata == stratum].sum() == -(-n // 10)


@pytest.mark.parametrize(
    "values, expected",
    [
        (
            [0.5, 1, 2, 3, 3, 3, 3.5, 4, 4, 4, 5, 5],
            [(0, 0.5, 2.75, 3), (1, 2.75, 3.25, 3), (2, 3.25, 4, 4), (3, 4, 5, 2)],
        ),
        ([3] * 5, [(0, 3, 3, 5)]),
        ([1, 5], [(0, 1, 2, 1), (3, 4, 5, 1)]),
        ([1] * 9 + [5], [(0, 1, 5, 10)]),
        ([], []),
    ],
)
def test_quartile_strata(spark, values, expected):
    assert quartile_strata(make_ratings_df(spark, stars(values))) == expected


def test_quartiles_are_exact_for_nearly_equal_ratings(spark):
    values = 3 + np.random.default_rng(0).permutation(203) * 1e-12
    strata = quartile_strata(make_ratings_df(spark, stars(values)))
    assert {stratum.number: stratum.n for stratum in strata} == Counter(
        assign_strata(values)
    )


def test_quota_uses_decimal_arithmetic():
    assert math.ceil(100 * 0.07) == 8
    assert Stratum(0, 3, 3, 100).quota(0.07) == 7


def test_duplicates_are_numbered_consecutively_without_partition_skew(
    spark, as_if_large
):
    ratings_df = make_ratings_df(
        spark, [(1, 1, 3.0)] * 4001 + [(2, 1, 3.0)] * 2 + [(2, 1, 3.0, 5)]
    )
    numbered_pdf = (
        number_duplicates(ratings_df)[0]
        .withColumn("task", F.spark_partition_id())
        .toPandas()
    )
    hot_key_pdf = numbered_pdf[numbered_pdf.user_id == 1]
    assert sorted(hot_key_pdf["copy"]) == list(range(1, 4002))
    assert sorted(numbered_pdf[numbered_pdf.user_id == 2]["copy"]) == [1, 1, 2]
    assert hot_key_pdf.task.value_counts().max() < 2001


def test_sample_keeps_all_rows_and_fills_each_stratum_quota(
    spark, odd_dir, either_route
):
    sample_df = splitting.stratified_sample(spark, odd_dir)
    assert_same_rows(
        sample_df.drop("stratum", "picked"), Tables(spark, odd_dir).ratings()
    )
    pdf = sample_df.toPandas()
    assert (pdf.stratum == assign_strata(pdf.rating.to_numpy())).all()
    assert_ten_percent_per_stratum(pdf.rating.to_numpy(), pdf.picked.to_numpy())


def test_duplicate_rows_are_sampled_individually(spark):
    ratings_df = make_ratings_df(spark, [(0, 0, 3.0)] * 5000 + stars([3] * 5000))
    sampled_count = mark_sample(ratings_df).where("picked AND movie_id = 0").count()
    assert 430 < sampled_count < 570


def test_sampling_probability_does_not_depend_on_id_rating_or_timestamp(
    spark, medium_dir
):
    pdf = splitting.stratified_sample(spark, medium_dir).toPandas()
    masks = [pdf.user_id == 1, pdf.movie_id % 2 == 0, pdf.rating == 2, pdf.ts > 1.6e9]
    for mask in masks:
        assert pdf.picked[mask].mean() == pytest.approx(
            0.1, abs=4 * 0.3 / mask.sum() ** 0.5
        )


def test_sample_depends_on_seed_but_not_on_order_or_partitioning(spark, odd_dir):
    ratings_df = Tables(spark, odd_dir).ratings()
    reordered_df = ratings_df.repartition(5, "movie_id").sortWithinPartitions(
        F.desc("rating")
    )
    baseline_rows = to_sorted_rows(mark_sample(ratings_df))
    assert to_sorted_rows(mark_sample(reordered_df)) == baseline_rows
    assert to_sorted_rows(mark_sample(ratings_df, seed=2)) != baseline_rows


def test_sample_size_is_exact_despite_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(sampling, "TICKET_BITS", 6)
    for seed in (1, 2, 3):
        sample_df = mark_sample(make_ratings_df(spark, stars([3] * 100)), seed=seed)
        assert sample_df.where("picked").count() == 10


@pytest.mark.parametrize("share", [0, -0.1, 1.5])
def test_rejects_out_of_range_sampling_fraction(spark, share):
    with pytest.raises(ValueError, match="share"):
        mark_sample(make_ratings_df(spark, stars([3])), share)


def test_user_sample_depends_on_seed_but_not_on_rating_count(spark, tmp_path):
    rows = [(user_id, 1, 3.0, 0) for user_id in range(1000)]
    uniform_dir = write_tables(tmp_path / "plain", ratings=rows)
    skewed_dir = write_tables(tmp_path / "busy", ratings=rows[::-1] + rows[:500] * 9)
    sampled_rows = sorted(to_sorted_rows(exploration.sample_users(spark, skewed_dir)))
    user_ids = [user_id for _, user_id, _ in sampled_rows]
    assert sampled_rows == [
        (rank, user_id, 10 if user_id < 500 else 1)
        for rank, user_id in enumerate(user_ids, 1)
    ]
    assert user_ids == sorted(set(user_ids)) and len(user_ids) == 100
    assert 30 < sum(user_id < 500 for user_id in user_ids) < 70
    assert {
        row[1] for row in to_sorted_rows(exploration.sample_users(spark, uniform_dir))
    } == set(user_ids)
    assert {
        row[1]
        for row in to_sorted_rows(exploration.sample_users(spark, uniform_dir, seed=2))
    } != set(user_ids)


@pytest.mark.parametrize(
    "folder, size", [("medium_dir", 100 * 100), ("odd_dir", 46 * 29)]
)
def test_sparsity_grid_is_complete_and_matches_ratings(spark, request, folder, size):
    data_dir = request.getfixturevalue(folder)
    grid_pdf = exploration.sparsity_sample(spark, data_dir).toPandas()
    rated_pairs = set(
        to_sorted_rows(Tables(spark, data_dir).ratings().select("user_id", "movie_id"))
    )
    assert (
        len(grid_pdf)
        == len(set(zip(grid_pdf.user_place, grid_pdf.movie_place)))
        == size
    )
    assert grid_pdf.rated.tolist() == [
        pair in rated_pairs for pair in zip(grid_pdf.user_id, grid_pdf.movie_id)
    ]
    assert grid_pdf.groupby("movie_id").rated.any().all()
    for entity in ("user", "movie"):
        expected_ranks = np.unique(grid_pdf[f"{entity}_id"], return_inverse=True)[1] + 1
        assert (grid_pdf[f"{entity}_place"] == expected_ranks).all()


@pytest.mark.parametrize(
    "job",
    [
        splitting.stratified_sample,
        exploration.sample_users,
        exploration.sparsity_sample,
    ],
)
def test_empty_input_returns_empty_sample(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
