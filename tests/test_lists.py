"""Test recommendation reach metrics against brute force, and list intervals against NumPy."""

from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from ratingloom.operators.reach import compute_reach_metrics
from ratingloom.plans.lists import list_difference_intervals
from ratingloom.sources.tables import literal_table
from tests.helpers import assert_same_rows, to_sorted_rows

RECOMMENDATION_SCHEMA = "user_id bigint, place int, movie_id bigint, score double"


def test_reach_metrics_match_brute_force(spark):
    rec_lists = [[0, 1, 2], [0, 1, 3], [2, 0], [4]]
    n_ratings = [50, 20, 20, None, 1, 7]
    rows = [
        (user, *x, 0.0)
        for user, movies in enumerate(rec_lists)
        for x in enumerate(movies, 1)
    ]
    catalogue = literal_table(spark, enumerate(n_ratings), "movie_id bigint, n bigint")
    rec_counts = np.bincount(np.concatenate(rec_lists), minlength=6)
    gini = np.abs(rec_counts[:, None] - rec_counts).mean() / (2 * rec_counts.mean())
    mean_overlap = np.mean([len({*a} & {*b}) for a, b in combinations(rec_lists, 2)])
    popularity = np.mean([n_ratings[row[2]] or 0 for row in rows])
    actual = compute_reach_metrics(
        literal_table(spark, rows, RECOMMENDATION_SCHEMA), catalogue
    )
    assert_same_rows(actual, [(4, 6, 5 / 6, gini, popularity, mean_overlap)])


def test_difference_intervals_are_null_without_training_ratings(spark, untrained_dir):
    intervals = list_difference_intervals(spark, untrained_dir)
    assert [row[3:] for row in to_sorted_rows(intervals)] == [
        (0, 0, None, None, None, False)
    ] * 9
