"""Tests for the neighbourhood and genre models using holdout accuracy and hand-computed values."""

import pytest

from ratingloom.models.genres import fit_genres
from ratingloom.sources.tables import SCHEMAS, literal_table
from tests.helpers import assert_same_rows, make_ratings_df


def test_unseen_movie_is_predicted_from_all_folds(spark):
    genres_by_movie = {1: "War", 2: "Fable", 3: "War| War", 4: "War|Fable", 5: None}
    movies_df = literal_table(
        spark,
        [(movie_id, "", genres) for movie_id, genres in genres_by_movie.items()],
        SCHEMAS["movies"],
    )
    ratings_df = make_ratings_df(
        spark, [(1, 1, 5.0), (1, 2, 2.0), (2, 1, 1.0), (2, 2, 4.0)]
    )
    user_movie_pairs = [(1, 3), (1, 4), (1, 5), (1, 6), (9, 3)]
    pairs_df = literal_table(spark, user_movie_pairs, "user_id bigint, movie_id bigint")
    # User 1 has a bias of +0.5, plus a regularised War genre effect of 1.5 / (1 + 1.5).
    assert_same_rows(
        fit_genres(ratings_df, movies_df).predict(pairs_df).drop("fold"),
        [
            (1, 3, 3.5, 4.1),
            (1, 4, 3.5, 3.5),
            (1, 5, 3.5, 3.5),
            (1, 6, 3.5, 3.5),
            (9, 3, 3.0, 3.0),
        ],
    )
