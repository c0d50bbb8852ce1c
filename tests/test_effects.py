"""Test the effects model against hand-computed values, and its joint fit against exact ridge."""

import numpy as np
import pytest
from ratingloom.models.effects import fit_effects
from ratingloom.models.joint import fit_jointly
from tests.helpers import assert_same_rows, make_ratings_df

TRAIN = [
    (1, 10, 5.0),
    (1, 20, 4.0),
    (1, 30, 3.0),
    (2, 10, 4.0),
    (2, 20, 2.0),
    (3, 10, 4.5),
    (3, 30, 0.5),
    (4, 40, 5.0),
]
TEST = [(2, 30, 1.5), (3, 20, 3.0), (4, 10, 4.0), (1, 40, 5.0)]


def exact_joint_effects(ratings: list[tuple], penalty: float) -> list[tuple]:
    ids = sorted(
        {("user", row[0]) for row in ratings} | {("movie", row[1]) for row in ratings}
    )
    column_index = {key: i for i, key in enumerate(ids)}
    design = np.zeros((len(ratings), len(ids)))
    for i, (user, movie, *_) in enumerate(ratings):
        design[i, [column_index["user", user], column_index["movie", movie]]] = 1
    values = np.array([row[2] for row in ratings])
    gram = design.T @ design + penalty * np.eye(len(ids))
    effects = np.linalg.solve(gram, design.T @ (values - values.mean()))
    return [(*key, effect) for key, effect in zip(ids, effects.tolist())]


@pytest.mark.parametrize(
    "penalty, b_i, b_u, predictions",
    [
        (
            0,
            [1, -1 / 2, -7 / 4, 3 / 2],
            [11 / 12, -3 / 4, -5 / 8, 0],
            [1.0, 19 / 8, 4.5, 71 / 12],
        ),
        (
            1,
            [3 / 4, -1 / 3, -7 / 6, 3 / 4],
            [9 / 16, -17 / 36, -19 / 36, 3 / 8],
            [67 / 36, 95 / 36, 37 / 8, 77 / 16],
        ),
    ],
)
def test_effects_and_predictions(spark, penalty, b_i, b_u, predictions):
    model = fit_effects(make_ratings_df(spark, TRAIN), penalty)
    assert (model.mean_rating, model.n_ratings) == (3.5, 8)
    movies, users = model.movies.df, model.users.df
    assert_same_rows(
        movies.select("movie_id", "b_i"), zip([10, 20, 30, 40], map(float, b_i))
    )
    assert_same_rows(users.select("user_id", "b_u"), zip([1, 2, 3, 4], map(float, b_u)))
    predicted = model.predict(
        make_ratings_df(spark, TEST).select("user_id", "movie_id")
    )
    assert_same_rows(
        predicted.select("user_id", "pred"), zip([2, 3, 4, 1], predictions)
    )


def test_rejects_negative_penalty(spark):
    with pytest.raises(ValueError, match="penalty"):
        fit_effects(make_ratings_df(spark, TRAIN), -1)


def test_joint_fit_converges_to_ridge_solution(spark):
    fit = fit_jointly(make_ratings_df(spark, TRAIN), penalty=1, tolerance=1e-9)
    assert fit.converged
    assert_same_rows(fit.model.by_side().drop("n"), exact_joint_effects(TRAIN, 1))


def test_joint_fit_reports_non_convergence_at_max_iterations(spark):
    fit = fit_jointly(make_ratings_df(spark, TRAIN), penalty=1, max_iterations=1)
    assert not fit.converged and fit.iterations == 1
    assert_same_rows(
        fit.model.by_side().drop("n"), exact_joint_effects(TRAIN, 1), fit.error_bound
    )
