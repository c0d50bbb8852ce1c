"""Test the hybrid model against dense linear algebra and for accuracy on held-out ratings."""

import numpy as np
import pandas as pd
import pytest

from ratingloom.models import factorization as solver
from ratingloom.models.effects import fit_effects
from ratingloom.models.factorization import FactorSettings
from ratingloom.models.hybrid import HybridModel
from ratingloom.operators import blocks
from ratingloom.plans import factorization, patterns
from ratingloom.plans.effects_sql import PREDICT_EFFECT_MODELS, RESIDUALS
from ratingloom.sources.tables import Tables
from tests.helpers import (
    assert_same_rows,
    run_sql,
    compute_training_residuals,
    read_output_table,
)


def root_mean_square(values) -> float:
    return float(np.sqrt(np.mean(np.square(values))))


def collect_vectors_by_id(df, key: str) -> dict[int, np.ndarray]:
    return {row[key]: np.array(row.features) for row in df.collect()}


def tastes(rows: pd.DataFrame, users: dict, movies: dict) -> np.ndarray:
    pairs = zip(rows.user_id, rows.movie_id)
    return np.array([users[user] @ movies[movie] for user, movie in pairs])


def stored_factors(spark, path) -> tuple[dict, dict]:
    model = HybridModel.load(spark, str(path))
    return collect_vectors_by_id(model.users.df, "user_id"), collect_vectors_by_id(
        model.movies.df, "movie_id"
    )


def solve_ridge(
    rows: pd.DataFrame, key: str, fixed_factors: dict, penalty: float
) -> np.ndarray:
    design = np.array([fixed_factors[entity_id] for entity_id in rows[key]])
    gram = design.T @ design + penalty * len(rows) * np.eye(design.shape[1])
    return np.linalg.solve(gram, design.T @ rows.res)


def factorize(
    spark, data_dir, candidates, passes
) -> tuple[dict, dict, list[list[float]]]:
    ratings = Tables(spark, data_dir).ratings()
    candidates = [candidate._replace(max_iterations=passes) for candidate in candidates]
    fit = solver.factorize(ratings, fit_effects(ratings), candidates)
    objectives = list(fit.objectives.values())
    return (
        collect_vectors_by_id(fit.users, "user_id"),
        collect_vectors_by_id(fit.movies, "movie_id"),
        objectives,
    )


def test_als_iteration_solves_each_side_exactly_and_counts_duplicates(
    spark, odd_dir, either_route, monkeypatch
):
    monkeypatch.setattr(blocks, "FAN_IN", 3)
    rows = compute_training_residuals(odd_dir)
    candidates = [FactorSettings(4, 0.02, 0.1)]
    users, movies, _ = factorize(spark, odd_dir, candidates, passes=1)
    _, next_movies, (objectives,) = factorize(spark, odd_dir, candidates, passes=2)
    for user, group in rows.groupby("user_id"):
        assert users[user] == pytest.approx(
            solve_ridge(group, "movie_id", movies, 0.02), abs=1e-4
        )
    for movie, group in rows.groupby("movie_id"):
        assert next_movies[movie] == pytest.approx(
            solve_ridge(group, "user_id", users, 0.1), abs=1e-4
        )
    pair_deviations = rows.res - rows.groupby(["user_id", "movie_id"]).res.transform(
        "mean"
    )
    objective = (
        np.square(rows.res - tastes(rows, users, next_movies)).sum()
        + 0.02 * sum(np.square(users[user]).sum() for user in rows.user_id)
        + 0.1 * sum(np.square(next_movies[movie]).sum() for movie in rows.movie_id)
    )
    assert objectives[1] == pytest.approx(
        objective - np.square(pair_deviations).sum(), rel=1e-4
    )
    assert objectives[1] < objectives[0]


def test_candidates_trained_together_do_not_affect_each_other(spark, odd_dir):
    fast = FactorSettings(3, 0.1, 0.1, tolerance=0.01)
    slow = FactorSettings(5, 0.001, 0.001, tolerance=0.01)
    standalone, _, _ = factorize(spark, odd_dir, [fast], passes=20)
    combined, _, objectives = factorize(spark, odd_dir, [fast, slow], passes=20)
    assert len(objectives[0]) != len(objectives[1])
    for user, features in standalone.items():
        assert len(combined[user]) == 8
        assert combined[user][:3] == pytest.approx(features, abs=1e-4)


def test_factors_explain_training_residuals(spark, small_dir):
    rows = compute_training_residuals(small_dir)
    factors = factorization.factorize_residuals(spark, small_dir)
    assert factors.schema.simpleString() == (
        "struct<side:string,id:bigint,n:bigint,features:array<float>>"
    )
    counts = [
        (side, *item) for side in ("user", "movie") for item in _count_by_id(rows, side)
    ]
    assert_same_rows(factors.drop("features"), counts)
    users, movies = (
        collect_vectors_by_id(factors.where(f"side = '{s}'"), "id")
        for s in ("user", "movie")
    )
    assert {vector.shape for vector in [*users.values(), *movies.values()]} == {(30,)}
    assert root_mean_square(
        rows.res - tastes(rows, users, movies)
    ) <= 0.75 * root_mean_square(rows.res)


def _count_by_id(rows: pd.DataFrame, side: str) -> list[tuple[int, int]]:
    return list(rows[f"{side}_id"].value_counts().to_dict().items())


def test_hybrid_outperforms_effects_model_on_probe_set(spark, medium_dir, tmp_path):
    predictions = factorization.hybrid_model_evaluation(
        spark, medium_dir, str(tmp_path)
    )
    expected_sql = f"""SELECT user_id, movie_id, rating, ts, rating - res FROM ({RESIDUALS})
                 WHERE origin = 'probe' AND res IS NOT NULL"""
    assert_same_rows(predictions.drop("pred"), run_sql(medium_dir, expected_sql))
    rows = predictions.toPandas()
    raw_predictions = rows.base + tastes(
        rows, *stored_factors(spark, tmp_path / "hybrid_model")
    )
    assert rows.pred.to_numpy() == pytest.approx(
        raw_predictions.clip(0.5, 5).to_numpy()
    )
    assert root_mean_square(rows.pred - rows.rating) <= 0.85 * root_mean_square(
        rows.base - rows.rating
    )
    (result,) = read_output_table(spark, tmp_path, "results").collect()
    assert (result.n, result.rmse) == (
        len(rows),
        pytest.approx(root_mean_square(rows.pred - rows.rating)),
    )


def test_final_validation_matches_written_outputs(spark, medium_dir, tmp_path):
    (result,) = factorization.final_validation(
        spark, medium_dir, str(tmp_path)
    ).collect()
    splits = read_output_table(spark, tmp_path, "splits").toPandas()
    rows = read_output_table(spark, tmp_path, "final_predictions").toPandas()
    dev = splits[splits.split == "dev"]
    assert result.asDict() == {
        "n_ratings": Tables(spark, medium_dir).ratings().count(),
        "n_dev": len(dev),
        "n_validation": (splits.split == "validation").sum(),
        "base_rmse": pytest.approx(root_mean_square(rows.base - rows.rating)),
        "rmse": pytest.approx(root_mean_square(rows.pred - rows.rating)),
    }
    movie_means = dev.groupby("movie_id").rating.mean()
    b_u = (dev.rating - dev.movie_id.map(movie_means)).groupby(dev.user_id).mean()
    assert np.allclose(
        rows.base, rows.movie_id.map(movie_means) + rows.user_id.map(b_u)
    )
    assert result.rmse <= 0.85 * result.base_rmse


def test_loaded_model_matches_original_predictions(spark, odd_dir):
    predictions = factorization.hybrid_model_roundtrip(spark, odd_dir)
    expected_sql = f"SELECT request_id, pred_movie_user FROM ({PREDICT_EFFECT_MODELS})"
    assert_same_rows(
        predictions.select("request_id", "base"), run_sql(odd_dir, expected_sql)
    )
    for row in predictions.collect():
        assert row.pred == row.pred_loaded
        assert row.pred is None if row.base is None else 0.5 <= row.pred <= 5


def test_refitted_user_factors_match_direct_solve(spark, odd_dir, either_route):
    movies = collect_vectors_by_id(Tables(spark, odd_dir).vectors("movie"), "movie_id")
    rows = compute_training_residuals(odd_dir)
    expected = [
        (user, len(group), solve_ridge(group, "movie_id", movies, 0.01).tolist())
        for user, group in rows[rows.movie_id.isin(movies)].groupby("user_id")
    ]
    assert_same_rows(factorization.refit_user_factors(spark, odd_dir), expected)


def test_recommendations_match_saved_model(spark, odd_dir, tmp_path):
    recommendations = patterns.train_and_recommend(spark, odd_dir, str(tmp_path))
    users, movies = stored_factors(spark, tmp_path / "model")
    rows = compute_training_residuals(odd_dir)
    b_i = dict(zip(rows.movie_id, rows.b_i))
    expected = []
    for user, group in rows.groupby("user_id"):
        baseline = group.mu.iloc[0] + group.b_u.iloc[0]
        unrated = set(movies) - set(group.movie_id)
        scores = {
            movie: baseline + b_i[movie] + users[user] @ movies[movie]
            for movie in unrated
        }
        for rank, movie in enumerate(
            sorted(scores, key=scores.get, reverse=True)[:10], 1
        ):
            expected.append((user, rank, movie, float(np.clip(scores[movie], 0.5, 5))))
    assert_same_rows(recommendations, expected)


@pytest.mark.parametrize(
    "job, n_rows",
    [
        (factorization.factorize_residuals, 0),
        (factorization.hybrid_model_evaluation, 0),
        (factorization.final_validation, 1),
        (factorization.hybrid_model_roundtrip, 200),
        (factorization.refit_user_factors, 0),
        (patterns.train_and_recommend, 0),
    ],
)
def test_without_valid_training_ratings(spark, untrained_dir, job, n_rows):
    assert len(job(spark, untrained_dir).collect()) == n_rows
