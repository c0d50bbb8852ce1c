"""Test effect standard errors against a dense matrix inverse computed with NumPy."""

import numpy as np
import pandas as pd
import pytest
from ratingloom.models.factorization import FactorSettings
from ratingloom.plans.confidence import (
    effect_standard_errors,
    model_difference_intervals,
)
from tests.helpers import compute_training_residuals, write_tables


def reference_effects_and_std_errors(data_dir: str) -> pd.DataFrame:
    rows = compute_training_residuals(data_dir)
    counts = pd.crosstab(rows.user_id, rows.movie_id)
    centered = rows.rating - rows.rating.mean()
    blocks = [np.diag(counts.sum(axis=1)), counts], [
        counts.T,
        np.diag(counts.sum(axis=0)),
    ]
    inverse = np.linalg.inv(np.block(list(blocks)) + 5 * np.eye(sum(counts.shape)))
    sums = pd.concat(
        {x: centered.groupby(rows[f"{x}_id"]).sum() for x in ("user", "movie")}
    )
    effects = pd.Series(inverse @ sums, sums.index)
    residuals = (
        centered
        - rows.user_id.map(effects["user"])
        - rows.movie_id.map(effects["movie"])
    )
    std_errors = np.sqrt((residuals**2).mean() * inverse.diagonal())
    return pd.DataFrame({"effect": effects, "std_error": std_errors}).sort_index()


@pytest.fixture
def entangled_dir(spark, tmp_path) -> str:
    """Write nearly isolated user-movie pairs and small bicliques with many repeated ratings."""
    rng = np.random.default_rng(0)
    pairs = [(i, i) for i in range(8) for _ in range(30 * i + 1)]
    pairs += [
        (u, m) for u in range(10, 30) for m in range(10, 30) if u // 2 == m // 2
    ] * 8
    pairs += [(99, movie) for movie in range(0, 30, 3)]
    return write_tables(
        tmp_path, ratings=[(*x, rng.integers(1, 11) / 2, 0) for x in pairs]
    )


@pytest.mark.parametrize(
    "folder, route",
    [("medium_dir", "spark"), ("entangled_dir", "spark"), ("odd_dir", "as_if_large")],
)
def test_standard_errors_match_dense_inverse(request, spark, folder, route):
    request.getfixturevalue(route)
    data_dir = request.getfixturevalue(folder)
    actual = effect_standard_errors(spark, data_dir).toPandas()
    expected = reference_effects_and_std_errors(data_dir)
    assert list(actual) == ["side", "id", "n", "effect", "std_error"]
    actual = actual.set_index(["side", "id"]).sort_index()
    assert actual.index.tolist() == expected.index.tolist()
    assert np.abs(actual.effect.to_numpy() - expected.effect.to_numpy()).max() < 5e-4
    relative_errors = np.abs(
        actual.std_error.to_numpy() / expected.std_error.to_numpy() - 1
    )
    assert relative_errors.max() < 0.06 and np.mean(relative_errors < 0.03) >= 0.95


def test_empty_ratings_return_no_standard_errors(spark, untrained_dir):
    assert effect_standard_errors(spark, untrained_dir).collect() == []
