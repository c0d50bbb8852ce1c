"""Approximate results stay within their stated error bounds of the exact results."""

import numpy as np
import pandas as pd
import pytest

from ratingloom.operators import sketches
from ratingloom.plans import estimates
from ratingloom.sources.tables import Tables
from tests.helpers import compute_training_residuals


@pytest.fixture(params=["medium_dir", "odd_dir", "untrained_dir"])
def tables(spark, request) -> Tables:
    return Tables(spark, request.getfixturevalue(request.param))


def test_approx_ratings_profile(spark, tables, monkeypatch):
    monkeypatch.setattr(sketches, "TASKS_PER_MERGE", 2)
    train = tables.ratings().toPandas()
    probe = tables.probe().toPandas()
    datasets = {"train": train, "probe": probe, "both": pd.concat([train, probe])}
    actual = estimates.approx_ratings_profile(spark, tables.folder).collect()
    assert sorted(row.data_set for row in actual) == sorted(datasets)
    for name, n_ratings, *estimated in actual:
        rows = datasets[name]
        pairs = rows.drop_duplicates(["user_id", "movie_id"])
        exact = [rows.user_id.nunique(), rows.movie_id.nunique(), len(pairs)]
        assert n_ratings == len(rows)
        assert estimated == pytest.approx(exact, rel=0.03)


def test_approx_movie_audience(spark, tables):
    exact = (
        tables.ratings().toPandas().groupby("movie_id").user_id.agg(["size", "nunique"])
    )
    actual = (
        estimates.approx_movie_audience(spark, tables.folder)
        .orderBy("movie_id")
        .toPandas()
    )
    assert actual.movie_id.tolist() == exact.index.tolist()
    assert actual.n.tolist() == exact["size"].tolist()
    assert actual.n_users.between(1, actual.n).all()
    assert actual.n_users.tolist() == pytest.approx(
        exact["nunique"].tolist(), rel=0.05, abs=1
    )


def test_approx_residual_quantiles(spark, tables):
    rows = compute_training_residuals(tables.folder)
    exact = {
        "mean": rows.rating - rows.mu,
        "movie": rows.res + rows.b_u,
        "movie_user": rows.res,
    }
    actual = estimates.approx_residual_quantiles(spark, tables.folder).collect()
    assert (
        len({(row.method, row.prob) for row in actual})
        == len(actual)
        == (21 if len(rows) else 0)
    )
    for method, prob, n, res in actual:
        assert n == len(rows)
        assert np.abs(exact[method] - res).min() < 1e-9
        assert (exact[method] < res - 1e-9).sum() <= (prob + 0.001) * n + 1
        assert (exact[method] <= res + 1e-9).sum() >= (prob - 0.001) * n - 1


def assert_most_active(actual: pd.DataFrame, ratings: pd.DataFrame) -> None:
    tolerance = 0.0001 * len(ratings)
    assert (actual.n_ratings == len(ratings)).all()
    for side in ("user", "movie"):
        exact = ratings[f"{side}_id"].value_counts()
        top_k = actual[actual.side == side]
        top_k = top_k.sort_values(["n_estimate", "id"], ascending=[False, True])
        assert top_k.place.tolist() == list(range(1, min(20, len(exact)) + 1))
        assert top_k.id.is_unique
        assert top_k.n_estimate.tolist() == pytest.approx(
            exact[top_k.id].tolist(), abs=tolerance
        )
        assert not (exact.drop(top_k.id) > exact[top_k.id].min() + 2 * tolerance).any()


def test_approx_most_active(spark, tables):
    actual = estimates.approx_most_active(spark, tables.folder).toPandas()
    assert_most_active(actual, tables.ratings().toPandas())


def test_most_active_with_sketch_overflow_and_few_heavy_hitters(spark):
    ratings = spark.range(0, 300_000, 1, 6).selectExpr(
        "if(id % 3 = 0, 0, id) AS user_id", "bigint(sqrt(id)) AS movie_id"
    )
    assert_most_active(
        sketches.estimate_most_active(ratings, 20).toPandas(), ratings.toPandas()
    )
