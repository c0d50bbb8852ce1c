"""Test the bucketed threshold search against Benjamini-Hochberg on sorted p-values."""

import math

import numpy as np
import pytest
from ratingloom.plans.confidence import credible_effects

NOISE = np.random.default_rng(0).normal(size=3000)
SCORES = {
    "signals among noise": (NOISE + np.repeat([0, 3, -3], [2600, 200, 200])).tolist(),
    "noise alone": NOISE.tolist(),
    "ties that pass only together": [2.2] * 70 + [0.1] * 20 + [None] * 10,
    "one remote score": [-1e6, *NOISE[:200].tolist()],
    "no rows": [],
}


def reference_discoveries(scores: list[float | None], fdr: float = 0.05) -> list[str]:
    p_values = [math.erfc(abs(z or 0) / math.sqrt(2)) for z in scores]
    ranked = enumerate(sorted(p_values), 1)
    threshold = max(
        (p for rank, p in ranked if p <= fdr * rank / len(scores)), default=-1
    )
    tests = zip(p_values, scores)
    return [
        "unclear" if p > threshold else "above" if z > 0 else "below" for p, z in tests
    ]


def test_fdr_is_controlled_per_side_and_single_rating_is_not_significant(
    spark, small_dir
):
    actual = credible_effects(spark, small_dir).toPandas()
    assert list(actual) == ["side", "id", "n", "effect", "std_error", "verdict"]
    for _, side in actual.groupby("side"):
        assert side.verdict.tolist() == reference_discoveries(
            (side.effect / side.std_error).tolist()
        )
    assert set(actual.verdict) == {"above", "below", "unclear"}
    assert set(actual.verdict[actual.n == 1]) == {"unclear"}


def test_empty_ratings_return_no_effects(spark, untrained_dir):
    assert credible_effects(spark, untrained_dir).collect() == []
