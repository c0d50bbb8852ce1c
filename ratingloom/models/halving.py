"""Successive halving: train all candidates for a few passes, then continue with the better half.

A model's movie factors are its entire training state, since each pass starts by refitting the
users. Resuming a candidate from its stored model is therefore identical to uninterrupted training.
"""

import math
from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame

from ratingloom.models.effects import EffectsModel
from ratingloom.models.factorization import FactorSettings, concat_features
from ratingloom.models.hybrid import HybridModel, fit_hybrid_candidates
from ratingloom.models.tuning import Score, score_together
from ratingloom.operators.blocks import BlockMatrix


class Stage(NamedTuple):
    """The number of candidates in a stage and their cumulative pass count when it ends."""

    n_candidates: int
    passes: int


def plan_stages(n_candidates: int, final_passes: int) -> list[Stage]:
    """Halve the candidates until one remains, spreading `final_passes` evenly over the stages."""
    sizes = [n_candidates]
    while sizes[-1] > 1:
        sizes.append(math.ceil(sizes[-1] / 2))
    if n_candidates < 1 or final_passes < len(sizes):
        raise ValueError(
            f"{final_passes} passes cannot narrow down {n_candidates} candidates"
        )
    return [
        Stage(size, final_passes * i // len(sizes)) for i, size in enumerate(sizes, 1)
    ]


def train_stage(
    train: DataFrame,
    holdout: DataFrame,
    effects: EffectsModel,
    candidates: Sequence[FactorSettings],
    prev_models: Sequence[HybridModel],
    passes: int,
    seed: int,
    residuals: BlockMatrix | None = None,
) -> tuple[list[Score], list[HybridModel]]:
    """Train candidates to `passes` total passes, resuming from any `prev_models`, and score them."""
    completed_passes = prev_models[0].training["passes"] if prev_models else 0
    initial_factors = (
        concat_features([(m.movies.df, slice(0, m.n_factors)) for m in prev_models])
        if prev_models
        else None
    )
    stage_settings = [
        c._replace(max_iterations=passes - completed_passes, tolerance=0.0)
        for c in candidates
    ]
    combined, models = fit_hybrid_candidates(
        train, effects, stage_settings, seed, initial_factors, residuals
    )
    totals = {"passes": passes, "max_iterations": passes}
    models = [replace(model, training=model.training | totals) for model in models]
    return score_together(combined, candidates, holdout), models


def select_best_candidates(
    candidates: Sequence[FactorSettings], scores: Sequence[Score], n: int
) -> list[FactorSettings]:
    """Return the `n` candidates with the lowest RMSE, breaking ties by lowest rank and penalties."""
    best = [
        score[:3] for score in sorted(scores, key=lambda s: (s.rmse or 0.0, s[:3]))[:n]
    ]
    return [candidate for candidate in candidates if candidate[:3] in best]
