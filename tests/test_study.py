"""End-to-end tests that recompute the rating study's results from its written output."""

import numpy as np
import pandas as pd
import pytest
from ratingloom.plans.loading_sql import LOAD_RATING_ARCHIVE
from ratingloom.plans.study import run_full_rating_study, model_comparison


def rmse(predictions, eval_pdf: pd.DataFrame) -> float:
    return float(np.sqrt(np.mean(np.square(np.asarray(predictions - eval_pdf.rating)))))


def nested_predictions(
    train_pdf: pd.DataFrame, eval_pdf: pd.DataFrame, penalty: float
) -> list:
    def estimate_effect(residuals: pd.Series, group_key: str) -> pd.Series:
        groups = residuals.groupby(train_pdf[group_key])
        return groups.sum() / (groups.size() + penalty)

    mu = train_pdf.rating.mean()
    b_i = estimate_effect(train_pdf.rating - mu, "movie_id")
    b_u = estimate_effect(
        train_pdf.rating - mu - train_pdf.movie_id.map(b_i), "user_id"
    )
    movie_effect_predictions = mu + eval_pdf.movie_id.map(b_i)
    return [
        mu,
        movie_effect_predictions,
        movie_effect_predictions + eval_pdf.user_id.map(b_u),
    ]


def test_study_reports_all_steps_for_small_input(spark, odd_dir):
    assert [row.step for row in run_full_rating_study(spark, odd_dir).collect()] == [
        1,
        2,
        3,
        4,
        5,
        6,
    ]
