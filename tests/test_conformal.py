"""Test conformal margins against sorted errors per bin, and interval coverage on held-out data."""

import numpy as np
import pytest

from ratingloom.models.conformal import SUPPORT_BIN_EDGES, calibrate, predict_intervals
from ratingloom.models.effects import fit_effects
from ratingloom.models.factorization import FactorSettings
from ratingloom.plans.common_sql import FITTED, PROBE, join_effects_sql
from ratingloom.plans.confidence import prediction_intervals
from ratingloom.sources.tables import Tables
from tests.helpers import assert_same_rows, make_ratings_df, run_sql, read_output_table


def reference_margins(data_dir: str) -> list[tuple]:
    rows = run_sql(
        data_dir, f"WITH {FITTED}, {PROBE} FROM {join_effects_sql('probe')}"
    ).to_pandas()
    rows, edges, margins = rows.fillna(0), np.array(SUPPORT_BIN_EDGES), []
    errors = ((rows.mu + rows.b_i + rows.b_u).clip(0.5, 5) - rows.rating).abs()
    bins = [
        edges[np.searchsorted(edges, n, "right") - 1]
        for n in (rows.n_user, rows.n_movie)
    ]
    for (user_bin, movie_bin), group in errors.groupby(bins):
        rank = -(-9 * (len(group) + 1) // 10)
        margins.append(
            (int(user_bin), int(movie_bin), len(group), [*sorted(group), 4.5][rank - 1])
        )
    return margins


@pytest.mark.parametrize(
    "folder, route", [("medium_dir", "spark"), ("odd_dir", "as_if_large")]
)
def test_margins_match_reference_quantiles(request, spark, folder, route):
    request.getfixturevalue(route)
    tables = Tables(spark, request.getfixturevalue(folder))
    margins = calibrate(fit_effects(tables.ratings()), tables.probe())
    assert_same_rows(margins, reference_margins(tables.folder))


def test_ninety_percent_coverage_requires_nine_calibration_samples(spark):
    model = fit_effects(make_ratings_df(spark, [(1, 1, 4.0)]))
    holdout = [(1, 1, 4.0)] * 8 + [(1, 1, 2.5)] + [(2, 1, 4.0)] * 8
    margins = calibrate(model, make_ratings_df(spark, holdout))
    assert_same_rows(margins, [(1, 1, 9, 1.5), (0, 1, 8, 4.5)])
    pairs = make_ratings_df(spark, [(1, 1, None), (2, 1, None), (None, None, None)])
    assert_same_rows(
        predict_intervals(model, margins, pairs).drop("movie_id", "rating", "ts"),
        [
            (1, 1, 1, 4.0, 2.5, 5.0),
            (2, 0, 1, 4.0, 0.5, 5.0),
            (None, 0, 0, 4.0, 0.5, 5.0),
        ],
    )
    with pytest.raises(ValueError, match="coverage"):
        calibrate(model, pairs, coverage=1.0)


def test_intervals_are_valid_for_all_requests_and_cover_held_out_ratings(
    spark, medium_dir, tmp_path
):
    fast_settings = FactorSettings(8, max_iterations=3)
    intervals = prediction_intervals(
        spark, medium_dir, str(tmp_path), settings=fast_settings
    )
    requests = Tables(spark, medium_dir).requests()
    valid_intervals = intervals.where(
        "0.5 <= lo AND lo <= pred AND pred <= hi AND hi <= 5"
    )
    assert_same_rows(valid_intervals.select(*requests.columns), requests)
    coverage = read_output_table(spark, tmp_path, "coverage").toPandas()
    assert 0.88 < coverage.n_covered.sum() / coverage.n.sum() < 0.93
    assert np.average(coverage.width, weights=coverage.n) < 3


def test_intervals_are_null_without_training_ratings(spark, untrained_dir):
    intervals = prediction_intervals(spark, untrained_dir)
    n_requests = Tables(spark, untrained_dir).requests().count()
    assert_same_rows(
        intervals.select("pred", "lo", "hi"), [(None, None, None)] * n_requests
    )
