"""Test jobs on a tiny dataset with hand-computed expected rows.

The global mean is 3. Movies 10 and 30 have an effect of +1, and movies 20 and 40 of -1. Users 1, 2
and 3 have effects of +0.5, -0.5 and 0. With a regularization penalty of 5, the effects of
movies 10 and 30 are 2/7 and 1/6, and that of user 1 is 1/7.
"""

from datetime import date, datetime, timedelta
from math import sqrt

import pytest

from ratingloom.plans import (
    effects,
    updates,
)
from tests.helpers import to_sorted_rows, write_tables

NAN, DAY = float("nan"), 86_400
GENRES = "War| War ||war"


def at(epoch_seconds: float) -> datetime:
    return datetime(1970, 1, 1) + timedelta(seconds=epoch_seconds)


def day(epoch_days: int) -> date:
    return at(epoch_days * DAY).date()


TABLES = {
    "ratings": [
        *[(1, 10, 5.0, 1), (1, 20, 2.0, 2), (2, 10, 3.0, 3), (2, 20, 2.0, 4)],
        *[(3, 30, 4.0, None), (3, 40, 2.0, 5)],
        *[(None, 10, 4.2, 0), (4, 50, NAN, 0), (4, 50, NAN, 0)],
        *[(1, 10, 5.5, 9), (2**31, None, None, 0)],
    ],
    "probe_ratings": [
        *[(3, 30, 4.0, None), (3, 30, 4.0, None), (1, 30, 5.0, 9), (1, 10, 4.0, 9)],
        *[(9, 10, 1.0, 9), (1, 50, 2.0, None), (4, 99, 1.0, 9), (1, 10, 0.0, 9)],
    ],
    "movies": [
        (10, "Same", GENRES),
        (20, "Same", "War"),
        (30, None, None),
        (50, "New", ""),
    ],
    "movie_lines": list(
        enumerate([" 007 ::T:::G::x", "", '8::"Q', "9" * 19 + "::A::B"])
    ),
    "rating_events": [
        *[(1, 1, 10, "rate", 1.0, at(1.9), at(3601.9))] * 2,
        (3, 2, 10, "retract", None, at(7), at(7)),
        (4, 2, 20, "rate", 5.0, at(3), at(3604)),
        (6, 7, 10, "rate", 2.0, at(DAY), at(DAY)),
        (5, 7, 10, "rate", 4.0, at(DAY), at(DAY)),
        (2, 2, 10, "rate", 0.5, at(6), at(8)),
        (7, 3, 40, "RATE", 1.0, at(9), at(9)),
        (1, 1, 10, "rate", 1.0, at(1.9), at(3601.9)),
    ],
    "score_requests": [
        (request_id, *pair, at(0))
        for request_id, pair in enumerate(
            [(1, 10), (1, 20), (2, 10), (4, 10), (None, 99)]
        )
    ],
    "user_vectors": [(1, [0.5] * 30), (2, [0.5] * 29), (4, [0.5] * 30)],
    "movie_vectors": [(10, [0.25] * 30), (20, [-0.0625] * 30)],
    "prediction_log": [
        (1, "a", 1, 1, 7.0, 4.0, at(DAY - 1)),
        (2, "a", 1, 1, 1.0, 5.0, at(DAY)),
        (3, "a", 1, 1, 1.0, 0.0, at(0)),
        (4, "A", None, None, NAN, 3.0, at(0)),
        (5, "A", 1, 1, 2.0, 3.0, at(0)),
    ],
}

SHRUNK_SQUARED_ERRORS = [(5 / 6) ** 2, (5 / 6) ** 2, (71 / 42) ** 2, (4 / 7) ** 2]
GAINS = [
    baseline - shrunk
    for baseline, shrunk in zip((0, 0, 0.25, 0.25), SHRUNK_SQUARED_ERRORS)
]
DATA_QUALITY_COUNTS = {
    **{"rows": 11, "null_user": 1, "null_movie": 1, "null_rating": 1, "null_ts": 1},
    **{
        "nan_rating": 2,
        "out_of_range": 1,
        "off_step": 1,
        "unlisted_movie": 1,
        "wide_id": 1,
    },
    **{"repeated_row": 1, "repeated_pair": 2},
}
MOVIE_EFFECTS = {
    10: ("Same", 1, 2),
    20: ("Same", -1, 2),
    30: (None, 1, 1),
    40: (None, -1, 1),
}


def test_latest_rating_breaks_timestamp_ties_by_highest_rating(spark, tmp_path):
    ratings = [
        (1, 1, 5.0, None),
        (1, 1, 2.0, 7),
        (1, 1, 3.0, 7),
        (1, 1, 4.0, 6),
        (1, 1, 9.0, 8),
    ]
    latest = updates.get_latest_ratings(spark, write_tables(tmp_path, ratings=ratings))
    assert to_sorted_rows(latest) == [(1, 1, 3.0, 7, 4)]
