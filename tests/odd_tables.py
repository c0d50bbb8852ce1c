"""Small tables of edge-case rows. All test data, including the malformed lines, is synthetic."""

import random
from datetime import datetime, timedelta

NAN, INF = float("nan"), float("inf")
INT64_MAX = 2**63 - 1
USERS = [*range(1, 41), -7, 2**33, 2**33 + 2**32, INT64_MAX]
MOVIES = [*range(100, 124), 0, -3, 2**32 + 100, INT64_MAX]
START = datetime(2024, 12, 30, 22, 30)

CATALOGUE = [
    (100, "Saga, The: I (1990)", "Drama|War"),
    (101, "Saga: II (1992)", " Drama |Drama||drama"),
    (102, "Dr. `X` (2001)", ""),
    (103, None, None),
    (104, "saga", "War|\tWar"),
    (105, ": nothing before", "|"),
    (106, "A, The B, The", "Comedy"),
    (107, "Here, There", "Comedy"),
    (108, "Café", "Fable"),
    (109, "Cafe\u0301", "Fable"),
    (110, "Two\nlines, The: end", "Fable|War"),
    (111, "user_id", "War"),
    (112, "$1 \\ , The", "War"),
    (INT64_MAX, "Far away", "Nature"),
    (999, "Never rated", "Nature"),
]

RATING_LINES = [
    "1::100::4.5::10",
    "1::100::4.5::10",
    " 002 :: 101 :: 3 :: 11 ",
    "3\t102\t0.5\t12",
    "3::103\t5.000::13",
    "999999999999999999::7::1::0",
    "9999999999999999999::7::1::0",
    "",
    "user::movie::rating::time",
    "1::100::4",
    "1::100::4::10::web",
    "1:::100::4::10",
    "1::::4::10",
    "1::100::4::",
    '"1::100::4::10',
    "-1::100::4::10",
    "+1::100::4::10",
    "1::100::4.::10",
    "1::100::.5::10",
    "1::100::4e0::10",
    "1::100::3,5::10",
    "1::100::NaN::10",
    "1::100::４::10",
    "1::100::4::10\u00a0",
    "1::100::4::10\u2028",
    "1::100::4::1 0",
    "1::100::4::10\r",
    "1::100::0::10",
    "1::100::5.5::10",
    "1::100::" + "9" * 400 + "::10",
    "1,100,4,10",
]

MOVIE_LINES = [
    "100::Zebra (1990)::Drama",
    "100::Apple (1990)::War",
    "100::Apple (1990)::Comedy",
    ' 0101 ::"Q" r \\ (1990) ::Z',
    "102::T:::G::x",
    "103::only",
    "103::only",
    "7::\U0001f39e::A",
    "7::Ａ::A",
    "104",
    "x::T::G",
    "::T::G",
    "1e2::T::G",
    "",
]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate deterministic rows for every input table."""
    rng = random.Random(7)
    ratings = _ratings(rng, 1100, USERS, MOVIES)
    # Add skew: duplicates of a single row make up a third of the table.
    ratings += [(13, 100, 4.0, 50)] * (len(ratings) // 2) + [
        (77, 555, 2.0, 1),
        (78, 100, 1.0, 2),
    ]
    probe = _ratings(rng, 150, [*USERS, 500, 501], [*MOVIES, 999, 998])
    probe += ratings[:12] + ratings[:3] + [(500, 998, 3.0, None)] * 2
    rng.shuffle(ratings)
    user_ids = [*USERS, 500, None]
    movie_ids = [*MOVIES, 999, None]
    return {
        "ratings": ratings,
        "probe_ratings": probe,
        "movies": CATALOGUE,
        "rating_lines": [
            (i, ["a.dat", "b c+%2F=.dat", "_d/é", ""][i % 4], line)
            for i, line in enumerate(RATING_LINES)
        ],
        "movie_lines": list(enumerate(MOVIE_LINES)),
        "rating_events": _make_events(rng),
        "score_requests": [
            (i, rng.choice(user_ids), rng.choice(movie_ids), START) for i in range(200)
        ],
        "prediction_log": _predictions(rng),
        "user_vectors": _vectors(rng, [*USERS[3:], 500]),
        "movie_vectors": _vectors(rng, [*MOVIES[2:], 999]),
    }


def _ratings(
    rng: random.Random, n: int, users: list[int], movies: list[int]
) -> list[tuple]:
    values = [step / 2 for step in range(1, 11)] * 6 + [
        3.7,
        0.75,
        None,
        NAN,
        INF,
        -INF,
        0.0,
        5.5,
    ]
    popularity = [4 if i < 7 else 1 for i in range(len(movies) + 1)]
    return [
        (
            rng.choice([*users, None]),
            rng.choices([*movies, None], popularity)[0],
            rng.choice(values),
            rng.choice([None, -5, 50, 51, 52]),
        )
        for _ in range(n)
    ]


def _make_events(rng: random.Random) -> list[tuple]:
    epoch = datetime(1970, 1, 1)
    times = [
        epoch + timedelta(seconds=offset) for offset in (-5.5, 50, 51, 51.25, 51.75, 52)
    ]
    times += [START + timedelta(hours=offset) for offset in (0, 1.5, 30)]
    events = []
    for event_id in range(-20, 280):
        event_time = rng.choice(times)
        events.append(
            (
                event_id,
                rng.choice([*USERS[:14], 500, None]),
                rng.choice([*MOVIES[:8], 999, None]),
                rng.choice(["rate"] * 5 + ["retract", "retract", "Rate", "undo"]),
                rng.choice([0.5, 2.0, 3.7, 5.0, 5.0, None, NAN, 9.0]),
                event_time,
                event_time + timedelta(seconds=rng.choice([1, 3600, 3600.001, 10**6])),
            )
        )
    events += events[:60]
    rng.shuffle(events)
    return events


def _predictions(rng: random.Random) -> list[tuple]:
    predictions_by_model = {
        "clean": [0.5, 3.2, 5.0, 7.0, -1.0],
        "Clean": [2.0, None, NAN, INF, -INF],
        "clean ": [None],
    }
    return [
        (
            i,
            model := rng.choice(list(predictions_by_model)),
            None,
            100,
            rng.choice(predictions_by_model[model]),
            rng.choice([0.5, 3.0, 5.0, None, 0.0, NAN]),
            START + timedelta(hours=rng.choice([0, 1.5, 25.5, 400])),
        )
        for i in range(120)
    ]


def _vectors(rng: random.Random, ids: list[int]) -> list[tuple]:
    def make_vector() -> list[float]:
        return [rng.uniform(-0.6, 0.6) for _ in range(30)]

    base = make_vector()
    edge_cases = [
        None,
        [],
        base[:20],
        [*base, 1.0],
        [None, *base[1:]],
        [*base[1:], NAN],
    ]
    edge_cases += [[-INF, *base[1:]], [0.0] * 30, base, base, [1e-30] * 30]
    features = edge_cases + [make_vector() for _ in ids[len(edge_cases) :]]
    rng.shuffle(features)
    return list(zip(ids, features))
