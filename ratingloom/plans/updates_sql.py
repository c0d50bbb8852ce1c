"""DuckDB reference queries for the update jobs."""

from ratingloom.plans.common_sql import FITTED, PROBE, TRAIN, VALID_EVENTS, effects

LATEST = f"""{TRAIN},
latest AS (
    SELECT *, count(*) OVER (PARTITION BY user_id, movie_id) AS n FROM train
    QUALIFY 1 = row_number() OVER (
        PARTITION BY user_id, movie_id ORDER BY ts DESC NULLS LAST, rating DESC)
)"""

LATEST_RATINGS = f"WITH {LATEST} SELECT * FROM latest"

MERGE_RATING_EVENTS = f"""
WITH {LATEST}, {VALID_EVENTS},
contenders AS (
    SELECT user_id, movie_id, rating, ts, 'stored' AS origin, NULL AS event_id, 'rate' AS event_kind
    FROM latest
    UNION ALL
    SELECT user_id, movie_id, rating, floor(epoch(event_time))::BIGINT,
           'event', event_id, event_kind
    FROM usable
)
SELECT user_id, movie_id, rating, ts, origin FROM contenders
QUALIFY event_kind = 'rate' AND 1 = row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY ts DESC NULLS LAST, event_id DESC NULLS LAST)
"""

REFRESH_EFFECTS = f"""
WITH {FITTED}, {PROBE},
everything AS (SELECT * FROM train UNION ALL SELECT * FROM probe),
{effects(rows="everything", prefix="new_")}
SELECT 'movie' AS side, movie_id AS id, later.n_movie AS n, earlier.b_i AS old_effect,
       later.b_i AS effect
FROM new_movie_fx later LEFT JOIN movie_fx earlier USING (movie_id)
UNION ALL
SELECT 'user', user_id, later.n_user, earlier.b_u, later.b_u
FROM new_user_fx later LEFT JOIN user_fx earlier USING (user_id)
"""
