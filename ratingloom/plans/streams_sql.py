"""DuckDB batch reference queries for the final output tables of the streaming jobs."""

from ratingloom.plans.common_sql import (
    FITTED,
    HAS_KNOWN_IDS,
    TRAIN,
    VALID_EVENTS,
    join_effects_sql,
)
from ratingloom.plans.loading_sql import PARSED_RATINGS
from ratingloom.plans.scoring_sql import LOGGED_ERRORS

STREAM_INGEST_RATINGS = f"""
WITH {PARSED_RATINGS}
SELECT file_name, user_id, movie_id, rating, ts FROM parsed_ratings WHERE status = 'ok'
"""

STREAM_MOVIE_EFFECTS = f"""
WITH {FITTED}
SELECT movie_id, count(*) AS n, any_value(mu) AS mu, sum(rating - mu) / count(*) AS plain_effect,
       sum(rating - mu) / (count(*) + 5) AS shrunk_effect
FROM {join_effects_sql("train")} GROUP BY movie_id
"""

STREAM_CURRENT_RATINGS = f"""
WITH {VALID_EVENTS}
SELECT user_id, movie_id, event_id, if(event_kind = 'rate', rating, NULL) AS rating,
       event_kind = 'retract' AS retracted
FROM usable
QUALIFY 1 = row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY event_time DESC, event_id DESC)
"""

STREAM_SCORE_REQUESTS = f"""
WITH {FITTED}
SELECT request_id, user_id, movie_id, title, mu + b_i + b_u AS pred
FROM {join_effects_sql("score_requests")} LEFT JOIN movies USING (movie_id)
"""

STREAM_RMSE_MONITOR = f"""
WITH {LOGGED_ERRORS}
SELECT model_name, window_start, count(*) AS n, count(*) - count(miss) AS n_missing,
       sqrt(avg(miss ** 2)) AS rmse_scored
FROM (SELECT *, served_at::DATE - unnest(range(7))::INT AS window_start FROM logged) GROUP BY ALL
"""

STREAM_DAILY_PROFILE = f"""
WITH {TRAIN}, {VALID_EVENTS}
SELECT event_time::DATE AS event_day, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
       count(DISTINCT movie_id) AS n_movies, avg(rating) AS mean_rating,
       count(*) FILTER (NOT ({HAS_KNOWN_IDS})) AS n_unseen,
       count(*) FILTER (received_at > event_time + INTERVAL 1 HOUR) AS n_late
FROM usable WHERE event_kind = 'rate' GROUP BY event_day
"""
