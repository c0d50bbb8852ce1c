"""DuckDB reference queries for the data preparation jobs."""

from ratingloom.plans.common_sql import FITTED, PROBE, TRAIN, join_effects_sql

_HAS_MIN_SUPPORT = """
    count(*) OVER (PARTITION BY user_id) >= 20 AND count(*) OVER (PARTITION BY movie_id) >= 20"""

WELL_SUPPORTED_RATINGS = f"""
WITH RECURSIVE {TRAIN},
peeled(step, user_id, movie_id, stays) AS (
    SELECT 0, user_id, movie_id, {_HAS_MIN_SUPPORT} FROM (SELECT DISTINCT user_id, movie_id FROM train)
    UNION ALL
    SELECT step + 1, user_id, movie_id, {_HAS_MIN_SUPPORT}
    FROM (SELECT *, bool_and(stays) OVER () AS is_done FROM peeled) WHERE stays AND NOT is_done
)
SELECT user_id, movie_id, rating, ts,
       CASE WHEN step = 0 THEN 'thin' WHEN step > 0 THEN 'cascade' ELSE 'kept' END AS status
FROM train LEFT JOIN (FROM peeled WHERE NOT stays) USING (user_id, movie_id)
"""

USER_ERRORS = f"""
WITH {FITTED}, {PROBE},
both_sets AS (SELECT *, false AS is_probe FROM train UNION ALL SELECT *, true FROM probe),
errors AS (SELECT *, pow(rating - mu - b_i - b_u, 2) AS square FROM {join_effects_sql("both_sets")})
SELECT user_id, count(*) FILTER (NOT is_probe) AS n_train, count(*) FILTER (is_probe) AS n_probe,
       count(square) FILTER (is_probe) AS n_scored,
       sqrt(avg(square) FILTER (NOT is_probe)) AS train_rmse,
       sqrt(avg(square) FILTER (is_probe)) AS probe_rmse
FROM errors GROUP BY user_id
"""
