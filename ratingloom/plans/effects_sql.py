"""DuckDB reference queries for the effects jobs."""

from ratingloom.plans.common_sql import FITTED, PROBE, SIDES, TRAIN, join_effects_sql
from ratingloom.plans.exploration_sql import BINS

MOVIE_EFFECTS = f"""
WITH {FITTED} SELECT movie_id, n_movie AS n, (SELECT mu FROM overall) AS mu, b_i FROM movie_fx
"""

USER_EFFECTS = f"""
WITH {FITTED}
SELECT user_id, count(*) AS n, avg(rating - mu) AS raw_offset, avg(rating - mu - b_i) AS b_u
FROM {join_effects_sql("train")} GROUP BY user_id
"""

EFFECT_HISTOGRAM = f"""
WITH {TRAIN}, {SIDES},
points AS (
    SELECT side, avg(rating) - (SELECT avg(rating) FROM train) AS x FROM sides GROUP BY side, id
),
scales AS (
    SELECT side, min(x) AS lowest,
           if(max(x) - min(x) < 1e-9, NULL, (max(x) - min(x)) / if(side = 'movie', 9, 29)) AS w
    FROM points GROUP BY side
),
{BINS}
SELECT side, bin, coalesce((bin - 0.5) * w, 0) AS lo, coalesce((bin + 0.5) * w, 0) AS hi, n
FROM bins
"""

EXTREME_MOVIES_REPORT = f"""
WITH {FITTED},
placed AS (
    SELECT 'best' AS direction, *,
           row_number() OVER (ORDER BY round(b_i, 9) DESC, movie_id) AS place
    FROM movie_fx
    UNION ALL
    SELECT 'worst', *, row_number() OVER (ORDER BY round(b_i, 9), movie_id) FROM movie_fx
)
SELECT direction, place::INT AS place, movie_id, title, b_i, n_movie AS n
FROM placed LEFT JOIN movies USING (movie_id) WHERE place <= 10
"""

PREDICT_EFFECT_MODELS = f"""
WITH {FITTED}
SELECT request_id, user_id, movie_id, mu AS pred_mean, mu + b_i AS pred_movie,
       mu + b_i + b_u AS pred_movie_user
FROM {join_effects_sql("score_requests")}
"""

RESIDUALS = f"""
WITH {FITTED}, {PROBE},
everything AS (SELECT 'train' AS origin, * FROM train UNION ALL SELECT 'probe', * FROM probe)
SELECT origin, user_id, movie_id, rating, ts, b_i, b_u, rating - mu - b_i - b_u AS res
FROM {join_effects_sql("everything")}
"""

BASELINE_MODEL_COMPARISON = f"""
WITH {FITTED}, {PROBE},
scored AS (SELECT * FROM {join_effects_sql("probe")} WHERE b_i + b_u IS NOT NULL)
SELECT 1 AS step, 'mean' AS method, count(*) AS n, sqrt(avg((mu - rating) ** 2)) AS rmse FROM scored
UNION ALL SELECT 2, 'movie', count(*), sqrt(avg((mu + b_i - rating) ** 2)) FROM scored
UNION ALL SELECT 3, 'movie_user', count(*), sqrt(avg((mu + b_i + b_u - rating) ** 2)) FROM scored
"""
