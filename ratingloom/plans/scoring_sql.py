"""DuckDB reference queries for the scoring jobs."""

from ratingloom.plans.common_sql import (
    FITTED,
    PROBE,
    TRAIN,
    VECTORS,
    join_effects_sql,
    effects,
)

DOT_PRODUCTS = f"""{VECTORS},
dotted AS (
    SELECT request_id, user_id, movie_id, list_inner_product(p.p, q.q) AS dot
    FROM score_requests LEFT JOIN p USING (user_id) LEFT JOIN q USING (movie_id)
)"""

LOGGED_ERRORS = """logged AS (
    SELECT *, if(isfinite(predicted), predicted - rating, NULL) AS miss
    FROM prediction_log WHERE rating BETWEEN 0.5 AND 5
)"""

EFFECTS_MODEL_ROUNDTRIP = f"""
WITH {TRAIN}, {effects(5)}
SELECT request_id,
       CASE WHEN b_i + b_u IS NOT NULL THEN 'both' WHEN b_i IS NOT NULL THEN 'movie'
            WHEN b_u IS NOT NULL THEN 'user' ELSE 'none' END AS basis,
       mu + coalesce(b_i, 0) + coalesce(b_u, 0) AS pred
FROM {join_effects_sql("score_requests")}
"""

FACTOR_DOT_PRODUCT = f"WITH {DOT_PRODUCTS} SELECT request_id, dot FROM dotted"

PREDICT_HYBRID = f"""
WITH {FITTED}, {DOT_PRODUCTS}
SELECT request_id,
       CASE WHEN user_id IS NULL OR movie_id IS NULL THEN 'no_id'
            WHEN b_i + b_u IS NULL THEN 'no_effect'
            WHEN dot IS NULL THEN 'no_vector' ELSE 'ok' END AS status,
       if(status = 'ok', least(5, greatest(0.5, mu + b_i + b_u + dot)), NULL) AS pred
FROM {join_effects_sql("dotted")}
"""

CLAMP_PREDICTIONS = """
SELECT prediction_id,
       CASE outcome WHEN 'capped' THEN 5 WHEN 'floored' THEN 0.5 WHEN 'kept' THEN predicted END
           AS pred,
       outcome
FROM (
    SELECT *, CASE WHEN predicted IS NULL OR isnan(predicted) THEN 'missing'
                   WHEN predicted > 5 THEN 'capped'
                   WHEN predicted < 0.5 THEN 'floored' ELSE 'kept' END AS outcome
    FROM prediction_log
)
"""

RMSE_BY_MODEL = f"""
WITH {LOGGED_ERRORS}
SELECT model_name, count(*) AS n, count(*) - count(miss) AS n_missing,
       if(count(*) = count(miss), sqrt(avg(miss ** 2)), NULL) AS rmse,
       sqrt(avg(miss ** 2)) AS rmse_scored
FROM logged GROUP BY model_name
"""

COLD_START_COMPARISON = f"""
WITH {FITTED}, {PROBE},
scored AS {join_effects_sql("probe")},
misses AS (
    SELECT 'strict' AS policy, rating, mu + b_i + b_u - rating AS miss FROM scored
    UNION ALL SELECT 'drop', rating, mu + b_i + b_u - rating FROM scored WHERE b_i + b_u IS NOT NULL
    UNION ALL SELECT 'zero', rating, mu + coalesce(b_i, 0) + coalesce(b_u, 0) - rating FROM scored
)
SELECT policy, count(rating) AS n, count(rating) - count(miss) AS n_missing,
       if(count(rating) = count(miss), sqrt(avg(miss ** 2)), NULL) AS rmse
FROM (VALUES ('strict'), ('drop'), ('zero')) AS policies(policy) LEFT JOIN misses USING (policy)
GROUP BY policy
"""
