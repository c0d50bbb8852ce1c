"""DuckDB reference queries for the exchange jobs."""

from ratingloom.plans.common_sql import RESIDUALS, TRAIN, IS_VALID_VECTOR

INTERACTION_TRIPLETS = f"""
WITH {TRAIN},
user_indexes AS (
    SELECT user_id, (row_number() OVER (ORDER BY user_id))::INT AS user_index
    FROM train GROUP BY user_id
),
movie_indexes AS (
    SELECT movie_id, (row_number() OVER (ORDER BY movie_id))::INT AS movie_index
    FROM train GROUP BY movie_id
)
SELECT used_for, user_id, movie_id, user_index, movie_index, rating
FROM (
    SELECT 'train' AS used_for, user_id, movie_id, rating FROM train
    UNION ALL SELECT 'score', user_id, movie_id, NULL FROM score_requests
)
LEFT JOIN user_indexes USING (user_id) LEFT JOIN movie_indexes USING (movie_id)
"""

TRIPLET_FILES = f"WITH {RESIDUALS} SELECT user_id, movie_id, res FROM residuals"

EXPORT_FACTORS = f"""
SELECT 'user' AS side, user_id AS id, features FROM user_vectors WHERE {IS_VALID_VECTOR}
UNION ALL SELECT 'movie', movie_id, features FROM movie_vectors WHERE {IS_VALID_VECTOR}
"""
