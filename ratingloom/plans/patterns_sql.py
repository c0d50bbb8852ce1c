"""Brute-force DuckDB reference queries for the pattern jobs that have exact results."""

from ratingloom.plans.common_sql import RESIDUALS, UNRATED_SCORES

USER_GENRE_RESIDUALS = f"""
WITH {RESIDUALS},
tagged AS (
    SELECT DISTINCT movie_id, trim(piece, ' ') AS genre
    FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS piece FROM movies)
)
SELECT user_id, genre, count(*) AS n, avg(res) AS mean_res
FROM residuals JOIN tagged USING (movie_id) WHERE genre <> '' GROUP BY ALL
"""

MOVIE_RESIDUAL_NEIGHBOURS = f"""
WITH {RESIDUALS},
cells AS (SELECT user_id, movie_id, avg(res) AS cell FROM residuals GROUP BY ALL),
pairs AS (
    SELECT a.movie_id, b.movie_id AS neighbour_id, count(*) AS n_common,
           corr(a.cell, b.cell) AS correlation
    FROM cells a JOIN cells b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY ALL HAVING count(*) >= 20 AND var_pop(a.cell) > 1e-9 AND var_pop(b.cell) > 1e-9
)
SELECT movie_id,
       (row_number() OVER (PARTITION BY movie_id ORDER BY round(correlation, 9) DESC, neighbour_id)
       )::INT AS place,
       neighbour_id, n_common, correlation
FROM pairs QUALIFY place <= 10
"""

RECOMMEND_TOP_MOVIES = f"""
WITH {UNRATED_SCORES}
SELECT user_id,
       (row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, movie_id))::INT
           AS place,
       movie_id, score
FROM scored QUALIFY place <= 10
"""
