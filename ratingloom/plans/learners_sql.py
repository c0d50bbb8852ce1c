"""Brute-force DuckDB reference queries for the additional models that have exact results."""

from ratingloom.plans.common_sql import (
    HAS_KNOWN_IDS,
    PROBE,
    RESIDUALS,
    TRAIN,
    join_effects_sql,
)

NEIGHBOURHOOD_PREDICTIONS = f"""
WITH {RESIDUALS}, {PROBE},
cells AS (SELECT user_id, movie_id, avg(res) AS cell FROM residuals GROUP BY ALL),
pairs AS (
    SELECT a.movie_id, b.movie_id AS other_id, round(corr(a.cell, b.cell), 9) AS weight
    FROM cells a JOIN cells b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY ALL HAVING count(*) >= 20 AND var_pop(a.cell) > 1e-9 AND var_pop(b.cell) > 1e-9
),
neighbours AS (
    SELECT asked.user_id, asked.movie_id, other_id, weight, cell,
           row_number() OVER (
               PARTITION BY asked.user_id, asked.movie_id ORDER BY weight DESC, other_id) AS place
    FROM (SELECT DISTINCT user_id, movie_id FROM probe) asked
    JOIN cells ON cells.user_id = asked.user_id
    JOIN pairs ON pairs.movie_id = asked.movie_id AND other_id = cells.movie_id
    WHERE weight > 0 QUALIFY place <= 20
),
answers AS (
    SELECT user_id, movie_id, count(*)::INT AS n_neighbours, arg_min(other_id, place) AS closest_id,
           sum(weight * cell) / (1 + sum(weight)) AS shift
    FROM neighbours GROUP BY ALL
)
SELECT user_id, movie_id, rating, ts, coalesce(n_neighbours, 0) AS n_neighbours, closest_id,
       mu + b_i + b_u AS base, least(greatest(base + coalesce(shift, 0), 0.5), 5) AS pred
FROM {join_effects_sql("probe")} LEFT JOIN answers USING (user_id, movie_id) WHERE {HAS_KNOWN_IDS}
"""

UNSEEN_MOVIE_PREDICTIONS = f"""
WITH {TRAIN},
folded AS (SELECT *, ((movie_id % 5 + 5) % 5)::INT AS fold FROM train),
remaining AS (
    SELECT * EXCLUDE (fold), unnest(list_filter([0, 1, 2, 3, 4], lambda x: x <> fold)) AS held
    FROM folded
),
fitted AS (
    SELECT *, avg(excess) OVER (PARTITION BY held, user_id) AS b_u
    FROM (SELECT *, rating - avg(rating) OVER (PARTITION BY held, movie_id) excess FROM remaining)
),
means AS (SELECT held AS fold, avg(rating) AS mu FROM remaining GROUP BY ALL),
users AS (SELECT held AS fold, user_id, max(b_u) AS b_u FROM fitted GROUP BY ALL),
shares AS (
    SELECT *, 1 / count(*) OVER (PARTITION BY movie_id) AS part
    FROM (SELECT DISTINCT movie_id, trim(unnest(string_split(genres, '|')), ' ') genre FROM movies)
    WHERE genre <> ''
),
likings AS (
    SELECT held AS fold, user_id, genre,
           sum(part * (excess - b_u)) / (sum(part * part) + 1.5) AS liking
    FROM fitted JOIN shares USING (movie_id) GROUP BY ALL
),
added AS (
    SELECT user_id, movie_id, sum(part * liking) AS liking
    FROM (SELECT DISTINCT user_id, movie_id, fold FROM folded)
    JOIN shares USING (movie_id) JOIN likings USING (fold, user_id, genre) GROUP BY ALL
)
SELECT user_id, movie_id, rating, ts, fold, mu + coalesce(b_u, 0) AS base,
       if(base IS NULL, NULL, least(greatest(base + coalesce(liking, 0), 0.5), 5)) AS pred
FROM folded LEFT JOIN means USING (fold) LEFT JOIN users USING (fold, user_id)
LEFT JOIN added USING (user_id, movie_id)
"""
