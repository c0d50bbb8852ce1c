"""Brute-force DuckDB reference query for the ranks of liked movies scored with stored factors."""

from ratingloom.plans.common_sql import PROBE, UNRATED_SCORES

LIKED_MOVIE_RANKS = f"""
WITH {UNRATED_SCORES}, {PROBE},
liked AS MATERIALIZED (
    SELECT DISTINCT user_id, movie_id, list_inner_product(p.p, q.q) AS score
    FROM probe ANTI JOIN train USING (user_id, movie_id)
    JOIN p USING (user_id) JOIN q USING (movie_id) WHERE rating >= 4
)
SELECT user_id, liked.movie_id, liked.score, count(*) AS n_candidates,
       count(*) FILTER (rival.score >= liked.score + 1e-9)
           + (count(*) FILTER (abs(rival.score - liked.score) < 1e-9) + 1) / 2 AS place,
       (place - 1) / nullif(n_candidates - 1, 0) AS percentile
FROM liked JOIN scored rival USING (user_id) GROUP BY 1, 2, 3
"""
