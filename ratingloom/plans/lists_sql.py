"""Brute-force DuckDB reference query for the coverage and diversity of two top-k recommenders."""

from ratingloom.plans.common_sql import UNRATED_SCORES

RECOMMENDATION_REACH = f"""
WITH {UNRATED_SCORES},
rated AS (SELECT movie_id, count(*) AS n FROM train GROUP BY ALL),
popular AS (
    SELECT user_id, unnest((SELECT list(movie_id) FROM rated)) AS movie_id
    FROM (SELECT DISTINCT user_id FROM train)
),
entries AS MATERIALIZED (
    SELECT * FROM (
        SELECT 'stored_factors' AS method, user_id, movie_id, score FROM scored
        UNION ALL
        SELECT 'most_rated', user_id, movie_id, n
        FROM popular ANTI JOIN train USING (user_id, movie_id) JOIN rated USING (movie_id)
    )
    QUALIFY row_number() OVER (
        PARTITION BY method, user_id ORDER BY round(score, 9) DESC, movie_id
    ) <= 10
),
shown AS (
    SELECT method, coalesce(n, 0) AS n, coalesce(n_shown, 0) AS times,
           row_number() OVER (PARTITION BY method ORDER BY n_shown NULLS FIRST) AS standing
    FROM (
        SELECT 'stored_factors' AS method, movie_id FROM q
        UNION ALL
        SELECT 'most_rated', movie_id FROM rated
    )
    LEFT JOIN rated USING (movie_id)
    LEFT JOIN (SELECT method, movie_id, count(*) AS n_shown FROM entries GROUP BY ALL)
        USING (method, movie_id)
),
audiences AS (
    SELECT method, count(DISTINCT user_id) AS n_lists
    FROM (VALUES ('stored_factors'), ('most_rated')) methods (method)
    LEFT JOIN entries USING (method) GROUP BY ALL
)
SELECT method, n_lists, count(times) AS n_offered, avg((times > 0)::INT) AS coverage,
       (2 * sum(standing * times) / nullif(sum(times), 0) - n_offered - 1) / n_offered AS gini,
       sum(times * n) / nullif(sum(times), 0) AS mean_ratings,
       sum(times * (times - 1)) / nullif(n_lists * (n_lists - 1), 0) AS mean_shared
FROM audiences LEFT JOIN shown USING (method) GROUP BY method, n_lists
"""
