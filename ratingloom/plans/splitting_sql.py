"""DuckDB reference queries for the deterministic splitting jobs."""

from ratingloom.plans.common_sql import HAS_KNOWN_IDS, PROBE, TRAIN

RATING_STRATA = f"""
WITH {TRAIN},
breaks AS (
    SELECT edge, row_number() OVER (ORDER BY edge) - 1 AS stratum,
           coalesce(lead(edge) OVER (ORDER BY edge), edge) AS next_edge
    FROM (SELECT DISTINCT unnest(quantile_cont(rating, [0, 0.25, 0.5, 0.75, 1])) AS edge FROM train)
),
placed AS (
    SELECT (SELECT count(*) FROM breaks WHERE stratum > 0 AND edge < rating) AS stratum FROM train
)
SELECT stratum::INT AS stratum, edge AS lo, next_edge AS hi, count(*) AS n,
       (count(*) + 9) // 10 AS quota
FROM placed JOIN breaks USING (stratum) GROUP BY ALL
"""

KNOWN_ENTITIES = f"WITH {TRAIN}, {PROBE} SELECT * FROM probe WHERE {HAS_KNOWN_IDS}"

COLD_START_RATINGS = f"""
WITH {TRAIN}, {PROBE},
candidates AS (SELECT probe.*, title, genres FROM probe LEFT JOIN movies USING (movie_id))
SELECT *, CASE WHEN user_id IN (SELECT user_id FROM train) THEN 'movie'
               WHEN movie_id IN (SELECT movie_id FROM train) THEN 'user'
               ELSE 'both' END AS unseen
FROM (SELECT * FROM candidates EXCEPT ALL SELECT * FROM candidates WHERE {HAS_KNOWN_IDS})
"""

REPAIR_GIVEN_SPLIT = f"""
WITH {TRAIN}, {PROBE}
SELECT *, 'train' AS split, false AS moved FROM train
UNION ALL SELECT *, 'holdout', false FROM probe WHERE {HAS_KNOWN_IDS}
UNION ALL SELECT *, 'train', true FROM probe WHERE NOT ({HAS_KNOWN_IDS})
"""

HOLDOUT_AUDIT = f"""
WITH {TRAIN}, {PROBE}
SELECT (SELECT count(*) FROM train) AS n_train,
       (SELECT count(*) FROM probe) AS n_probe,
       (SELECT avg(rating) FROM train) AS train_mean,
       (SELECT avg(rating) FROM probe) AS probe_mean,
       (SELECT count(*) FROM probe ANTI JOIN train USING (user_id)) AS n_unseen_user,
       (SELECT count(*) FROM probe ANTI JOIN train USING (movie_id)) AS n_unseen_movie,
       (SELECT count(*) FROM probe SEMI JOIN train USING (user_id, movie_id)) AS n_shared_pair,
       (SELECT count(*) FROM probe p SEMI JOIN train t
        ON p.user_id = t.user_id AND p.movie_id = t.movie_id AND p.rating = t.rating
           AND p.ts IS NOT DISTINCT FROM t.ts) AS n_copied
"""
