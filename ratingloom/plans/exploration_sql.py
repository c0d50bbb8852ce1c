"""DuckDB reference queries for the deterministic exploration jobs."""

from ratingloom.plans.common_sql import PROBE, SIDES, TRAIN

SHORT_TITLE = "split_part(regexp_replace(title, ', The', ''), ':', 1)"

CELLS = """cells AS (
    SELECT user_id, movie_id, max(rating) AS rating, count(*) AS n FROM train GROUP BY ALL
)"""

RANKED_MOVIES = """ranked AS (
    SELECT movie_id, count(*) AS n_movie, rank() OVER (ORDER BY count(*) DESC) AS shared_place,
           row_number() OVER (ORDER BY count(*) DESC, movie_id) AS own_place
    FROM train GROUP BY movie_id
)"""

# Counts `points` (side, x) per bin using `scales` (side, w, lowest); `w` is null if the range is 0.
BINS = """
placed AS (
    SELECT side, coalesce(ceil(round(x / w, 9) - 0.5), 0)::BIGINT AS bin
    FROM points JOIN scales USING (side)
),
bins AS (
    SELECT side, bin, w, lowest, coalesce(n, 0) AS n
    FROM (SELECT side, unnest(range(min(bin), max(bin) + 1)) AS bin FROM placed GROUP BY side)
    LEFT JOIN (SELECT side, bin, count(*) AS n FROM placed GROUP BY ALL) USING (side, bin)
    JOIN scales USING (side)
)"""

EXPLORATION_REPORT = f"""
WITH {TRAIN}, {SIDES},
ids AS (
    SELECT side, id, count(*) AS n, min(rating) AS low, max(rating) AS high FROM sides GROUP BY ALL
)
SELECT side, count(id) AS n_keys, coalesce(sum(n), 0)::BIGINT AS n_ratings, min(n) AS min_n,
       median(n)::DOUBLE AS median_n, max(n) AS max_n, count(*) FILTER (n = 1) AS n_single,
       min(low) AS min_rating, max(high) AS max_rating
FROM (VALUES ('user'), ('movie')) AS named(side) LEFT JOIN ids USING (side) GROUP BY side
"""

PREVIEW_RATINGS = f"""
WITH {TRAIN}
SELECT (row_number() OVER (ORDER BY user_id, movie_id, rating, ts NULLS FIRST))::INT AS place,
       user_id, movie_id, rating, ts, title, genres
FROM train LEFT JOIN movies USING (movie_id) QUALIFY place <= 10
"""

RATINGS_PROFILE = f"""
WITH {TRAIN}
SELECT *, n_users * n_movies AS n_cells, n_pairs / nullif(n_users * n_movies, 0) AS density
FROM (
    SELECT count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
           count(DISTINCT movie_id) AS n_movies, count(DISTINCT (user_id, movie_id)) AS n_pairs,
           min(rating) AS min_rating, max(rating) AS max_rating, avg(rating) AS mu
    FROM train
)
"""

RATING_DISTRIBUTION = f"""
WITH {TRAIN}, {PROBE}
SELECT *, n_train / nullif(sum(n_train) OVER (), 0) AS train_share,
       n_probe / nullif(sum(n_probe) OVER (), 0) AS probe_share
FROM (
    SELECT rating, count(*) FILTER (NOT held) AS n_train, count(*) FILTER (held) AS n_probe
    FROM (SELECT rating, false AS held FROM train UNION ALL SELECT rating, true FROM probe)
    GROUP BY rating
)
"""

ACTIVITY_COUNTS = f"""
WITH {TRAIN}, {SIDES}
SELECT side, id, count(*) AS n, count(DISTINCT partner) AS n_distinct FROM sides GROUP BY ALL
"""

ACTIVITY_HISTOGRAM = f"""
WITH {TRAIN}, {SIDES},
points AS (SELECT side, log10(count(*)) AS x FROM sides GROUP BY side, id),
scales AS (
    SELECT side, nullif(max(x) - min(x), 0) / 29 AS w, min(x) AS lowest FROM points GROUP BY side
),
{BINS}
SELECT side, bin, pow(10, coalesce((bin - 0.5) * w, lowest)) AS lo,
       pow(10, coalesce((bin + 0.5) * w, lowest)) AS hi, n
FROM bins
"""

MOST_RATED_WITH_TIES = f"""
WITH {TRAIN}, {RANKED_MOVIES}
SELECT movie_id, title, n_movie AS n, shared_place::INT AS place
FROM ranked LEFT JOIN movies USING (movie_id) WHERE shared_place <= 5
"""

RATING_MATRIX_SLICE = f"""
WITH {TRAIN}, {RANKED_MOVIES},
sliced AS (
    SELECT user_id, if(title IS NULL, '<NA>', {SHORT_TITLE}) AS heading, rating
    FROM train JOIN ranked USING (movie_id) LEFT JOIN movies USING (movie_id)
    WHERE shared_place <= 5 AND user_id BETWEEN 13 AND 20
),
grid AS (
    SELECT unnest((SELECT list(DISTINCT user_id) FROM sliced)) AS user_id, heading
    FROM (SELECT DISTINCT heading FROM sliced)
)
SELECT user_id, heading, max(rating) AS rating, count(rating) AS n
FROM grid LEFT JOIN sliced USING (user_id, heading) GROUP BY ALL
"""

PIVOT_RATINGS = f"""
WITH {TRAIN}, {RANKED_MOVIES}, {CELLS}
SELECT user_id,
       max(rating) FILTER (own_place = 1) AS top_1, max(rating) FILTER (own_place = 2) AS top_2,
       max(rating) FILTER (own_place = 3) AS top_3, max(rating) FILTER (own_place = 4) AS top_4,
       max(rating) FILTER (own_place = 5) AS top_5, (count(*) FILTER (n > 1))::INT AS n_clashes
FROM cells JOIN ranked USING (movie_id) WHERE own_place <= 5 GROUP BY user_id
"""

RATING_MATRIX_ROWS = f"""
WITH {TRAIN}, {CELLS}
SELECT user_id, list(movie_id ORDER BY movie_id) AS movie_ids,
       list(rating ORDER BY movie_id) AS cells, count(*) FILTER (n > 1) AS n_clashes
FROM cells GROUP BY user_id
"""

RATED_TITLES = f"""
WITH {TRAIN}
SELECT movie_id, title, count(*) AS n FROM train NATURAL LEFT JOIN movies GROUP BY ALL
"""

CLEAN_TITLES = f"""
SELECT *, nullif(count(short_title) OVER (PARTITION BY short_title), 0) AS n_sharing
FROM (SELECT movie_id, if(title IS NULL, NULL, {SHORT_TITLE}) AS short_title FROM movies)
"""
