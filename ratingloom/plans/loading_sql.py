"""DuckDB reference queries for the ingestion jobs."""

PARSED_RATINGS = r"""
split AS (
    SELECT *, list_transform(regexp_split_to_array(line_text, '::|\t'), lambda x: trim(x, ' ')) AS f
    FROM rating_lines
),
judged AS (
    SELECT *, CASE
        WHEN len(f) <> 4 THEN 'fields'
        WHEN NOT (regexp_full_match(f[1], '[0-9]{1,18}') AND regexp_full_match(f[2], '[0-9]{1,18}')
              AND regexp_full_match(f[3], '[0-9]+(\.[0-9]+)?')
              AND regexp_full_match(f[4], '[0-9]{1,18}')) THEN 'number'
        WHEN TRY_CAST(f[3] AS DOUBLE) BETWEEN 0.5 AND 5 THEN 'ok'
        ELSE 'range' END AS status
    FROM split
),
parsed_ratings AS (
    SELECT line_id, file_name, status,
           CASE WHEN status = 'ok' THEN TRY_CAST(f[1] AS BIGINT) END AS user_id,
           CASE WHEN status = 'ok' THEN TRY_CAST(f[2] AS BIGINT) END AS movie_id,
           CASE WHEN status = 'ok' THEN TRY_CAST(f[3] AS DOUBLE) END AS rating,
           CASE WHEN status = 'ok' THEN TRY_CAST(f[4] AS BIGINT) END AS ts
    FROM judged
)"""

PARSED_MOVIES = """
parsed_movies AS (
    SELECT line_no,
           CASE WHEN regexp_full_match(trim(f[1], ' '), '[0-9]{1,18}')
                THEN TRY_CAST(trim(f[1], ' ') AS BIGINT) END AS movie_id,
           coalesce(f[2], '') AS title,
           coalesce(array_to_string(f[3:], '::'), '') AS genres
    FROM (SELECT line_no, string_split(line_text, '::') AS f FROM movie_lines)
)"""

READ_RATINGS = f"WITH {PARSED_RATINGS} SELECT * EXCLUDE (file_name) FROM parsed_ratings"

READ_MOVIES = f"WITH {PARSED_MOVIES} SELECT * FROM parsed_movies"

LOAD_RATING_ARCHIVE = f"""
WITH {PARSED_RATINGS}, {PARSED_MOVIES},
catalogue AS (
    SELECT * FROM parsed_movies
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY title, genres) = 1
)
SELECT user_id, movie_id, rating, ts, title, genres
FROM parsed_ratings LEFT JOIN catalogue USING (movie_id) WHERE status = 'ok'
"""

VALIDATE_RATINGS = """
WITH counts AS (
    SELECT count(*) AS "rows",
           count(*) FILTER (user_id IS NULL) AS null_user,
           count(*) FILTER (movie_id IS NULL) AS null_movie,
           count(*) FILTER (rating IS NULL) AS null_rating,
           count(*) FILTER (ts IS NULL) AS null_ts,
           count(*) FILTER (isnan(rating)) AS nan_rating,
           count(*) FILTER (NOT isnan(rating) AND (rating < 0.5 OR rating > 5)) AS out_of_range,
           count(*) FILTER (rating BETWEEN 0.5 AND 5 AND rating * 2 <> floor(rating * 2))
               AS off_step,
           count(*) FILTER (movie_id IS NOT NULL AND movie_id NOT IN (SELECT movie_id FROM movies))
               AS unlisted_movie,
           count(*) FILTER (greatest(user_id, movie_id) > 2147483647
                            OR least(user_id, movie_id) < -2147483648) AS wide_id,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings)) AS repeated_row,
           count(*) FILTER (user_id IS NOT NULL AND movie_id IS NOT NULL)
               - count(DISTINCT (user_id, movie_id))
                 FILTER (user_id IS NOT NULL AND movie_id IS NOT NULL) AS repeated_pair
    FROM ratings
)
SELECT check_name, n FROM counts UNPIVOT (n FOR check_name IN (COLUMNS(*)))
"""

ENRICH_RATINGS = """
SELECT ratings.*, title, genres, movies.movie_id IS NOT NULL AS listed
FROM ratings LEFT JOIN movies ON ratings.movie_id = movies.movie_id
"""
