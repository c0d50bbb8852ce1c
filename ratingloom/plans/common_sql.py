"""Common table expressions shared by the DuckDB reference queries of several jobs."""

IS_VALID = "user_id IS NOT NULL AND movie_id IS NOT NULL AND rating BETWEEN 0.5 AND 5"

TRAIN = f"train AS (SELECT * FROM ratings WHERE {IS_VALID})"

PROBE = f"probe AS (SELECT * FROM probe_ratings WHERE {IS_VALID})"

HAS_KNOWN_IDS = "user_id IN (SELECT user_id FROM train) AND movie_id IN (SELECT movie_id FROM train)"

SIDES = """sides AS (
    SELECT 'user' AS side, user_id AS id, movie_id AS partner, rating FROM train
    UNION ALL
    SELECT 'movie', movie_id, user_id, rating FROM train
)"""

IS_VALID_VECTOR = (
    "len(features) = 30 AND len(list_filter(features, lambda x: isfinite(x))) = 30"
)

VECTORS = f"""
p AS (SELECT user_id, features::DOUBLE[] AS p FROM user_vectors WHERE {IS_VALID_VECTOR}),
q AS (SELECT movie_id, features::DOUBLE[] AS q FROM movie_vectors WHERE {IS_VALID_VECTOR})"""

UNRATED_SCORES = f"""{TRAIN}, {VECTORS},
offered AS (SELECT user_id, unnest((SELECT list(movie_id) FROM q)) AS movie_id FROM p),
scored AS (
    SELECT user_id, movie_id, list_inner_product(p.p, q.q) AS score
    FROM offered ANTI JOIN train USING (user_id, movie_id)
    JOIN p USING (user_id) JOIN q USING (movie_id)
)"""

VALID_EVENTS = """usable AS (
    SELECT DISTINCT * FROM rating_events
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
      AND (event_kind = 'retract' OR event_kind = 'rate' AND rating BETWEEN 0.5 AND 5)
)"""


def effects(penalty: float = 0, rows: str = "train", prefix: str = "") -> str:
    """Build the `overall`, `movie_fx` and `user_fx` CTEs of an effects model fitted on `rows`."""
    mu = f"(SELECT mu FROM {prefix}overall)"
    return f"""
{prefix}overall AS (SELECT avg(rating) AS mu FROM {rows}),
{prefix}movie_fx AS (
    SELECT movie_id, count(*) AS n_movie, sum(rating - {mu}) / (count(*) + {penalty}) AS b_i
    FROM {rows} GROUP BY movie_id
),
{prefix}user_fx AS (
    SELECT user_id, count(*) AS n_user, sum(rating - {mu} - b_i) / (count(*) + {penalty}) AS b_u
    FROM {rows} JOIN {prefix}movie_fx USING (movie_id) GROUP BY user_id
)"""


def join_effects_sql(rows: str, prefix: str = "") -> str:
    """Build a subquery that adds `mu` to `rows` and left-joins the effects and their counts."""
    return f"""(
    SELECT *, (SELECT mu FROM {prefix}overall) AS mu FROM {rows}
    LEFT JOIN {prefix}movie_fx USING (movie_id) LEFT JOIN {prefix}user_fx USING (user_id)
)"""


FITTED = f"{TRAIN}, {effects()}"

RESIDUALS = f"""{FITTED},
residuals AS (SELECT *, rating - mu - b_i - b_u AS res FROM {join_effects_sql("train")})"""
