"""The results of the regularization jobs, stated in DuckDB's SQL.

The curves fit and score every penalty row by row, which is what the jobs avoid.
"""

from ratingloom.plans.common_sql import FITTED, PROBE, TRAIN, join_effects_sql, effects

LAMBDA_GRID = "unnest(range(41)) / 4"

# Fits on `fitting` and predicts `scoring`; both have a row per rating and `fit`.
GRID_ERRORS = f"""
grid AS (SELECT {LAMBDA_GRID} AS lam),
centred AS (
    SELECT *, {LAMBDA_GRID} AS lam
    FROM (SELECT *, avg(rating) OVER (PARTITION BY fit) AS mu FROM fitting)
),
grid_movies AS (
    SELECT fit, lam, movie_id, any_value(mu) AS mu, sum(rating - mu) / (count(*) + lam) AS b_i
    FROM centred GROUP BY fit, lam, movie_id
),
grid_users AS (
    SELECT fit, lam, user_id, sum(rating - centred.mu - b_i) / (count(*) + lam) AS b_u
    FROM centred JOIN grid_movies USING (fit, lam, movie_id) GROUP BY fit, lam, user_id
),
errors AS (
    SELECT part, fit, lam, count(*) AS n, sqrt(avg((mu + b_i + b_u - rating) ** 2)) AS rmse
    FROM scoring JOIN grid_movies USING (fit, movie_id) JOIN grid_users USING (fit, lam, user_id)
    GROUP BY ALL
)"""

HOLDOUT_CURVE = f"""{TRAIN}, {PROBE},
fitting AS (SELECT *, 0 AS fit FROM train),
scoring AS (SELECT *, 'train' AS part FROM fitting UNION ALL SELECT *, 0, 'probe' FROM probe),
{GRID_ERRORS},
curve AS (
    SELECT lam, max(rmse) FILTER (part = 'train') AS train_rmse,
           coalesce(max(n) FILTER (part = 'probe'), 0) AS n,
           max(rmse) FILTER (part = 'probe') AS probe_rmse
    FROM grid LEFT JOIN errors USING (lam) GROUP BY lam
)"""

PAIRED_ERRORS = f"""{FITTED}, {effects(5, prefix="shrunk_")}, {PROBE},
plainly AS (
    SELECT user_id, movie_id, rating, mu + b_i + b_u - rating AS plain FROM {join_effects_sql("probe")}
),
paired AS (
    SELECT n_movie, n_user, plain, mu + b_i + b_u - rating AS shrunk
    FROM {join_effects_sql("plainly", "shrunk_")} WHERE plain IS NOT NULL
)"""


def _is_lowest(error: str) -> str:
    order = f"round({error}, 10) NULLS LAST, lam"
    return f"({error} IS NOT NULL AND row_number() OVER (ORDER BY {order}) = 1)"


REGULARIZED_EFFECTS = f"""
WITH {TRAIN}, {effects(5)}
SELECT 'movie' AS side, movie_id AS id, n_movie AS n, b_i AS effect FROM movie_fx
UNION ALL SELECT 'user', * FROM user_fx
"""

REGULARIZED_MOVIE_RANKING = f"""
WITH {FITTED}, {effects(5, prefix="shrunk_")}
SELECT movie_id, title, plain.n_movie AS n, plain.b_i AS plain_effect, shrunk.b_i AS shrunk_effect,
       row_number() OVER (ORDER BY round(plain.b_i, 9) DESC, movie_id) AS plain_place,
       row_number() OVER (ORDER BY round(shrunk.b_i, 9) DESC, movie_id) AS shrunk_place
FROM movie_fx plain JOIN shrunk_movie_fx shrunk USING (movie_id) LEFT JOIN movies USING (movie_id)
"""

LAMBDA_SWEEP = f"""
WITH {HOLDOUT_CURVE}
SELECT lam, train_rmse, probe_rmse, {_is_lowest("train_rmse")} AS best_on_train,
       {_is_lowest("probe_rmse")} AS best_on_probe
FROM curve
"""

REGULARIZED_MODEL_SELECTION = f"""
WITH {HOLDOUT_CURVE} SELECT * FROM curve QUALIFY {_is_lowest("train_rmse")}
"""

CROSS_VALIDATE_LAMBDA = f"""
WITH {TRAIN},
folded AS (
    SELECT *, ((user_id::HUGEINT + movie_id) % 5 + 5) % 5 AS fold, unnest(range(5)) AS fit
    FROM train
),
fitting AS (SELECT * FROM folded WHERE fold <> fit),
scoring AS (SELECT *, 'held' AS part FROM folded WHERE fold = fit),
{GRID_ERRORS},
curve AS (
    SELECT lam, coalesce(sum(n), 0)::BIGINT AS n, avg(rmse) AS rmse
    FROM grid LEFT JOIN errors USING (lam) GROUP BY lam
)
SELECT *, {_is_lowest("rmse")} AS is_best FROM curve
"""

ERROR_BY_SUPPORT = f"""
WITH {PAIRED_ERRORS}
SELECT side, (2 ** floor(log2(behind)))::BIGINT AS support, count(*) AS n,
       sqrt(avg(plain ** 2)) AS plain_rmse, sqrt(avg(shrunk ** 2)) AS shrunk_rmse
FROM (SELECT *, unnest(['movie', 'user']) AS side, unnest([n_movie, n_user]) AS behind FROM paired)
GROUP BY ALL
"""

REGULARIZATION_GAIN = f"""
WITH {PAIRED_ERRORS}
SELECT *, coalesce(mean_gain > 1.96 * std_error, false) AS significant
FROM (
    SELECT count(*) AS n, avg(gain) AS mean_gain, stddev_samp(gain) / sqrt(count(*)) AS std_error
    FROM (SELECT plain ** 2 - shrunk ** 2 AS gain FROM paired)
)
"""
