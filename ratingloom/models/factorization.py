"""Matrix factorization of residuals by alternating least squares (ALS).

The objective is the sum over ratings of `(res - p.q)^2 + user_l2 |p|^2 + movie_l2 |q|^2`, plus
`user_l1` and `movie_l1` times the L1 norms of the factors, if those penalties are enabled.

`pyspark.ml`'s ALS is not used: it gathers all ratings of a movie in one task, accepts only 32-bit
ids, and supports neither separate user and movie penalties nor weights for duplicate pairs. Here a
movie's normal equations are aggregated from per-block partial sums, so popular movies cause no skew.
"""

import logging
from collections.abc import Mapping, Sequence
from contextlib import nullcontext
from functools import partial, reduce
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingloom.functions.linalg import (
    SparseRows,
    fit_rows,
    fit_rows_multi_table,
    multi_table_row_moments,
    solve_elastic_net,
    pad_vectors,
)
from ratingloom.functions.vectors import (
    RANK,
    slice_vector,
    features_as_double,
    random_vector,
)
from ratingloom.models.effects import EffectsModel
from ratingloom.operators.blocks import BlockMatrix, MovieVectors, movie_vectors
from ratingloom.operators.lookup import lookup
from ratingloom.operators.sampling import SEED
from ratingloom.operators.sizing import Sized, materialize

log = logging.getLogger(__name__)

# Default per-rating L2 penalties on user and movie factors, and the iteration limit.
USER_L2 = 0.01
MOVIE_L2 = 0.1
MAX_ITERATIONS = 20

# Training has converged once an iteration lowers the objective by less than this fraction.
TOLERANCE = 1e-4
INIT_SCALE = 0.15


class FactorSettings(NamedTuple):
    """Factorization hyperparameters: rank, regularization penalties and stopping criteria."""

    n_factors: int = RANK
    user_l2: float = USER_L2
    movie_l2: float = MOVIE_L2
    max_iterations: int = MAX_ITERATIONS
    tolerance: float = TOLERANCE
    user_l1: float = 0.0
    movie_l1: float = 0.0

    def has_converged(self, objectives: Sequence[float]) -> bool:
        """Return whether the per-iteration objectives have converged within the tolerance."""
        return has_objective_converged(objectives, self.tolerance)


def has_objective_converged(objectives: Sequence[float], tolerance: float) -> bool:
    """Return whether the last improvement is within tolerance and no larger than the previous one.

    The second condition avoids stopping during a slow start. Zero tolerance disables early stopping.
    """
    if len(objectives) < 3 or not tolerance:
        return False
    oldest, previous, current = objectives[-3:]
    return previous - current <= min(tolerance * abs(previous), abs(oldest - previous))


class Factors(NamedTuple):
    """User and movie factor tables (id and `features`), and each candidate's objective history.

    `users` also has `n` and `b_u`. The objectives exclude the variance among repeated ratings of
    the same pair, which does not depend on the factors.
    """

    users: DataFrame
    movies: DataFrame
    objectives: dict[FactorSettings, list[float]]


def spans(widths: Sequence[int]) -> list[slice]:
    """Return consecutive slices of the given widths, starting at zero."""
    return [slice(*bounds) for bounds in pairwise(accumulate(widths, initial=0))]


def factorize(
    ratings: DataFrame,
    effects: EffectsModel,
    candidates: Sequence[FactorSettings] = (FactorSettings(),),
    seed: int = SEED,
    initial_factors: DataFrame | None = None,
    residuals: BlockMatrix | None = None,
) -> Factors:
    """Fit latent factors to the residuals of `effects` on its training ratings.

    Candidates share each pass over the data, and each stops training once it converges. Their
    factors are concatenated in `features`. To warm-start, pass movie factors in that layout as
    `initial_factors`. For repeated training, cache the `residual_matrix` and pass it as `residuals`.
    """
    min_setting = min(
        min(cfg.n_factors, cfg.user_l2, cfg.movie_l2) for cfg in candidates
    )
    if min_setting <= 0 or len(set(candidates)) < len(candidates):
        raise ValueError(
            "candidates must differ, and have positive sizes and penalties"
        )
    if min(min(cfg.user_l1, cfg.movie_l1) for cfg in candidates) < 0:
        raise ValueError("L1 penalties must not be negative")
    n_movies = effects.movies.n_rows
    layout = _lay_out(candidates)
    width = sum(cfg.n_factors for cfg in candidates)
    if initial_factors is None:
        random_init = random_vector("movie_id", width, seed, F.lit(INIT_SCALE)).cast(
            "array<float>"
        )
        initial_factors = effects.movies.df.select(
            "movie_id", random_init.alias("features")
        )
    movies = movie_vectors(Sized.of_numbers(initial_factors, n_movies, width))
    objectives = {cfg: [] for cfg in candidates}
    # `latest` tracks the table and slice holding each candidate's most recent movie factors;
    # `active` tracks the current slice of each candidate that is still training.
    latest = {cfg: (movies, span) for cfg, span in layout.items()}
    active = dict(layout) if n_movies else {}

    with (
        nullcontext(residuals) if residuals else effects.residual_matrix(ratings)
    ) as matrix:
        while active:
            movies, new_objectives = _improve(matrix, movies, active, n_movies)
            for (cfg, span), objective in zip(
                _lay_out(list(active)).items(), new_objectives
            ):
                latest[cfg], active[cfg] = (movies, span), span
                objectives[cfg].append(objective)
                n_iterations = len(objectives[cfg])
                log.info("%s, pass %d: objective %g", cfg, n_iterations, objective)
                if n_iterations >= cfg.max_iterations or cfg.has_converged(
                    objectives[cfg]
                ):
                    del active[cfg]
        movie_factors = concat_features(
            [(table.frame(), span) for table, span in latest.values()]
        )
        if len(candidates) > 1:
            joined = materialize(movie_factors)
            movie_factors, movies = joined.df, movie_vectors(joined)
        users = materialize(matrix.user_table(movies, partial(_fit_users, layout)))
    return Factors(users.df, movie_factors, objectives)


def refit_users(
    ratings: DataFrame, effects: EffectsModel, movies: Sized, user_l2: float = USER_L2
) -> DataFrame:
    """Return each user's optimal `features` for fixed movie factors, and the `n` ratings used."""
    matched_ratings = lookup(
        ratings, movies.select("movie_id"), "movie_id", "left_semi"
    )
    fixed = movie_vectors(movies.select("movie_id", features_as_double()))
    return effects.residual_matrix(matched_ratings).user_vectors(
        fixed, partial(fit_rows, penalty=user_l2)
    )


def _lay_out(candidates: Sequence[FactorSettings]) -> dict[FactorSettings, slice]:
    return dict(zip(candidates, spans([cfg.n_factors for cfg in candidates])))


def _improve(
    matrix: BlockMatrix,
    movies: MovieVectors,
    layout: Mapping[FactorSettings, slice],
    n_movies: int,
) -> tuple[MovieVectors, list[float]]:
    """Run one ALS iteration for the candidates in `layout`; return movie factors and objectives."""
    candidates = list(layout)
    fitted = matrix.sweep(
        movies,
        user_step=partial(_fit_user_tables, dict(layout)),
        movie_step=_sum_equations,
        n_sums=n_movies * sum(n_equation_terms(cfg.n_factors) for cfg in candidates),
        finish=partial(_fit_movies, candidates, n_movies),
        overall_step=_absolute_sums,
    )
    width = sum(cfg.n_factors + 1 for cfg in candidates)
    updated_movies = movie_vectors(Sized.of_numbers(fitted, n_movies, width))
    movies.release()
    totals = updated_movies.condense(
        partial(np.sum, axis=0, keepdims=True, dtype=np.float64)
    )
    return updated_movies, totals[0, -len(candidates) :].tolist()


def concat_features(table_slices: Sequence[tuple[DataFrame, slice]]) -> DataFrame:
    """Join movie vector tables on `movie_id` and concatenate the given slices into `features`."""
    parts = [
        vectors.select("movie_id", slice_vector("features", span).alias(f"part_{i}"))
        for i, (vectors, span) in enumerate(table_slices)
    ]
    joined = reduce(lambda left, right: left.join(right, "movie_id"), parts)
    return joined.select("movie_id", F.concat(*joined.columns[1:]).alias("features"))


def n_equation_terms(n_factors: int) -> int:
    """Return the packed size of a movie's normal equations: upper-triangle moments plus weight."""
    return (n_factors + 1) * (n_factors + 2) // 2 + 1


def pack_equations(by_movie: SparseRows, users: np.ndarray) -> np.ndarray:
    """Pack a block's contribution to each movie's normal equations into a row of partial sums."""
    return _sum_equations(by_movie, [pad_vectors(users)])


def unpack_equations(
    terms: np.ndarray, n_factors: int
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack rows from `pack_equations` into weights and moment matrices."""
    rows, columns = np.triu_indices(n_factors + 1)
    moments = np.empty((len(terms), n_factors + 1, n_factors + 1))
    moments[:, rows, columns] = moments[:, columns, rows] = terms[:, :-1]
    return terms[:, -1], moments


def _fit_users(
    layout: Mapping[FactorSettings, slice], by_user: SparseRows, movies: np.ndarray
) -> np.ndarray:
    penalties = [(cfg.user_l2, cfg.user_l1) for cfg in layout]
    return np.hstack(
        fit_rows_multi_table(
            by_user, [movies[:, span] for span in layout.values()], penalties
        )
    )


def _fit_user_tables(
    layout: Mapping[FactorSettings, slice], by_user: SparseRows, movies: np.ndarray
) -> list[np.ndarray]:
    """Fit each candidate's user factors and pad them once for reuse in every movie's equations."""
    users = _fit_users(layout, by_user, movies)
    return [pad_vectors(users[:, span]) for span in _lay_out(list(layout)).values()]


def _sum_equations(by_movie: SparseRows, tables: Sequence[np.ndarray]) -> np.ndarray:
    upper_indices = [np.triu_indices(table.shape[1] - 1) for table in tables]
    term_spans = spans([len(row_indices) + 1 for row_indices, _ in upper_indices])
    terms = np.empty((len(by_movie.starts), term_spans[-1].stop), tables[0].dtype)
    for rows, weights, moments in multi_table_row_moments(by_movie, tables):
        for table_moments, upper, span in zip(moments, upper_indices, term_spans):
            terms[rows, span.start : span.stop - 1] = table_moments[:, *upper]
            terms[rows, span.stop - 1] = weights
    return terms


def _absolute_sums(by_user: SparseRows, tables: Sequence[np.ndarray]) -> np.ndarray:
    """Sum the L1 norms of a block's user factors per candidate, weighted by rating count."""
    weights = np.add.reduceat(by_user.weights, by_user.starts)
    return np.array(
        [weights @ np.abs(t[:-1]).sum(axis=1, dtype=np.float64) for t in tables]
    )


def _fit_movies(
    candidates: Sequence[FactorSettings],
    n_movies: int,
    equations: np.ndarray,
    absolute: np.ndarray,
) -> np.ndarray:
    """Solve each movie's factors for all candidates; append its contribution to each objective."""
    factors, objectives = [], []
    term_spans = spans([n_equation_terms(cfg.n_factors) for cfg in candidates])
    for settings, span, user_l1_norm in zip(candidates, term_spans, absolute):
        weights, moments = unpack_equations(equations[:, span], settings.n_factors)
        fitted = solve_elastic_net(
            moments, settings.movie_l2 * weights, settings.movie_l1 * weights
        )
        # At the optimum, this residual term already includes half of the L1 penalty.
        movie_cost = moments[:, -1, -1] - (fitted * moments[:, -1, :-1]).sum(axis=1)
        movie_cost += settings.movie_l1 * weights * np.abs(fitted).sum(axis=1) / 2
        user_cost = settings.user_l2 * np.einsum("rii->r", moments[:, :-1, :-1])
        factors.append(fitted)
        objectives.append(
            movie_cost + user_cost + settings.user_l1 * user_l1_norm / n_movies
        )
    return np.column_stack([*factors, *objectives])
