"""Jointly fit movie and user effects to minimize the penalized squared error.

Given the movie effects, the optimal user effects are regularized means. Substituting them leaves a
linear system with one unknown per movie, which is solved by conjugate gradients. Alternating least
squares would converge slowly where a user and a movie account for most of each other's ratings.

The cells are partitioned by user once. Each iteration scans them in place and shuffles one value
per movie per task.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingloom.functions.ratings import USER_MOVIE_KEY
from ratingloom.models.effects import PENALTY, EffectsModel, MovieTotals
from ratingloom.operators.lookup import lookup
from ratingloom.operators.sizing import Sized, materialize
from ratingloom.operators.skew import UserCounts
from ratingloom.session import run_concurrently

log = logging.getLogger(__name__)

# Maximum error of any effect, in stars, compared with the exact minimizer.
TOLERANCE = 2e-4
MAX_ITERATIONS = 200


@dataclass(frozen=True)
class JointFit:
    """A fitted model with a guaranteed bound on each effect's distance from the exact minimizer."""

    model: EffectsModel
    iterations: int
    error_bound: float
    converged: bool


def fit_jointly(
    ratings: DataFrame,
    penalty: float = PENALTY,
    tolerance: float = TOLERANCE,
    max_iterations: int = MAX_ITERATIONS,
) -> JointFit:
    """Fit on valid ratings until the error bound is within `tolerance`."""
    if penalty <= 0:
        raise ValueError(
            "the joint fit has a unique solution only for a positive penalty"
        )
    totals, user_counts = run_concurrently(
        ratings.sparkSession,
        lambda: MovieTotals.of(ratings),
        lambda: UserCounts.of(ratings),
    )
    global_stats = totals.table.totals
    offset = (F.col("rating") - totals.mu).alias("offset")
    cells = ratings.select(*USER_MOVIE_KEY, F.lit(1).alias("weight"), offset)
    share = F.col("weight") / (_sum_per_user(F.col("weight")) + penalty)
    cells = (
        user_counts.merge_busy(cells, ["weight", "offset"])
        .withColumn("share", share)
        .persist()
    )
    try:
        system = _build_movie_system(cells, penalty)
        solution, iterations, bound = _solve(
            cells, system, penalty, tolerance, max_iterations
        )
        movie_effects = solution.select("movie_id", "b_i")
        b_u = F.expr("sum(offset - weight * b_i)") / (F.sum("weight") + penalty)
        users = materialize(
            lookup(cells, movie_effects, "movie_id", "inner")
            .groupBy("user_id")
            .agg(F.sum("weight").alias("n"), b_u.alias("b_u"))
        )
    finally:
        cells.unpersist()
    movies = Sized.of_numbers(
        totals.table.df.join(movie_effects.df, "movie_id"), solution.n_rows, 5
    )
    model = EffectsModel(
        global_stats["mu"], penalty, global_stats["n_ratings"], movies, users
    )
    if bound > tolerance:
        log.warning(
            "stopped after %d iterations with effects off by up to %g",
            iterations,
            bound,
        )
    return JointFit(model, iterations, bound, bound <= tolerance)


def _sum_per_user(value: Column) -> Column:
    return F.sum(value).over(Window.partitionBy("user_id"))


def _subtract_user_effect(value: Column) -> Column:
    """Subtract the contribution of the optimal user effect from a cell's summed value."""
    return value - F.col("share") * _sum_per_user(value)


def _build_movie_system(cells: DataFrame, penalty: float) -> Sized:
    """Compute each movie's residual (`gap`) at `b_i` = 0, `diagonal` and dominance `margin`.

    Unmerged duplicates overstate the diagonal, which is harmless as it is only the preconditioner.
    """
    weight = F.col("weight")
    terms = cells.select(
        "movie_id",
        _subtract_user_effect(F.col("offset")).alias("gap"),
        (weight * (1 - F.col("share"))).alias("diagonal"),
        (F.col("share") * penalty).alias("margin"),
    )
    system = terms.groupBy("movie_id").agg(
        F.sum("gap").alias("gap"),
        (F.sum("diagonal") + penalty).alias("diagonal"),
        (F.sum("margin") + penalty).alias("margin"),
    )
    return materialize(system.selectExpr("*", "0D AS b_i", "0D AS direction"))


def _solve(
    cells: DataFrame,
    state: Sized,
    penalty: float,
    tolerance: float,
    max_iterations: int,
) -> tuple[Sized, int, float]:
    """Run preconditioned conjugate gradients; return the state, iterations and error bound."""
    iterations, prev_sq_norm = 0, float("inf")
    while True:
        # The system is diagonally dominant, so max(|gap| / margin) bounds every effect's error.
        sq_norm, bound = state.df.selectExpr(
            "sum(gap * gap / diagonal)", "coalesce(max(abs(gap) / margin), 0)"
        ).first()
        if bound <= tolerance or iterations == max_iterations:
            return state, iterations, bound
        direction = F.expr("gap / diagonal") + sq_norm / prev_sq_norm * F.col(
            "direction"
        )
        with_direction = state.df.withColumn("direction", direction)
        directions = state.select("movie_id", direction.alias("direction"))
        responses = (
            lookup(cells, directions, "movie_id", "inner")
            .select(
                "movie_id",
                _subtract_user_effect(F.expr("weight * direction")).alias("response"),
            )
            .groupBy("movie_id")
            .agg(F.sum("response").alias("response"))
        )
        matvec = F.col("response") + penalty * F.col("direction")
        with_response = materialize(
            with_direction.join(responses, "movie_id"),
            curvature=F.sum(F.col("direction") * matvec),
        )
        step_size = sq_norm / with_response.totals["curvature"]
        state = with_response.select(
            "movie_id",
            "diagonal",
            "margin",
            "direction",
            (F.col("gap") - step_size * matvec).alias("gap"),
            (F.col("b_i") + step_size * F.col("direction")).alias("b_i"),
        )
        iterations, prev_sq_norm = iterations + 1, sq_norm
