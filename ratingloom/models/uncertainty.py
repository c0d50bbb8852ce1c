"""Estimate standard errors of jointly fitted effects without inverting the normal equations.

An effect's variance is the noise variance times its diagonal entry in the inverse system. Most of
that entry has a closed form: the variance conditional on the other movie effects, plus the global
shift that raises all movie effects and lowers all user effects. Only the remainder is estimated, by
Monte Carlo (Siden et al., 2018). Each probe replaces the ratings and priors with random signs and
solves for the resulting effects. Probes are solved in batches by conjugate gradients over the user
blocks, with the shift projected out, until every standard error reaches the target precision.
"""

import logging
import math
import operator
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingloom.functions.hashing import random_bits
from ratingloom.functions.linalg import SparseRows, multiply
from ratingloom.models.effects import EffectsModel
from ratingloom.operators.blocks import Block, BlockMatrix, MovieVectors, movie_vectors
from ratingloom.operators.sampling import SEED
from ratingloom.operators.sides import stack_sides
from ratingloom.operators.sizing import Sized, materialize

log = logging.getLogger(__name__)

# Upper bound on the relative standard deviation of each standard error; most are well below it.
PRECISION = 0.014
# Probe batch sizes are multiples of the hash width, capped at `MAX_PROBES_PER_BATCH`.
HASH_BITS = 64
INITIAL_PROBES = 128
MAX_PROBES_PER_BATCH = 512
# The solver stops once its error bound is within this fraction of every standard error.
SOLVER_TOLERANCE = 0.01


def standard_errors(
    ratings: DataFrame,
    model: EffectsModel,
    precision: float = PRECISION,
    seed: int = SEED,
) -> DataFrame:
    """Return `side`, `id`, `n`, `effect` and `std_error` for a model fit jointly on `ratings`."""
    if model.penalty <= 0 or precision <= 0:
        raise ValueError("standard errors need a positive penalty and precision")
    if not model.n_ratings:
        return model.by_side().withColumn("std_error", F.lit(0.0))
    with model.residual_matrix(ratings) as matrix:
        system = _MovieSystem(matrix, model, seed)
        components, n_probes, n_required = system.known_variances(), 0, INITIAL_PROBES
        while n_probes < n_required:
            width = min(
                HASH_BITS * math.ceil((n_required - n_probes) / HASH_BITS),
                MAX_PROBES_PER_BATCH,
            )
            components = components.unionByName(
                system.probe(n_probes, width), allowMissingColumns=True
            )
            n_probes += width
            summed = (
                components.groupBy("side", "id")
                .sum("known", "squares")
                .toDF(*components.columns)
            )
            variance = F.expr(f"known + squares / {n_probes}")
            materialized = materialize(
                summed, share=F.max(1 - F.col("known") / variance)
            )
            # A mean of n squares has a relative standard deviation of at most sqrt(2 / n);
            # taking the square root halves it.
            components, n_required = (
                materialized.df,
                (materialized.totals["share"] / precision) ** 2 / 2,
            )
            log.info("%d probes solved, %d wanted", n_probes, n_required)
    noise_variance = model.residuals(ratings).agg(F.expr("avg(res * res)")).first()[0]
    errors = components.select(
        "side", "id", F.sqrt(noise_variance * variance).alias("std_error")
    )
    return model.by_side().join(errors, ["side", "id"])


class _MovieSystem:
    """The normal equations with user effects eliminated, leaving one unknown per movie.

    `movies` holds each movie's `mass` (rating count plus penalty), `diagonal` entry and `margin`
    (row sum). `stiffness` is the sum of the margins, i.e. the curvature along the global shift.
    """

    def __init__(self, matrix: BlockMatrix, model: EffectsModel, seed: int):
        self.matrix = matrix
        self.model = model
        self.seed = seed
        self.penalty = float(model.penalty)
        self.n_movies = model.movies.n_rows
        user_terms = matrix.sum_by_movie(
            partial(_user_elimination_terms, self.penalty), 2 * self.n_movies
        )
        penalized_count = F.col("n") + self.penalty
        movies = model.movies.df.join(user_terms, "movie_id").select(
            "movie_id",
            penalized_count.alias("mass"),
            (penalized_count - F.col("features")[0]).alias("diagonal"),
            (self.penalty * (1 + F.col("features")[1])).alias("margin"),
        )
        materialized = materialize(movies, stiffness=F.sum("margin"))
        self.movies = materialized.df
        self.stiffness = materialized.totals["stiffness"]

    def known_variances(self) -> DataFrame:
        """Return the closed-form part (`known`) of each id's diagonal entry in the inverse."""
        penalized_count = F.col("n") + self.penalty
        user_variance = (
            1 / penalized_count + (F.col("n") / penalized_count) ** 2 / self.stiffness
        )
        movie_variance = (
            1 / F.col("diagonal")
            + F.expr("1 - margin / diagonal") ** 2 / self.stiffness
        )
        return stack_sides(
            self.model.users.df.select("user_id", user_variance.alias("known")),
            self.movies.select("movie_id", movie_variance.alias("known")),
        )

    def probe(self, first: int, width: int) -> DataFrame:
        """Solve `width` probes starting at index `first` and return `squares` for each id.

        `squares` sums, over the probes, the squared deviation caused by other movies' noise.
        """
        cell_noise_fn = partial(_cell_noise, self.penalty, self.seed, first, width)
        noise_df = self.movies.join(
            self.matrix.sum_by_movie(cell_noise_fn, self.n_movies * width), "movie_id"
        )
        sign = f"if(xxhash64({self.seed}L, movie_id, {first} + k) < 0, -1, 1)"
        raw_noise = _build_probe_array(
            width, f"features[k] + sqrt({self.penalty}D) * {sign}"
        )
        noise_df = materialize(
            noise_df.withColumn("noise", raw_noise).drop("features")
        ).df
        [total] = _probe_sums(noise_df, width, "noise[k]")
        deflated_noise = _build_probe_array(
            width, "noise[k] - margin * factor", total / self.stiffness
        )
        solution_df = self._solve(
            materialize(noise_df.withColumn("noise", deflated_noise)).df, width
        )

        vectors = self._vectors(solution_df, "x", width)
        user_squares = materialize(
            self.matrix.user_vectors(
                vectors, partial(_sum_squared_user_means, self.penalty)
            )
        )
        vectors.release()
        squared_deviations = _build_probe_array(
            width, "pow(x[k] - noise[k] / diagonal, 2)"
        )
        movie_squares = F.aggregate(squared_deviations, F.lit(0.0), operator.add)
        return stack_sides(
            user_squares.df.selectExpr("user_id", "features[0] AS squares"),
            solution_df.select("movie_id", movie_squares.alias("squares")),
        )

    def _solve(self, noise_df: DataFrame, width: int) -> DataFrame:
        """Add each probe's solution `x` using deflated conjugate gradients (Saad et al., 2000)."""
        zeros = F.array_repeat(F.lit(0.0), width)
        state = noise_df.withColumns(
            {"gap": F.col("noise"), "x": zeros, "direction": zeros}
        )
        prev_energy = np.zeros(width)
        while True:
            # The system minus its row sums (`margin`) is a graph Laplacian, so `error_bound` is an
            # upper bound on the squared energy norm of the error.
            energy, shift_component, error_bound = _probe_sums(
                state,
                width,
                "gap[k] * gap[k] / diagonal",
                "gap[k] * margin / diagonal",
                "gap[k] * gap[k] / margin",
            )
            if not error_bound.max() > SOLVER_TOLERANCE**2:
                return state
            direction_term = _build_probe_array(
                width, "factor * direction[k]", _safe_divide(energy, prev_energy)
            )
            residual_term = _build_probe_array(
                width, "gap[k] / diagonal - factor", shift_component / self.stiffness
            )
            direction_df = state.withColumn(
                "direction", F.zip_with(direction_term, residual_term, operator.add)
            )
            vectors = self._vectors(direction_df, "direction", width)
            user_terms = self.matrix.sweep(
                vectors,
                partial(_user_means, self.penalty),
                _weighted_sums,
                self.n_movies * width,
            )
            matvec = _build_probe_array(width, "mass * direction[k] - features[k]")
            with_matvec = materialize(
                direction_df.join(user_terms, "movie_id").withColumn("features", matvec)
            )
            vectors.release()
            step_size = _safe_divide(
                energy,
                *_probe_sums(with_matvec.df, width, "direction[k] * features[k]"),
            )
            updates = {
                "x": _build_probe_array(
                    width, "x[k] + factor * direction[k]", step_size
                ),
                "gap": _build_probe_array(
                    width, "gap[k] - factor * features[k]", step_size
                ),
            }
            state = materialize(with_matvec.df.withColumns(updates).drop("features")).df
            prev_energy = energy

    def _vectors(self, df: DataFrame, column: str, width: int) -> MovieVectors:
        features_df = df.select("movie_id", F.col(column).alias("features"))
        return movie_vectors(Sized.of_numbers(features_df, self.n_movies, width))


def _build_probe_array(
    width: int, expr: str, factors: np.ndarray | None = None
) -> Column:
    """Build an array of SQL `expr` evaluated per probe `k`; it may use that probe's `factor`."""
    literals = ", ".join(
        f"{x}D" for x in (np.zeros(width) if factors is None else factors).tolist()
    )
    return F.expr(f"transform(array({literals}), (factor, k) -> {expr})")


def _probe_sums(df: DataFrame, width: int, *exprs: str) -> np.ndarray:
    """Sum SQL expressions over all movies, with a row per expression and a column per probe `k`."""
    by_probe = df.withColumn(
        "k", F.explode(F.expr(f"sequence(0, {width - 1})"))
    ).groupBy("k")
    return np.array(
        sorted(by_probe.agg(*(F.sum(F.expr(expr)) for expr in exprs)).collect())
    ).T[1:]


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return np.divide(
        numerator, denominator, out=np.zeros(len(numerator)), where=denominator > 0
    )


def _weighted_sums(matrix: SparseRows, vectors: np.ndarray) -> np.ndarray:
    return multiply(matrix._replace(values=matrix.weights), vectors)


def _user_means(penalty: float, by_user: SparseRows, movies: np.ndarray) -> np.ndarray:
    penalized_counts = np.add.reduceat(by_user.weights, by_user.starts) + penalty
    return _weighted_sums(by_user, movies) / penalized_counts[:, None]


def _sum_squared_user_means(
    penalty: float, by_user: SparseRows, movies: np.ndarray
) -> np.ndarray:
    return np.square(_user_means(penalty, by_user, movies)).sum(axis=1, keepdims=True)


def _user_effect_weights(penalty: float, block: Block) -> np.ndarray:
    """Return each cell's weight in its user's effect."""
    return (
        block.weights / (np.bincount(block.users, block.weights) + penalty)[block.users]
    )


def _user_elimination_terms(penalty: float, block: Block) -> np.ndarray:
    """Return each movie's diagonal correction and total weight in the eliminated user effects."""
    effect_weights = _user_effect_weights(penalty, block)
    return np.column_stack(
        [
            np.bincount(block.movies, x)
            for x in (effect_weights * block.weights, effect_weights)
        ]
    )


def _cell_noise(
    penalty: float, seed: int, first: int, width: int, block: Block
) -> np.ndarray:
    """Sum the cell noise per movie and probe, minus the part explained by user effects."""
    effect_weights = _user_effect_weights(penalty, block)
    noise_scales = np.sqrt(block.weights)
    columns = []
    for hash_index in range(first // HASH_BITS, (first + width) // HASH_BITS):
        user_bits = random_bits(seed, hash_index, block.user_ids)
        cell_bits = random_bits(
            user_bits.view(np.int64)[block.users], block.movie_ids[block.movies]
        )
        for bit in range(HASH_BITS):
            prior_noise, cell_noise = (
                2.0 * (bits >> bit & 1) - 1 for bits in (user_bits, cell_bits)
            )
            cell_noise *= noise_scales
            user_noise = (
                np.bincount(block.users, cell_noise) + math.sqrt(penalty) * prior_noise
            )
            columns.append(
                np.bincount(
                    block.movies, cell_noise - effect_weights * user_noise[block.users]
                )
            )
    return np.column_stack(columns)
