"""Compute the largest singular values of the residual matrix by subspace iteration.

Each pass multiplies a set of orthonormal movie vectors by the matrix and by its transpose. The
singular values of the result converge from below to the matrix's squared singular values. Computing
them and re-orthonormalizing the vectors needs only the small R factor of a QR decomposition.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingloom.functions.linalg import SparseRows, multiply
from ratingloom.functions.vectors import RANK, random_vector
from ratingloom.models.effects import EffectsModel
from ratingloom.operators.blocks import BlockMatrix, MovieVectors, movie_vectors
from ratingloom.operators.sampling import SEED
from ratingloom.operators.sizing import Sized
from ratingloom.sources.tables import literal_table

SPECTRUM_SCHEMA = "place int, singular_value double, share double"

# Vectors per requested singular value. Oversampling saves passes where the spectrum is flat.
OVERSAMPLING = 4
# Target relative error of the squared singular values.
TOLERANCE = 0.01
MAX_ITERATIONS = 100
# A matrix whose sum of squares is below this threshold is treated as floating-point noise.
NOISE_FLOOR = 1e-12


def singular_values(
    ratings: DataFrame,
    effects: EffectsModel,
    k: int = RANK,
    seed: int = SEED,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Return the `k` largest singular values and the `share` of the sum of squares each explains."""
    k = min(k, effects.movies.n_rows, effects.users.n_rows)
    with effects.residual_matrix(ratings) as matrix:
        total = matrix.sum_of_squares()
        if total < NOISE_FLOOR:
            rows = [(i, 0.0, None) for i in range(1, k + 1)]
        else:
            squares = _top_squared_singular_values(
                matrix, effects.movies, k, seed, tolerance
            ).tolist()
            rows = [
                (i, square**0.5, square / total) for i, square in enumerate(squares, 1)
            ]
    return literal_table(ratings.sparkSession, rows, SPECTRUM_SCHEMA)


def _top_squared_singular_values(
    matrix: BlockMatrix, movies: Sized, k: int, seed: int, tolerance: float
) -> np.ndarray:
    width = min(OVERSAMPLING * k, movies.n_rows)
    # The leading singular vectors concentrate on popular movies, so give those more initial weight.
    initial = random_vector("movie_id", width, seed, F.col("n")).alias("features")
    initial = movies.df.select("movie_id", initial)
    vectors = movie_vectors(Sized.of_numbers(initial, movies.n_rows, width))
    _, normalizer = _compute_orthonormalizer(vectors)
    prev_squares = np.zeros(k)
    for iteration in range(1, MAX_ITERATIONS + 1):
        user_step = partial(_multiply_normalized, normalizer)
        product = matrix.sweep(vectors, user_step, multiply, movies.n_rows * width)
        prev_vectors = vectors
        vectors = movie_vectors(Sized.of_numbers(product, movies.n_rows, width))
        prev_vectors.release()
        sigma, normalizer = _compute_orthonormalizer(vectors)
        squares = sigma[:k]
        # At worst, the remaining error is about the last increase times the iteration count.
        if np.all(
            iteration * (squares - prev_squares) <= tolerance * squares + NOISE_FLOOR
        ):
            return squares
        prev_squares = squares
    raise ArithmeticError(
        f"the singular values did not settle in {MAX_ITERATIONS} passes"
    )


def _compute_orthonormalizer(vectors: MovieVectors) -> tuple[np.ndarray, np.ndarray]:
    """Return the singular values of the vectors and the matrix that orthonormalizes the vectors."""
    _, sigma, vt = np.linalg.svd(vectors.condense(partial(np.linalg.qr, mode="r")))
    sigma[sigma < sigma[0] * 1e-14] = 0
    return sigma, vt.T / np.where(sigma > 0, sigma, np.inf)


def _multiply_normalized(
    normalizer: np.ndarray, by_user: SparseRows, vectors: np.ndarray
) -> np.ndarray:
    return multiply(by_user, vectors @ normalizer)
