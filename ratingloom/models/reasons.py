"""Explain the ranking model's recommendations in terms of the movies a user liked.

A user's factors are a linear function of their liked movies, so every score decomposes exactly into
one contribution per liked movie (Hu, Koren and Volinsky, 2008). Likes and requested pairs are
co-partitioned into user blocks, where contributions are computed as matrix products and only the
largest few are emitted as rows.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ratingloom.functions.linalg import (
    SparseRows,
    top_k_columns,
    get_padded_cell_indices,
    row_moments,
    build_sparse_rows,
    take_rows,
)
from ratingloom.functions.ratings import USER_MOVIE_KEY
from ratingloom.models.ranking import (
    RankingModel,
    RankingSteps,
    gram_matrix,
    liked_pairs,
)
from ratingloom.operators.blocks import Block, BlockMatrix, movie_vectors
from ratingloom.operators.sizing import materialize

N_REASONS = 3
# Bit flags, summed into each cell's total.
LIKED, ASKED = 1, 2
# Number of requested movies per user whose contributions are held in memory at once.
REQUEST_BATCH_SIZE = 64

REASON_SCHEMA = (
    "user_id bigint, movie_id bigint, reason int, liked_id bigint, contribution double"
)
REASON_ARROW_SCHEMA = pa.schema(
    dict.fromkeys(USER_MOVIE_KEY, pa.int64())
    | {"reason": pa.int32(), "liked_id": pa.int64(), "contribution": pa.float64()}
)


def get_top_reasons(
    model: RankingModel,
    pairs: DataFrame,
    ratings: DataFrame,
    n_reasons: int = N_REASONS,
) -> DataFrame:
    """For each distinct pair, return the movies liked in `ratings` that contribute most to its score.

    `reason` is a 1-based rank, and ties go to the lower `liked_id`. Summed over all of a user's
    likes, `contribution` equals the score under factors fitted to these ratings. A pair is omitted
    if its user likes no known movie or its movie is not in the model.
    """
    if n_reasons < 1:
        raise ValueError(f"at least one reason must be asked for, not {n_reasons}")
    steps = model.steps
    likes = liked_pairs(ratings, steps.settings.liked_from).selectExpr(
        "*", f"{LIKED}D AS total"
    )
    requests = (
        pairs.select(*USER_MOVIE_KEY).dropna().distinct().selectExpr("*", f"{ASKED}D")
    )
    cells = materialize(
        model.known(likes.union(requests)).selectExpr("*", "1 AS weight")
    )
    zero_effects = materialize(cells.df.selectExpr("user_id", "0D AS b_u").distinct())
    blocks = BlockMatrix(cells.df, zero_effects.df, cells.n_rows).blocks
    movies = movie_vectors(model.movies.select("movie_id", "features"))
    explain = partial(
        _explain_block, steps, gram_matrix(movies, steps.settings.n_factors), n_reasons
    )
    reasons = materialize(movies.map_blocks(blocks, explain, REASON_SCHEMA))
    movies.release()
    return reasons.df


def _build_indicator_matrix(block: Block, flag: int) -> SparseRows:
    """Build a sparse user-by-movie matrix with a 1 in each cell that has `flag` set."""
    flagged = np.flatnonzero(np.rint(block.weights * block.values).astype(int) & flag)
    ones = np.ones(len(flagged))
    return build_sparse_rows(
        block.users[flagged], len(block.user_ids), block.movies[flagged], ones, ones
    )


def _explain_block(
    steps: RankingSteps,
    gram: np.ndarray,
    n_reasons: int,
    block: Block,
    given: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    likes, requests, movie_factors = (
        _build_indicator_matrix(block, LIKED),
        _build_indicator_matrix(block, ASKED),
        given.astype(float),
    )
    users = np.flatnonzero(likes.lengths * requests.lengths)
    likes, requests = take_rows(likes, users), take_rows(requests, users)
    yield pa.RecordBatch.from_pylist([], REASON_ARROW_SCHEMA)
    for rows, n_likes, moments in row_moments(likes, movie_factors):
        (liked, liked_mask), (requested, requested_mask) = (
            get_padded_cell_indices(x, rows) for x in (likes, requests)
        )
        liked, requested = likes.columns[liked], requests.columns[requested]
        # Each liked movie's contribution to the user's factors.
        factor_terms = movie_factors[liked] @ steps.responses(moments, gram, n_likes)
        for start in range(0, requested.shape[1], REQUEST_BATCH_SIZE):
            batch, batch_mask = (
                x[:, start : start + REQUEST_BATCH_SIZE]
                for x in (requested, requested_mask)
            )
            contributions = np.where(
                liked_mask[:, None], movie_factors[batch] @ factor_terms.mT, -np.inf
            )[batch_mask]
            pair_idx, ranks, top_columns = top_k_columns(contributions, n_reasons)
            user_idx = np.nonzero(batch_mask)[0][pair_idx]
            columns = [
                block.user_ids[users[rows[user_idx]]],
                block.movie_ids[batch[batch_mask][pair_idx]],
                ranks + 1,
                block.movie_ids[liked[user_idx, top_columns]],
                contributions[pair_idx, top_columns],
            ]
            yield pa.record_batch(columns, REASON_ARROW_SCHEMA)
