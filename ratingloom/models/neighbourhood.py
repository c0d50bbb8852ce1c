"""Item-based collaborative filtering: predict from a user's ratings of similar movies.

The weight between two movies is the positive correlation of their residuals. A prediction is the
effects baseline plus a damped, weighted mean of the user's residuals for the most similar movies
they rated.

Movie pairs and candidates are never exploded into rows. The requested movies are hash-partitioned
into strips. Each task handles one tile: it holds one strip's weights in memory and streams the
histories of a bounded shard of the users requesting that strip. This spreads a hot movie over many
tasks, and duplicate requests are scored once. A history is shuffled once per strip and a strip once
per shard, so strips and shards are both kept large.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingloom.functions.linalg import get_cell_indices, build_sparse_rows
from ratingloom.functions.ratings import USER_MOVIE_KEY, clamp
from ratingloom.models.effects import EffectsModel, fit_effects
from ratingloom.operators.blocks import Block
from ratingloom.operators.correlation import MIN_COMMON_USERS, positive_correlations
from ratingloom.operators.lookup import lookup
from ratingloom.operators.sizing import materialize, measure_size
from ratingloom.session import get_rows_per_task

N_NEIGHBOURS = 20
# Weight of a pseudo-neighbour with zero residual, which damps predictions from weak neighbours.
DAMPING = 1.0
# Number of candidate neighbours processed per chunk.
CHUNK_CANDIDATES = 1 << 18
# Approximate cap on a tile's weights and on its history cells, as a multiple of `get_rows_per_task`.
ROUNDS_PER_TILE = 8

HISTORY_SCHEMA = (
    "user_id bigint, n_cells bigint, movie_ids array<bigint>, cells array<double>"
)
PREDICTION_SCHEMA = (
    "user_id bigint, movie_id bigint, n_neighbours int, closest_id bigint, shift double"
)


@dataclass(frozen=True)
class NeighbourhoodModel:
    """Effects, movie similarity `weights` and their count, and per-user residual `histories`."""

    effects: EffectsModel
    weights: DataFrame
    n_weights: int
    histories: DataFrame

    def predict(self, pairs: DataFrame, k: int = N_NEIGHBOURS) -> DataFrame:
        """For the rows whose user and movie are known, add the `base` and the clamped `pred`.

        `n_neighbours` counts the rated movies used, at most the `k` with the highest weights,
        and `closest_id` is the one with the highest weight. Ties go to the lower id.
        """
        if k < 1:
            raise ValueError(f"a prediction needs at least one neighbour, not {k}")
        known = self.effects.attach(pairs, known_only=True).withColumn(
            "base", self.effects.base
        )
        scored = lookup(known, materialize(self._answer(known, k)), USER_MOVIE_KEY)
        return scored.select(
            *pairs.columns,
            F.expr("coalesce(n_neighbours, 0) AS n_neighbours"),
            "closest_id",
            "base",
            clamp(F.expr("base + coalesce(shift, 0)")).alias("pred"),
        )

    def _answer(self, pairs: DataFrame, k: int) -> DataFrame:
        spark = pairs.sparkSession
        n_ratings = self.effects.n_ratings
        per_round = get_rows_per_task(spark)
        n_strips = max(1, math.ceil(self.n_weights / (ROUNDS_PER_TILE * per_round)))
        strip = _hash_bucket("movie_id", F.lit(n_strips))
        by_strip = (
            pairs.select(*USER_MOVIE_KEY)
            .distinct()
            .groupBy("user_id", strip.alias("strip"))
        )
        requested_movies = materialize(
            by_strip.agg(F.collect_list("movie_id").alias("asked"))
        ).df
        requests = requested_movies.join(self.histories, "user_id")

        per_core = n_ratings // spark.sparkContext.defaultParallelism
        per_task = max(1, min(per_core, ROUNDS_PER_TILE * per_round))
        shard_counts = requests.groupBy("strip").agg(
            F.ceil(F.sum("n_cells") / per_task).alias("n_shards")
        )
        strips = materialize(shard_counts, most_shards=F.max("n_shards"))
        requests = lookup(requests, strips, "strip", "inner")
        weights = lookup(
            self.weights.withColumn("strip", strip), strips, "strip", "inner"
        )
        shards = _hash_bucket("user_id", F.col("n_shards")), F.explode(
            F.expr("sequence(0, n_shards - 1)")
        )
        left, right = (
            side.withColumn("shard", shard)
            .withColumn("tile", F.expr(f"int(shard * {n_strips} + strip)"))
            .drop("shard", *strips.df.columns)
            for side, shard in zip((requests, weights), shards)
        )
        tiles = left.unionByName(right, allowMissingColumns=True)
        tiles = tiles.repartitionById(
            n_strips * (strips.totals["most_shards"] or 1), "tile"
        )
        # Weight rows have a null user_id, so they sort before the first request in each partition.
        sorted_tiles = tiles.sortWithinPartitions(F.asc_nulls_first("user_id")).drop(
            "tile"
        )
        return sorted_tiles.mapInArrow(
            partial(_predict_tile, k, per_round), PREDICTION_SCHEMA
        )


def fit_neighbourhoods(
    ratings: DataFrame, min_common: int = MIN_COMMON_USERS
) -> NeighbourhoodModel:
    """Fit on valid ratings. Two movies need `min_common` common users to be neighbours."""
    effects = fit_effects(ratings)
    eligible = measure_size(
        effects.movies.df.filter(F.col("n") >= min_common).select("movie_id")
    )
    with effects.residual_matrix(
        lookup(ratings, eligible, "movie_id", "left_semi")
    ) as matrix:
        histories = materialize(matrix.map_blocks(_build_histories, HISTORY_SCHEMA))
        weights = materialize(
            positive_correlations(matrix, eligible.n_rows, min_common),
            n_weights=F.expr("coalesce(sum(size(weights)), 0)"),
        )
    return NeighbourhoodModel(
        effects, weights.df, weights.totals["n_weights"], histories.df
    )


def _hash_bucket(key: str, n_buckets: Column) -> Column:
    return F.pmod(F.xxhash64(key), n_buckets)


def _build_histories(block: Block) -> Iterator[pa.RecordBatch]:
    lengths = np.bincount(block.users)
    offsets = np.append(0, lengths).cumsum(dtype=np.int32)
    yield pa.record_batch(
        {
            "user_id": block.user_ids,
            "n_cells": lengths,
            "movie_ids": pa.ListArray.from_arrays(
                offsets, block.movie_ids[block.movies]
            ),
            "cells": pa.ListArray.from_arrays(offsets, block.values),
        }
    )


def _flatten_lists(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list column into parent row indices and values."""
    lists = lists.combine_chunks()
    return pc.list_parent_indices(lists).to_numpy(), lists.flatten().to_numpy()


class _Weights:
    """Sparse similarity weights for a strip's movies, with neighbours stored as indices into `ids`."""

    def __init__(self) -> None:
        self.ids = pa.array([], pa.int64())
        self._of_movie: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def add(self, batch: pa.RecordBatch) -> None:
        """Append a batch of per-movie neighbour and weight lists."""
        neighbours = batch["neighbour_ids"].flatten()
        weights = batch["weights"].flatten()
        self.ids = pc.unique(pa.concat_arrays([self.ids, pc.unique(neighbours)]))
        offsets = np.cumsum(pc.list_value_length(batch["weights"]).to_numpy())[:-1]
        splits = (
            np.split(x, offsets)
            for x in (self.positions(neighbours), weights.to_numpy())
        )
        for movie, *entries in zip(batch["movie_id"].to_pylist(), *splits):
            existing = [self._of_movie[movie]] if movie in self._of_movie else []
            self._of_movie[movie] = tuple(map(np.concatenate, zip(*existing, entries)))

    def positions(self, movie_ids: pa.Array | np.ndarray) -> np.ndarray:
        """Return each movie's index in `ids`, or `len(ids)` if it is not a neighbour of any movie."""
        return pc.index_in(movie_ids, self.ids).fill_null(len(self.ids)).to_numpy()

    def between(self, movie_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each (movie, position) pair's weight, or 0. Equal `movie_ids` must be contiguous."""
        result = np.zeros(len(positions))
        dense_row = np.zeros(len(self.ids) + 1)
        boundaries = np.flatnonzero(movie_ids[1:] != movie_ids[:-1]) + 1
        for start, end in pairwise([0, *boundaries.tolist(), len(movie_ids)]):
            if start < end and (entries := self._of_movie.get(movie_ids[start])):
                neighbours, weights = entries
                dense_row[neighbours] = weights
                result[start:end] = dense_row[positions[start:end]]
                dense_row[neighbours] = 0
        return result


def _predict_tile(
    k: int, per_round: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Load a tile's weights, then score the requests that follow in rounds of bounded size."""
    weights, buffer, n_cells = _Weights(), [], 0
    for batch in batches:
        n_weight_rows = batch["user_id"].null_count
        if n_weight_rows:
            weights.add(batch[:n_weight_rows])
        if n_weight_rows < len(batch):
            buffer.append(batch[n_weight_rows:])
            n_cells += pc.sum(batch["n_cells"]).as_py()
        if n_cells >= per_round:
            yield from _predict_round(pa.Table.from_batches(buffer), weights, k)
            buffer, n_cells = [], 0
    if buffer:
        yield from _predict_round(pa.Table.from_batches(buffer), weights, k)


def _predict_round(
    requests: pa.Table, weights: _Weights, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches with one row per requested pair that has at least one neighbour."""
    (request_users, request_movies), (history_users, history_movies) = _flatten_lists(
        requests["asked"]
    ), _flatten_lists(requests["movie_ids"])
    _, residuals = _flatten_lists(requests["cells"])
    histories = build_sparse_rows(
        history_users,
        len(requests),
        weights.positions(history_movies),
        residuals,
        residuals,
    )

    by_movie = np.argsort(request_movies)
    chunk_ids = (
        np.cumsum(histories.lengths[request_users[by_movie]]) // CHUNK_CANDIDATES
    )
    for chunk in np.split(by_movie, np.flatnonzero(np.diff(chunk_ids)) + 1):
        candidates = get_cell_indices(histories, request_users[chunk])
        pair_idx = np.repeat(
            np.arange(len(chunk)), histories.lengths[request_users[chunk]]
        )
        similarities = weights.between(
            request_movies[chunk][pair_idx], histories.columns[candidates]
        )
        hits = np.flatnonzero(similarities)
        # Histories are ordered by movie id and the sort is stable, so ties go to the lower id.
        hits = hits[np.lexsort((-similarities[hits], pair_idx[hits]))]
        hits = hits[
            np.arange(len(hits)) - np.searchsorted(pair_idx[hits], pair_idx[hits]) < k
        ]
        matched, offsets, counts = np.unique(
            pair_idx[hits], return_index=True, return_counts=True
        )
        top_weights, top_cells = similarities[hits], candidates[hits]
        weighted_sum, total_weight = (
            np.add.reduceat(x, offsets)
            for x in (top_weights * residuals[top_cells], top_weights)
        )
        yield pa.record_batch(
            {
                "user_id": requests["user_id"].to_numpy()[
                    request_users[chunk[matched]]
                ],
                "movie_id": request_movies[chunk[matched]],
                "n_neighbours": counts.astype(np.int32),
                "closest_id": history_movies[top_cells[offsets]],
                "shift": weighted_sum / (DAMPING + total_weight),
            }
        )
