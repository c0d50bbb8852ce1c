"""Exact Pearson correlations between movies over the users who rated both.

The sufficient statistics are a product of the residual matrix with itself, computed in tiles.
Movies are partitioned into strips and users into shards, and each task multiplies two strips for
one shard, in bounded batches of users. A task emits its partial sums once, as a few serialized
matrices rather than a row per movie pair, and they are combined by tree aggregation. To handle
skew, a very active user is spread across strips and a very popular movie across shards.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingloom.functions.linalg import (
    SparseRows,
    top_k_columns,
    scatter,
    build_sparse_rows,
)
from ratingloom.functions.metrics import TIE_DECIMALS, tie_key
from ratingloom.operators.blocks import Block, BlockMatrix
from ratingloom.operators.ranking import top_rows_per_key
from ratingloom.session import get_rows_per_task

N_NEIGHBOURS = 10
MIN_COMMON_USERS = 20
MIN_VARIANCE = 1e-9

STRIP_MOVIES = 2048
MIN_STRIPS = 5
# A tile's sums are shuffled in this many row bands of up to 13 MB; a task merges `FAN_IN` of them.
N_BANDS = 16
FAN_IN = 16
# A task accumulates up to about this many batches, each of `get_rows_per_task` cells per strip.
ROUNDS_PER_TASK = 32

SUM_NAMES = ["n", "x", "y", "xx", "yy", "xy"]
# Sparse layout of a strip in a block: movie ids, cell count per user, movie indices and values.
STRIP_PARTS = ["ids", "lengths", "movies", "values"]
STRIP_COLUMNS = [f"{side}_{part}" for side in ("left", "right") for part in STRIP_PARTS]
STRIP_SCHEMA = ", ".join(
    ["block int, strips bigint", *(f"{x} binary" for x in STRIP_COLUMNS)]
)
SUMS_SCHEMA = (
    "strips bigint, band int, shard int, lefts binary, rights binary, sums binary"
)
PAIR_SCHEMA = (
    "movie_id bigint, neighbour_id bigint, n_common bigint, correlation double"
)
LIST_SCHEMA = "movie_id bigint, neighbour_ids array<bigint>, weights array<double>"


class _Sums(NamedTuple):
    """One matrix per entry of `SUM_NAMES`, with left movies as rows and right movies as columns."""

    lefts: np.ndarray
    rights: np.ndarray
    sums: np.ndarray

    def packed(self, *key: pa.Scalar) -> pa.Table:
        """Serialize to a single row of `SUMS_SCHEMA`."""
        columns = [
            *(pa.repeat(part, 1) for part in key),
            *([part.tobytes()] for part in self),
        ]
        return pa.table(columns, ["strips", "band", "shard", *self._fields])


def top_correlated_movies(
    matrix: BlockMatrix,
    n_movies: int,
    k: int = N_NEIGHBOURS,
    min_common: int = MIN_COMMON_USERS,
) -> DataFrame:
    """Return each movie's `k` most correlated neighbours with at least `min_common` common users.

    The correlation is undefined if either movie's residuals are constant over the common users.
    """
    select_top_pairs = partial(_top_neighbour_pairs, k=k, min_common=min_common)
    pairs_df = _correlate(matrix, n_movies, select_top_pairs, PAIR_SCHEMA)
    order = [tie_key(F.col("correlation")).desc(), "neighbour_id"]
    neighbours_df = top_rows_per_key(pairs_df, "movie_id", order, k)
    return neighbours_df.select(
        "movie_id", "place", "neighbour_id", "n_common", "correlation"
    )


def positive_correlations(
    matrix: BlockMatrix, n_movies: int, min_common: int = MIN_COMMON_USERS
) -> DataFrame:
    """Return correlations that are positive after rounding, as a few `weights` arrays per movie."""
    finalize = partial(_positive_weight_lists, min_common=min_common)
    return _correlate(matrix, n_movies, finalize, LIST_SCHEMA)


def _correlate(
    matrix: BlockMatrix,
    n_movies: int,
    finalize: Callable[[_Sums], pa.Table],
    schema: str,
) -> DataFrame:
    """Compute the pairwise sums and apply `finalize` once to each fully aggregated tile or band."""
    spark = matrix.blocks.sparkSession
    n_strips = max(MIN_STRIPS, math.ceil(n_movies / STRIP_MOVIES))
    batch_size = get_rows_per_task(spark)
    n_pairs = n_strips * (n_strips + 1) // 2
    n_batches = max(1, math.ceil(matrix.n_ratings / n_strips / batch_size))
    target_shards = math.ceil(spark.sparkContext.defaultParallelism / n_pairs)
    n_shards = max(
        min(n_batches, target_shards), math.ceil(n_batches / ROUNDS_PER_TASK)
    )
    tiles_df = (
        matrix.map_blocks(partial(_split_into_strip_pairs, n_strips), STRIP_SCHEMA)
        .selectExpr("*", f"block % {n_shards} AS shard")
        .repartitionById(
            n_pairs * n_shards, F.expr(f"int(strips * {n_shards} + shard)")
        )
    )

    def correlate_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, totals in _multiply_tiles(batches, batch_size):
            yield from finalize(totals).to_batches()

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for (strips, shard), (left_ids, right_ids, totals) in _multiply_tiles(
            batches, batch_size
        ):
            bands = scatter(left_ids, N_BANDS, salt=1)
            for band in np.unique(bands):
                band_sums = _Sums(
                    left_ids[bands == band], right_ids, totals[:, bands == band]
                )
                yield from band_sums.packed(
                    strips, pa.scalar(band, pa.int32()), shard
                ).to_batches()

    def finalize_band(partial_sums: pa.Table) -> pa.Table:
        return finalize(_add_up(partial_sums))

    if n_shards == 1:
        return tiles_df.mapInArrow(correlate_tile, schema)
    sums_df = tiles_df.mapInArrow(compute_partial_sums, SUMS_SCHEMA)
    while n_shards > FAN_IN:
        n_shards = math.ceil(n_shards / FAN_IN)
        resharded_df = sums_df.withColumn("shard", F.col("shard") % n_shards)
        sums_df = resharded_df.groupBy("strips", "band", "shard").applyInArrow(
            _merge, SUMS_SCHEMA
        )
    return sums_df.groupBy("strips", "band").applyInArrow(finalize_band, schema)


class _Strip(NamedTuple):
    """Sparse cells of one strip, ordered by user. `movies` indexes into the sorted `ids`."""

    ids: np.ndarray
    lengths: np.ndarray
    movies: np.ndarray
    values: np.ndarray

    def packed(self) -> list[bytes]:
        """Serialize the `STRIP_PARTS`, using the smallest dtype that fits counts and indices."""
        dtype = np.min_scalar_type(len(self.ids))
        parts = (
            self.ids,
            self.lengths.astype(dtype),
            self.movies.astype(dtype),
            self.values,
        )
        return [part.tobytes() for part in parts]

    @classmethod
    def unpacked(
        cls, ids: bytes, lengths: bytes, movies: bytes, values: bytes
    ) -> "_Strip":
        """Deserialize the output of `packed`."""
        movie_ids = np.frombuffer(ids, np.int64)
        decode = partial(np.frombuffer, dtype=np.min_scalar_type(len(movie_ids)))
        return cls(movie_ids, decode(lengths), decode(movies), np.frombuffer(values))

    @classmethod
    def joined(cls, strips: list["_Strip"], earlier: np.ndarray) -> "_Strip":
        """Concatenate strips, reindexing movies to the union of their ids and the `earlier` ids."""
        ids = np.unique(np.concatenate([earlier, *(strip.ids for strip in strips)]))
        parts = [
            (x.lengths, np.searchsorted(ids, x.ids)[x.movies], x.values) for x in strips
        ]
        lengths, movies, values = map(np.concatenate, zip(*parts))
        return cls(ids, lengths.astype(np.intp), movies, values)


def _split_into_strip_pairs(n_strips: int, block: Block) -> Iterator[pa.RecordBatch]:
    """Yield one row per strip pair, with the cells of users who have ratings in both strips.

    A strip paired with itself is serialized once, and the right-hand columns are left empty.
    """
    movie_strips = scatter(block.movie_ids, n_strips)
    strips = {}
    cell_strips = movie_strips[block.movies]
    for strip_id in np.unique(movie_strips).tolist():
        in_strip = movie_strips == strip_id
        cells = np.flatnonzero(cell_strips == strip_id)
        lengths = np.bincount(block.users[cells], minlength=len(block.user_ids))
        movies = (np.cumsum(in_strip) - 1)[block.movies[cells]]
        strips[strip_id] = _Strip(
            block.movie_ids[in_strip], lengths, movies, block.values[cells]
        )

    def serialize_users(strip: _Strip, user_mask: np.ndarray) -> list[bytes]:
        cell_mask = np.repeat(user_mask, strip.lengths)
        parts = (
            strip.lengths[user_mask],
            strip.movies[cell_mask],
            strip.values[cell_mask],
        )
        return _Strip(strip.ids, *parts).packed()

    for low, high in combinations_with_replacement(strips, 2):
        in_both = (strips[low].lengths > 0) & (strips[high].lengths > 0)
        if in_both.any():
            left = serialize_users(strips[low], in_both)
            right = (
                serialize_users(strips[high], in_both)
                if low != high
                else [b""] * len(left)
            )
            keys = np.int32(block.block), np.int64(high * (high + 1) // 2 + low)
            columns = [pa.array([value]) for value in (*keys, *left, *right)]
            yield pa.record_batch(columns, ["block", "strips", *STRIP_COLUMNS])


def _multiply_tiles(
    batches: Iterator[pa.RecordBatch], batch_size: int
) -> Iterator[tuple[tuple[pa.Scalar, pa.Scalar], _Sums]]:
    """Yield the (`strips`, `shard`) key and accumulated sums of a task's tile, unless empty."""
    empty_ids = np.empty(0, np.int64)
    n_parts = len(STRIP_PARTS)
    key, buffer, totals = (
        None,
        [],
        _Sums(empty_ids, empty_ids, np.zeros((len(SUM_NAMES), 0, 0))),
    )
    for batch in batches:
        for i in range(len(batch)):
            key = batch["strips"][i], batch["shard"][i]
            parts = [batch[name][i].as_py() for name in STRIP_COLUMNS]
            buffer.append(
                (_Strip.unpacked(*parts[:n_parts]), _Strip.unpacked(*parts[n_parts:]))
            )
            if (
                sum(len(left.values) + len(right.values) for left, right in buffer)
                >= 2 * batch_size
            ):
                totals, buffer = _multiply_strips(buffer, totals), []
    if key:
        yield key, _multiply_strips(buffer, totals) if buffer else totals


def _multiply_strips(strip_pairs: list[tuple[_Strip, _Strip]], totals: _Sums) -> _Sums:
    """Accumulate into `totals` the sums for every pair of a left-strip and a right-strip movie."""
    left_strips, right_strips = zip(*strip_pairs)
    is_diagonal = not len(right_strips[0].ids)
    left = _Strip.joined(left_strips, totals.lefts)
    right = left if is_diagonal else _Strip.joined(right_strips, totals.rights)
    sums = totals.sums
    shape = (len(SUM_NAMES), len(left.ids), len(right.ids))
    if sums.shape != shape:
        sums = np.zeros(shape)
        indices = np.searchsorted(left.ids, totals.lefts), np.searchsorted(
            right.ids, totals.rights
        )
        sums[:, *np.ix_(*indices)] = totals.sums
    users = np.repeat(np.arange(len(left.lengths)), left.lengths)
    by_movie = _sorted_rows(left.movies, len(left.ids), users, left.values)
    starts = np.cumsum(right.lengths) - right.lengths

    for movie in np.flatnonzero(by_movie.lengths):
        row_slice = slice(
            by_movie.starts[movie], by_movie.starts[movie] + by_movie.lengths[movie]
        )
        raters = by_movie.columns[row_slice]
        counts = right.lengths[raters]
        ends = np.cumsum(counts)
        cells = np.arange(ends[-1]) + np.repeat(starts[raters] - ends + counts, counts)
        right_movies = right.movies[cells]
        y = right.values[cells]
        x = np.repeat(by_movie.values[row_slice], counts)
        # A diagonal tile contains each pair twice, so keep only the upper triangle.
        columns = slice(movie + 1 if is_diagonal else 0, None)
        for total, term in zip(sums, (None, x, y, x * x, y * y, x * y)):
            total[movie, columns] += np.bincount(right_movies, term, len(right.ids))[
                columns
            ]
    return _Sums(left.ids, right.ids, sums)


def _add_up(rows: pa.Table) -> _Sums:
    """Merge serialized partial sums over the union of their movie ids."""
    lefts, rights = (
        [np.frombuffer(ids.as_buffer(), np.int64) for ids in rows[side]]
        for side in ("lefts", "rights")
    )
    left_ids, right_ids = (np.unique(np.concatenate(ids)) for ids in (lefts, rights))
    totals = np.zeros((len(SUM_NAMES), len(left_ids), len(right_ids)))
    for left, right, sums in zip(lefts, rights, rows["sums"]):
        indices = np.ix_(
            np.searchsorted(left_ids, left), np.searchsorted(right_ids, right)
        )
        totals[:, *indices] += np.frombuffer(sums.as_buffer()).reshape(
            -1, len(left), len(right)
        )
    return _Sums(left_ids, right_ids, totals)


def _merge(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
    return _add_up(rows).packed(*key)


def _sorted_rows(
    rows: np.ndarray, n_rows: int, columns: np.ndarray, values: np.ndarray
) -> SparseRows:
    order = np.argsort(rows)
    weights = np.broadcast_to(1.0, len(rows))
    return build_sparse_rows(
        rows, n_rows, columns[order].astype(np.intp), weights, values[order]
    )


def _correlations(sums: np.ndarray, min_common: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the common-user counts and the correlations, with -inf where undefined."""
    n_common = sums[0].astype(np.int64)
    has_support = n_common >= max(min_common, 1)
    n, x, y, xx, yy, xy = sums[:, has_support]
    var_x = (xx - x * x / n) / n
    var_y = (yy - y * y / n) / n
    has_variance = np.minimum(var_x, var_y) > MIN_VARIANCE
    std_product = np.sqrt(np.where(has_variance, var_x * var_y, 1.0))
    scores = np.full(n_common.shape, -np.inf)
    scores[has_support] = np.where(
        has_variance, (xy - x * y / n) / n / std_product, -np.inf
    )
    return n_common, scores


def _positive_weight_lists(complete: _Sums, min_common: int) -> pa.Table:
    """List each movie's positive weights against the opposite strip, given sums over all users."""
    left_ids, right_ids, sums = complete
    weights = np.round(np.maximum(_correlations(sums, min_common)[1], 0), TIE_DECIMALS)

    def to_lists(
        row_ids: np.ndarray, col_ids: np.ndarray, values: np.ndarray
    ) -> pa.Table:
        rows, columns = np.nonzero(values)
        unique_rows, offsets = np.unique(rows, return_index=True)
        per_movie = partial(pa.ListArray.from_arrays, np.append(offsets, len(rows)))
        data = [
            row_ids[unique_rows],
            per_movie(col_ids[columns]),
            per_movie(values[rows, columns]),
        ]
        return pa.table(data, ["movie_id", "neighbour_ids", "weights"])

    tables = to_lists(left_ids, right_ids, weights), to_lists(
        right_ids, left_ids, weights.T
    )
    return pa.concat_tables(tables)


def _top_neighbour_pairs(complete: _Sums, k: int, min_common: int) -> pa.Table:
    """Select each movie's top `k` neighbours in the opposite strip, given sums over all users."""
    left_ids, right_ids, sums = complete
    counts, scores = _correlations(sums, min_common)

    def top_k(
        row_ids: np.ndarray, col_ids: np.ndarray, n: np.ndarray, values: np.ndarray
    ) -> pa.Table:
        rows, _, columns = top_k_columns(np.ascontiguousarray(values), k)
        data = [
            row_ids[rows],
            col_ids[columns],
            n[rows, columns],
            values[rows, columns],
        ]
        return pa.table(data, ["movie_id", "neighbour_id", "n_common", "correlation"])

    return pa.concat_tables(
        [
            top_k(left_ids, right_ids, counts, scores),
            top_k(right_ids, left_ids, counts.T, scores.T),
        ]
    )
