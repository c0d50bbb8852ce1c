"""The residual matrix, partitioned into user blocks for iterative algorithms.

The ratings are shuffled into blocks only once. In each pass, a block receives one vector per movie,
computes its user vectors and emits per-movie partial sums. Each task pre-aggregates the sums of
many blocks, so a pass shuffles roughly one row of sums per movie per core. User data is never
shuffled again, and popular movies cause no skew.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingloom.functions.linalg import (
    SparseRows,
    encode,
    scatter,
    build_sparse_rows,
    take_rows,
    to_list_array,
    to_matrix,
)
from ratingloom.functions.vectors import features_as_double
from ratingloom.operators.lookup import lookup
from ratingloom.operators.sizing import Sized, materialize
from ratingloom.session import configured_jointly, compute_task_count

# Cells are serialized as binary buffers that are opaque to Spark. All fields except the values are
# integers, stored in the smallest dtype that fits and upcast to these types for computation.
CELL_TYPES = (np.int32, np.int32, np.float64, np.float64, np.int32)
BLOCK_SCHEMA = (
    "block int, user_ids array<bigint>, movie_ids array<bigint>, effects array<double>,"
    " users binary, movies binary, weights binary, values binary, movie_order binary"
)
SUMS_SCHEMA = "source int, shard int, movie_ids binary, sums binary, overall binary"

# A merge task aggregates one shard of about `VALUES_PER_SHARD` sums from at most `FAN_IN` tasks.
FAN_IN = 64
VALUES_PER_SHARD = 500_000
MIN_SHARDS = 8
# Target ratings per block. A task holds one block in memory at a time, regardless of matrix size.
BLOCK_ROWS = 600_000
# Maximum blocks per task. A task flushes its sums early if they exceed `HELD_NUMBERS` values.
BLOCKS_PER_TASK = 128
HELD_NUMBERS = 32_000_000
# An Arrow batch ends at the row that reaches this size, so full blocks reach Python one at a time.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}

# Maps the sparse rows of one side and the vectors of the other to one vector per row. Within a
# sweep, the user vectors may use any layout that its steps agree on.
Step = Callable[[SparseRows, Any], Any]
# Reduces many vectors to a few. Its outputs must support being stacked and reduced again.
Shrink = Callable[[np.ndarray], np.ndarray]


class Block(NamedTuple):
    """Matrix cells for a subset of users, sorted by user. `users` and `movies` index the id arrays.

    `effects` holds each user's `b_u`, which has already been subtracted from `values`.
    """

    block: int
    user_ids: np.ndarray
    movie_ids: np.ndarray
    effects: np.ndarray
    users: np.ndarray
    movies: np.ndarray
    weights: np.ndarray
    values: np.ndarray
    movie_order: np.ndarray

    def by_user(self) -> SparseRows:
        """Return the block as a sparse user-by-movie matrix."""
        return build_sparse_rows(
            self.users, len(self.user_ids), self.movies, self.weights, self.values
        )

    def by_movie(self) -> SparseRows:
        """Return the block as a sparse movie-by-user matrix."""
        cells = (
            array[self.movie_order] for array in (self.users, self.weights, self.values)
        )
        return build_sparse_rows(self.movies, len(self.movie_ids), *cells)


BlockWork = Callable[[Block, np.ndarray], Iterator]
# Combines the outputs of all blocks in a task into record batches.
Gather = Callable[[Iterable], Iterator[pa.RecordBatch]]


def _pack_block(key: tuple[pa.Scalar], rows: pa.Table, effects: pa.Table) -> pa.Table:
    """Aggregate a block's rows into cells and serialize them as one row, or none if it is empty."""
    (user_ids, users), (movie_ids, movies) = encode(rows["user_id"]), encode(
        rows["movie_id"]
    )
    cell_keys, cell_indices = np.unique(
        users.astype(np.int64) << 32 | movies, return_inverse=True
    )
    users = (cell_keys >> 32).astype(np.int32)
    movies = cell_keys.astype(np.int32)
    weights = np.bincount(cell_indices, rows["weight"].to_numpy()).astype(np.int64)
    totals = np.bincount(cell_indices, rows["total"].to_numpy())
    b_u = effects["b_u"].take(pc.index_in(user_ids, effects["user_id"])).to_numpy()
    cell_arrays = (
        users,
        movies,
        weights,
        totals / weights - b_u[users],
        np.argsort(movies),
    )
    buffers = [pa.array([_downcast_integers(array).tobytes()]) for array in cell_arrays]
    list_arrays = [to_list_array(array[None]) for array in (user_ids, movie_ids, b_u)]
    return pa.table([pa.array(key), *list_arrays, *buffers], Block._fields)[
        : len(cell_keys)
    ]


def _downcast_integers(part: np.ndarray) -> np.ndarray:
    return (
        part
        if part.dtype.kind == "f"
        else part.astype(np.min_scalar_type(part.max(initial=0)))
    )


def _unpack_blocks(packed: pa.RecordBatch | pa.Table) -> Iterator[Block]:
    for block_id, user_ids, movie_ids, b_u, *buffers in zip(*packed.columns):
        users, movies, weights, values, order = (
            scalar.as_buffer() for scalar in buffers
        )
        values = np.frombuffer(values)
        users, movies, weights, order = (
            np.frombuffer(buffer, f"u{buffer.size // len(values)}")
            for buffer in (users, movies, weights, order)
        )
        cells = map(np.asarray, (users, movies, weights, values, order), CELL_TYPES)
        arrays = [scalar.values.to_numpy() for scalar in (user_ids, movie_ids, b_u)]
        yield Block(block_id.as_py(), *arrays, *cells)


class _Sums(NamedTuple):
    """A partial aggregate: one row of `sums` per movie, plus movie-independent `overall` sums."""

    movie_ids: np.ndarray
    sums: np.ndarray
    overall: np.ndarray = np.empty(0)

    def packed(self, source: int, shard: int) -> pa.RecordBatch:
        """Serialize to one row of `SUMS_SCHEMA`."""
        keys = [pa.array([key], pa.int32()) for key in (source, shard)]
        buffers = [pa.array([array.tobytes()]) for array in self]
        return pa.record_batch([*keys, *buffers], ["source", "shard", *self._fields])

    def plus(self, other: "_Sums") -> "_Sums":
        """Return the sum of both aggregates, updating `self.sums` in place where possible."""
        movie_ids = np.union1d(self.movie_ids, other.movie_ids)
        sums = self.sums
        if len(movie_ids) > len(self.movie_ids):
            sums = np.zeros((len(movie_ids), sums.shape[1]), sums.dtype)
            sums[np.searchsorted(movie_ids, self.movie_ids)] = self.sums
        sums[np.searchsorted(movie_ids, other.movie_ids)] += other.sums
        return _Sums(movie_ids, sums, self.overall + other.overall)


def _combine_partial_sums(
    shares: Iterable[tuple[int, int, _Sums]],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a task's (source, shard, sums) tuples by shard into rows of `SUMS_SCHEMA`."""
    buffered: dict[int, _Sums] = {}
    for source, shard, partial_sums in shares:
        buffered[shard] = (
            buffered[shard].plus(partial_sums) if shard in buffered else partial_sums
        )
        if sum(acc.sums.size for acc in buffered.values()) > HELD_NUMBERS:
            yield buffered.pop(shard).packed(source, shard)
    for shard in list(buffered):
        yield buffered.pop(shard).packed(source, shard)


def _add_up(rows: pa.RecordBatch | pa.Table, dtype: type, *earlier: _Sums) -> _Sums:
    id_arrays, partial_sums, overall = (
        [getattr(acc, name).ravel() for acc in earlier]
        + [np.frombuffer(scalar.as_buffer(), field_dtype) for scalar in rows[name]]
        for name, field_dtype in zip(_Sums._fields, (np.int64, dtype, np.float64))
    )
    movie_ids = np.unique(np.concatenate(id_arrays))
    width = sum(map(len, partial_sums)) // max(sum(map(len, id_arrays)), 1)
    totals = np.zeros((len(movie_ids), width), dtype)
    for ids, sums in zip(id_arrays, partial_sums):
        totals[np.searchsorted(movie_ids, ids)] += sums.reshape(len(ids), width)
    return _Sums(movie_ids, totals, sum(overall))


def _sum_batches(batches: Iterator[pa.RecordBatch], dtype: type) -> _Sums:
    """Sum a shard one batch at a time, since early flushes can produce a row for every block."""
    totals = _add_up(next(batches), dtype)
    for batch in batches:
        totals = _add_up(batch, dtype, totals)
    return totals


class BroadcastVectors:
    """Movie vectors small enough to broadcast to every executor."""

    def __init__(self, vectors: DataFrame):
        self.schema = vectors.schema
        self._spark = vectors.sparkSession
        self._table = vectors.toArrow().sort_by("movie_id")
        self._sent = []

    def release(self) -> None:
        """Unpersist the broadcast copies on the executors."""
        while self._sent:
            self._sent.pop().unpersist()

    def frame(self) -> DataFrame:
        """Return the vectors as a DataFrame of `movie_id` and `features`."""
        return self._spark.createDataFrame(self._table, self.schema)

    def condense(self, reduce_fn: Shrink) -> np.ndarray:
        """Reduce all vectors with `reduce_fn`."""
        return reduce_fn(to_matrix(self._table["features"]))

    def map_blocks(
        self,
        blocks: DataFrame,
        block_fn: BlockWork,
        schema: str,
        combine_fn: Gather = iter,
    ) -> DataFrame:
        """Apply `block_fn` to each block and its movie vectors."""
        broadcast = self._spark.sparkContext.broadcast(
            (self._table["movie_id"].to_numpy(), to_matrix(self._table["features"]))
        )
        self._sent.append(broadcast)

        def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator:
            movie_ids, vectors = broadcast.value
            for batch in batches:
                for block in _unpack_blocks(batch):
                    yield from block_fn(
                        block, vectors[np.searchsorted(movie_ids, block.movie_ids)]
                    )

        return blocks.mapInArrow(
            lambda batches: combine_fn(process_partition(batches)), schema
        )


class RoutedVectors:
    """Movie vectors too large to broadcast. A join sends each block only the vectors it needs."""

    def __init__(self, vectors: DataFrame):
        self.schema = vectors.schema
        self._vectors = materialize(vectors)

    def release(self) -> None:
        """Do nothing, as executors keep no copies of routed vectors."""

    def frame(self) -> DataFrame:
        """Return the vectors as a DataFrame of `movie_id` and `features`."""
        return self._vectors.df

    def condense(self, reduce_fn: Shrink) -> np.ndarray:
        """Tree-reduce all vectors: per partition, then in `FAN_IN` tasks, then on the driver."""

        def reduce_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            acc = []
            for batch in batches:
                acc = [reduce_fn(np.vstack([*acc, to_matrix(batch["features"])]))]
            yield from (
                pa.record_batch({"features": to_list_array(matrix)}) for matrix in acc
            )

        df = self.frame().select(features_as_double())
        reduced = (
            df.mapInArrow(reduce_partition, df.schema)
            .repartition(FAN_IN)
            .mapInArrow(reduce_partition, df.schema)
        )
        return reduce_fn(to_matrix(reduced.toArrow()["features"]))

    def map_blocks(
        self,
        blocks: DataFrame,
        block_fn: BlockWork,
        schema: str,
        combine_fn: Gather = iter,
    ) -> DataFrame:
        """Apply `block_fn` to each block and its movie vectors."""

        def process_group(packed: pa.Table, vector_table: pa.Table) -> pa.Table:
            vectors = to_matrix(vector_table.sort_by("movie_id")["features"])
            return pa.Table.from_batches(
                combine_fn(block_fn(next(_unpack_blocks(packed)), vectors))
            )

        block_movies = blocks.selectExpr(
            "block AS recipient", "explode(movie_ids) AS movie_id"
        )
        vectors_by_block = lookup(
            block_movies, self._vectors, "movie_id", "inner"
        ).groupBy("recipient")
        return (
            blocks.groupBy("block")
            .cogroup(vectors_by_block)
            .applyInArrow(process_group, schema)
        )


MovieVectors = BroadcastVectors | RoutedVectors


def movie_vectors(vectors: Sized) -> MovieVectors:
    """Eagerly evaluate `movie_id` and `features` as broadcast or routed vectors, based on size."""
    return (
        BroadcastVectors(vectors.df)
        if vectors.fits_broadcast
        else RoutedVectors(vectors.df)
    )


class BlockMatrix:
    """A sparse user-by-movie matrix of residuals, built from at most `n_ratings` rows.

    Each cell is `sum(total) / sum(weight) - b_u` over its rows, with integer weights. The user
    effect `b_u` is subtracted inside the block, which avoids joining it to every rating first.
    Each user's rows must fit in one task, and every pass needs a vector for every movie.

    With `movie_levels`, each movie's `level` is also subtracted and unmatched movies are dropped.
    Where possible this happens after the shuffle, as raw ratings compress far better than residuals.

    Inside a `with` statement the blocks are cached, and lost blocks are recomputed from lineage.
    The session's Arrow batch size is also reduced, so a task never holds many blocks at once.
    """

    def __init__(
        self,
        rows: DataFrame,
        user_effects: DataFrame,
        n_ratings: int,
        movie_levels: Sized | None = None,
    ):
        self.n_ratings = n_ratings
        self._settings = ExitStack()
        n_cores = rows.sparkSession.sparkContext.defaultParallelism
        min_blocks = n_cores * math.ceil(n_ratings / (n_cores * BLOCK_ROWS))
        self.n_blocks = max(
            compute_task_count(rows.sparkSession, n_ratings), min_blocks
        )
        self.n_tasks = n_cores * math.ceil(self.n_blocks / (n_cores * BLOCKS_PER_TASK))
        block_id = F.expr(f"int(pmod(xxhash64(user_id), {self.n_blocks}))")

        def partition_by_block(df: DataFrame) -> DataFrame:
            return df.withColumn("block", block_id).repartitionById(
                self.n_blocks, "block"
            )

        if movie_levels is None:
            rows = partition_by_block(rows)
        elif movie_levels.fits_broadcast:
            rows = _subtract_movie_levels(partition_by_block(rows), movie_levels)
        else:
            rows = partition_by_block(_subtract_movie_levels(rows, movie_levels))
        effects = partition_by_block(user_effects.select("user_id", "b_u")).groupBy(
            "block"
        )
        self.blocks = (
            rows.groupBy("block")
            .cogroup(effects)
            .applyInArrow(_pack_block, BLOCK_SCHEMA)
        )

    def __enter__(self) -> "BlockMatrix":
        self._settings.enter_context(
            configured_jointly(self.blocks.sparkSession, SMALL_BATCH_CONF)
        )
        self.blocks.persist()
        return self

    def __exit__(self, *exc_info: object) -> None:
        with self._settings:
            self.blocks.unpersist()

    def sum_of_squares(self) -> float:
        """Return the sum of all squared cell values."""

        def sum_block_squares(block: Block) -> Iterator[pa.RecordBatch]:
            yield pa.record_batch({"squares": [block.values @ block.values]})

        return (
            self.map_blocks(sum_block_squares, "squares double")
            .agg(F.sum("squares"))
            .first()[0]
            or 0.0
        )

    def map_blocks(
        self, block_fn: Callable[[Block], Iterator[pa.RecordBatch]], schema: str
    ) -> DataFrame:
        """Apply `block_fn` to each block."""

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block in _unpack_blocks(batch):
                    yield from block_fn(block)

        return self.blocks.mapInArrow(process_partition, schema)

    def user_vectors(self, vectors: MovieVectors, user_step: Step) -> DataFrame:
        """Apply `user_step` and return `user_id`, the rating count `n` and `features`."""
        return self.user_table(vectors, user_step).drop("b_u")

    def user_table(self, vectors: MovieVectors, user_step: Step) -> DataFrame:
        """Return `user_vectors` plus `b_u`, avoiding a join that would shuffle the vectors."""

        def compute_user_rows(
            block: Block, block_vectors: np.ndarray
        ) -> Iterator[pa.RecordBatch]:
            n = np.bincount(block.users, block.weights).astype(np.int64)
            features = to_list_array(user_step(block.by_user(), block_vectors))
            columns = [block.user_ids, n, block.effects, features]
            yield pa.record_batch(columns, ["user_id", "n", "b_u", "features"])

        schema = (
            f"user_id bigint, n bigint, b_u double, features {_features_type(vectors)}"
        )
        return vectors.map_blocks(self.blocks, compute_user_rows, schema)

    def sweep(
        self,
        vectors: MovieVectors,
        user_step: Step,
        movie_step: Step,
        n_sums: int,
        finish: Callable[..., np.ndarray] = np.asarray,
        overall_step: Step | None = None,
    ) -> DataFrame:
        """Run one pass: compute user vectors from movie vectors, then new movie vectors.

        `movie_step` returns each block's per-movie partial sums; the full catalogue has `n_sums`
        values. The partial sums are tree-aggregated, and `finish` converts totals to `features`.
        An optional `overall_step` sums over a block's users; its total is also passed to `finish`.
        """
        n_shards = _shard_count(n_sums)
        dtype = np.float32 if _features_type(vectors) == "array<float>" else np.float64

        def compute_partial_sums(
            block: Block, block_vectors: np.ndarray
        ) -> Iterator[tuple[int, int, _Sums]]:
            by_user = block.by_user()
            by_movie = block.by_movie()
            user_features = user_step(by_user, block_vectors)
            shards = scatter(block.movie_ids, n_shards)
            overall = (
                overall_step(by_user, user_features) if overall_step else np.empty(0)
            )
            # Every shard needs the block's overall sums, even if it has none of the block's movies.
            for shard in range(n_shards) if overall_step else np.unique(shards):
                indices = np.flatnonzero(shards == shard)
                sums = movie_step(take_rows(by_movie, indices), user_features).astype(
                    dtype, copy=False
                )
                yield block.block, shard, _Sums(block.movie_ids[indices], sums, overall)

        def finalize(totals: _Sums) -> np.ndarray:
            return (
                finish(totals.sums, totals.overall)
                if overall_step
                else finish(totals.sums)
            )

        # Routed vectors are processed one block at a time, so a task has nothing to pre-aggregate.
        n_sources = (
            self.n_tasks if isinstance(vectors, BroadcastVectors) else self.n_blocks
        )
        blocks = (
            self.blocks.coalesce(n_sources)
            if n_sources < self.n_blocks
            else self.blocks
        )
        partial_sums = vectors.map_blocks(
            blocks, compute_partial_sums, SUMS_SCHEMA, _combine_partial_sums
        )
        return self._merge(partial_sums, n_sources, n_shards, dtype, finalize)

    def sum_by_movie(
        self, shares: Callable[[Block], np.ndarray], n_sums: int
    ) -> DataFrame:
        """Sum the per-movie rows that `shares` returns for each block, `n_sums` values in total."""
        n_shards = _shard_count(n_sums)

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple[int, int, _Sums]]:
            for block in (
                block for batch in batches for block in _unpack_blocks(batch)
            ):
                sums = shares(block)
                shards = scatter(block.movie_ids, n_shards)
                for shard in np.unique(shards):
                    in_shard = shards == shard
                    yield block.block, shard, _Sums(
                        block.movie_ids[in_shard], sums[in_shard]
                    )

        blocks = self.blocks.coalesce(self.n_tasks)
        packed = blocks.mapInArrow(
            lambda batches: _combine_partial_sums(compute_partial_sums(batches)),
            SUMS_SCHEMA,
        )
        return self._merge(
            packed, self.n_tasks, n_shards, np.float64, lambda totals: totals.sums
        )

    def _merge(
        self,
        sums: DataFrame,
        n_sources: int,
        n_shards: int,
        dtype: type,
        finish: Callable[[_Sums], np.ndarray],
    ) -> DataFrame:
        # These type hints make Spark pass each group as an iterator of batches, not as one table.
        def merge_group(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            source, shard = (scalar.as_py() for scalar in key)
            yield _sum_batches(batches, dtype).packed(source, shard)

        def finalize_shard(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = _sum_batches(batches, dtype)
            features = finish(totals) if len(totals.movie_ids) else totals.sums
            list_array = to_list_array(features.astype(dtype, copy=False))
            yield pa.record_batch(
                {"movie_id": totals.movie_ids, "features": list_array}
            )

        features_type = "array<float>" if dtype == np.float32 else "array<double>"
        while n_sources > FAN_IN:
            n_sources = math.ceil(n_sources / FAN_IN)
            rekeyed = sums.withColumn(
                "source", F.expr(f"pmod(hash(source), {n_sources})")
            )
            sums = rekeyed.groupBy("source", "shard").applyInArrow(
                merge_group, SUMS_SCHEMA
            )
        by_shard = sums.repartitionById(n_shards, "shard").groupBy("shard")
        return by_shard.applyInArrow(
            finalize_shard, f"movie_id bigint, features {features_type}"
        )


def _subtract_movie_levels(rows: DataFrame, movie_levels: Sized) -> DataFrame:
    joined = lookup(rows, movie_levels, "movie_id", "inner")
    return joined.withColumn("total", F.expr("total - weight * level")).select(
        *rows.columns
    )


def _shard_count(n_sums: int) -> int:
    return max(MIN_SHARDS, math.ceil(n_sums / VALUES_PER_SHARD))


def _features_type(vectors: MovieVectors) -> str:
    return vectors.schema["features"].dataType.simpleString()
