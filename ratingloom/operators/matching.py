"""Top-k inner product search that avoids materializing a row per query-item pair.

Queries have `id`, `features` and a list of `excluded` item ids; items have `id` and `features`.
Each task multiplies bounded chunks of both as matrices and emits only the top `k` per query.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingloom.functions.linalg import top_k_columns, to_matrix, normalize_rows
from ratingloom.functions.metrics import TIE_DECIMALS, tie_key
from ratingloom.operators.ranking import top_rows_per_key
from ratingloom.operators.sizing import Sized

MATCH_SCHEMA = "id bigint, place int, match_id bigint, score double"
MATCH_ARROW_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "place": pa.int32(),
        "match_id": pa.int64(),
        "score": pa.float64(),
    }
)

# Scores per chunk: small enough to stay in the CPU cache during top-k selection.
CHUNK_SCORES = 65_536
MIN_CHUNK_QUERIES = 64
# Items are searched in strips of at most this many, so chunk size does not grow with item count.
STRIP_OFFERS = 16_384
# For task sizing, one vector counts as roughly this many ratings.
RATINGS_PER_VECTOR = 64


class TopKMatcher(NamedTuple):
    """Finds the top `k` items by inner product or `cosine` similarity. Ties go to the lower id."""

    k: int
    cosine: bool = False

    def by_broadcast(self, queries: DataFrame, items: Sized) -> DataFrame:
        """Broadcast the items and match every query. The items must fit the broadcast limit."""
        if not items.fits_broadcast:
            raise ValueError(
                f"{items.n_bytes} bytes of offers are too many to broadcast"
            )
        items_bc = queries.sparkSession.sparkContext.broadcast(
            self.prepare(items.df.toArrow())
        )

        def match_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from self.best(batch, *items_bc.value).to_batches()

        return queries.mapInArrow(match_partition, MATCH_SCHEMA)

    def in_tiles(
        self,
        queries: DataFrame,
        items: DataFrame,
        tile_cols: list[str],
        n_partitions: int,
        match: Callable[[pa.Table, pa.Table], pa.Table] | None = None,
    ) -> DataFrame:
        """Cogroup queries and items by `tile_cols`, match within each tile and merge the results.

        The caller must keep tiles small and put each query-item pair in at most one tile. A
        custom `match` function may search only part of a tile.
        """

        def match_tile(tile_queries: pa.Table, tile_items: pa.Table) -> pa.Table:
            return (match or self.match)(tile_queries, tile_items)

        left_df, right_df = (
            df.repartition(n_partitions, *tile_cols) for df in (queries, items)
        )
        tiles = left_df.groupBy(*tile_cols).cogroup(right_df.groupBy(*tile_cols))
        candidates_df = tiles.applyInArrow(match_tile, MATCH_SCHEMA)
        order = [tie_key(F.col("score")).desc(), "match_id"]
        return top_rows_per_key(candidates_df, "id", order, self.k)

    def match(self, queries: pa.Table, items: pa.Table) -> pa.Table:
        """Find each query's top `k` among all the items, within a single task."""
        prepared = self.prepare(items)
        results = [self.best(batch, *prepared) for batch in queries.to_batches()]
        return pa.concat_tables([MATCH_ARROW_SCHEMA.empty_table(), *results])

    def merged(self, matches: Iterable[pa.Table]) -> pa.Table:
        """Merge matches into each query's top `k` within a task, without recomputing `place`."""
        table = pa.concat_tables([MATCH_ARROW_SCHEMA.empty_table(), *matches])
        ids, scores, item_ids = (
            table[name].to_numpy() for name in ("id", "score", "match_id")
        )
        order = np.lexsort((item_ids, -np.round(scores, TIE_DECIMALS), ids))
        ranks = np.arange(len(order)) - np.searchsorted(ids[order], ids[order])
        return table.take(order[ranks < self.k])

    def prepare(
        self, items: pa.Table | pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return item ids in ascending order and a matrix with their vectors as columns."""
        items = items.sort_by("id")
        return items["id"].to_numpy(), np.ascontiguousarray(self._vectors(items).T)

    def best(
        self, queries: pa.RecordBatch, item_ids: np.ndarray, items: np.ndarray
    ) -> pa.Table:
        """Find each query's top `k` prepared items within a task, skipping its excluded ids."""
        if not len(queries) or not len(item_ids):
            return MATCH_ARROW_SCHEMA.empty_table()
        n_strips = math.ceil(len(item_ids) / STRIP_OFFERS)
        results = []
        for i in range(n_strips):
            # Interleave strips, since consecutive ids could all be tied, which is slow to sort.
            ids = item_ids[i::n_strips]
            strip = np.ascontiguousarray(items[:, i::n_strips])
            for start, scores in self.scores(queries, ids, strip):
                rows, ranks, columns = top_k_columns(scores, self.k)
                results.append(
                    (start + rows, ranks, ids[columns], scores[rows, columns])
                )
            if i:
                results = [self._leaders(results)]
        rows, ranks, *matches = map(np.concatenate, zip(*results))
        data = [queries["id"].to_numpy()[rows], ranks + 1, *matches]
        return pa.table(data, schema=MATCH_ARROW_SCHEMA)

    def scores(
        self, queries: pa.RecordBatch, item_ids: np.ndarray, items: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the row offset and scores of each query chunk, with -inf for excluded items."""
        if not len(queries) or not len(item_ids):
            return
        vectors = self._vectors(queries)
        excluded = queries["excluded"]
        columns = pc.index_in(excluded.flatten(), pa.array(item_ids))
        excluded_rows = (
            pc.list_parent_indices(excluded).filter(columns.is_valid()).to_numpy()
        )
        excluded_columns = columns.drop_null().to_numpy()

        chunk_size = max(MIN_CHUNK_QUERIES, CHUNK_SCORES // len(item_ids))
        for start in range(0, len(queries), chunk_size):
            scores = vectors[start : start + chunk_size] @ items
            chunk_slice = slice(
                *np.searchsorted(excluded_rows, [start, start + chunk_size])
            )
            scores[
                excluded_rows[chunk_slice] - start, excluded_columns[chunk_slice]
            ] = -np.inf
            yield start, scores

    def _leaders(
        self, results: Iterable[tuple[np.ndarray, ...]]
    ) -> tuple[np.ndarray, ...]:
        """Merge and rerank (row, zero-based rank, item id, score) chunks, keeping `k` per row."""
        rows, _, item_ids, scores = map(np.concatenate, zip(*results))
        order = np.lexsort((item_ids, -np.rint(scores * 10.0**TIE_DECIMALS), rows))
        ranks = np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
        top_indices = order[ranks < self.k]
        return (
            rows[top_indices],
            ranks[ranks < self.k],
            item_ids[top_indices],
            scores[top_indices],
        )

    def _vectors(self, rows: pa.Table | pa.RecordBatch) -> np.ndarray:
        vectors = to_matrix(rows["features"])
        return normalize_rows(vectors) if self.cosine else vectors.astype(np.float64)
