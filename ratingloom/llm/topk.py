"""Exact top-k vector search by branch and bound on a vertical layout (de Vries et al., 2002).

Candidates are partitioned into shards and queries into groups. Each task processes one shard and
one group, storing the shard as one array per block of dimensions. After each block, the product of
the remaining norms bounds what the remaining dimensions can add to a score, and candidates that
cannot reach the top k are pruned. Queries are scored in batches, one matrix product per block,
until half of the pairs are pruned. Each query then continues with its own candidate list.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingloom.llm.batches import arrow_schema
from ratingloom.llm.embeddings import (
    cast_to_exact_dtype,
    filter_finite_vectors,
    infer_element_type,
    padded_matrix,
    clip_to_int64,
)
from ratingloom.llm.spread import repartition_and_group, random_group
from ratingloom.operators.sizing import Sized, materialize

METRICS = ("inner_product", "euclidean")
BLOCK_DIMENSIONS = 16
# Target number of vector elements per candidate shard or query group.
TILE_VALUES = 1 << 21
# Top candidates to score in full per requested result, to raise the pruning threshold early.
TOP_CANDIDATES_PER_ROW = 4
# Scores per batch, and the fraction of unpruned pairs at which scoring switches to candidate lists.
CHUNK_SCORES = 1 << 18
LISTED_SHARE = 1 / 2
# Bounds are widened by this fraction of the largest possible score to absorb rounding error.
ROUNDING_TOLERANCE = 1e-9


def top_k(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    k: int,
    metric: str = "inner_product",
    exclude_self: bool = True,
    tile_values: int = TILE_VALUES,
) -> DataFrame:
    """Return each query's top `k` candidates as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding` columns. The score is the inner product, or the
    negative squared distance for 'euclidean'. It is an exact, saturating long if both inputs hold
    integers, and a double otherwise. With `exclude_self`, a query never matches its own id.

    Ties go to the smaller id, and a query with fewer than `k` candidates returns all of them. Rows
    with a null id, a null vector, or a null or non-finite component are dropped. Shorter vectors
    are zero-padded. Rows are deduplicated by id, keeping the greatest vector. Empty input produces
    an empty result. Other columns are ignored.
    """
    if k < 1 or metric not in METRICS:
        raise ValueError(f"k must be positive and the metric one of {METRICS}")
    element_type = infer_element_type(queries_df, candidates_df)
    queries = _prepare_vectors(queries_df, element_type)
    candidates = _prepare_vectors(candidates_df, element_type)
    width = max(queries.totals["width"] or 1, candidates.totals["width"] or 1)
    n_groups, n_shards = (
        max(1, -(-t.n_rows * width // tile_values)) for t in (queries, candidates)
    )
    # Use idle cores by adding query groups, since larger shards raise the pruning threshold sooner.
    n_cores = queries_df.sparkSession.sparkContext.defaultParallelism
    n_groups = max(n_groups, math.ceil(n_cores / n_shards))
    n_tiles = n_groups * n_shards

    first_tile = random_group("vec_id", n_groups) * n_shards
    groups_df = queries.df.withColumn(
        "tile", F.explode(F.sequence(first_tile, first_tile + n_shards - 1))
    )
    shard_tiles = F.sequence(
        random_group("vec_id", n_shards), F.lit(n_tiles - 1), F.lit(n_shards)
    )
    shards_df = candidates.df.withColumn("tile", F.explode(shard_tiles))
    schema_ddl = f"query_id bigint, vec_id bigint, score {element_type}"
    schema = arrow_schema(schema_ddl)

    def search_tile(group: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(group) or not len(shard):
            return schema.empty_table()
        vectors, query_vectors = cast_to_exact_dtype(
            padded_matrix(shard, width), padded_matrix(group, width)
        )
        store = VerticalStore(shard["vec_id"].to_numpy(), vectors, metric)
        query_ids = group["vec_id"].to_numpy()
        rows, ids, scores = store.best(
            query_vectors, k, query_ids if exclude_self else None
        )
        scores = clip_to_int64(scores) if element_type == "bigint" else scores
        return pa.table([query_ids[rows], ids, scores], schema)

    cogrouped = repartition_and_group(groups_df, "tile", n_tiles).cogroup(
        repartition_and_group(shards_df, "tile", n_tiles)
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked_df = cogrouped.applyInArrow(search_tile, schema_ddl).withColumn("rank", rank)
    return ranked_df.filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


class VerticalStore:
    """Vectors stored in blocks of dimensions, ordered by descending energy (sum of squares)."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, metric: str = "inner_product"
    ):
        # One top candidate is picked per segment, so randomize the order to spread similar vectors.
        permutation = np.random.default_rng(0).permutation(len(ids))
        self.ids, vectors = ids[permutation], vectors[permutation]
        self.is_euclidean = metric == "euclidean"
        order = np.argsort(-np.square(vectors.astype(float)).sum(axis=0), kind="stable")
        self.dimensions = np.split(
            order, range(BLOCK_DIMENSIONS, len(order), BLOCK_DIMENSIONS)
        )
        self.blocks = [
            np.ascontiguousarray(vectors[:, dims]) for dims in self.dimensions
        ]
        self.remaining = _remaining_norms(self.blocks)
        self.start = -(vectors * vectors).sum(axis=1) * self.is_euclidean
        self.longest = self.remaining[0].max(initial=0.0)
        self.n_visited = 0

    def best(
        self, queries: np.ndarray, k: int, excluded_ids: np.ndarray | None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each query's top `k` in rank order, as arrays of query indices, ids and scores.

        Increments `n_visited` by the number of candidate blocks read for each query.
        """
        batch_size = max(1, CHUNK_SCORES // len(self.ids))
        results = []
        for rows in np.split(
            np.arange(len(queries)), range(batch_size, len(queries), batch_size)
        ):
            eligible = np.ones((len(rows), len(self.ids)), bool)
            if excluded_ids is not None:
                eligible = self.ids != excluded_ids[rows, None]
            query_idx, vector_idx, scores = self._survivors(queries[rows], k, eligible)
            order = np.lexsort((self.ids[vector_idx], -scores, query_idx))
            top_idx = order[
                np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k
            ]
            results.append(
                (
                    rows[query_idx[top_idx]],
                    self.ids[vector_idx[top_idx]],
                    scores[top_idx],
                )
            )
        rows, ids, scores = map(np.concatenate, zip(*results))
        return (
            rows,
            ids,
            scores - (queries * queries).sum(axis=1)[rows] * self.is_euclidean,
        )

    def _survivors(
        self, queries: np.ndarray, k: int, eligible: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the `eligible` pairs left after pruning, ordered by query, and their scores."""
        # The negative squared distance is twice the inner product minus both squared norms.
        query_blocks = [
            queries[:, dims] * (1 + self.is_euclidean) for dims in self.dimensions
        ]
        remaining = _remaining_norms(query_blocks)
        margins = (
            ROUNDING_TOLERANCE
            * self.longest
            * (remaining[0] + self.longest * self.is_euclidean)
        )
        thresholds = np.full(len(queries), -np.inf)
        n_top = TOP_CANDIDATES_PER_ROW * k
        scores = np.tile(self.start, (len(queries), 1))
        for n_scanned, (block, query_block) in enumerate(
            zip(self.blocks, query_blocks), 1
        ):
            scores += query_block @ block.T
            self.n_visited += scores.size
            upper_bounds = np.outer(remaining[n_scanned], self.remaining[n_scanned])
            upper_bounds += scores.astype(float, copy=False)
            if len(block) > n_top:
                top_idx = _leaders(upper_bounds, n_top)
                full_scores = np.take_along_axis(scores, top_idx, axis=1)
                for next_block, next_query_block in zip(
                    self.blocks[n_scanned:], query_blocks[n_scanned:]
                ):
                    full_scores += np.vecdot(
                        next_block[top_idx], next_query_block[:, None]
                    )
                # Use the (k + 1)-th best score, since one top candidate may be the excluded vector.
                thresholds = np.maximum(
                    thresholds,
                    np.sort(full_scores.astype(float), axis=1)[:, -k - 1] - margins,
                )
            eligible &= upper_bounds >= thresholds[:, None]
            if np.count_nonzero(eligible) <= LISTED_SHARE * eligible.size:
                break

        pairs = np.flatnonzero(eligible)
        (query_idx, vector_idx), scores = np.divmod(pairs, len(self.ids)), scores.take(
            pairs
        )
        for i in range(n_scanned, len(query_blocks)):
            scores += np.vecdot(
                self.blocks[i].take(vector_idx, axis=0),
                query_blocks[i].take(query_idx, axis=0),
            )
            self.n_visited += len(vector_idx)
            remaining_bounds = (
                remaining[i + 1][query_idx] * self.remaining[i + 1][vector_idx]
            )
            keep = (
                scores.astype(float, copy=False) + remaining_bounds
                >= thresholds[query_idx]
            )
            query_idx = query_idx[keep]
            vector_idx = vector_idx[keep]
            scores = scores[keep]
        return query_idx, vector_idx, scores


def _leaders(upper_bounds: np.ndarray, n_segments: int) -> np.ndarray:
    """For each row, return the column of the highest bound in each of `n_segments` equal segments."""
    length = upper_bounds.shape[1] // n_segments
    segments = upper_bounds[:, : n_segments * length].reshape(
        len(upper_bounds), n_segments, length
    )
    return segments.argmax(axis=2) + length * np.arange(n_segments)


def _remaining_norms(blocks: list[np.ndarray]) -> np.ndarray:
    """Return suffix norms: row `b` is each vector's norm over `blocks[b:]`; the last row is zero."""
    squared_norms = [np.square(block.astype(float)).sum(axis=1) for block in blocks]
    return np.sqrt(
        np.cumsum([np.zeros(len(blocks[0])), *reversed(squared_norms)], axis=0)
    )[::-1]


def _prepare_vectors(vectors_df: DataFrame, element_type: str) -> Sized:
    """Deduplicate finite vectors by id, materialize them and record their maximum `width`."""
    by_id = filter_finite_vectors(vectors_df, element_type).groupBy("vec_id")
    deduplicated_df = by_id.agg(F.max("embedding").alias("embedding"))
    return materialize(deduplicated_df, width=F.max(F.size("embedding")))
