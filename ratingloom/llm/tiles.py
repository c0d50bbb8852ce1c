"""Pairwise comparison within groups, using bounded-size tiles instead of one row per pair.

Each group is split into slices, and a tile holds one or two slices. Members already known to be
connected are marked `settled` and get separate slices, which are never compared with each other.
An already connected group of any size therefore takes linear time, while the quadratic work for a
sparsely connected one is distributed across tasks.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingloom.llm.spread import random_group, salted_join

# Approximate maximum number of members per slice. A member with many shingles counts as several.
SLICE_MEMBERS = 2048
SHINGLES_PER_MEMBER = 512
# Cost is quadratic in slice size, so n members get at least sqrt(n / MAX_UNSLICED_MEMBERS) slices.
MAX_UNSLICED_MEMBERS = 32

# Takes a tile row index and candidate row indices, and returns the candidates linked to that row.
NeighborFinder = Callable[[int, np.ndarray], np.ndarray]


def find_edges_in_tiles(
    members_df: DataFrame,
    group_col: str,
    find_edges: Callable[[pa.Table], pa.Table],
    n_shingles: Column,
    slice_size: int = SLICE_MEMBERS,
) -> DataFrame:
    """Apply `find_edges` to the tiles of each group and return the edges (`a`, `b`).

    `members_df` must have `doc_id` and `settled` columns, and is read twice. `n_shingles` is the
    number of shingles in each row.
    """
    settled = F.col("settled")
    weight = (1 + n_shingles / SHINGLES_PER_MEMBER) / slice_size

    def count_slices(condition: Column) -> Column:
        by_memory = F.sum(F.when(condition, weight).otherwise(0))
        return F.ceil(
            F.greatest(by_memory, F.sqrt(F.count_if(condition) / MAX_UNSLICED_MEMBERS))
        ).cast("int")

    slice_counts_df = members_df.groupBy(group_col).agg(
        count_slices(~settled).alias("n_open"),
        count_slices(settled).alias("n_settled"),
        F.count("*").alias("n_members"),
    )
    joined_df = salted_join(
        members_df,
        slice_counts_df.filter("n_open > 0 AND n_members > 1"),
        [group_col],
        "doc_id",
    )
    n_open = F.col("n_open")
    n_settled = F.col("n_settled")
    settled_slice = F.when(settled, n_open + random_group("doc_id", n_settled))
    n_paired_slices = F.when(settled, n_open).otherwise(n_open + n_settled)
    slice_pairs_df = joined_df.select(
        "*",
        settled_slice.otherwise(random_group("doc_id", n_open)).alias("slice"),
        F.explode(F.sequence(F.lit(0), n_paired_slices - 1)).alias("other"),
    )
    tiles_df = slice_pairs_df.select(
        *members_df.columns,
        "slice",
        F.least("slice", "other").alias("probing"),
        F.greatest("slice", "other").alias("indexed"),
    )
    return tiles_df.groupBy(group_col, "probing", "indexed").applyInArrow(
        find_edges, "a bigint, b bigint"
    )


def compare_slices(
    tile: pa.Table,
    find_neighbors: NeighborFinder,
    representatives: pa.ChunkedArray | None,
) -> pa.Table:
    """Return the edges from each probing row of a tile to its neighbors among the indexed rows.

    `representatives` gives an id that each row is already connected to. Rows with the same
    representative are not compared. Only enough edges to connect the representatives are returned,
    using their ids, so many tiles emit the same few edges. If it is None, every edge is returned.
    """
    ids = components = (
        tile["doc_id"] if representatives is None else representatives
    ).to_numpy()
    slices = tile["slice"].to_numpy()
    is_pending = slices == tile["indexed"].to_numpy()
    edges = [np.empty((0, 2), int)]
    for row in np.flatnonzero(slices == tile["probing"].to_numpy()):
        is_pending[row] = False
        candidates = np.flatnonzero(is_pending & (components != components[row]))
        neighbors = find_neighbors(row, candidates) if len(candidates) else candidates
        if len(neighbors) and representatives is not None:
            merged_components, first_idx = np.unique(
                components[neighbors], return_index=True
            )
            components = np.where(
                np.isin(components, merged_components), components[row], components
            )
            neighbors = neighbors[first_idx]
        edges.append(np.column_stack([np.full(len(neighbors), row), neighbors]))
    a, b = ids[np.concatenate(edges).T]
    return pa.table({"a": a, "b": b})
