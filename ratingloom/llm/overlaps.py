"""Exact overlap computation for sets grouped under a representative set (the hub).

Each member is first compared with its hub, which resolves a highly similar group of any size in
linear time. The member is then reduced to its symmetric difference from the hub. Two members differ
exactly where their differences do, so these short lists are enough for pairwise comparison. Pairs
are compared in tiles of bounded size, and only reported pairs are materialized as rows.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingloom.llm.batches import lengths_to_offsets, concat_ranges
from ratingloom.llm.shingles import Threshold
from ratingloom.llm.spread import salted_join
from ratingloom.llm.tiles import (
    SLICE_MEMBERS,
    NeighborFinder,
    compare_slices,
    find_edges_in_tiles,
)
from ratingloom.operators.sizing import materialize


def find_edges_by_hub(
    members: DataFrame,
    sets: DataFrame,
    threshold: Threshold,
    all_edges: bool,
    slice_members: int = SLICE_MEMBERS,
) -> DataFrame:
    """Return similarity edges (`a`, `b`) among each `hub` and its members (`doc_id`).

    The result may contain duplicates. Unless `all_edges` is set, the edges only preserve connected
    components: members linked to a hub are represented by that hub.
    """
    compared_df = materialize(_compare_to_hubs(members, sets, threshold)).df
    hub_edges = compared_df.filter("linked").select(
        F.col("hub").alias("a"), F.col("doc_id").alias("b")
    )
    flagged_df = compared_df.withColumn(
        "settled", F.lit(False) if all_edges else F.col("linked")
    )

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        representative_ids = (
            None
            if all_edges
            else pc.if_else(tile["linked"], tile["hub"], tile["doc_id"])
        )
        return compare_slices(
            tile, _build_neighbor_finder(tile, threshold), representative_ids
        )

    return hub_edges.union(
        find_edges_in_tiles(
            flagged_df, "hub", find_tile_edges, F.size("difference"), slice_members
        )
    )


def _compare_to_hubs(
    members: DataFrame, sets: DataFrame, threshold: Threshold
) -> DataFrame:
    """Compute each member's symmetric `difference` from its hub and whether they are `linked`.

    The overlap of two members is their mean `surplus` plus the overlap of their differences.
    """
    hub_sets = sets.selectExpr(
        "doc_id AS hub", "size AS hub_size", "shared AS hub_shared"
    )
    member_sets = members.join(sets.select("doc_id", "size", "shared"), "doc_id")
    difference = F.concat(
        F.array_except("shared", "hub_shared"), F.array_except("hub_shared", "shared")
    )
    joined_df = salted_join(member_sets, hub_sets, ["hub"], by="doc_id").withColumn(
        "difference", difference
    )
    surplus = (F.size("shared") - F.size("difference")).cast("bigint")
    overlap = F.shiftright(surplus + F.size("hub_shared"), 1)
    is_linked = threshold.is_met(overlap, F.col("size"), F.col("hub_size"))
    return joined_df.select(
        "hub",
        "doc_id",
        "size",
        "difference",
        surplus.alias("surplus"),
        is_linked.alias("linked"),
    )


def _build_neighbor_finder(tile: pa.Table, threshold: Threshold) -> NeighborFinder:
    """Build a function that finds a row's similar indexed rows by counting posting list hits."""
    sizes = tile["size"].to_numpy()
    surplus = tile["surplus"].to_numpy()
    lengths = pc.list_value_length(tile["difference"]).to_numpy()
    shingles = pc.list_flatten(tile["difference"]).to_numpy()
    offsets = lengths_to_offsets(lengths)
    is_indexed = tile["slice"].to_numpy() == tile["indexed"].to_numpy()
    shingle_rows = np.repeat(np.arange(len(tile)), lengths)
    postings = np.flatnonzero(is_indexed[shingle_rows])
    postings = postings[np.argsort(shingles[postings])]
    posting_shingles = shingles[postings]
    posting_rows = shingle_rows[postings]
    list_starts = np.searchsorted(posting_shingles, shingles)
    list_lengths = np.searchsorted(posting_shingles, shingles, "right") - list_starts

    def find_neighbors(row: int, candidates: np.ndarray) -> np.ndarray:
        row_slice = slice(offsets[row], offsets[row + 1])
        matched_rows = posting_rows[
            concat_ranges(list_starts[row_slice], list_lengths[row_slice])
        ]
        overlaps = ((surplus + surplus[row]) >> 1) + np.bincount(
            matched_rows, minlength=len(sizes)
        )
        return candidates[
            threshold.is_met(overlaps[candidates], sizes[candidates], sizes[row])
        ]

    return find_neighbors
