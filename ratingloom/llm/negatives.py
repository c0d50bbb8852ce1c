"""Hard negative mining: rows with a different label that score close to an anchor's positives.

Two exact searches run in sequence, both using `shared_lists`. The first finds each anchor's
positives among the rows with the same label. The second defines a score window below each positive
and searches it for rows with any other label. Each task processes one tile, a bounded anchor group
paired with a bounded candidate shard, and emits only the top-k rows per window. To handle skew, a
frequent label is split into as many groups and shards as needed.
"""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingloom.llm.batches import arrow_schema, lengths_to_offsets
from ratingloom.llm.embeddings import (
    INT64_INFO,
    filter_finite_vectors,
    infer_element_type,
    padded_matrix,
)
from ratingloom.llm.shared_lists import TopKCandidates, SharedListSearch
from ratingloom.llm.spread import repartition_and_group, random_group, tidy
from ratingloom.operators.lookup import lookup
from ratingloom.operators.sizing import materialize

N_POSITIVES = 5
N_NEGATIVES = 3
# Score range of a negative, as fractions of its positive's score. Rows above it are often mislabelled.
NEGATIVE_SCORE_BAND = (0.5, 0.95)
# Target number of vector elements per candidate shard or anchor group.
TILE_VALUES = 1 << 21
# Maximum number of label hash buckets (lanes). Positives are searched within each lane.
MAX_LANES = 10_000


@tidy
def mine_hard_negatives(
    anchors: DataFrame,
    candidates: DataFrame,
    n_positives: int = N_POSITIVES,
    n_negatives: int = N_NEGATIVES,
    band: tuple[float, float] = NEGATIVE_SCORE_BAND,
    tile_values: int = TILE_VALUES,
) -> DataFrame:
    """Return (anchor, positive, hard negative) training triples.

    Both inputs need `vec_id`, `embedding` and `label`. The score is the inner product with the
    anchor: an exact long that saturates on overflow if both inputs hold integers, otherwise a
    double. An anchor's positives are the top `n_positives` candidates with the same label,
    excluding itself. A positive's negatives are the top `n_negatives` candidates with a different
    label whose scores fall within `band` times the positive's score, inclusive. Returns
    `anchor_id`, `positive_id`, a 1-based `rank`, `negative_id`, `positive_score` and
    `negative_score`. `tile_values` only affects performance.

    Ties are broken by the smaller id. If fewer rows qualify than requested, all are used; a
    positive with a score below zero has an empty band. Rows with a null id, label or vector, or a
    null or non-finite element, are dropped. Shorter vectors are zero-padded. Duplicate ids are
    resolved by keeping the greatest vector. Empty input gives empty output. Other columns are
    ignored.
    """
    if min(n_positives, n_negatives) < 1 or not 0 <= band[0] <= band[1] <= 1:
        raise ValueError(
            "counts must be positive, and the band's ends ascend within 0 to 1"
        )
    number = infer_element_type(anchors, candidates)
    (anchors_df, anchor_width), (candidates_df, candidate_width) = (
        _prepare_labelled_vectors(df, number) for df in (anchors, candidates)
    )
    search = _WindowSearch(
        candidates_df, number, max(anchor_width, candidate_width), tile_values
    )

    full_range = (
        (int(INT64_INFO.min), int(INT64_INFO.max))
        if number == "bigint"
        else (-math.inf, math.inf)
    )
    unbounded_window = _score_window(
        F.col("vec_id"), *(F.lit(value).cast(number) for value in (0, *full_range))
    )
    positives = search.best(
        anchors_df.withColumn("windows", F.array(unbounded_window)), n_positives, True
    )

    score = F.col("score")
    negative_window = _score_window(
        F.col("vec_id"), score, *_band_bounds(score, band, number)
    )
    windows = (
        positives.groupBy("anchor_id")
        .agg(F.collect_list(negative_window))
        .toDF("vec_id", "windows")
    )
    negatives = search.best(
        materialize(anchors_df.join(windows, "vec_id")).df, n_negatives, False
    )
    return negatives.selectExpr(
        "anchor_id",
        "window_id AS positive_id",
        "rank",
        "vec_id AS negative_id",
        "window_score AS positive_score",
        "score AS negative_score",
    )


def _prepare_labelled_vectors(vectors: DataFrame, number: str) -> tuple[DataFrame, int]:
    """Materialize one finite, labelled vector per id; return them and their maximum dimension."""
    valid_df = filter_finite_vectors(
        vectors, number, F.col("label").cast("string")
    ).dropna(subset="label")
    deduplicated_df = valid_df.groupBy("vec_id").agg(
        F.max(F.struct("embedding", "label")).alias("row")
    )
    materialized = materialize(
        deduplicated_df.select("vec_id", "row.*"), width=F.max(F.size("embedding"))
    )
    return materialized.df, materialized.totals["width"] or 1


def _score_window(
    window_id: Column, score: Column, lower_bound: Column, upper_bound: Column
) -> Column:
    fields = {
        "id": window_id,
        "score": score,
        "floor": lower_bound,
        "ceiling": upper_bound,
    }
    return F.struct(*(column.alias(name) for name, column in fields.items()))


def _band_bounds(
    score: Column, band: tuple[float, float], number: str
) -> tuple[Column, Column]:
    """Return the inclusive bounds of `band` times `score`, using exact arithmetic for integers."""
    if number == "double":
        return band[0] * score, band[1] * score
    low, high = (
        score.cast("decimal(19, 0)") * ratio.numerator / ratio.denominator
        for ratio in (Fraction(bound).limit_denominator(10_000) for bound in band)
    )
    return F.ceil(low).cast(number), F.floor(high).cast(number)


class _WindowSearch:
    """Top-k search over a candidate table, restricted to each anchor's score `windows`."""

    def __init__(
        self, candidates: DataFrame, number: str, width: int, tile_values: int
    ):
        self.candidates, self.width = candidates, width
        self.tile_rows = max(1, tile_values // width)
        self.columns = (
            f"anchor_id bigint, window_id bigint, window_score {number},"
            f" vec_id bigint, score {number}"
        )

    def best(self, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
        """Return the top `k` candidates per window.

        Candidates must have the anchor's label if `same_label` is set, and a different one if not.
        """
        n_shards = math.ceil(self.candidates.count() / self.tile_rows)
        n_lanes = max(1, min(n_shards, MAX_LANES)) if same_label else 1
        anchors_df, candidates_df = (
            df.withColumn("lane", random_group("label", n_lanes))
            for df in (anchors, self.candidates)
        )
        lanes = materialize(
            self._lay_out(anchors_df, candidates_df, n_lanes),
            n_tiles=F.expr("sum(n_groups * n_shards)"),
        )
        first_tile, n_groups, n_shards = map(
            F.col, ("first_tile", "n_groups", "n_shards")
        )
        row_start = first_tile + random_group("vec_id", n_groups) * n_shards
        column_start = first_tile + random_group("vec_id", n_shards)
        tile_ranges = (
            F.sequence(row_start, row_start + n_shards - 1),
            F.sequence(column_start, first_tile + n_groups * n_shards - 1, n_shards),
        )
        groups, shards = (
            lookup(df, lanes, "lane", "inner").select(
                *df.columns, F.explode(tile_ids).alias("tile")
            )
            for df, tile_ids in zip((anchors_df, candidates_df), tile_ranges)
        )
        width = self.width
        schema = arrow_schema(self.columns)
        n_tiles = lanes.totals["n_tiles"] or 1

        def search(group: pa.Table, shard: pa.Table) -> pa.Table:
            if not len(group) or not len(shard):
                return schema.empty_table()
            return pa.table(_search_tile(group, shard, width, k, same_label), schema)

        tiles = repartition_and_group(groups, "tile", n_tiles).cogroup(
            repartition_and_group(shards, "tile", n_tiles)
        )
        rank_window = Window.partitionBy("anchor_id", "window_id").orderBy(
            F.desc("score"), "vec_id"
        )
        matches_df = tiles.applyInArrow(search, self.columns)
        return matches_df.withColumn("rank", F.row_number().over(rank_window)).filter(
            F.col("rank") <= k
        )

    def _lay_out(
        self, anchors_df: DataFrame, candidates_df: DataFrame, n_lanes: int
    ) -> DataFrame:
        """Compute the tile layout of each `lane`: `n_groups`, `n_shards` and the `first_tile` id."""
        group_counts, shard_counts = (
            df.groupBy("lane").agg(
                F.ceil(F.count("*") / self.tile_rows).cast("int").alias(name)
            )
            for df, name in ((anchors_df, "n_groups"), (candidates_df, "n_shards"))
        )
        # Use idle cores for more anchor groups, not more shards: scans of longer lists stop earlier.
        cores_per_lane = (
            anchors_df.sparkSession.sparkContext.defaultParallelism / n_lanes
        )
        min_groups = F.ceil(cores_per_lane / F.col("n_shards")).cast("int")
        layout_df = group_counts.join(shard_counts, "lane").withColumn(
            "n_groups", F.greatest("n_groups", min_groups)
        )
        n_tiles = F.expr("n_groups * n_shards")
        first_tile = F.sum(n_tiles).over(Window.orderBy("lane")) - n_tiles
        return layout_df.withColumn("first_tile", first_tile.cast("int"))


def _search_tile(
    group: pa.Table, shard: pa.Table, width: int, k: int, same_label: bool
) -> list[np.ndarray]:
    """Search one candidate shard for one anchor group and return the result columns."""
    anchor_ids = group["vec_id"].to_numpy()
    candidate_ids = shard["vec_id"].to_numpy()
    unique_labels = pc.unique(shard["label"])
    anchor_labels, candidate_labels = (
        pc.index_in(table["label"], unique_labels).fill_null(-1).to_numpy()
        for table in (group, shard)
    )
    windows = pc.list_flatten(group["windows"]).combine_chunks()
    window_counts = pc.list_value_length(group["windows"]).to_numpy()

    def build_bounds_matrix(field_name: str, fill_value: int) -> np.ndarray:
        values = windows.field(field_name).to_numpy()
        matrix = np.full(
            (len(window_counts), window_counts.max()), fill_value, values.dtype
        )
        matrix[np.arange(window_counts.max()) < window_counts[:, None]] = values
        return matrix

    def is_eligible(
        anchor_indices: np.ndarray, candidate_indices: np.ndarray
    ) -> np.ndarray:
        labels_match = (
            anchor_labels[anchor_indices, None] == candidate_labels[candidate_indices]
        )
        return (
            labels_match
            & (anchor_ids[anchor_indices, None] != candidate_ids[candidate_indices])
            if same_label
            else ~labels_match
        )

    top_k = TopKCandidates(
        build_bounds_matrix("floor", 1), build_bounds_matrix("ceiling", 0), k
    )
    searcher = SharedListSearch(
        padded_matrix(group, width), padded_matrix(shard, width), candidate_ids
    )
    searcher.search(top_k, is_eligible)
    anchor_indices, window_indices, _ = np.nonzero(top_k.filled)
    matched_windows = windows.take(
        lengths_to_offsets(window_counts)[anchor_indices] + window_indices
    )
    matches = top_k.ids[top_k.filled], top_k.scores[top_k.filled]
    return [
        anchor_ids[anchor_indices],
        matched_windows.field("id"),
        matched_windows.field("score"),
        *matches,
    ]
