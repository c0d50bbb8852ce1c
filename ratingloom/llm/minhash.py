"""Near-duplicate detection using MinHash LSH, with odd sketches to filter candidate pairs.

Sketches are computed map-side, without shuffling texts. Shingle sets that match on a band share a
bucket. A pair must pass the `odd_sketches` filter before its full sets are shuffled and compared.

1. Compare each bucket member's sketch with the bucket leader's, and compare only the unmatched
   members with the other members. Matching pairs connect their documents into one candidate
   component (`family`), regardless of how many buckets they share.
2. Load full shingle sets once, only for members of candidate components, and verify the edges to
   the leaders. This connects a dense cluster of any size in linear time.
3. Where a `family` still spans several components, verify cross-component pairs on the full sets.
"""

from collections.abc import Callable, Iterator
from dataclasses import astuple
from hashlib import blake2b
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingloom.functions.linalg import to_list_array, to_matrix
from ratingloom.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    rebatch_by_text_bytes,
)
from ratingloom.llm.components import smallest_reachable
from ratingloom.llm.corpus import select_texts
from ratingloom.llm.odd_sketches import FALSE_NEGATIVE_RATE, OddSketcher
from ratingloom.llm.shingles import (
    SIMILARITY_THRESHOLD,
    SHINGLE_WIDTH,
    Threshold,
    shingle_sets,
)
from ratingloom.llm.spread import salted_join, tidy
from ratingloom.llm.tiles import SLICE_MEMBERS, compare_slices, find_edges_in_tiles
from ratingloom.operators.lookup import lookup
from ratingloom.operators.sizing import materialize
from ratingloom.sources.commits import OutputTable

# Sketch in batches small enough for the shingles to stay in CPU cache across all permutations.
SAMPLED_BYTES = 512 << 10
SKETCH_SCHEMA = "size bigint, digest binary, sketch array<bigint>, bands array<bigint>"
# A cached sketch is valid only for the exact text it was computed from.
DOC_VERSION_KEY = ["doc_id", "text_hash"]


@tidy
def near_duplicates(
    documents: DataFrame,
    width: int = SHINGLE_WIDTH,
    similarity: float = SIMILARITY_THRESHOLD,
    miss_chance: float = FALSE_NEGATIVE_RATE,
    slice_members: int = SLICE_MEMBERS,
    sketch_dir: str | None = None,
) -> DataFrame:
    """Find connected components of documents linked by Jaccard similarity >= `similarity`.

    Returns `doc_id`, `n_shingles`, `component_id` (the smallest id in the component) and `kept`
    (whether that is the document's own id). Words are split on ASCII whitespace, with A-Z
    lowercased. A shingle set holds the distinct n-grams of `width` words as 64-bit hashes; a
    shorter text is one shingle. Every edge is verified on the full sets, and a true edge is missed
    with probability at most `miss_chance`. Buckets are not capped; `slice_members` only affects
    performance. So does `sketch_dir`, a shared directory that caches sketches between calls so
    that only new and modified texts are sketched.

    Long texts are not truncated. A null or wordless text has an empty set, forms its own component
    and is kept. The threshold is inclusive. Rows with the same id are one document, represented by
    their largest set. Rows with a null id are dropped; empty input gives empty output.
    Other columns are ignored.
    """
    if width < 1:
        raise ValueError(f"a shingle needs at least one word, not {width}")
    texts = select_texts(documents)
    threshold = Threshold.of(similarity)
    sketcher = OddSketcher.tuned(similarity, miss_chance)
    if sketch_dir is None:
        sketches = _compute_sketches(texts, width, sketcher)
    else:
        sketches = _load_or_compute_sketches(texts, width, sketcher, sketch_dir)
    doc_sketches = _deduplicate_by_key("doc_id", F.max, sketches)
    # Among documents with identical shingle sets, search only the one with the smallest id.
    unique_sketches = _deduplicate_by_key(
        "digest", F.min, doc_sketches.filter("size > 0")
    )
    memberships = _bucket_memberships(unique_sketches)
    followers = _find_followers(memberships, unique_sketches, sketcher)
    candidate_edges = _screen_unmatched_members(
        memberships, followers, unique_sketches, sketcher, slice_members
    ).union(followers)
    members = materialize(
        _find_candidate_components(candidate_edges).join(
            unique_sketches.drop("bands"), "doc_id"
        )
    ).df

    shingles = _load_shingle_sets(texts, members, width)
    roots = smallest_reachable(_verify_leader_edges(followers, shingles, threshold))
    members = materialize(_with_component(members, roots)).df
    cross_edges = _verify_cross_component_edges(
        members, shingles, sketcher, threshold, slice_members
    )
    components = _with_component(
        unique_sketches.select("doc_id", "digest"),
        _merge_components(members, cross_edges),
    ).drop("doc_id")
    labelled = salted_join(
        doc_sketches.select("doc_id", "size", "digest"),
        components,
        ["digest"],
        "doc_id",
        "left",
    )
    component_id = F.coalesce("component", "doc_id")
    return labelled.select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        (component_id == F.col("doc_id")).alias("kept"),
    )


def _row_shingle_sets(
    batch: pa.RecordBatch, width: int
) -> tuple[list[np.ndarray], pa.Array]:
    """Return each row's shingle set and a digest that identifies it."""
    indexed = pa.table({"doc_id": np.arange(len(batch)), "text": batch["text"]})
    sets = list(shingle_sets(indexed, width).values())
    return sets, pa.array(
        [blake2b(shingles, digest_size=16).digest() for shingles in sets]
    )


def _compute_sketches(texts: DataFrame, width: int, sketcher: OddSketcher) -> DataFrame:
    """Replace each text with the `size`, `digest`, `sketch` and `bands` of its shingle set."""
    placeholder = np.zeros(1, np.uint64)
    key_schema = texts.drop("text").schema

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_bytes(batches, SAMPLED_BYTES):
            sets, digests = _row_shingle_sets(batch, width)
            sketches, bands = sketcher.summarize(
                [shingles if len(shingles) else placeholder for shingles in sets]
            )
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in key_schema.names},
                    "size": [len(shingles) for shingles in sets],
                    "digest": digests,
                    "sketch": to_list_array(sketches),
                    "bands": to_list_array(bands),
                }
            )

    return texts.mapInArrow(sketch_batches, f"{key_schema.toDDL()}, {SKETCH_SCHEMA}")


def _load_or_compute_sketches(
    texts: DataFrame, width: int, sketcher: OddSketcher, sketch_dir: str
) -> DataFrame:
    """Read the result of `_compute_sketches` from a cache table, appending missing sketches first.

    Each combination of settings has its own table, and appends are atomic.
    """
    settings = "-".join(map(str, (width, *astuple(sketcher))))
    schema = f"doc_id bigint, text_hash bigint, {SKETCH_SCHEMA}"
    table = OutputTable(texts.sparkSession, f"{sketch_dir}/{settings}", schema)
    to_sketch = texts.withColumn("text_hash", F.xxhash64("text"))
    required_keys = materialize(to_sketch.select(*DOC_VERSION_KEY).distinct()).df
    missing_keys = materialize(
        required_keys.join(table.read(), DOC_VERSION_KEY, "left_anti")
    )
    if missing_keys.n_rows:
        if table.current():
            to_sketch = lookup(to_sketch, missing_keys, DOC_VERSION_KEY, "left_semi")
        table.append(_compute_sketches(to_sketch, width, sketcher), uuid4().hex)
    return (
        table.read().join(required_keys, DOC_VERSION_KEY, "left_semi").drop("text_hash")
    )


def _deduplicate_by_key(
    key: str, agg_func: Callable[[Column], Column], df: DataFrame
) -> DataFrame:
    """Materialize the min or max row per key. Duplicates are combined before the shuffle."""
    selected_row = agg_func(F.struct(*df.drop(key).columns)).alias("row")
    return materialize(df.groupBy(key).agg(selected_row).select(key, "row.*")).df


def _bucket_memberships(sketches: DataFrame) -> DataFrame:
    """Return a row per non-leader `doc_id` and `bucket`, with the bucket's size `n` and `leader`.

    A bucket id is a hash of its members, so identical buckets across bands count once. The leader
    is the member with the largest total bucket size, typically the original of many copies.
    """
    banded = sketches.select("doc_id", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("doc_id")).alias("bucket")
    )
    collisions = lookup(banded, materialize(buckets.filter("n > 1")), "band", "inner")
    centrality = F.sum("n").over(Window.partitionBy("doc_id")).alias("typicality")
    memberships = materialize(
        collisions.select("bucket", "doc_id", "n", centrality).distinct()
    ).df
    leader = F.max_by("doc_id", F.struct("typicality", "doc_id")).alias("leader")
    with_leaders = salted_join(
        memberships, memberships.groupBy("bucket").agg(leader), ["bucket"], by="doc_id"
    )
    return materialize(with_leaders.filter("doc_id <> leader").drop("typicality")).df


def _join_doc_and_leader(
    pairs: DataFrame, lookup_df: DataFrame, column: str
) -> DataFrame:
    """Join `column` from `lookup_df` for both the `doc_id` and the `leader` of each pair."""
    doc_values = lookup_df.select("doc_id", column)
    leader_values = doc_values.toDF("leader", f"leader_{column}")
    return salted_join(
        pairs.join(doc_values, "doc_id"), leader_values, ["leader"], by="doc_id"
    )


def _find_followers(
    memberships: DataFrame, sketches: DataFrame, sketcher: OddSketcher
) -> DataFrame:
    """Return the distinct (`doc_id`, `leader`) pairs that pass the sketch filter."""
    candidates = materialize(memberships.select("doc_id", "leader").distinct()).df
    passes_filter = sketcher.columns_pass("sketch", "leader_sketch")
    matches = _join_doc_and_leader(candidates, sketches, "sketch").filter(passes_filter)
    return materialize(matches.select(*candidates.columns)).df


def _screen_unmatched_members(
    memberships: DataFrame,
    followers: DataFrame,
    sketches: DataFrame,
    sketcher: OddSketcher,
    slice_members: int,
) -> DataFrame:
    """Return candidate edges (`a`, `b`) for members that match other members but not their leader.

    Followers are represented by their leader, so pairs of them are skipped and add no edges.
    """

    def screen_tile(tile: pa.Table) -> pa.Table:
        sketch_matrix = to_matrix(tile["sketch"])

        def find_matches(row: int, candidates: np.ndarray) -> np.ndarray:
            return candidates[
                sketcher.passes(sketch_matrix[row], sketch_matrix[candidates])
            ]

        return compare_slices(
            tile, find_matches, pc.coalesce(tile["leader"], tile["doc_id"])
        )

    # Skip buckets of size two: their only pair includes the leader and was already checked.
    flagged = followers.withColumn("settled", F.lit(True))
    large_buckets = (
        memberships.filter("n > 2")
        .join(flagged, ["doc_id", "leader"], "left")
        .fillna(False)
    )
    large_buckets = large_buckets.selectExpr(
        "bucket", "doc_id", "settled", "if(settled, leader, NULL) leader"
    )
    large_buckets = materialize(large_buckets).df
    unresolved_buckets = large_buckets.filter("NOT settled").select("bucket").distinct()
    members = salted_join(large_buckets, unresolved_buckets, ["bucket"], by="doc_id")
    with_sketches = materialize(
        members.join(sketches.select("doc_id", "sketch"), "doc_id")
    ).df
    return find_edges_in_tiles(
        with_sketches, "bucket", screen_tile, F.lit(0), slice_members
    )


def _find_candidate_components(edges: DataFrame) -> DataFrame:
    """Return each `doc_id` in `edges` with the smallest reachable id as its `family`."""
    endpoints_expr = "explode(array(node, root)) AS doc_id"
    return (
        smallest_reachable(edges)
        .selectExpr(endpoints_expr, "root AS family")
        .distinct()
    )


def _load_shingle_sets(texts: DataFrame, members: DataFrame, width: int) -> DataFrame:
    """Compute `shingles` for the documents in `members` with a second scan of the texts."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_bytes(batches):
            sets, digests = _row_shingle_sets(batch, width)
            offsets = lengths_to_offsets([len(shingles) for shingles in sets]).astype(
                np.int32
            )
            shingle_lists = pa.ListArray.from_arrays(
                offsets, np.concatenate(sets).view(np.int64)
            )
            result = pa.record_batch(
                {"doc_id": batch["doc_id"], "shingles": shingle_lists}
            )
            yield result.filter(pc.equal(digests, batch["digest"]))

    member_texts = lookup(
        texts, materialize(members.select("doc_id", "digest")), "doc_id", "inner"
    )
    shingled = member_texts.mapInArrow(
        shingle_batches, "doc_id bigint, shingles array<bigint>"
    )
    return materialize(shingled.dropDuplicates(["doc_id"])).df


def _verify_leader_edges(
    followers: DataFrame, shingles: DataFrame, threshold: Threshold
) -> DataFrame:
    """Return follower-leader edges (`a`, `b`) whose exact similarity meets the threshold."""
    overlap = F.size(F.array_intersect("shingles", "leader_shingles")).cast("bigint")
    sizes = (F.size(name).cast("bigint") for name in ("shingles", "leader_shingles"))
    verified = _join_doc_and_leader(followers, shingles, "shingles").filter(
        threshold.is_met(overlap, *sizes)
    )
    return verified.selectExpr("doc_id AS a", "leader AS b")


def _with_component(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Add the `component` of each `doc_id`."""
    joined = df.join(roots.toDF("doc_id", "root"), "doc_id", "left")
    return joined.select(*df.columns, F.coalesce("root", "doc_id").alias("component"))


def _merge_components(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the components connected by `edges` and return each `doc_id` with its root."""
    component_roots = smallest_reachable(edges).toDF("component", "root")
    merged = salted_join(
        members, component_roots, ["component"], by="doc_id", how="left"
    )
    return merged.select("doc_id", F.coalesce("root", "component"))


def _find_unresolved_members(members: DataFrame) -> DataFrame:
    """Return members of each multi-component `family`, flagging its largest component `settled`."""
    sizes_by_family = members.groupBy("family", "component").count().groupBy("family")
    largest = F.max_by("component", F.struct("count", "component")).alias("largest")
    unresolved = sizes_by_family.agg(largest, F.count("*").alias("n_parts")).filter(
        "n_parts > 1"
    )
    joined = salted_join(members, unresolved, ["family"], by="doc_id")
    return joined.select(*members.columns, F.expr("component = largest AS settled"))


def _verify_cross_component_edges(
    members: DataFrame,
    shingles: DataFrame,
    sketcher: OddSketcher,
    threshold: Threshold,
    slice_members: int,
) -> DataFrame:
    """Return verified edges (`a`, `b`) between components of the same `family`."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        sketch_matrix = to_matrix(tile["sketch"])
        sizes = pc.list_value_length(tile["shingles"]).to_numpy().astype(np.int64)
        vocab, codes = np.unique(
            pc.list_flatten(tile["shingles"]).to_numpy(), return_inverse=True
        )
        offsets = lengths_to_offsets(sizes)
        last_seen_row = np.full(len(vocab), -1, np.int32)

        def find_matches(row: int, candidates: np.ndarray) -> np.ndarray:
            candidates = candidates[
                sketcher.passes(sketch_matrix[row], sketch_matrix[candidates])
            ]
            last_seen_row[codes[offsets[row] : offsets[row + 1]]] = row
            is_shared = (
                last_seen_row[
                    codes[concat_ranges(offsets[candidates], sizes[candidates])]
                ]
                == row
            )
            overlaps = np.add.reduceat(
                is_shared, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            return candidates[threshold.is_met(overlaps, sizes[candidates], sizes[row])]

        return compare_slices(tile, find_matches, tile["component"])

    unresolved = _find_unresolved_members(
        members.select("family", "doc_id", "component", "sketch")
    )
    with_shingles = materialize(unresolved.join(shingles, "doc_id")).df
    return find_edges_in_tiles(
        with_shingles, "family", verify_tile, F.size("shingles"), slice_members
    )
