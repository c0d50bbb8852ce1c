"""An exact similarity self-join of documents on their word shingles.

With shingles ordered by ascending frequency, two similar sets share at least two shingles in their
prefixes. This overlap join uses the size-aware algorithm of Deng, Tao and Li (SIGMOD 2018):
a small set enumerates the two-shingle subsets of its prefix, a large set is added to the inverted
lists of its prefix, and the size boundary between them is chosen to minimize the estimated cost.

Full sets are never joined pairwise. `candidates` assigns the candidate sets for each signature to
the most representative one, their hub, and `overlaps` verifies them exactly within each hub.
"""

import logging

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingloom.llm.candidates import assign_candidates_to_hubs
from ratingloom.llm.components import smallest_reachable
from ratingloom.llm.overlaps import find_edges_by_hub
from ratingloom.llm.shingles import (
    SHORT_LIST,
    SIMILARITY_THRESHOLD,
    SHINGLE_WIDTH,
    Threshold,
    build_ranked_sets,
)
from ratingloom.llm.spread import salted_join, broadcast_or_salted_join, tidy
from ratingloom.llm.tiles import SLICE_MEMBERS
from ratingloom.operators.sizing import materialize, measure_size

log = logging.getLogger(__name__)

# Approximate cost of shuffling one signature or one shingle, measured in pair comparisons.
SIGNATURE_COST = 100
SHINGLE_COST = 4
# Growth factor between the candidate size boundaries that the cost model evaluates.
BOUNDARY_STEP = 1.1


@tidy
def similar_groups(
    documents: DataFrame,
    width: int = SHINGLE_WIDTH,
    similarity: float = SIMILARITY_THRESHOLD,
    boundary: int | None = None,
    slice_members: int = SLICE_MEMBERS,
) -> DataFrame:
    """Group near-duplicate documents into connected components by Jaccard similarity.

    Returns `doc_id`, `n_shingles` and `component_id`, the smallest id in the component. Text is
    split on ASCII whitespace, with A-Z lowercased. A document's shingle set holds its distinct
    n-grams of `width` words as 64-bit hashes; a text with fewer words is one shingle. `boundary`
    (the maximum size of a small set) and `slice_members` only affect performance.

    Documents share an edge if their Jaccard similarity is at least `similarity`. Texts are never
    truncated. A null or blank text has an empty set and forms a singleton component. Rows that
    share an id are one document with the union of their sets. Rows with a null id are dropped, and
    empty input gives an empty result. Other columns are ignored.
    """
    members_df, edges_df = _similarity_join(
        documents, width, similarity, boundary, slice_members, every_link=False
    )
    return _with_components(members_df, edges_df).select(
        "doc_id", "n_shingles", "component_id"
    )


@tidy
def count_links(
    documents: DataFrame,
    width: int = SHINGLE_WIDTH,
    similarity: float = SIMILARITY_THRESHOLD,
    boundary: int | None = None,
    slice_members: int = SLICE_MEMBERS,
) -> DataFrame:
    """Return the rows of `similar_groups` with `n_links`, the number of other similar documents.

    Documents with identical sets are counted from group sizes, without enumerating pairs. All edges
    between distinct sets are still needed, so this costs as much as `similar_pairs`. An empty set
    has no edges.
    """
    members_df, edges_df = _similarity_join(
        documents, width, similarity, boundary, slice_members, every_link=True
    )
    symmetric_edges_df = materialize(
        edges_df.selectExpr("stack(2, a, b, b, a) AS (a, b)").distinct()
    ).df
    doc_counts_df = materialize(
        members_df.groupBy("set_id").agg(F.count("*").alias("n"))
    ).df
    neighbour_counts_df = salted_join(
        symmetric_edges_df,
        doc_counts_df.withColumnRenamed("set_id", "b"),
        ["b"],
        by="a",
    )
    all_counts_df = doc_counts_df.union(neighbour_counts_df.select("a", "n"))
    degrees_df = all_counts_df.groupBy("set_id").agg((F.sum("n") - 1).alias("n_links"))
    result_df = salted_join(
        members_df,
        _with_components(degrees_df, symmetric_edges_df),
        ["set_id"],
        by="doc_id",
    )
    return result_df.select("doc_id", "n_shingles", "component_id", "n_links")


@tidy
def similar_pairs(
    documents: DataFrame,
    width: int = SHINGLE_WIDTH,
    similarity: float = SIMILARITY_THRESHOLD,
    boundary: int | None = None,
    slice_members: int = SLICE_MEMBERS,
) -> DataFrame:
    """Return the edges of `similar_groups` as `doc_id`, the smaller `other_id`, and `same_set`.

    Among documents with identical sets, the smallest id is the representative. The others are
    paired only with it, with `same_set` true. Each edge between representatives is listed once.
    """
    members_df, edges_df = _similarity_join(
        documents, width, similarity, boundary, slice_members, every_link=True
    )
    cross_set_pairs_df = edges_df.selectExpr(
        "greatest(a, b)", "least(a, b)", "false"
    ).distinct()
    same_set_pairs_df = members_df.filter("doc_id <> set_id").selectExpr(
        "doc_id", "set_id", "true"
    )
    return cross_set_pairs_df.union(same_set_pairs_df).toDF(
        "doc_id", "other_id", "same_set"
    )


def choose_size_boundary(sets_df: DataFrame, n_documents: int) -> int:
    """Estimate the set size up to which enumerating subsets is cheaper than scanning inverted lists.

    A set's cost includes its signatures and its candidate comparisons. With inverted lists, the
    candidate count is about the length of its longest list; with subsets, it is the number of sets
    on two such lists by chance. The cost of shuffling the set itself is added once per potential
    hub: for each long list, and each subset shared with another set.
    """
    n_prefix = F.size("prefix").cast("double")
    n_candidates = F.col("longest_list")
    shuffle_cost = SHINGLE_COST * F.col("size")
    expected_collisions = n_candidates * n_candidates / max(n_documents, 1)
    cost_per_list = SIGNATURE_COST + F.when(
        n_candidates > SHORT_LIST, shuffle_cost
    ).otherwise(0)
    cost_per_subset = SIGNATURE_COST + shuffle_cost * F.least(
        expected_collisions, F.lit(1.0)
    )
    scan_cost = cost_per_list * F.col("n_listed") + n_candidates
    enumeration_cost = (
        cost_per_subset * n_prefix * (n_prefix - 1) / 2 + expected_collisions
    )
    size_bins = sets_df.groupBy(F.ceil(F.log(BOUNDARY_STEP, "size")))
    bin_stats = size_bins.agg(
        F.max("size"), F.sum(scan_cost - enumeration_cost)
    ).collect()
    sizes, savings = zip((0, 0.0), *sorted(row[1:] for row in bin_stats))
    return sizes[np.argmax(np.cumsum(savings))]


def _similarity_join(
    documents: DataFrame,
    width: int,
    similarity: float,
    boundary: int | None,
    slice_members: int,
    every_link: bool,
) -> tuple[DataFrame, DataFrame]:
    """Return each document's `set_id` (smallest id with the same set) and the edges between sets."""
    if width < 1:
        raise ValueError(f"a shingle needs at least one word, not {width}")
    threshold = Threshold.of(similarity)
    ranked_sets = materialize(build_ranked_sets(documents, width, threshold))
    eligible_df = ranked_sets.df.filter(F.col("digest").isNotNull())
    representatives_df = materialize(
        eligible_df.groupBy("digest").agg(F.min("doc_id").alias("set_id"))
    ).df
    sets_df = eligible_df.join(
        representatives_df.select(F.col("set_id").alias("doc_id")),
        "doc_id",
        "left_semi",
    )
    # Hub assignment reads the prefixes many times; materialize to avoid replanning this join.
    sets_df = materialize(sets_df.drop("digest", "shared")).df
    if boundary is None:
        boundary = choose_size_boundary(sets_df, ranked_sets.n_rows)
    log.info(
        "sets of up to %d shingles enumerate subsets; larger ones scan lists", boundary
    )
    candidates_df = materialize(
        assign_candidates_to_hubs(sets_df, threshold, boundary)
    ).df
    edges_df = find_edges_by_hub(
        candidates_df, eligible_df, threshold, every_link, slice_members
    )
    with_set_id_df = salted_join(
        eligible_df.select("doc_id", "size", "digest"),
        representatives_df,
        ["digest"],
        "doc_id",
    )
    singletons_df = ranked_sets.df.filter(F.col("digest").isNull()).select(
        "doc_id", "size", "doc_id"
    )
    members_df = with_set_id_df.select(
        "doc_id", F.col("size").alias("n_shingles"), "set_id"
    ).union(singletons_df)
    return members_df, edges_df


def _with_components(df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add the `component_id` of each row's `set_id`. The first column must be a unique key."""
    roots = measure_size(
        smallest_reachable(edges_df).withColumnRenamed("node", "set_id")
    )
    joined_df = broadcast_or_salted_join(
        df, roots, "set_id", by=df.columns[0], how="left"
    )
    return joined_df.select(
        *df.columns, F.coalesce("root", "set_id").alias("component_id")
    )
