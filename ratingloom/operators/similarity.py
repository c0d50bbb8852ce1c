"""Approximate nearest neighbour search over user factors, by cosine similarity.

Trained centroids partition users into regions, and each region into cells of a fixed average size.
Each indexed user (`residents`) is assigned to one cell. Each query (`visitors`) probes only the
closest cells within its few closest regions. The required search width depends on the data, so it
is tuned: a full scan finds the exact neighbours of a sample of users, and the search is made just
wide enough to reach the target recall on that sample.
"""

import logging
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingloom.functions.linalg import to_list_array, to_matrix, normalize_rows
from ratingloom.functions.metrics import TIE_DECIMALS, tie_key
from ratingloom.operators.centres import NO_CELL, CentreTree
from ratingloom.operators.lookup import lookup
from ratingloom.operators.matching import RATINGS_PER_VECTOR, TopKMatcher
from ratingloom.operators.ranking import top_rows_per_key
from ratingloom.operators.sampling import SEED, sample_keys
from ratingloom.operators.sizing import Sized, materialize
from ratingloom.session import compute_task_count, get_rows_per_task
from ratingloom.sources.tables import literal_table

log = logging.getLogger(__name__)

NEIGHBOURS = 10
TARGET_RECALL = 0.97
TRIAL_USERS = 512
USERS_PER_CELL = 32
# Centroids are broadcast, and trained on `SAMPLES_PER_CELL` sampled users each. Beyond `MAX_CELLS`,
# cell size grows instead of cell count, which increases runtime but does not reduce recall.
MAX_CELLS = 65_536
SAMPLES_PER_CELL = 16
# Number of closest regions searched when assigning a user to a cell.
ASSIGNMENT_BEAM_WIDTH = 2

RESULT_SCHEMA = "user_id bigint, place int, neighbour_id bigint, cosine double"


def similar_users(
    vectors: DataFrame,
    k: int = NEIGHBOURS,
    recall: float = TARGET_RECALL,
    trial_users: int = TRIAL_USERS,
    max_cells: int = MAX_CELLS,
    seed: int = SEED,
) -> DataFrame:
    """Return the approximate `k` nearest neighbours by `cosine` of each user with a non-zero vector.

    The search width is tuned to reach the target `recall` on a sample of `trial_users` users.
    """
    spark = vectors.sparkSession
    matcher = TopKMatcher(k, cosine=True)
    users = vectors.filter("array_max(features) > 0 OR array_min(features) < 0")
    users = users.selectExpr("user_id AS id", "features", "array(user_id) AS excluded")
    n_users = users.count()
    if n_users < 2:
        return literal_table(spark, [], RESULT_SCHEMA)
    n_tasks = compute_task_count(spark, n_users * RATINGS_PER_VECTOR)

    n_cells = min(max_cells, math.ceil(n_users / USERS_PER_CELL))
    sample = _sample_users(
        users, n_users, n_cells * SAMPLES_PER_CELL + trial_users, seed
    )
    training_vectors = normalize_rows(
        to_matrix(sample["features"])[: n_cells * SAMPLES_PER_CELL]
    )
    tree = CentreTree.train(training_vectors, n_cells)

    # Among users with identical vectors, only the first k + 1 can be returned as neighbours.
    candidates = top_rows_per_key(users, "features", ["id"], k + 1).select(
        "id", "features"
    )
    indexed_users = _with_closest_cells(candidates, tree, ASSIGNMENT_BEAM_WIDTH, 1)
    indexed_users = indexed_users.selectExpr(
        "id", "features", "cells[0] AS cell", "region"
    )
    cell_sizes = np.zeros(tree.is_open.shape, np.int64)
    cell_counts = indexed_users.groupBy("cell").count().toArrow()
    cell_sizes.flat[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    tree = tree._replace(is_open=cell_sizes > 0)

    trial_queries = sample[-trial_users:].sort_by("id").combine_chunks().to_batches()[0]
    beam_width, n_probes = _tune_search_width(
        trial_queries, indexed_users, tree, cell_sizes, matcher, recall
    )
    queries = _with_closest_cells(
        users.repartition(n_tasks, "id"), tree, beam_width, n_probes
    )
    tiles = _split_skewed_regions(queries, indexed_users, cell_sizes.sum(axis=1))
    match_fn = partial(_match_by_cell, matcher)
    matches = matcher.in_tiles(*tiles, ["region", "group", "shard"], n_tasks, match_fn)
    cosine = tie_key(F.col("score")) / 10.0**TIE_DECIMALS
    return matches.withColumn("score", cosine).toDF(
        "user_id", "place", "neighbour_id", "cosine"
    )


def _sample_users(
    users: DataFrame, n_users: int, n_samples: int, seed: int
) -> pa.Table:
    """Sample about `n_samples` users in random order. Prefiltering keeps the final sort small."""
    prefiltered = users.filter(
        F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(n_users)) < 2 * n_samples + 100
    )
    return sample_keys(prefiltered, "id", n_samples, seed).toArrow()


def _with_closest_cells(
    users: DataFrame, tree: CentreTree, beam_width: int, n_probes: int
) -> DataFrame:
    """Return one row per user and `region`, with the user's closest `cells` in that region."""

    @F.arrow_udf("array<bigint>")
    def find_closest_cells(features: pa.Array) -> pa.Array:
        return to_list_array(
            tree.closest_cells(
                normalize_rows(to_matrix(features)), beam_width, n_probes
            )
        )

    assigned = materialize(
        users.withColumn(
            "cells", F.array_remove(find_closest_cells("features"), NO_CELL)
        )
    )
    regions = f"explode(array_distinct(transform(cells, cell -> cell DIV {tree.width}))) AS region"
    region_cells = F.expr(f"filter(cells, cell -> cell DIV {tree.width} = region)")
    return assigned.df.selectExpr("*", regions).withColumn("cells", region_cells)


def _tune_search_width(
    trial_queries: pa.RecordBatch,
    residents: DataFrame,
    tree: CentreTree,
    cell_sizes: np.ndarray,
    matcher: TopKMatcher,
    recall: float,
) -> tuple[int, int]:
    """Return how many regions and total cells to probe to reach `recall` on the trial queries."""

    def search_exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matches = matcher.best(trial_queries, *matcher.prepare(batch))
            cells = batch["cell"].take(pc.index_in(matches["match_id"], batch["id"]))
            yield from matches.select(["id", "score"]).append_column(
                "cell", cells
            ).to_batches()

    def compute_min_width(
        ranked: np.ndarray, targets: np.ndarray, min_recall: float, counts: np.ndarray
    ) -> int:
        ranks = np.sort(np.nonzero(ranked[query_indices] == targets[:, None])[1])
        rank_for_recall = ranks[: math.ceil(min_recall * len(targets))].max(initial=0)
        # Even the smallest regions or cells must together hold k users besides the query user.
        rank_for_k = np.searchsorted(
            np.cumsum(np.sort(counts[counts > 0])), matcher.k + 1
        )
        return 1 + int(max(rank_for_recall, rank_for_k))

    candidates = residents.mapInArrow(
        search_exact, "id bigint, score double, cell bigint"
    )
    ground_truth = top_rows_per_key(
        candidates, "id", [F.desc("score"), "cell"], matcher.k
    ).toArrow()
    query_vectors = normalize_rows(to_matrix(trial_queries["features"]))
    cells = ground_truth["cell"].to_numpy()
    query_indices = np.searchsorted(
        trial_queries["id"].to_numpy(), ground_truth["id"].to_numpy()
    )
    # Split the allowed recall loss evenly between the region and cell levels.
    regions = tree.closest_regions(query_vectors)
    beam_width = compute_min_width(
        regions, cells // tree.width, (1 + recall) / 2, cell_sizes.sum(axis=1)
    )
    ranked = tree.closest_cells(query_vectors, beam_width, cell_sizes.size)
    n_probes = compute_min_width(ranked, cells, recall, cell_sizes)
    mean_comparisons = np.append(cell_sizes, 0)[ranked[:, :n_probes]].sum(axis=1).mean()
    log.info(
        "a user meets %.0f others, in %d cells of up to %d regions",
        mean_comparisons,
        n_probes,
        beam_width,
    )
    return beam_width, n_probes


def _split_skewed_regions(
    visitors: DataFrame, residents: DataFrame, region_sizes: np.ndarray
) -> tuple[DataFrame, DataFrame]:
    """Split a skewed region's queries into groups and its indexed users into task-sized shards."""
    spark = visitors.sparkSession
    vectors_per_task = max(1, get_rows_per_task(spark) // RATINGS_PER_VECTOR)
    split_counts = [
        (
            region,
            math.ceil(n_queries / vectors_per_task),
            math.ceil(region_sizes[region] / vectors_per_task),
        )
        for region, n_queries in visitors.groupBy("region").count().collect()
    ]
    layout = literal_table(
        spark, split_counts, "region bigint, n_groups bigint, n_shards bigint"
    )
    layout = Sized.of_numbers(layout, len(split_counts), 3)

    def salt_and_replicate(df: DataFrame, salt_key: str, replica_key: str) -> DataFrame:
        return lookup(df, layout, "region", "inner").selectExpr(
            *df.columns,
            f"pmod(xxhash64(id), n_{salt_key}s) AS {salt_key}",
            f"explode(sequence(0, n_{replica_key}s - 1)) AS {replica_key}",
        )

    return salt_and_replicate(visitors, "group", "shard"), salt_and_replicate(
        residents, "shard", "group"
    )


def _match_by_cell(
    matcher: TopKMatcher, visitors: pa.Table, residents: pa.Table
) -> pa.Table:
    """Return each query's top matches among the users in its probed cells, within one task."""
    probed_cells = pc.list_flatten(visitors["cells"]).to_numpy()
    indexed_cells = residents["cell"].to_numpy()
    query_indices = pc.list_parent_indices(
        visitors["cells"].combine_chunks()
    ).to_numpy()
    visitors = visitors.drop_columns("cells").combine_chunks()
    return matcher.merged(
        matcher.match(
            visitors.take(query_indices[probed_cells == cell]),
            residents.filter(indexed_cells == cell),
        )
        for cell in np.intersect1d(probed_cells, indexed_cells)
    )
