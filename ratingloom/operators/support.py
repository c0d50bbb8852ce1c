"""Compute the k-core of a ratings table: the largest subset where every id meets a minimum degree.

Removing a user can push a movie below its minimum, and so on. The distinct pairs are materialized
once and then only scanned; each round updates only each id's `slack` (degree minus the minimum).
Long removal cascades run through ids with low slack. The few pairs among those ids are peeled to
convergence inside bounded tasks, so a cascade costs one round per task it crosses, not per edge.
"""

import logging
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingloom.functions.linalg import get_cell_indices, encode, build_sparse_rows
from ratingloom.functions.ratings import USER_MOVIE_KEY
from ratingloom.operators.lookup import lookup
from ratingloom.operators.sides import (
    SIDES,
    count_by,
    group_by_side,
    select_side,
    stack_sides,
)
from ratingloom.operators.sizing import Sized, materialize
from ratingloom.session import get_rows_per_task

log = logging.getLogger(__name__)

MIN_PARTNERS = 20


class KCoreSupport(NamedTuple):
    """The ids outside the k-core, with `side` and `is_thin` (below the minimum before peeling)."""

    removed: Sized
    n_rounds: int

    def label(self, ratings: DataFrame) -> DataFrame:
        """Add a `status` column to the ratings.

        The status is 'kept' if the rating is in the k-core, 'thin' if its user or movie is below
        the minimum degree before peeling, and 'cascade' if other removals caused it to be dropped.
        """
        joined = ratings
        for side in SIDES:
            joined = lookup(
                joined,
                _select_prefixed_side(self.removed, side, "is_thin"),
                f"{side}_id",
            )
        is_thin = F.greatest("user_is_thin", "movie_is_thin")
        status = F.when(is_thin, "thin").when(~is_thin, "cascade").otherwise("kept")
        return joined.select(*ratings.columns, status.alias("status"))


def find_k_core_support(
    ratings: DataFrame, min_movies: int = MIN_PARTNERS, min_users: int = MIN_PARTNERS
) -> KCoreSupport:
    """Peel valid ratings until each user has `min_movies` movies and each movie `min_users` users.

    Duplicate pairs count once. Every round removes at least one id; there is no iteration limit.
    """
    pairs = materialize(ratings.select(*USER_MOVIE_KEY).distinct()).df
    min_degree = F.when(F.col("side") == "user", min_movies).otherwise(min_users)
    ids = group_by_side(pairs, F.count("*").alias("n")).withColumn(
        "slack", F.col("n") - min_degree
    )
    ids = ids.selectExpr(
        "side", "id", "slack", "slack < 0 AS is_thin", "false AS is_gone"
    )
    is_below_min, is_at_risk = (
        ~F.col("is_gone") & (F.col("slack") < x) for x in (0, min_degree)
    )
    n_rounds = 0
    while True:
        materialized = materialize(
            ids,
            n_gone=F.count_if("is_gone"),
            n_short=F.count_if(is_below_min),
            n_fragile=F.count_if(is_at_risk),
        )
        ids, totals = materialized.df, materialized.totals
        log.info("after %d rounds: %s", n_rounds, totals)
        if not totals["n_short"]:
            return KCoreSupport(
                Sized.of_numbers(ids.filter("is_gone"), totals["n_gone"], 2), n_rounds
            )
        at_risk = Sized.of_numbers(ids.filter(is_at_risk), totals["n_fragile"], 2)
        cascaded = _cascade_removals(pairs, at_risk, 2 * min_movies * at_risk.n_rows)
        to_remove = materialize(
            ids.filter(is_below_min).select("side", "id").union(cascaded)
        )
        ids = _mark_removed(ids, to_remove, pairs)
        n_rounds = n_rounds + 1


def _select_prefixed_side(ids: Sized, side: str, *columns: str) -> Sized:
    """Select one side's ids and the given columns, prefixing each column name with the side."""
    renamed = (F.col(name).alias(f"{side}_{name}") for name in columns)
    return Sized(
        select_side(ids.df, side).select(f"{side}_id", *renamed),
        ids.n_rows,
        ids.n_bytes,
    )


def _cascade_removals(pairs: DataFrame, at_risk: Sized, max_pairs: int) -> DataFrame:
    """Find cascading removals. A task sees one partition, so it may miss ids but never over-removes."""
    for side in SIDES:
        pairs = lookup(
            pairs, _select_prefixed_side(at_risk, side, "slack"), f"{side}_id", "inner"
        )
    n_tasks = max(1, math.ceil(max_pairs / get_rows_per_task(pairs.sparkSession)))
    return pairs.repartitionByRange(n_tasks, "user_id").mapInArrow(
        _peel, "side string, id bigint"
    )


def _peel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffered_batches = list(batches)
    if not buffered_batches:
        return
    pairs = pa.Table.from_batches(buffered_batches)
    (user_ids, users), (movie_ids, movies) = (
        encode(pairs[key]) for key in USER_MOVIE_KEY
    )
    ids = np.append(user_ids, movie_ids)
    endpoints = np.append(users, movies + len(user_ids))
    slack = np.empty(len(ids), np.int64)
    ones = np.broadcast_to(1, len(endpoints))
    slack[endpoints] = np.append(pairs["user_slack"], pairs["movie_slack"])
    graph = build_sparse_rows(
        endpoints,
        len(ids),
        np.roll(endpoints, len(pairs))[np.argsort(endpoints)],
        ones,
        ones,
    )
    was_below_min = slack < 0
    frontier = np.flatnonzero(was_below_min)
    while len(frontier):
        neighbors = graph.columns[get_cell_indices(graph, frontier)]
        neighbors, n_lost_edges = np.unique(
            neighbors[slack[neighbors] >= 0], return_counts=True
        )
        slack[neighbors] -= n_lost_edges
        frontier = neighbors[slack[neighbors] < 0]
    cascaded = np.flatnonzero((slack < 0) & ~was_below_min)
    sides = pa.array(SIDES).take((cascaded >= len(user_ids)).astype(int))
    yield pa.record_batch({"side": sides, "id": ids[cascaded]})


def _mark_removed(ids: DataFrame, to_remove: Sized, pairs: DataFrame) -> DataFrame:
    """Flag the given ids as removed and decrement their neighbors' `slack` once per lost edge."""
    lost_edges = stack_sides(
        count_by(
            lookup(
                pairs,
                _select_prefixed_side(to_remove, "movie"),
                "movie_id",
                "left_semi",
            ),
            "user_id",
        ),
        count_by(
            lookup(
                pairs, _select_prefixed_side(to_remove, "user"), "user_id", "left_semi"
            ),
            "movie_id",
        ),
    )
    changes = ids.union(lost_edges.selectExpr("side", "id", "-n", "false", "false"))
    changes = changes.union(to_remove.df.selectExpr("side", "id", "0", "false", "true"))
    merged = changes.groupBy("side", "id").agg(
        F.sum("slack"), F.max("is_thin"), F.max("is_gone")
    )
    return merged.toDF(*ids.columns)
