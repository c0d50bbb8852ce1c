"""Top-k recommendation and ranking of each user's unrated movies by score."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingloom.functions.linalg import count_below
from ratingloom.functions.metrics import TIE_DECIMALS
from ratingloom.functions.ratings import USER_MOVIE_KEY
from ratingloom.operators.lookup import lookup
from ratingloom.operators.matching import RATINGS_PER_VECTOR, TopKMatcher
from ratingloom.operators.sizing import Sized
from ratingloom.operators.skew import UserCounts
from ratingloom.session import compute_task_count, get_rows_per_task

N_RECOMMENDATIONS = 10

TILE_KEYS = ["group", "shard"]
# Per-shard partial counts for a pair's rank. `n_own` is 1 if its movie is a candidate in the shard.
RANK_COUNT_COLUMNS = ["n_candidates", "n_above", "n_level", "n_own"]
RANK_COUNT_SCHEMA = ", ".join(
    [
        "score double",
        *(f"{name} bigint" for name in USER_MOVIE_KEY + RANK_COUNT_COLUMNS),
    ]
)
RANK_COUNT_ARROW_SCHEMA = pa.schema(
    {"score": pa.float64()}
    | dict.fromkeys(USER_MOVIE_KEY + RANK_COUNT_COLUMNS, pa.int64())
)


def top_unrated(
    users: Sized,
    movies: Sized,
    ratings: DataFrame,
    counts: UserCounts,
    k: int = N_RECOMMENDATIONS,
) -> DataFrame:
    """Return each user's top `k` unrated movies by the inner product of their `features`.

    The catalogue is broadcast if it fits the broadcast limit. Otherwise it is sharded, and each
    (user group, shard) tile is scored separately. `counts` must be computed from `ratings`.
    """
    n_groups = compute_task_count(
        ratings.sparkSession, users.n_rows * RATINGS_PER_VECTOR
    )
    queries = users.df.selectExpr("user_id AS id", "features")
    candidates, rated = _get_candidates_and_rated(movies, ratings, counts)
    if movies.fits_broadcast:
        queries = _with_exclusions(queries.repartition(n_groups, "id"), rated, ["id"])
        matches = TopKMatcher(k).by_broadcast(queries, candidates)
    else:
        matches = TopKMatcher(k).in_tiles(
            *_assign_tiles(queries, candidates, rated, n_groups), TILE_KEYS, n_groups
        )
    return matches.toDF("user_id", "place", "movie_id", "score")


def rank_among_unrated(
    users: Sized,
    movies: Sized,
    ratings: DataFrame,
    counts: UserCounts,
    pairs: DataFrame,
) -> DataFrame:
    """Rank each distinct pair among its user's `n_candidates` movies, scored as in `top_unrated`.

    Returns the pair's `score`, its 1-based rank `place`, and its `percentile`, from 0 (best) to 1
    (worst), which is null if there is only one candidate. Scores within 1e-9 tie and get their
    average rank. Pairs that are already rated, or whose user or movie has no `features`, are dropped.

    Ranks are computed by summing per-shard counts, so the full ranking is never materialized.
    """
    n_groups = compute_task_count(
        ratings.sparkSession, users.n_rows * RATINGS_PER_VECTOR
    )
    movie_features = movies.select("movie_id", F.col("features").alias("q"))
    target_pairs = lookup(
        pairs.select(*USER_MOVIE_KEY).distinct(), movie_features, "movie_id", "inner"
    )
    by_user = target_pairs.join(
        users.df.select("user_id", "features"), "user_id"
    ).groupBy("user_id")
    score = "aggregate(zip_with(features, q, (x, y) -> double(x) * y), 0D, (sum, x) -> sum + x)"
    scored_targets = F.expr(f"collect_list(struct(movie_id, {score} AS score))")
    queries = by_user.agg(F.first("features"), scored_targets).toDF(
        "id", "features", "wanted"
    )

    def compute_tile_counts(tile_queries: pa.Table, candidates: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _compute_rank_counts(tile_queries, candidates), RANK_COUNT_ARROW_SCHEMA
        )

    sides = _assign_tiles(
        queries, *_get_candidates_and_rated(movies, ratings, counts), n_groups
    )
    left, right = (
        side.repartition(n_groups, *TILE_KEYS).groupBy(*TILE_KEYS) for side in sides
    )
    shard_counts = left.cogroup(right).applyInArrow(
        compute_tile_counts, RANK_COUNT_SCHEMA
    )
    totals = shard_counts.groupBy(*USER_MOVIE_KEY, "score").agg(
        *(F.sum(name).alias(name) for name in RANK_COUNT_COLUMNS)
    )
    ranked = totals.filter("n_own > 0").withColumn(
        "place", F.expr("n_above + (n_level + 1) / 2")
    )
    percentile = "try_divide(place - 1, n_candidates - 1) AS percentile"
    return ranked.selectExpr(
        *USER_MOVIE_KEY, "score", "n_candidates", "place", percentile
    )


def _compute_rank_counts(
    queries: pa.Table, candidates: pa.Table
) -> Iterator[pa.RecordBatch]:
    matcher = TopKMatcher(k=len(candidates))
    tolerance = 10.0**-TIE_DECIMALS
    candidate_ids, vectors = matcher.prepare(candidates)
    for batch in queries.to_batches():
        query_indices = pc.list_parent_indices(batch["wanted"]).to_numpy()
        user_ids = batch["id"].to_numpy()[query_indices]
        movie_ids, target_scores = (
            field.to_numpy() for field in batch["wanted"].flatten().flatten()
        )
        columns = (
            pc.index_in(movie_ids, pa.array(candidate_ids)).fill_null(-1).to_numpy()
        )
        for offset, scores in matcher.scores(batch, candidate_ids, vectors):
            block = slice(
                *np.searchsorted(query_indices, [offset, offset + len(scores)])
            )
            rows = query_indices[block] - offset
            is_candidate = (columns[block] >= 0) & np.isfinite(
                scores[rows, columns[block]]
            )
            scores.sort(axis=1)
            n_candidates, n_above, n_not_below = (
                len(candidates) - count_below(scores, rows, threshold)
                for threshold in (
                    np.finfo(float).min,
                    target_scores[block] + tolerance,
                    target_scores[block] - tolerance,
                )
            )
            counts = (
                n_candidates,
                n_above,
                n_not_below - n_above,
                is_candidate.astype(np.int64),
            )
            pair_columns = target_scores[block], user_ids[block], movie_ids[block]
            yield pa.record_batch([*pair_columns, *counts], RANK_COUNT_ARROW_SCHEMA)


def _get_candidates_and_rated(
    movies: Sized, ratings: DataFrame, counts: UserCounts
) -> tuple[Sized, DataFrame]:
    rated = lookup(
        ratings.select(*USER_MOVIE_KEY),
        movies.select("movie_id"),
        "movie_id",
        "left_semi",
    )
    candidates = movies.select(F.col("movie_id").alias("id"), "features")
    return candidates, counts.merge_busy(rated).selectExpr("user_id AS id", "movie_id")


def _assign_tiles(
    queries: DataFrame, candidates: Sized, rated: DataFrame, n_groups: int
) -> tuple[DataFrame, DataFrame]:
    """Add `TILE_KEYS` to both inputs so that each query-candidate pair is in exactly one tile."""
    n_shards = max(
        1,
        math.ceil(
            candidates.n_rows
            * RATINGS_PER_VECTOR
            / get_rows_per_task(rated.sparkSession)
        ),
    )
    queries = _with_exclusions(
        queries.withColumn("shard", _explode_buckets(n_shards)),
        rated.withColumn("shard", _hash_bucket("movie_id", n_shards)),
        ["id", "shard"],
    )
    shards = candidates.df.withColumn(
        "shard", _hash_bucket("id", n_shards)
    ).repartition(n_groups, "id")
    return (
        queries.withColumn("group", _hash_bucket("id", n_groups)),
        shards.withColumn("group", _explode_buckets(n_groups)),
    )


def _with_exclusions(
    queries: DataFrame, rated: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Add `excluded`, the set of rated movies, bounded by the number of movies a task scores."""
    excluded = rated.groupBy(*join_keys).agg(
        F.collect_set("movie_id").alias("excluded")
    )
    return queries.join(excluded, join_keys, "left")


def _hash_bucket(key: str, n_buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_buckets)).cast("int")


def _explode_buckets(n_buckets: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))
