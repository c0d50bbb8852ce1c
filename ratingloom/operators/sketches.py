"""Approximate aggregates from bounded-size sketches, in one scan and without a large shuffle."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingloom.functions.ratings import USER_MOVIE_KEY
from ratingloom.operators.ranking import top_rows
from ratingloom.operators.sides import SIDES
from ratingloom.operators.sizing import materialize

# HyperLogLog precisions (log2 of the bucket count), for standard errors of 0.8% and 1.6%.
PROFILE_PRECISION = 14
AUDIENCE_PRECISION = 12
# A KLL sketch of this size has a worst-case rank error of about 0.02%.
QUANTILE_SKETCH_SIZE = 16_384
# Tracking this many ids undercounts by less than 0.01% of the rows.
TRACKED_IDS = 10_000

TASKS_PER_MERGE = 512


def _aggregate_sketches(
    rows: DataFrame, sketches: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Return one row with the row count `n` and each sketch, given as (build SQL, merge SQL).

    Uses a two-level tree aggregation, so that no task receives a sketch from every other task.
    """
    sketches = {"n": ("count(*)", "coalesce(sum({}), 0)"), **sketches}
    build_exprs = [
        F.expr(f"{build} AS {name}") for name, (build, _) in sketches.items()
    ]
    merge_exprs = [
        f"{merge.format(name)} AS {name}" for name, (_, merge) in sketches.items()
    ]
    branches = rows.withColumn(
        "branch", F.floor(F.spark_partition_id() / TASKS_PER_MERGE)
    )
    return branches.groupBy("branch").agg(*build_exprs).selectExpr(*merge_exprs)


def profile_summary(ratings: DataFrame) -> DataFrame:
    """Build one row (about 25 kB) of HyperLogLog sketches of distinct users, movies and pairs."""
    sketch_inputs = {
        "users": "user_id",
        "movies": "movie_id",
        "pairs": "xxhash64(user_id, movie_id)",
    }
    return _aggregate_sketches(
        ratings,
        {
            name: (
                f"hll_sketch_agg({value}, {PROFILE_PRECISION})",
                "hll_union_agg({}, true)",
            )
            for name, value in sketch_inputs.items()
        },
    )


def estimate_profiles(summaries: DataFrame, key: str) -> DataFrame:
    """Merge `profile_summary` rows by key and estimate their distinct counts."""
    estimates = [
        F.expr(f"hll_sketch_estimate(hll_union_agg({name}, true)) AS n_{name}")
        for name in ("users", "movies", "pairs")
    ]
    return summaries.groupBy(key).agg(F.sum("n").alias("n_ratings"), *estimates)


def estimate_audiences(ratings: DataFrame) -> DataFrame:
    """Return each movie's exact rating count `n` and approximate distinct user count `n_users`."""
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("user_id", AUDIENCE_PRECISION))
    n = F.count("*")
    return ratings.groupBy("movie_id").agg(
        n.alias("n"), F.least(estimate, n).alias("n_users")
    )


def estimate_quantiles(
    rows: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Return the row count `n` and approximate quantile `value` for each `column` and `prob`."""
    size = QUANTILE_SKETCH_SIZE
    merge = f"kll_merge_agg_double({{}}, {size})"
    summary = _aggregate_sketches(
        rows,
        {name: (f"kll_sketch_agg_double({name}, {size})", merge) for name in columns},
    )
    probs_expr = f"array({', '.join(f'{prob}D' for prob in probabilities)})"
    quantiles_expr = f"kll_sketch_get_quantile_double(sketch, {probs_expr})"
    return (
        summary.filter("n > 0")
        .unpivot("n", list(columns), "column", "sketch")
        .selectExpr(
            "column",
            "n",
            f"inline(arrays_zip({probs_expr}, {quantiles_expr})) AS (prob, value)",
        )
    )


def estimate_most_active(
    ratings: DataFrame, k: int, n_tracked: int = TRACKED_IDS
) -> DataFrame:
    """Return the top `k` users and top `k` movies by estimated rating count, `n_estimate`.

    Each task keeps a Misra-Gries summary of `n_tracked` ids per side, and the summaries are summed.
    Estimates never overcount, and undercount by at most the row count divided by `n_tracked`.
    """
    size = max(k, n_tracked)

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summaries = {side: _FrequentIds(size) for side in SIDES}
        for batch in batches:
            for side, summary in summaries.items():
                summary.add(batch[f"{side}_id"].to_numpy())
        for side, summary in summaries.items():
            # Rows not attributed to a tracked id are counted under a null id.
            ids = pa.array([*summary.ids.tolist(), None], pa.int64())
            counts = np.append(summary.seen, summary.n_rows - summary.seen.sum())
            yield pa.record_batch(
                {"side": pa.repeat(side, len(ids)), "id": ids, "n": counts}
            )

    summaries = ratings.select(*USER_MOVIE_KEY).mapInArrow(
        summarize, "side string, id bigint, n bigint"
    )
    estimates = materialize(
        summaries.groupBy("side", "id").agg(F.sum("n").alias("n_estimate")),
        n_ratings=F.expr("sum(if(side = 'user', n_estimate, 0))"),
    )
    tracked = estimates.df.filter("id IS NOT NULL")
    order = [-F.col("n_estimate"), "id"]
    users, movies = (
        top_rows(tracked.filter(F.col("side") == side), order, k) for side in SIDES
    )
    n_ratings = F.lit(estimates.totals["n_ratings"]).cast("long").alias("n_ratings")
    return users.union(movies).select("side", "place", "id", "n_estimate", n_ratings)


class _FrequentIds:
    """Misra-Gries summary of up to `size` ids, with counters and the rows `seen` while tracked."""

    def __init__(self, size: int):
        self.size, self.n_rows = size, 0
        self.ids = self.credits = self.seen = np.zeros(0, np.int64)

    def add(self, ids: np.ndarray) -> None:
        """Count a batch of ids. On overflow, subtract the largest evicted counter from the rest."""
        merged_ids, inverse = np.unique(np.append(self.ids, ids), return_inverse=True)
        counters, seen = (
            np.bincount(inverse, np.append(counts, np.ones(len(ids)))).astype(np.int64)
            for counts in (self.credits, self.seen)
        )
        retained, evicted = np.split(np.argsort(-counters, kind="stable"), [self.size])
        self.ids, self.seen = merged_ids[retained], seen[retained]
        self.credits = counters[retained] - counters[evicted].max(initial=0)
        self.n_rows += len(ids)
