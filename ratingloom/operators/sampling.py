"""Deterministic random sampling with exact sample sizes.

Randomness comes from a seeded hash of a row's content, never from its position. Samples are
therefore independent of row order and partitioning, and stable across task retries.
"""

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingloom.functions.ratings import (
    MAX_RATING,
    MIN_RATING,
    RATING_COLUMNS,
    RATING_STEP,
)
from ratingloom.operators.repeats import part_by_repeats
from ratingloom.operators.selection import bucket_of, values_at_ranks
from ratingloom.operators.sizing import materialize
from ratingloom.session import compute_task_count, get_rows_per_task

# By default, a split holds out 10% of each rating quartile, using seed 1.
HOLDOUT_FRACTION = 0.1
QUARTILES = (0, 0.25, 0.5, 0.75, 1)
SEED = 1

# A sample key is a 63-bit integer: two high bits for the stratum, then this many random bits.
TICKET_BITS = 61
MAX_COPIES_PER_RUN = 65_536
# A stratum with less than this fraction of the rows may need a second scan.
SMALL_STRATUM_FRACTION = 1 / 16


class Stratum(NamedTuple):
    """A stratum of `n` ratings in the interval (`lo`, `hi`]. Stratum 0 also includes `lo`."""

    number: int
    lo: float
    hi: float
    n: int

    def quota(self, share: float) -> int:
        """Return the sample size, ceil(`share` * `n`), computed exactly: 7% of 100 is 7, not 8."""
        return math.ceil(Fraction(str(share)) * self.n)


class SampleExpressions(NamedTuple):
    """Column expressions for a row's stratum and whether it is in the sample."""

    stratum: Column
    picked: Column


def sample_keys(rows: DataFrame, key: str, k: int, seed: int = SEED) -> DataFrame:
    """Sample `k` rows uniformly from a table with one row per key."""
    return rows.orderBy(F.xxhash64(F.lit(seed), F.lit(key), key), key).limit(k)


def quartile_strata(
    ratings: DataFrame, histogram: pa.Table | None = None
) -> list[Stratum]:
    """Return the non-empty strata between distinct, linearly interpolated `rating` quartiles."""

    def get_positions(n: int) -> list[Fraction]:
        return [1 + Fraction(quartile) * (n - 1) for quartile in QUARTILES]

    def get_ranks(n: int) -> list[int]:
        return [
            round_fn(pos)
            for pos in get_positions(n)
            for round_fn in (math.floor, math.ceil)
        ]

    order_stats = values_at_ranks(
        ratings, F.col("rating"), get_ranks, [(MIN_RATING, MAX_RATING)], histogram
    )
    if not order_stats:
        return []
    cumulative_counts = {}
    for pos in get_positions(max(order_stats)):
        lower = order_stats[math.floor(pos)]
        upper = order_stats[math.ceil(pos)]
        cumulative_counts[
            lower.value + float(pos % 1) * (upper.value - lower.value)
        ] = lower.n_up_to
    breaks = sorted(cumulative_counts)
    strata = [
        Stratum(
            number,
            lo,
            hi,
            cumulative_counts[hi] - (cumulative_counts[lo] if number else 0),
        )
        for number, (lo, hi) in enumerate(
            pairwise(breaks if len(breaks) > 1 else breaks * 2)
        )
    ]
    return [stratum for stratum in strata if stratum.n]


def number_duplicates(ratings: DataFrame) -> tuple[DataFrame, int]:
    """Return the four rating columns with a 1-based duplicate index `copy`, and the row count.

    Only possible duplicates are shuffled. They are counted before the shuffle and expanded again
    afterwards, with large groups split into runs across tasks. Each scan of the result rereads the
    remaining rows from `ratings`, which must therefore be deterministic.
    """
    spark = ratings.sparkSession
    n_ratings = ratings.count()
    possible_duplicates, unique_rows = part_by_repeats(
        ratings.select(*RATING_COLUMNS), n_ratings
    )
    run_size = min(MAX_COPIES_PER_RUN, get_rows_per_task(spark))
    is_large = F.col("n") > run_size
    groups = materialize(
        possible_duplicates.groupBy(*RATING_COLUMNS).agg(F.count("*").alias("n")),
        n_in_large=F.sum(F.when(is_large, F.col("n"))),
    )
    runs = groups.df.filter(~is_large).selectExpr("*", "1L AS first")
    if n_in_large := groups.totals["n_in_large"]:
        large_runs = groups.df.filter(is_large).selectExpr(
            "*", f"explode(sequence(1, n, {run_size})) AS first"
        )
        repartitioned = large_runs.repartition(
            compute_task_count(spark, n_in_large), *RATING_COLUMNS, "first"
        )
        runs = runs.unionByName(repartitioned)
    copy_expr = f"explode(sequence(first, least(first + {run_size - 1}, n))) AS copy"
    numbered = runs.selectExpr(*RATING_COLUMNS, copy_expr)
    return unique_rows.selectExpr("*", "1L AS copy").unionByName(numbered), n_ratings


def stratified_sample(
    rows: DataFrame, n_rows: int, share: float, seed: int, salt: str
) -> SampleExpressions:
    """Sample exactly `share` of each rating quartile, rounded up, from about `n_rows` numbered rows.

    Each row gets a random sample key, and the lowest keys in each stratum are selected. Only the
    cutoff keys have to be found; sampling is then a comparison. One scan usually yields both the
    quartiles and the cutoffs. Samples with different salts are independent.
    """
    if not 0 < share <= 1:
        raise ValueError(
            f"the share to draw must be above 0 and at most 1, not {share}"
        )
    row_hash = F.xxhash64(F.lit(seed), F.lit(salt), *RATING_COLUMNS, "copy")
    row_hash = F.shiftrightunsigned(row_hash, 64 - TICKET_BITS)
    small_stratum = Stratum(
        0, MIN_RATING, MAX_RATING, 1 + int(n_rows * SMALL_STRATUM_FRACTION)
    )
    histogram = _count_by_bucket(
        rows, row_hash, _estimate_cutoff_range(small_stratum, share)
    )
    by_rating = histogram.select(["step", "least_rating", "most_rating", "n"])
    strata = quartile_strata(
        rows, by_rating.rename_columns(["bucket", "low", "high", "n"])
    )
    if not strata:
        return SampleExpressions(F.lit(0), F.lit(False))
    stratum = _value_for_stratum(strata, [s.number for s in strata])
    sample_key = F.shiftleft(stratum.cast("long"), TICKET_BITS) + row_hash

    offsets = accumulate((s.n for s in strata), initial=0)
    ranks = [offset + s.quota(share) for offset, s in zip(offsets, strata)]
    cutoff_ranges = [_estimate_cutoff_range(s, share) for s in strata]
    cutoffs = values_at_ranks(
        rows,
        sample_key,
        lambda _: ranks,
        cutoff_ranges,
        _to_sample_key_buckets(histogram, strata),
    )
    if any(cutoffs[rank].n_up_to != rank for rank in ranks):
        # A hash collision at a cutoff would exceed the stratum's quota, so retry with a new salt.
        return stratified_sample(rows, n_rows, share, seed, f"{salt} again")
    return SampleExpressions(
        stratum,
        sample_key
        <= _value_for_stratum(strata, [cutoffs[rank].value for rank in ranks]),
    )


def mark_sample(
    ratings: DataFrame, share: float = HOLDOUT_FRACTION, seed: int = SEED
) -> DataFrame:
    """Return every rating with its `stratum` and a `picked` flag marking a stratified sample."""
    rows, n_rows = number_duplicates(ratings)
    sample = stratified_sample(rows, n_rows, share, seed, "sample")
    return rows.select(
        *RATING_COLUMNS, sample.stratum.alias("stratum"), sample.picked.alias("picked")
    )


def _count_by_bucket(
    rows: DataFrame, row_hash: Column, cutoff_range: tuple[int, int]
) -> pa.Table:
    """Count rows by rating `step` (or gap between steps) and hash `bucket`."""
    step = F.expr(
        f"floor(rating / {RATING_STEP}D) + ceil(rating / {RATING_STEP}D) AS step"
    )
    bounds = (
        "min(rating) least_rating",
        "max(rating) most_rating",
        "min(x) low",
        "max(x) high",
    )
    groups = rows.withColumn("x", row_hash).groupBy(
        step, bucket_of(F.col("x"), [cutoff_range])
    )
    return groups.agg(*map(F.expr, bounds), F.count("*").alias("n")).toArrow()


def _to_sample_key_buckets(
    histogram: pa.Table, strata: Sequence[Stratum]
) -> pa.Table | None:
    """Convert the histogram to ordered sample key buckets, or return None if one spans strata."""
    columns = {name: histogram[name].to_numpy() for name in histogram.column_names}
    upper_bounds = [s.hi for s in strata]
    min_index, max_index = (
        np.searchsorted(upper_bounds, columns[f"{bound}_rating"])
        for bound in ("least", "most")
    )
    if (min_index != max_index).any():
        return None
    stratum_numbers = np.array([s.number for s in strata])[min_index]
    key_bounds = {
        bound: (stratum_numbers << TICKET_BITS) + columns[bound]
        for bound in ("low", "high")
    }
    return pa.table(
        {
            "bucket": (stratum_numbers << 32) + columns["bucket"],
            **key_bounds,
            "n": columns["n"],
        }
    )


def _value_for_stratum(strata: Sequence[Stratum], values: Sequence[int]) -> Column:
    """Build an expression that selects the entry of `values` for the row's stratum."""
    rating = F.col("rating")
    return F.coalesce(
        *(F.when(rating <= s.hi, value) for s, value in zip(strata, values))
    )


def _estimate_cutoff_range(stratum: Stratum, share: float) -> tuple[int, int]:
    """Return the sample key range within five standard deviations of the expected cutoff."""
    margin = 5 * (math.sqrt(share * (1 - share) / stratum.n) + 1 / stratum.n)
    offset = stratum.number << TICKET_BITS
    size = 1 << TICKET_BITS
    low = int((share - margin) * size)
    high = int((share + margin) * size)
    return offset + max(low, 0), offset + min(high, size - 1)
