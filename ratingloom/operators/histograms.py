"""Equal-width histograms over users and movies.

With `b` bins the width is the range divided by `b - 1`. Bin `k` is centred on `k * width` and is
closed on the right. Empty bins between the minimum and maximum values are included.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingloom.functions.metrics import TIE_DECIMALS, tie_key
from ratingloom.operators.lookup import lookup
from ratingloom.operators.sides import SIDES, group_by_side
from ratingloom.operators.sizing import Sized, materialize

# Number of bins for rating counts, and for offsets from the mean rating.
ACTIVITY_BINS = {"movie": 30, "user": 30}
OFFSET_BINS = {"movie": 10, "user": 30}

# Offsets whose range is below this differ only by floating-point noise.
OFFSET_TOLERANCE = 1e-9


def count_histogram(
    stats_df: DataFrame, bins: Mapping[str, int] = ACTIVITY_BINS
) -> DataFrame:
    """Bin the counts `n` of each `side` on a log scale. The edges `lo` and `hi` are counts."""
    binned_df = _histogram(
        stats_df.select("side", F.log10("n").alias("x")), bins, flat_below=0.0
    )
    edges = [f"pow(10, coalesce({edge}, lowest)) AS {edge}" for edge in ("lo", "hi")]
    return binned_df.selectExpr("side", "bin", *edges, "n")


def offsets_by_id(ratings: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute `n`, `extra_aggs` and the `raw_offset` from the global mean per user and movie."""
    stats = materialize(
        group_by_side(
            ratings,
            F.count("*").alias("n"),
            F.sum("rating").alias("total"),
            *extra_aggs,
        ),
        mu=F.sum("total") / F.sum("n"),
    )
    offset = F.col("total") / F.col("n") - F.lit(stats.totals["mu"])
    return stats.df.withColumn("raw_offset", offset).drop("total")


def offset_histogram(
    stats_df: DataFrame, bins: Mapping[str, int] = OFFSET_BINS
) -> DataFrame:
    """Bin the `raw_offset` column from `offsets_by_id` for each side."""
    binned_df = _histogram(
        stats_df.selectExpr("side", "raw_offset AS x"), bins, OFFSET_TOLERANCE
    )
    return binned_df.drop("lowest").fillna(0.0, ["lo", "hi"])


def with_bins(stats_df: DataFrame) -> DataFrame:
    """Add the `activity_bin` of each id's count `n`, and the `effect_bin` of its `raw_offset`."""
    binned_df = stats_df
    for name, value, bins, flat_below in (
        ("activity_bin", F.log10("n"), ACTIVITY_BINS, 0.0),
        ("effect_bin", F.col("raw_offset"), OFFSET_BINS, OFFSET_TOLERANCE),
    ):
        widths = _compute_bin_scales(
            stats_df.withColumn("x", value), bins, flat_below
        ).select("side", "width")
        joined_df = lookup(binned_df.withColumn("x", value), widths, "side", "inner")
        binned_df = joined_df.withColumn(name, _bin_index("x")).drop("x", "width")
    return binned_df


def _bin_index(value_col: str) -> Column:
    scaled_value = tie_key(F.col(value_col) / F.col("width")) / 10.0**TIE_DECIMALS
    return F.coalesce(F.ceil(scaled_value - 0.5), F.lit(0))


def _compute_bin_scales(
    df: DataFrame, bins: Mapping[str, int], flat_below: float
) -> Sized:
    """Compute each side's `lowest` and `highest` `x` and bin `width` (null if `x` is constant)."""
    if min(bins.values()) < 2:
        raise ValueError("a histogram needs at least two bins")
    n_intervals = F.coalesce(
        *(F.when(F.col("side") == side, bins[side] - 1) for side in SIDES)
    )
    value_range = F.max("x") - F.min("x")
    scales_df = df.groupBy("side").agg(
        F.min("x").alias("lowest"),
        F.max("x").alias("highest"),
        F.when(value_range > flat_below, value_range / n_intervals).alias("width"),
    )
    return Sized.of_numbers(scales_df, len(SIDES), 4)


def _histogram(df: DataFrame, bins: Mapping[str, int], flat_below: float) -> DataFrame:
    """Count `x` per side and bin. A side with constant `x` has only bin 0, with null edges."""
    scales = _compute_bin_scales(df, bins, flat_below)
    joined_df = lookup(df, scales, "side", "inner")
    scale_cols = ["side", "lowest", "width"]
    binned_df = joined_df.select(
        *scale_cols, _bin_index("x").alias("bin"), F.lit(1).alias("n")
    )
    all_bins = F.explode(F.sequence(_bin_index("lowest"), _bin_index("highest")))
    zeros_df = scales.df.select(*scale_cols, all_bins.alias("bin"), F.lit(0).alias("n"))
    counts_df = (
        binned_df.unionByName(zeros_df)
        .groupBy(*scale_cols, "bin")
        .agg(F.sum("n").alias("n"))
    )
    return counts_df.selectExpr(
        "side",
        "bin",
        "(bin - 0.5D) * width AS lo",
        "(bin + 0.5D) * width AS hi",
        "n",
        "lowest",
    )
