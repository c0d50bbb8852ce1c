"""Prediction intervals for ratings, using split conformal prediction (Vovk, 2012).

A margin is an order statistic of the absolute errors on held-out ratings. It is distribution-free
and assumes only that future ratings are exchangeable with the held-out ones. Errors are larger for
users and movies with few ratings, so each support class is calibrated separately. All margins are
computed in a few shared scans, without sorting or shuffling the errors.
"""

import math
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingloom.functions.metrics import TIE_DECIMALS, tie_key
from ratingloom.functions.ratings import MAX_RATING, MIN_RATING, clamp
from ratingloom.models.effects import EffectsModel
from ratingloom.operators.lookup import lookup
from ratingloom.operators.selection import values_at_ranks
from ratingloom.operators.sides import SIDES
from ratingloom.operators.sizing import materialize, measure_size
from ratingloom.sources.tables import literal_table

COVERAGE = 0.9
# An id's support is its training rating count rounded down to a bin edge; 0 if it has no ratings.
SUPPORT_BIN_EDGES = (0, 1, 4, 16, 64, 256)
SUPPORT_CLASS_COLUMNS = ["user_support", "movie_support"]
MARGIN_SCHEMA = "user_support int, movie_support int, n bigint, margin double"
RATING_RANGE = MAX_RATING - MIN_RATING
# Errors are quantized to integer ticks for ranking, and each class gets a disjoint tick range.
TICKS_PER_STAR = 10**TIE_DECIMALS
TICKS_PER_CLASS = math.ceil(MAX_RATING) * TICKS_PER_STAR


def calibrate(
    model: EffectsModel, holdout: DataFrame, coverage: float = COVERAGE
) -> DataFrame:
    """Compute the count `n` and `margin` of each support class from valid held-out ratings.

    A new rating in the class falls within the margin with probability at least `coverage`. A class
    with too few ratings for that guarantee gets the full rating range.
    """
    if not 0 < coverage < 1:
        raise ValueError(f"the coverage must lie between 0 and 1, but is {coverage}")
    user_bin, movie_bin = (
        F.expr(f"array_position(array{SUPPORT_BIN_EDGES}, {name}) - 1")
        for name in SUPPORT_CLASS_COLUMNS
    )
    error_ticks = tie_key(F.expr("abs(pred - rating)")).cast("bigint")
    sort_key = (
        user_bin * len(SUPPORT_BIN_EDGES) + movie_bin
    ) * TICKS_PER_CLASS + error_ticks
    predictions = _predict_with_classes(model, holdout).select(
        *SUPPORT_CLASS_COLUMNS, sort_key.alias("place")
    )
    # Filter after materializing: otherwise the predicate would inline a copy of the prediction
    # expression that casts both vectors in every term.
    errors = materialize(predictions).df.filter("place IS NOT NULL")

    class_counts = sorted(errors.groupBy(*SUPPORT_CLASS_COLUMNS).count().collect())
    sizes = [n for *_, n in class_counts]
    quantile = Fraction(str(coverage))
    ranks = [
        offset + math.ceil(quantile * (n + 1)) if quantile * (n + 1) <= n else None
        for offset, n in zip(accumulate(sizes, initial=0), sizes)
    ]
    full_range = [(0, len(SUPPORT_BIN_EDGES) ** 2 * TICKS_PER_CLASS)]
    order_stats = values_at_ranks(
        errors, F.col("place"), lambda _: filter(None, ranks), full_range
    )
    margins = {
        rank: s.value % TICKS_PER_CLASS / TICKS_PER_STAR
        for rank, s in order_stats.items()
    }
    rows = [
        (*row, margins.get(rank, RATING_RANGE))
        for row, rank in zip(class_counts, ranks)
    ]
    return literal_table(holdout.sparkSession, rows, MARGIN_SCHEMA)


def predict_intervals(
    model: EffectsModel, margins: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Add each pair's support class, plus `pred`, `lo` and `hi` clamped to the rating scale.

    An unseen or null id has support 0 and contributes nothing to the prediction. A class without a
    margin gets the full rating range. A model trained on no ratings returns nulls.
    """
    margin_lookup = measure_size(margins.select(*SUPPORT_CLASS_COLUMNS, "margin"))
    pred = F.col("pred")
    margin = F.coalesce("margin", F.lit(RATING_RANGE))
    bounds = clamp(pred - margin).alias("lo"), clamp(pred + margin).alias("hi")
    joined = lookup(
        _predict_with_classes(model, pairs), margin_lookup, SUPPORT_CLASS_COLUMNS
    )
    return joined.select(*pairs.columns, *SUPPORT_CLASS_COLUMNS, "pred", *bounds)


def coverage_by_class(intervals: DataFrame) -> DataFrame:
    """Aggregate ratings with intervals into `n`, `n_covered` and mean `width` per support class."""
    tolerance = 1 / TICKS_PER_STAR
    is_covered = F.col("rating").between(
        F.col("lo") - tolerance, F.col("hi") + tolerance
    )
    return intervals.groupBy(*SUPPORT_CLASS_COLUMNS).agg(
        F.count("*").alias("n"),
        F.count_if(is_covered).alias("n_covered"),
        F.avg(F.expr("hi - lo")).alias("width"),
    )


def _predict_with_classes(model: EffectsModel, pairs: DataFrame) -> DataFrame:
    support = F.greatest(*(F.when(F.col("n") >= x, x) for x in SUPPORT_BIN_EDGES))
    df = pairs
    for side, name, table in zip(
        SIDES, SUPPORT_CLASS_COLUMNS, (model.users, model.movies)
    ):
        df = lookup(df, table.select(f"{side}_id", support.alias(name)), f"{side}_id")
    return model.predict(df.fillna(0, SUPPORT_CLASS_COLUMNS), "zero").withColumn(
        "pred", clamp(F.col("pred"))
    )
