"""Expressions over factor vectors held in array columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The number of latent factors per user and movie.
RANK = 30


def has_valid_features(rank: int = RANK) -> Column:
    """Whether `features` holds exactly `rank` finite numbers. Never null."""
    # An array with a null element overlaps to null, which the comparison turns into false.
    not_finite = "array(float('NaN'), float('Infinity'), float('-Infinity'))"
    return F.expr(
        f"size(features) <=> {rank} AND arrays_overlap(features, {not_finite}) <=> false"
    )


def features_as_double() -> Column:
    """`features` in double precision."""
    return F.col("features").cast("array<double>")


def cast_vectors_to_double(rows: DataFrame, *vectors: str) -> DataFrame:
    """Some vector columns in double precision. Done after a join, it halves the bytes moved."""
    return rows.withColumns(
        {name: F.col(name).cast("array<double>") for name in vectors}
    )


def dot(left: str, right: str, span: slice = slice(0, RANK)) -> Column:
    """The inner product over `span` of two arrays of doubles; null if either is.

    Written out term by term it runs as generated code, which a higher-order function would not.
    """
    places = range(span.start, span.stop)
    return F.expr(
        " + ".join(f"get({left}, {at}) * get({right}, {at})" for at in places)
    )


def slice_vector(vector: str, span: slice) -> Column:
    """The elements of an array column that a Python slice names."""
    return F.slice(vector, span.start + 1, span.stop - span.start)


def random_vector(key: Column | str, length: int, seed: int, scale: Column) -> Column:
    """`length` numbers between -scale and scale that depend only on the key and the seed."""
    return F.transform(
        F.sequence(F.lit(1), F.lit(length)),
        lambda position: F.xxhash64(F.lit(seed), key, position) / 2.0**63 * scale,
    )
