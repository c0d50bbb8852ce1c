"""Contiguous matrix indices for tools that do not support sparse 64-bit ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingloom.functions.ratings import USER_MOVIE_KEY
from ratingloom.operators.lookup import lookup
from ratingloom.operators.ranking import number_rows
from ratingloom.operators.sizing import materialize, measure_size


def dense_index(ratings: DataFrame, side: str) -> DataFrame:
    """Assign consecutive 1-based 32-bit indices to distinct users or movies, by ascending id."""
    key, index_col = f"{side}_id", f"{side}_index"
    ids = materialize(ratings.select(key).distinct())
    if ids.n_rows >= 2**31:
        raise OverflowError(f"{ids.n_rows} {side}s do not fit a 32-bit index")
    return number_rows(ids.df, [key], index_col).withColumn(
        index_col, F.col(index_col).cast("int")
    )


def to_triplets(
    df: DataFrame, user_index_df: DataFrame, movie_index_df: DataFrame
) -> DataFrame:
    """Add `user_index` and `movie_index`, which are null for ids missing from the lookup tables."""
    for key, index_df in zip(USER_MOVIE_KEY, (user_index_df, movie_index_df)):
        df = lookup(df, measure_size(index_df), key)
    return df
