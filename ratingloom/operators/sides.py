"""Helpers that apply the same operations to both sides of the rating matrix: users and movies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingloom.operators.sizing import Sized, materialize

SIDES = ["user", "movie"]


def count_by(ratings: DataFrame, key: str) -> DataFrame:
    """Return the rating count `n` for each user or movie."""
    return ratings.groupBy(key).agg(F.count("*").alias("n"))


def group_by_side(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate per user and per movie in one scan, keyed by `side` and `id`."""
    exploded = df.selectExpr("*", "posexplode(array(user_id, movie_id)) AS (side, id)")
    grouped = exploded.groupBy("side", "id").agg(*aggregates)
    return grouped.withColumn("side", F.lit(SIDES)[F.col("side")])


def select_side(df: DataFrame, side: str) -> DataFrame:
    """Filter to one side and rename `id` back to `user_id` or `movie_id`."""
    return (
        df.filter(F.col("side") == side)
        .drop("side")
        .withColumnRenamed("id", f"{side}_id")
    )


def materialize_sides(per_id: DataFrame) -> dict[str, Sized]:
    """Materialize a table of `side`, `id` and numeric columns, and return a `Sized` per side."""
    counts = {side: F.count_if(F.col("side") == side) for side in SIDES}
    materialized = materialize(per_id, **counts)
    return {
        side: Sized.of_numbers(
            select_side(materialized.df, side),
            materialized.totals[side],
            len(per_id.columns),
        )
        for side in SIDES
    }


def stack_sides(users: DataFrame, movies: DataFrame) -> DataFrame:
    """Union user and movie tables with matching value columns, keyed by `side` and `id`."""
    users, movies = (
        df.select(F.lit(side).alias("side"), "*").withColumnRenamed(f"{side}_id", "id")
        for side, df in zip(SIDES, (users, movies))
    )
    return users.unionByName(movies)
