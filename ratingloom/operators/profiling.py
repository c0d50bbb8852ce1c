"""Exact profiling of a ratings table: size, activity, distribution and data quality."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingloom.functions.ratings import (
    USER_MOVIE_KEY,
    RATING_COLUMNS,
    RATING_STEP,
    has_ids,
    is_valid,
    is_valid_rating,
)
from ratingloom.operators.sides import SIDES, group_by_side
from ratingloom.operators.sizing import materialize
from ratingloom.operators.splitting import flag_holdout
from ratingloom.sources.tables import literal_table

INT32_RANGE = (-(2**31), 2**31 - 1)


def matrix_profile(ratings: DataFrame) -> DataFrame:
    """Return one row with rating, user, movie and pair counts, the rating range and the density."""
    cells_df = ratings.groupBy(*USER_MOVIE_KEY).agg(
        F.count("*").alias("n"),
        F.sum("rating").alias("total"),
        F.min("rating").alias("low"),
        F.max("rating").alias("high"),
    )
    stats_df = group_by_side(
        cells_df,
        F.sum("n").alias("n"),
        F.count("*").alias("n_pairs"),
        F.sum("total").alias("total"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    )
    counts_df = stats_df.selectExpr(
        "coalesce(sum(n) FILTER (WHERE side = 'movie'), 0) AS n_ratings",
        "count_if(side = 'user') AS n_users",
        "count_if(side = 'movie') AS n_movies",
        "coalesce(sum(n_pairs) FILTER (WHERE side = 'movie'), 0) AS n_pairs",
        "min(low) AS min_rating",
        "max(high) AS max_rating",
        "sum(total) / sum(n) AS mu",
    )
    return counts_df.selectExpr(
        "*",
        "n_users * n_movies AS n_cells",
        "try_divide(n_pairs, n_users * n_movies) AS density",
    )


def activity_by_id(ratings: DataFrame) -> DataFrame:
    """Compute the rating count `n` and the minimum and maximum rating per user and per movie."""
    return group_by_side(
        ratings,
        F.count("*").alias("n"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    )


def distinct_activity_by_id(ratings: DataFrame) -> DataFrame:
    """Count ratings (`n`) and distinct user-movie pairs (`n_distinct`) per user and per movie."""
    cells_df = ratings.groupBy(*USER_MOVIE_KEY).agg(F.count("*").alias("n"))
    return group_by_side(
        cells_df, F.sum("n").alias("n"), F.count("*").alias("n_distinct")
    )


def summarize_activity(activity_df: DataFrame) -> DataFrame:
    """Aggregate the result of `activity_by_id` to one row for users and one for movies."""
    # The exact median keeps one entry per distinct count, fewer than sqrt(2N) for N ratings.
    summary_df = activity_df.groupBy("side").agg(
        F.count("*").alias("n_keys"),
        F.sum("n").alias("n_ratings"),
        F.min("n").alias("min_n"),
        F.median("n").alias("median_n"),
        F.max("n").alias("max_n"),
        F.count_if(F.col("n") == 1).alias("n_single"),
        F.min("min_rating").alias("min_rating"),
        F.max("max_rating").alias("max_rating"),
    )
    sides_df = literal_table(
        activity_df.sparkSession, [[side] for side in SIDES], "side string"
    )
    return sides_df.join(summary_df, "side", "left").fillna(
        0, ["n_keys", "n_ratings", "n_single"]
    )


def compare_distributions(train_df: DataFrame, probe_df: DataFrame) -> DataFrame:
    """Compute each rating value's count and share in the training and probe (holdout) sets."""
    is_holdout = F.col("held")
    counts = materialize(
        flag_holdout(train_df, probe_df)
        .groupBy("rating")
        .agg(
            F.count_if(~is_holdout).alias("n_train"),
            F.count_if(is_holdout).alias("n_probe"),
        ),
        train=F.sum("n_train"),
        probe=F.sum("n_probe"),
    )
    shares = [
        F.try_divide(f"n_{name}", F.lit(counts.totals[name] or 0)).alias(
            f"{name}_share"
        )
        for name in ("train", "probe")
    ]
    return counts.df.select("*", *shares)


def _rejection_conditions() -> dict[str, Column]:
    rating = F.col("rating")
    return {
        "null_user": F.isnull("user_id"),
        "null_movie": F.isnull("movie_id"),
        "null_rating": rating.isNull(),
        "nan_rating": F.isnan(rating),
        "out_of_range": rating.isNotNull() & ~F.isnan(rating) & ~is_valid_rating(),
    }


def invalid_rows(ratings: DataFrame) -> DataFrame:
    """Return rows with a null id or an invalid rating, each with an array of `reasons`."""
    reasons = [
        F.when(condition, name) for name, condition in _rejection_conditions().items()
    ]
    # Parquet statistics ignore NaN. The explicit check stops predicate pushdown from skipping a
    # row group whose only invalid values are NaN ratings.
    invalid_df = ratings.filter(~is_valid() | F.isnan("rating"))
    return invalid_df.withColumn("reasons", F.array_compact(F.array(*reasons)))


def count_check_failures(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Run data quality checks on unfiltered ratings and count failing rows `n` per `check_name`."""
    row_checks = {
        "rows": F.lit(True),
        **_rejection_conditions(),
        "null_ts": F.isnull("ts"),
        "off_step": is_valid_rating() & (F.col("rating") % RATING_STEP != 0),
        "wide_id": ~F.col("user_id").between(*INT32_RANGE)
        | ~F.col("movie_id").between(*INT32_RANGE),
    }
    movie_failures_df = (
        ratings.groupBy("movie_id")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in row_checks.items()
            )
        )
        .join(
            movies.select("movie_id", F.lit(True).alias("listed")), "movie_id", "left"
        )
        .selectExpr(
            "*",
            "if(movie_id IS NOT NULL AND listed IS NULL, rows, 0) AS unlisted_movie",
        )
    )
    duplicate_counts_df = (
        ratings.groupBy(*RATING_COLUMNS)
        .agg(F.count("*").alias("n"))
        .groupBy(*USER_MOVIE_KEY)
        .agg(
            (F.sum("n") - F.count("*")).alias("repeated_row"),
            F.when(has_ids(), F.sum("n") - 1).alias("repeated_pair"),
        )
    )
    check_names = [*row_checks, "unlisted_movie", "repeated_row", "repeated_pair"]
    return (
        movie_failures_df.unionByName(duplicate_counts_df, allowMissingColumns=True)
        .selectExpr(*(f"coalesce(sum({name}), 0) AS {name}" for name in check_names))
        .unpivot([], check_names, "check_name", "n")
    )
