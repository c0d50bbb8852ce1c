"""Catalogue coverage and diversity metrics for top-k recommendations, to complement accuracy.

All metrics derive from per-movie recommendation counts, avoiding pairwise joins of lists or movies.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def compute_reach_metrics(
    recommendations: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return one row of metrics for recommendations from `candidates`, each with `n` ratings.

    `coverage` is the fraction of candidates recommended at least once. `gini` is 0 if all are
    recommended equally often, and near 1 if a few dominate. `mean_ratings` is the mean rating count
    per recommendation, and `mean_shared` the mean number of movies shared by two users' lists.
    Undefined metrics are null.
    """
    movie_counts = recommendations.groupBy("movie_id").agg(
        F.count("*").alias("times"), F.expr("count_if(place = 1) AS n_lists")
    )
    movies = (
        candidates.select("movie_id", "n")
        .join(movie_counts, "movie_id", "left")
        .fillna(0)
    )
    # Distinct counts sum to at most the total, so 10^12 recommendations give under 2 million rows.
    histogram = movies.groupBy(F.col("times").cast("double").alias("times")).agg(
        F.count("*").alias("n_movies"),
        F.sum("n").alias("n"),
        F.sum("n_lists").alias("n_lists"),
    )
    cumulative = histogram.withColumn(
        "up_to", F.sum("n_movies").over(Window.orderBy("times"))
    )
    totals = cumulative.selectExpr(
        "coalesce(sum(n_lists), 0) AS n_lists",
        "coalesce(sum(n_movies), 0) AS n_offered",
        "sum(if(times > 0, n_movies, 0)) AS n_listed",
        "sum(times * n_movies) AS n_entries",
        "sum(times * n_movies * (2 * up_to - n_movies)) AS by_rank",
        "sum(times * n) AS by_ratings",
        "sum(times * (times - 1) * n_movies) AS n_shared",
    )
    return totals.selectExpr(
        "n_lists",
        "n_offered",
        "try_divide(n_listed, n_offered) AS coverage",
        "try_divide(by_rank, n_offered * n_entries) - 1 AS gini",
        "try_divide(by_ratings, n_entries) AS mean_ratings",
        "try_divide(n_shared, double(n_lists) * (n_lists - 1)) AS mean_shared",
    )
