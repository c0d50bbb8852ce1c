"""Jobs that profile a training set: its size, activity distributions and rating matrix views."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingloom.functions.text import short_title
from ratingloom.operators import histograms, matrix_views, profiling
from ratingloom.operators.lookup import lookup
from ratingloom.operators.matrix_views import GRID_SIZE, PREVIEW_ROWS, TOP_MOVIES
from ratingloom.operators.ranking import top_rows
from ratingloom.operators.sampling import HOLDOUT_FRACTION, SEED
from ratingloom.operators.sides import count_by, group_by_side, select_side
from ratingloom.operators.sizing import materialize
from ratingloom.operators.splitting import read_split
from ratingloom.plans.splitting import stage_splits
from ratingloom.session import run_concurrently
from ratingloom.sources.commits import OutputTable
from ratingloom.sources.outputs import JobOutputs
from ratingloom.sources.tables import SCHEMAS, Tables, literal_table


def exploration_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Write a preview, profile, matrix views and histograms, and summarize users and movies."""
    tables = Tables(spark, data_dir)
    inputs = tables.paths("ratings", "movies")
    outputs = JobOutputs(spark, "exploration_report", out_dir, inputs, seed=seed)
    id_stats = materialize(profiling.activity_by_id(tables.ratings())).df
    return _stage_views(
        outputs, tables.ratings(), tables.read("movies"), id_stats, seed
    )


def explore_training_split(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    share: float = HOLDOUT_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Split the ratings and write every view of the training split only, to avoid data leakage.

    Returns each user and movie with its total rating count `n` and its training statistics.
    """
    tables = Tables(spark, data_dir)
    inputs = tables.paths("ratings", "movies")
    movies = tables.read("movies")
    outputs = JobOutputs(
        spark, "explore_training_split", out_dir, inputs, share=share, seed=seed
    )
    splits = stage_splits(outputs, tables.ratings(), movies, share, seed)
    train_stats = _stage_split_views(outputs, read_split(splits, "train"), movies, seed)
    counts = group_by_side(splits, F.count("*").alias("n"))
    return counts.join(train_stats.withColumnRenamed("n", "n_train"), ["side", "id"])


def explore_split(
    spark: SparkSession,
    splits_dir: str,
    split: str,
    out_dir: str | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Write every view of one split of an existing `splits` table; list its users and movies."""
    split_df = OutputTable(spark, splits_dir).read().filter(F.col("split") == split)
    outputs = JobOutputs(
        spark, "explore_split", out_dir, [splits_dir], split=split, seed=seed
    )
    empty_movies = literal_table(spark, [], SCHEMAS["movies"])
    movies = (
        split_df.unionByName(empty_movies, allowMissingColumns=True)
        .select(*empty_movies.columns)
        .distinct()
    )
    return _stage_split_views(
        outputs, read_split(split_df, split), materialize(movies).df, seed
    )


def preview_ratings(
    spark: SparkSession, data_dir: str, k: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first `k` ratings ordered by user and movie, with titles and genres."""
    tables = Tables(spark, data_dir)
    return matrix_views.preview(tables.ratings(), tables.read("movies"), k)


def ratings_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct users, movies and pairs exactly, with the rating range, mean and density."""
    return profiling.matrix_profile(Tables(spark, data_dir).ratings())


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the frequency of each rating value between the training and probe sets."""
    tables = Tables(spark, data_dir)
    return profiling.compare_distributions(tables.ratings(), tables.probe())


def activity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings and distinct users per movie, and ratings and distinct movies per user."""
    return profiling.distinct_activity_by_id(Tables(spark, data_dir).ratings())


def activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin the rating counts per movie and per user on a log scale, to show the long tails."""
    id_stats = profiling.activity_by_id(Tables(spark, data_dir).ratings())
    return histograms.count_histogram(materialize(id_stats.select("side", "n")).df)


def most_rated_with_ties(
    spark: SparkSession, data_dir: str, k: int = TOP_MOVIES
) -> DataFrame:
    """List the `k` most-rated movies, including ties at the cutoff."""
    tables = Tables(spark, data_dir)
    return matrix_views.most_rated(
        count_by(tables.ratings(), "movie_id"), tables.read("movies"), k
    )


def rating_matrix_slice(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the matrix cells for users 13 to 20 and the most-rated movies; write them pivoted."""
    tables = Tables(spark, data_dir)
    outputs = JobOutputs(
        spark, "rating_matrix_slice", out_dir, tables.paths("ratings", "movies")
    )
    ratings = tables.ratings()
    return _stage_slice(
        outputs, ratings, count_by(ratings, "movie_id"), tables.read("movies")
    )


def pivot_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = TOP_MOVIES
) -> DataFrame:
    """Pivot the most-rated movies to one row per user and write the column-to-movie mapping."""
    tables = Tables(spark, data_dir)
    outputs = JobOutputs(spark, "pivot_ratings", out_dir, tables.paths("ratings"), k=k)
    ratings = tables.ratings()
    top_movies = top_rows(count_by(ratings, "movie_id"), [-F.col("n"), "movie_id"], k)
    legend = outputs.stage(
        "legend",
        lambda: top_movies.selectExpr("concat('top_', place) AS column", "movie_id"),
    )
    columns = dict.fromkeys(f"top_{rank}" for rank in range(1, k + 1)) | dict(
        legend.collect()
    )
    return matrix_views.pivot_movies(ratings, columns)


def rating_matrix_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full rating matrix as one sparse row per user."""
    return matrix_views.sparse_user_rows(Tables(spark, data_dir).ratings())


def sample_users(
    spark: SparkSession, data_dir: str, k: int = GRID_SIZE, seed: int = SEED
) -> DataFrame:
    """Sample users uniformly at random, regardless of their rating counts."""
    users = count_by(Tables(spark, data_dir).ratings(), "user_id")
    return matrix_views.sample_ids(users, "user_id", k, seed).select(
        "place", "user_id", "n"
    )


def sparsity_sample(
    spark: SparkSession, data_dir: str, k: int = GRID_SIZE, seed: int = SEED
) -> DataFrame:
    """Build a rated/unrated indicator grid for sampled users and a sample of their movies."""
    users = sample_users(spark, data_dir, k, seed)
    return matrix_views.rated_grid(Tables(spark, data_dir).ratings(), users, k, seed)


def rated_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct movies in the training set, with titles and rating counts."""
    tables = Tables(spark, data_dir)
    counts = count_by(tables.ratings(), "movie_id")
    return counts.join(tables.read("movies"), "movie_id", "left").select(
        "movie_id", "title", "n"
    )


def clean_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shorten movie titles and count the movies that share each short title."""
    movies = Tables(spark, data_dir).read("movies")
    titles = movies.select("movie_id", short_title(F.col("title")).alias("short_title"))
    title_counts = materialize(
        titles.groupBy("short_title").agg(F.count("*").alias("n_sharing"))
    )
    return lookup(titles, title_counts, "short_title").select(
        *titles.columns, "n_sharing"
    )


def _stage_split_views(
    outputs: JobOutputs, ratings: DataFrame, movies: DataFrame, seed: int
) -> DataFrame:
    min_max_aggs = F.min("rating").alias("min_rating"), F.max("rating").alias(
        "max_rating"
    )
    id_stats = histograms.offsets_by_id(ratings, *min_max_aggs)
    run_concurrently(
        outputs.spark,
        lambda: _stage_views(outputs, ratings, movies, id_stats, seed),
        lambda: outputs.stage(
            "effect_histogram", lambda: histograms.offset_histogram(id_stats)
        ),
    )
    return histograms.with_bins(id_stats.select("side", "id", "n", "raw_offset"))


def _stage_views(
    outputs: JobOutputs,
    ratings: DataFrame,
    movies: DataFrame,
    id_stats: DataFrame,
    seed: int,
) -> DataFrame:
    """Write the preview, both matrix views, activity histograms and profile; return the profile."""

    def build_rated_grid() -> DataFrame:
        users = matrix_views.sample_ids(
            select_side(id_stats, "user"), "user_id", seed=seed
        )
        return matrix_views.rated_grid(ratings, users, seed=seed)

    profile, *_ = run_concurrently(
        outputs.spark,
        lambda: outputs.stage(
            "profile", lambda: profiling.summarize_activity(id_stats)
        ),
        lambda: outputs.stage("preview", lambda: matrix_views.preview(ratings, movies)),
        lambda: _stage_slice(outputs, ratings, select_side(id_stats, "movie"), movies),
        lambda: outputs.stage("rated_grid", build_rated_grid),
        lambda: outputs.stage(
            "activity_histogram", lambda: histograms.count_histogram(id_stats)
        ),
    )
    return profile


def _stage_slice(
    outputs: JobOutputs, ratings: DataFrame, movie_counts: DataFrame, movies: DataFrame
) -> DataFrame:
    cells = matrix_views.slice_cells(
        ratings, matrix_views.most_rated(movie_counts, movies)
    )
    outputs.stage("matrix_slice", lambda: matrix_views.pivot_slice(cells))
    return cells
