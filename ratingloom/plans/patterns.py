"""Jobs that find preference patterns the effects model misses and generate recommendations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingloom.functions.text import parse_genres
from ratingloom.functions.vectors import RANK
from ratingloom.models import spectrum, taste
from ratingloom.models.effects import fit_effects
from ratingloom.models.factorization import FactorSettings
from ratingloom.operators import correlation, similarity
from ratingloom.operators.lookup import lookup
from ratingloom.operators.recommending import N_RECOMMENDATIONS, top_unrated
from ratingloom.operators.sampling import SEED
from ratingloom.operators.sizing import measure_size
from ratingloom.operators.skew import UserCounts
from ratingloom.plans.factorization import stage_model
from ratingloom.session import run_concurrently
from ratingloom.sources.outputs import JobOutputs
from ratingloom.sources.tables import Tables


def compute_user_genre_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's mean residual per genre."""
    tables = Tables(spark, data_dir)
    movies = tables.read("movies").select(
        "movie_id", parse_genres(F.col("genres")).alias("genres")
    )
    model, genres = run_concurrently(
        spark, lambda: fit_effects(tables.ratings()), lambda: measure_size(movies)
    )
    ratings_with_genres = lookup(tables.ratings(), genres, "movie_id", "inner")
    genre_means = (
        lookup(
            ratings_with_genres,
            model.movies.select("movie_id", "b_i"),
            "movie_id",
            "inner",
        )
        .withColumn("genre", F.explode("genres"))
        .groupBy("user_id", "genre")
        .agg(F.count("*").alias("n"), F.expr("avg(rating - b_i) AS level"))
    )
    # The user effect is constant per user, so join it after the aggregation.
    mean_res = (F.col("level") - model.mu - F.col("b_u")).alias("mean_res")
    return genre_means.join(model.users.df.drop("n"), "user_id").select(
        "user_id", "genre", "n", mean_res
    )


def find_movie_residual_neighbours(
    spark: SparkSession,
    data_dir: str,
    k: int = correlation.N_NEIGHBOURS,
    min_common: int = correlation.MIN_COMMON_USERS,
) -> DataFrame:
    """Find each movie's `k` nearest neighbours by the correlation of residuals across users."""
    ratings = Tables(spark, data_dir).ratings()
    model = fit_effects(ratings)
    eligible = measure_size(
        model.movies.df.filter(F.col("n") >= min_common).select("movie_id")
    )
    matrix = model.residual_matrix(lookup(ratings, eligible, "movie_id", "left_semi"))
    return correlation.top_correlated_movies(matrix, eligible.n_rows, k, min_common)


def residual_spectrum(spark: SparkSession, data_dir: str, k: int = RANK) -> DataFrame:
    """Compute the residual variance explained by the top SVD components, to help choose a rank."""
    ratings = Tables(spark, data_dir).ratings()
    return spectrum.singular_values(ratings, fit_effects(ratings), k)


def user_taste_groups(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: int = taste.N_GROUPS,
    seed: int = SEED,
) -> DataFrame:
    """Cluster users by their stored factors, and write the centroids and cluster sizes."""
    tables = Tables(spark, data_dir)
    inputs = tables.paths("user_vectors")
    outputs = JobOutputs(spark, "user_taste_groups", out_dir, inputs, k=k, seed=seed)
    vectors = tables.vectors("user")
    centroids = outputs.stage(
        "learnt_centres", lambda: taste.fit_centroids(vectors, k, seed)
    )
    assignments = outputs.stage(
        "groups", lambda: taste.assign_groups(vectors, centroids)
    )
    outputs.stage("centres", lambda: taste.with_group_sizes(centroids, assignments))
    return assignments


def approx_similar_users(
    spark: SparkSession,
    data_dir: str,
    k: int = similarity.NEIGHBOURS,
    recall: float = similarity.TARGET_RECALL,
    trial_users: int = similarity.TRIAL_USERS,
    max_cells: int = similarity.MAX_CELLS,
) -> DataFrame:
    """Find each user's approximate nearest neighbours by cosine similarity of stored factors."""
    vectors = Tables(spark, data_dir).vectors("user")
    return similarity.similar_users(vectors, k, recall, trial_users, max_cells)


def recommend_top_movies(
    spark: SparkSession, data_dir: str, k: int = N_RECOMMENDATIONS
) -> DataFrame:
    """Return each user's top `k` unrated movies, scored with the stored factors."""
    tables = Tables(spark, data_dir)
    users, movies, counts = run_concurrently(
        spark,
        lambda: measure_size(tables.vectors("user")),
        lambda: measure_size(tables.vectors("movie")),
        lambda: UserCounts.of(tables.ratings()),
    )
    return top_unrated(users, movies, tables.ratings(), counts, k)


def train_and_recommend(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: int = N_RECOMMENDATIONS,
    seed: int = SEED,
    settings: FactorSettings = FactorSettings(),
) -> DataFrame:
    """Train and save the hybrid model, then publish each user's top `k` unrated movies."""
    tables = Tables(spark, data_dir)
    inputs = tables.paths("ratings")
    outputs = JobOutputs(
        spark, "train_and_recommend", out_dir, inputs, k=k, fit=(settings, seed)
    )
    ratings = tables.ratings()
    model = stage_model(outputs, "model", ratings, settings, seed)
    return outputs.stage("recommendations", lambda: model.recommend(ratings, k))
