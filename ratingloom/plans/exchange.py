"""Jobs that export ratings, residuals and factors for external matrix tools."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ratingloom.functions.ratings import USER_MOVIE_KEY
from ratingloom.functions.vectors import RANK, has_valid_features
from ratingloom.models.effects import fit_effects
from ratingloom.operators.indexing import dense_index, to_triplets
from ratingloom.operators.sides import SIDES, stack_sides
from ratingloom.session import run_concurrently
from ratingloom.sources import matrix_text
from ratingloom.sources.outputs import JobOutputs
from ratingloom.sources.tables import Tables


def interaction_triplets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Map ratings and requests to contiguous matrix indexes and write the two lookup tables."""
    tables = Tables(spark, data_dir)
    outputs = JobOutputs(
        spark, "interaction_triplets", out_dir, tables.paths("ratings")
    )
    ratings = tables.ratings()

    def stage_index(side: str) -> DataFrame:
        return outputs.stage(f"{side}_index", lambda: dense_index(ratings, side))

    indexes = run_concurrently(spark, *(partial(stage_index, side) for side in SIDES))
    train = ratings.selectExpr("'train' AS used_for", *USER_MOVIE_KEY, "rating")
    requests = tables.requests().selectExpr("'score' AS used_for", *USER_MOVIE_KEY)
    triplets = to_triplets(
        train.unionByName(requests, allowMissingColumns=True), *indexes
    )
    return triplets.select(
        "used_for", *USER_MOVIE_KEY, "user_index", "movie_index", "rating"
    )


def triplet_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the training residuals as three-column text files and read them back."""
    tables = Tables(spark, data_dir)
    outputs = JobOutputs(spark, "triplet_files", out_dir, tables.paths("ratings"))
    ratings = tables.ratings()
    return matrix_text.publish_text_table(
        outputs,
        matrix_text.triplet_table(spark, outputs.path("triplets")),
        lambda: fit_effects(ratings).residuals(ratings).select(*USER_MOVIE_KEY, "res"),
    )


def export_factors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, rank: int = RANK
) -> DataFrame:
    """Write both stored factor matrices as text and read them back; report invalid vectors."""
    tables = Tables(spark, data_dir)
    inputs = tables.paths("user_vectors", "movie_vectors")
    outputs = JobOutputs(spark, "export_factors", out_dir, inputs, rank=rank)

    def export_side(side: str) -> DataFrame:
        return matrix_text.publish_factors(
            outputs, side, tables.vectors(side, rank), rank
        )

    def find_invalid_vectors() -> DataFrame:
        vectors = stack_sides(tables.read("user_vectors"), tables.read("movie_vectors"))
        return vectors.filter(~has_valid_features(rank)).select("side", "id")

    users, movies, _ = run_concurrently(
        spark,
        *(partial(export_side, side) for side in SIDES),
        lambda: outputs.stage("unusable_vectors", find_invalid_vectors),
    )
    return stack_sides(users, movies)
