"""Jobs that compute approximate statistics from compact, single-pass sketches."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingloom.models.effects import fit_effects
from ratingloom.operators import sketches
from ratingloom.session import run_concurrently
from ratingloom.sources.outputs import JobOutputs
from ratingloom.sources.tables import Tables

N_MOST_ACTIVE = 20
PROBABILITIES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def approx_ratings_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate distinct users, movies and pairs per dataset, and for both by merging sketches."""
    tables = Tables(spark, data_dir)
    inputs = tables.paths("ratings", "probe_ratings")
    outputs = JobOutputs(spark, "approx_ratings_profile", out_dir, inputs)

    def stage_summary(name: str, ratings: DataFrame) -> DataFrame:
        summary = outputs.stage(
            f"{name}_summary", lambda: sketches.profile_summary(ratings)
        )
        return summary.withColumn("data_set", F.explode(F.lit([name, "both"])))

    train, probe = run_concurrently(
        spark,
        partial(stage_summary, "train", tables.ratings()),
        partial(stage_summary, "probe", tables.probe()),
    )
    return sketches.estimate_profiles(train.unionByName(probe), "data_set")


def approx_movie_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users who rated each movie."""
    return sketches.estimate_audiences(Tables(spark, data_dir).ratings())


def approx_residual_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the training residuals of the three nested effects models."""
    ratings = Tables(spark, data_dir).ratings()
    model = fit_effects(ratings)
    errors = {
        name: F.col("rating") - pred
        for name, pred in model.predictions_by_method().items()
    }
    residuals = model.attach(ratings).withColumns(errors)
    quantiles = sketches.estimate_quantiles(residuals, list(errors), PROBABILITIES)
    return quantiles.selectExpr("column AS method", "prob", "n", "value AS res")


def approx_most_active(
    spark: SparkSession, data_dir: str, k: int = N_MOST_ACTIVE
) -> DataFrame:
    """Find the users and movies with the most ratings (heavy hitters), with approximate counts."""
    return sketches.estimate_most_active(Tables(spark, data_dir).ratings(), k)
