"""Jobs that serve predictions from saved models and evaluate served predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingloom.functions.metrics import error_totals, scored_rmse, strict_rmse
from ratingloom.functions.ratings import (
    clamp,
    clamp_outcome,
    has_ids,
    is_valid_rating,
    label_sides,
)
from ratingloom.functions.vectors import dot, cast_vectors_to_double
from ratingloom.models.effects import PENALTY, EffectsModel, fit_effects
from ratingloom.models.evaluation import score_cold_start_policies
from ratingloom.operators.lookup import lookup
from ratingloom.operators.sizing import measure_size
from ratingloom.session import run_concurrently
from ratingloom.sources.outputs import JobOutputs
from ratingloom.sources.tables import Tables


def effects_model_roundtrip(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    penalty: float = PENALTY,
) -> DataFrame:
    """Save a regularized effects model and score every request using only the reloaded copy."""
    tables = Tables(spark, data_dir)
    inputs = tables.paths("ratings")
    outputs = JobOutputs(
        spark, "effects_model_roundtrip", out_dir, inputs, penalty=penalty
    )
    saved_model = outputs.model(
        "model", EffectsModel, lambda: fit_effects(tables.ratings(), penalty)
    )
    basis = label_sides(F.isnotnull("b_u"), F.isnotnull("b_i"))
    predictions = saved_model.predict(tables.requests(), cold_start="zero")
    return predictions.select(
        "request_id", F.coalesce(basis, F.lit("none")).alias("basis"), "pred"
    )


def compute_factor_dot_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dot product of the stored user and movie factors for each request."""
    return _with_factor_dot_product(Tables(spark, data_dir)).select("request_id", "dot")


def predict_hybrid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score requests with newly fitted effects plus stored factors; `status` explains failures."""
    tables = Tables(spark, data_dir)
    model, requests = run_concurrently(
        spark,
        lambda: fit_effects(tables.ratings()),
        lambda: _with_factor_dot_product(tables),
    )
    status = (
        F.when(~has_ids(), "no_id")
        .when(F.isnull("pred"), "no_effect")
        .when(F.isnull("dot"), "no_vector")
        .otherwise("ok")
    )
    pred = clamp(F.col("pred") + F.col("dot"))
    return model.predict(requests).select(
        "request_id", status.alias("status"), pred.alias("pred")
    )


def clamp_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clamp logged predictions to the rating scale, returning null for missing predictions."""
    raw_pred = F.col("predicted")
    prediction_log = Tables(spark, data_dir).read("prediction_log")
    return prediction_log.select(
        "prediction_id",
        clamp(raw_pred).alias("pred"),
        clamp_outcome(raw_pred).alias("outcome"),
    )


def compute_rmse_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE per logged model; missing predictions make `rmse` null, not understated."""
    labelled = Tables(spark, data_dir).read("prediction_log").filter(is_valid_rating())
    totals = labelled.groupBy("model_name").agg(
        *error_totals(F.col("predicted"), F.col("rating"))
    )
    rmse_cols = {"rmse": strict_rmse(), "rmse_scored": scored_rmse()}
    return totals.withColumns(rmse_cols).drop("squared_error")


def compare_cold_start_strategies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the effects model under each cold-start strategy for unseen users and movies."""
    tables = Tables(spark, data_dir)
    return score_cold_start_policies(fit_effects(tables.ratings()), tables.probe())


def _with_factor_dot_product(tables: Tables) -> DataFrame:
    """Return the requests with `dot`, which is null unless user and movie have valid vectors."""
    users, movies = run_concurrently(
        tables.spark,
        lambda: measure_size(tables.vectors("user").withColumnRenamed("features", "p")),
        lambda: measure_size(
            tables.vectors("movie").withColumnRenamed("features", "q")
        ),
    )
    joined = lookup(lookup(tables.requests(), users, "user_id"), movies, "movie_id")
    return (
        cast_vectors_to_double(joined, "p", "q")
        .withColumn("dot", dot("p", "q"))
        .drop("p", "q")
    )
