"""Jobs that train, save and evaluate the hybrid model of effects and residual factors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingloom.functions.metrics import base_and_model_errors
from ratingloom.models.effects import EffectsModel, fit_effects
from ratingloom.models.factorization import USER_L2, FactorSettings, refit_users
from ratingloom.models.hybrid import HybridModel, fit_hybrid
from ratingloom.operators.sampling import HOLDOUT_FRACTION, SEED
from ratingloom.operators.sizing import materialize, measure_size
from ratingloom.operators.splitting import read_split, split_two_ways
from ratingloom.session import run_concurrently
from ratingloom.sources.outputs import JobOutputs
from ratingloom.sources.tables import Tables

HYBRID_STEP = 5
FINAL_STEP = 6


def factorize_residuals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = SEED,
    settings: FactorSettings = FactorSettings(),
) -> DataFrame:
    """Fit user and movie factors to the residuals of the effects model and write them."""
    tables = Tables(spark, data_dir)
    inputs = tables.paths("ratings")
    outputs = JobOutputs(
        spark, "factorize_residuals", out_dir, inputs, fit=(settings, seed)
    )
    return stage_model(
        outputs, "model", tables.ratings(), settings, seed
    ).factors_by_side()


def hybrid_model_evaluation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = SEED,
    settings: FactorSettings = FactorSettings(),
) -> DataFrame:
    """Train and save the hybrid model, predict the probe ratings and record the RMSE."""
    tables = Tables(spark, data_dir)
    inputs = tables.paths("ratings", "probe_ratings")
    outputs = JobOutputs(
        spark, "hybrid_model_evaluation", out_dir, inputs, fit=(settings, seed)
    )
    train, probe = tables.ratings(), tables.probe()
    _, predictions = stage_hybrid(outputs, "hybrid", train, probe, settings, seed)
    outputs.add_results("hybrid", lambda: score_hybrid(predictions, HYBRID_STEP))
    return predictions


def final_validation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    share: float = HOLDOUT_FRACTION,
    seed: int = SEED,
    settings: FactorSettings = FactorSettings(),
) -> DataFrame:
    """Hold out a validation set, fit the hybrid model on the rest and evaluate it once."""
    tables = Tables(spark, data_dir)
    inputs = tables.paths("ratings")
    outputs = JobOutputs(
        spark, "final_validation", out_dir, inputs, fit=(share, settings, seed)
    )

    def build_splits() -> DataFrame:
        split_df = split_two_ways(tables.ratings(), share, seed, "validation")
        return split_df.drop("drawn").replace("train", "dev", ["split"])

    splits = outputs.stage("splits", build_splits, partition_by=["split"])
    dev, validation = (read_split(splits, name) for name in ("dev", "validation"))
    model, predictions = stage_hybrid(outputs, "final", dev, validation, settings, seed)
    outputs.add_results("final", lambda: score_hybrid(predictions, FINAL_STEP))
    n_dev = F.lit(model.n_ratings).cast("long")
    return outputs.results().select(
        (n_dev + F.col("n")).alias("n_ratings"),
        n_dev.alias("n_dev"),
        F.col("n").alias("n_validation"),
        "base_rmse",
        "rmse",
    )


def hybrid_model_roundtrip(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = SEED,
    settings: FactorSettings = FactorSettings(),
) -> DataFrame:
    """Train and save the hybrid model, and score requests with the fitted and reloaded models."""
    tables = Tables(spark, data_dir)
    inputs = tables.paths("ratings")
    outputs = JobOutputs(
        spark, "hybrid_model_roundtrip", out_dir, inputs, fit=(settings, seed)
    )
    fitted_model = fit_hybrid(tables.ratings(), settings, seed)
    scored, _ = run_concurrently(
        spark,
        lambda: materialize(fitted_model.predict(tables.requests())).df,
        lambda: fitted_model.save(outputs.path("model"), outputs.run_id),
    )
    loaded_model = HybridModel.load(spark, outputs.path("model"))
    predictions = loaded_model.predict(
        scored.drop("base").withColumnRenamed("pred", "pred_fresh")
    )
    return predictions.selectExpr(
        "request_id", "base", "pred_fresh AS pred", "pred AS pred_loaded"
    )


def refit_user_factors(
    spark: SparkSession, data_dir: str, user_l2: float = USER_L2
) -> DataFrame:
    """Refit the factors of every user with ratings, holding the stored movie factors fixed."""
    tables = Tables(spark, data_dir)
    effects, movie_factors = run_concurrently(
        spark,
        lambda: fit_effects(tables.ratings()),
        lambda: measure_size(tables.vectors("movie")),
    )
    return refit_users(tables.ratings(), effects, movie_factors, user_l2)


def stage_model(
    outputs: JobOutputs,
    name: str,
    train: DataFrame,
    settings: FactorSettings,
    seed: int,
    effects: EffectsModel | None = None,
) -> HybridModel:
    """Train and save a hybrid model unless this run already has, and return the saved model."""
    return outputs.model(
        name, HybridModel, lambda: fit_hybrid(train, settings, seed, effects)
    )


def stage_hybrid(
    outputs: JobOutputs,
    name: str,
    train: DataFrame,
    holdout: DataFrame,
    settings: FactorSettings,
    seed: int,
    effects: EffectsModel | None = None,
) -> tuple[HybridModel, DataFrame]:
    """Write a hybrid model and its holdout predictions, dropping cold-start rows."""
    model = stage_model(outputs, f"{name}_model", train, settings, seed, effects)
    return model, outputs.stage(
        f"{name}_predictions", lambda: model.predict(holdout, "drop")
    )


def score_hybrid(predictions: DataFrame, step: int) -> DataFrame:
    """Return a hybrid model's metrics row, including the `base_rmse` of its effects alone."""
    label_columns = F.lit(step).alias("step"), F.lit("hybrid").alias("method")
    return predictions.select(*label_columns, *base_and_model_errors())
