"""Jobs that quantify the uncertainty of effects, predictions and differences between models."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingloom.functions.ratings import USER_MOVIE_KEY
from ratingloom.models import conformal, uncertainty
from ratingloom.models.effects import PENALTY
from ratingloom.models.evaluation import FIVE_METHODS, five_predictions
from ratingloom.models.factorization import FactorSettings
from ratingloom.operators import bootstrap
from ratingloom.operators.discoveries import FALSE_DISCOVERY_RATE, with_significance
from ratingloom.operators.sampling import SEED
from ratingloom.operators.sides import SIDES
from ratingloom.plans.factorization import stage_hybrid, stage_model
from ratingloom.plans.regularization import stage_joint_model, stage_regularized_model
from ratingloom.session import run_concurrently
from ratingloom.sources.files import scratch_scope
from ratingloom.sources.outputs import JobOutputs
from ratingloom.sources.tables import Tables, union_all


def effect_standard_errors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    penalty: float = PENALTY,
    precision: float = uncertainty.PRECISION,
    seed: int = SEED,
) -> DataFrame:
    """Estimate each jointly fitted effect's standard error, accounting for all other effects."""
    tables = Tables(spark, data_dir)
    inputs = tables.paths("ratings")
    fit_params = (penalty, precision, seed)
    outputs = JobOutputs(
        spark, "effect_standard_errors", out_dir, inputs, fit=fit_params
    )
    ratings = tables.ratings()
    with scratch_scope(spark):
        model = stage_joint_model(outputs, ratings, penalty)
        return outputs.stage(
            "standard_errors",
            lambda: uncertainty.standard_errors(ratings, model, precision, seed),
        )


def credible_effects(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    fdr: float = FALSE_DISCOVERY_RATE,
    penalty: float = PENALTY,
    seed: int = SEED,
) -> DataFrame:
    """Identify the movies and users whose effects are significantly above or below average.

    On each side, the false discovery rate is controlled at about `fdr`; non-significant ids are
    labeled 'unclear'. Reuses the output of `effect_standard_errors` in the same `out_dir`.
    """
    effects = effect_standard_errors(spark, data_dir, out_dir, penalty, seed=seed)
    z_score = F.try_divide("effect", "std_error")
    return union_all(
        with_significance(effects.filter(F.col("side") == side), z_score, fdr)
        for side in SIDES
    )


def prediction_intervals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    coverage: float = conformal.COVERAGE,
    seed: int = SEED,
    settings: FactorSettings = FactorSettings(),
) -> DataFrame:
    """Return a predicted rating and a conformal prediction interval for every request.

    A random half of the probe pairs calibrates the hybrid model's `margins`. The `coverage` table
    reports empirical coverage on the other half, grouped by user and movie support.
    """
    tables = Tables(spark, data_dir)
    inputs = tables.paths("ratings", "probe_ratings", "score_requests")
    fit_params = coverage, settings, seed
    outputs = JobOutputs(spark, "prediction_intervals", out_dir, inputs, fit=fit_params)
    is_calibration = F.xxhash64(F.lit(seed), *USER_MOVIE_KEY) < 0
    calibration, test = (
        tables.probe().filter(cond) for cond in (is_calibration, ~is_calibration)
    )
    with scratch_scope(spark):
        model = stage_model(outputs, "model", tables.ratings(), settings, seed)
        margins = outputs.stage(
            "margins", lambda: conformal.calibrate(model, calibration, coverage)
        )
        predict = partial(conformal.predict_intervals, model, margins)
        outputs.stage("coverage", lambda: conformal.coverage_by_class(predict(test)))
        return outputs.stage("intervals", lambda: predict(tables.requests()))


def model_difference_intervals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_replicates: int = bootstrap.N_REPLICATES,
    confidence: float = bootstrap.CONFIDENCE,
    seed: int = SEED,
    settings: FactorSettings = FactorSettings(),
) -> DataFrame:
    """Bootstrap confidence intervals for the differences in probe RMSE between the five models."""
    tables = Tables(spark, data_dir)
    inputs = tables.paths("ratings", "probe_ratings")
    fit_params = (n_replicates, settings, seed)
    outputs = JobOutputs(
        spark, "model_difference_intervals", out_dir, inputs, fit=fit_params
    )
    (hybrid, scored), (regularized, _) = run_concurrently(
        spark,
        lambda: stage_hybrid(
            outputs, "hybrid", tables.ratings(), tables.probe(), settings, seed
        ),
        lambda: stage_regularized_model(outputs, tables.ratings()),
    )
    predictions = outputs.stage(
        "predictions", lambda: five_predictions(hybrid, regularized, scored)
    )
    replicates = outputs.stage(
        "replicate_errors",
        lambda: bootstrap.replicate_errors(
            predictions, FIVE_METHODS, n_replicates, seed
        ),
    )
    return bootstrap.gain_intervals(replicates, FIVE_METHODS, confidence)
