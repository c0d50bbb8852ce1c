"""End-to-end study pipeline, from raw text to a table comparing all models by RMSE."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingloom.models.effects import EffectsModel, MovieTotals, fit_effects
from ratingloom.models.evaluation import score_baselines
from ratingloom.models.factorization import FactorSettings
from ratingloom.operators.profiling import matrix_profile
from ratingloom.operators.sampling import HOLDOUT_FRACTION, SEED
from ratingloom.operators.splitting import read_split
from ratingloom.plans.effects import best_and_worst
from ratingloom.plans.factorization import (
    FINAL_STEP,
    HYBRID_STEP,
    score_hybrid,
    stage_hybrid,
)
from ratingloom.plans.loading import ArchiveFiles, restore_archive, stage_archive
from ratingloom.plans.regularization import score_regularized, stage_regularized_model
from ratingloom.plans.splitting import stage_splits
from ratingloom.session import run_concurrently
from ratingloom.sources.outputs import JobOutputs
from ratingloom.sources.tables import Tables


def run_full_rating_study(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = SEED,
    settings: FactorSettings = FactorSettings(),
) -> DataFrame:
    """Run the full study on the archive restored from the raw line tables."""
    return _run_archive_study(
        spark, restore_archive(spark, data_dir, out_dir), out_dir, settings, seed
    )


def study_archive_files(
    spark: SparkSession,
    ratings_path: str,
    movies_path: str,
    out_dir: str | None = None,
    seed: int = SEED,
    settings: FactorSettings = FactorSettings(),
) -> DataFrame:
    """Run the full study on raw rating and catalogue text files."""
    return _run_archive_study(
        spark, ArchiveFiles(ratings_path, movies_path), out_dir, settings, seed
    )


def model_comparison(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = SEED,
    settings: FactorSettings = FactorSettings(),
) -> DataFrame:
    """Run the study on the typed ratings table, skipping raw text ingestion."""
    tables = Tables(spark, data_dir)
    input_paths = tables.paths("ratings", "movies")
    outputs = JobOutputs(
        spark, "model_comparison", out_dir, input_paths, fit=(settings, seed)
    )
    return stage_study(outputs, tables.ratings(), tables.read("movies"), settings, seed)


def _run_archive_study(
    spark: SparkSession,
    files: ArchiveFiles,
    out_dir: str | None,
    settings: FactorSettings,
    seed: int,
) -> DataFrame:
    outputs = JobOutputs(spark, "study", out_dir, files.paths, fit=(settings, seed))
    return stage_study(
        outputs, *stage_archive(outputs, files, titled=False), settings, seed
    )


def stage_study(
    outputs: JobOutputs,
    ratings_df: DataFrame,
    movies_df: DataFrame,
    settings: FactorSettings,
    seed: int,
) -> DataFrame:
    """Split valid ratings, fit and evaluate all models, and return the six result rows.

    Five models are fitted on the training split and compared on the test split. The last model is
    then refitted on both and evaluated once on the validation split, which is never used to fit.
    Every stage is written to storage, so a rerun skips completed stages.
    """
    splits_df = stage_splits(outputs, ratings_df, movies_df, HOLDOUT_FRACTION, seed)
    train_df, test_df, validation_df = (
        read_split(splits_df, name) for name in ("train", "test", "validation")
    )
    effects_model = outputs.model(
        "effects_model", EffectsModel, lambda: fit_effects(train_df)
    )

    def record_metrics(name: str, eval_set: str, metrics_df: DataFrame) -> None:
        results_df = metrics_df.select(
            "step", "method", F.lit(eval_set).alias("eval_set"), "n", "rmse"
        )
        outputs.add_results(name, lambda: results_df)

    def profile_and_evaluate_baselines() -> None:
        outputs.stage("profile", lambda: matrix_profile(train_df))
        outputs.stage(
            "extreme_movies", lambda: best_and_worst(effects_model.movies.df, movies_df)
        )
        record_metrics("baselines", "test", score_baselines(effects_model, test_df))

    def evaluate_regularized() -> None:
        model, _ = stage_regularized_model(
            outputs, train_df, totals=effects_model.totals
        )
        record_metrics("regularized", "test", score_regularized(model, test_df))

    def evaluate_hybrid() -> None:
        _, predictions_df = stage_hybrid(
            outputs, "hybrid", train_df, test_df, settings, seed, effects_model
        )
        record_metrics("hybrid", "test", score_hybrid(predictions_df, HYBRID_STEP))

    def evaluate_final() -> None:
        dev_df = read_split(splits_df, "train", "test")
        refitted_model = fit_effects(
            dev_df, totals=MovieTotals.of(test_df, earlier=effects_model.movies.df)
        )
        _, predictions_df = stage_hybrid(
            outputs, "final", dev_df, validation_df, settings, seed, refitted_model
        )
        record_metrics("final", "validation", score_hybrid(predictions_df, FINAL_STEP))

    run_concurrently(
        outputs.spark,
        evaluate_final,
        evaluate_hybrid,
        evaluate_regularized,
        profile_and_evaluate_baselines,
    )
    return outputs.results().orderBy("step")
