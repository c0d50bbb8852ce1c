"""Lifecycle jobs for a saved hybrid model: batch scoring, export and retraining."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingloom.functions.ratings import USER_MOVIE_KEY, RATING_COLUMNS, has_ids
from ratingloom.models.factorization import FactorSettings
from ratingloom.models.hybrid import HybridModel
from ratingloom.operators.lookup import lookup
from ratingloom.operators.sampling import SEED
from ratingloom.operators.sides import stack_sides
from ratingloom.operators.sizing import Sized, materialize
from ratingloom.operators.splitting import unrated_pairs
from ratingloom.plans.factorization import HYBRID_STEP, score_hybrid, stage_model
from ratingloom.plans.updates import stage_merge
from ratingloom.session import run_concurrently
from ratingloom.sources import matrix_text
from ratingloom.sources.commits import CommitFolder
from ratingloom.sources.outputs import JobOutputs
from ratingloom.sources.tables import Tables, literal_table

VERSION_SCHEMA = "version string, n_train bigint, n bigint, base_rmse double, rmse double, is_current boolean"


def score_pairs(
    spark: SparkSession, model_dir: str, pairs_path: str, out_dir: str | None = None
) -> DataFrame:
    """Score a Parquet table of `user_id` and `movie_id` pairs using only a saved hybrid model.

    All input rows are preserved. `status` is 'no_id', 'unseen', or 'ok' with `base` and `pred` set.
    """
    (model, version), pairs = _load_model(spark, model_dir), spark.read.parquet(
        pairs_path
    )
    outputs = JobOutputs(spark, "score_pairs", out_dir, [pairs_path], model=version)

    def predict() -> DataFrame:
        input_row = F.struct("*").alias("row")
        predictions = model.predict(
            pairs.drop("status", "base", "pred").select(*USER_MOVIE_KEY, input_row)
        )
        status = (
            F.when(~has_ids(), "no_id").when(F.isnull("base"), "unseen").otherwise("ok")
        )
        return predictions.select("row.*", status.alias("status"), "base", "pred")

    return outputs.stage("predictions", predict)


def score_stored_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = SEED,
    settings: FactorSettings = FactorSettings(),
) -> DataFrame:
    """Train and save a hybrid model, then score the requests and probe pairs in separate runs."""
    tables = Tables(spark, data_dir)
    outputs = _train_if_needed(tables, "score_stored_model", out_dir, settings, seed)

    def score_table(origin: str, table: str, request_id_expr: str) -> DataFrame:
        scored = score_pairs(
            spark, outputs.path("model"), tables.path(table), outputs.path(origin)
        )
        source_exprs = (
            f"'{origin}' AS origin",
            f"bigint({request_id_expr}) AS request_id",
        )
        return scored.selectExpr(
            *source_exprs, *USER_MOVIE_KEY, "status", "base", "pred"
        )

    requests, probe = run_concurrently(
        spark,
        partial(score_table, "request", "score_requests", "request_id"),
        partial(score_table, "probe", "probe_ratings", "NULL"),
    )
    return requests.union(probe)


def export_model(
    spark: SparkSession, model_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export a saved hybrid model's mean, effects and factors as text, then read them back."""
    model, version = _load_model(spark, model_dir)
    outputs = JobOutputs(spark, "export_model", out_dir, [], model=version)

    def publish(name: str, df: DataFrame) -> DataFrame:
        table = matrix_text.text_table(spark, outputs.path(name), df.schema.toDDL())
        return matrix_text.publish_text_table(outputs, table, lambda: df)

    def export_side(side: str, params: Sized, effect_col: str) -> DataFrame:
        key = f"{side}_id"
        effects = publish(
            f"{side}_effects", params.df.selectExpr(key, f"{effect_col} AS effect")
        )
        factors = matrix_text.publish_factors(outputs, side, params.df, model.n_factors)
        return effects.join(factors, key)

    def export_mean() -> float | None:
        mean_df = literal_table(spark, [[model.mean_rating]], "mu double").dropna()
        return publish("mean", mean_df).agg(F.max("mu")).first()[0]

    users, movies, mu = run_concurrently(
        spark,
        partial(export_side, "user", model.users, "b_u"),
        partial(export_side, "movie", model.movies, "b_i"),
        export_mean,
    )
    mean_col = F.lit(mu).cast("double").alias("mu")
    return stack_sides(users, movies).select(
        "side", "id", mean_col, "effect", "features"
    )


def export_trained_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = SEED,
    settings: FactorSettings = FactorSettings(),
) -> DataFrame:
    """Train and save a hybrid model, then export it as text so other tools can score with it."""
    outputs = _train_if_needed(
        Tables(spark, data_dir), "export_trained_model", out_dir, settings, seed
    )
    return export_model(spark, outputs.path("model"), outputs.path("export"))


def retrain_from_feed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = SEED,
    settings: FactorSettings = FactorSettings(),
) -> DataFrame:
    """Merge the rating events, retrain, and promote the new model if its RMSE is no worse.

    Scoring jobs load `current_model`, which is replaced atomically and only after the comparison.
    """
    tables = Tables(spark, data_dir)
    inputs = tables.paths("ratings", "rating_events", "probe_ratings")
    outputs = JobOutputs(
        spark, "retrain_from_feed", out_dir, inputs, fit=(settings, seed)
    )
    merged = stage_merge(outputs, tables)
    serving_folder = CommitFolder(spark, outputs.path("current_model"))
    commits = {"old": merged.current()[0], "new": merged.current()[-1]}

    def read_snapshot(version: str, keys: DataFrame | None = None) -> DataFrame:
        return (
            merged.read(commits[version], keys)
            .filter("NOT retracted")
            .select(*RATING_COLUMNS)
        )

    def train(version: str) -> HybridModel:
        model = stage_model(
            outputs, f"{version}_model", read_snapshot(version), settings, seed
        )
        if version == "old" and not serving_folder.current():
            model.save(serving_folder.path, f"{outputs.run_id}-old")
        return model

    def compare_models() -> DataFrame:
        probe_keys = materialize(tables.probe().select(*USER_MOVIE_KEY).distinct()).df
        train_keys = materialize(
            read_snapshot("old", probe_keys)
            .union(read_snapshot("new", probe_keys))
            .select(*USER_MOVIE_KEY)
        )
        return _compare_versions(models, train_keys.df, tables.probe())

    models = dict(
        zip(
            commits,
            run_concurrently(spark, *(partial(train, version) for version in commits)),
        )
    )
    versions = outputs.stage("versions", compare_models)
    best_version = versions.filter("is_current").first().version
    if not serving_folder.has(label := f"{outputs.run_id}-{best_version}"):
        models[best_version].save(serving_folder.path, label)
    return versions


def _load_model(spark: SparkSession, model_dir: str) -> tuple[HybridModel, str]:
    """Load a complete saved model and the commit marker that identifies its version."""
    model = HybridModel.load_complete(spark, model_dir)
    return model, CommitFolder(spark, model_dir).current()[-1].marker


def _train_if_needed(
    tables: Tables,
    job_name: str,
    out_dir: str | None,
    settings: FactorSettings,
    seed: int,
) -> JobOutputs:
    outputs = JobOutputs(
        tables.spark, job_name, out_dir, tables.paths("ratings"), fit=(settings, seed)
    )
    stage_model(outputs, "model", tables.ratings(), settings, seed)
    return outputs


def _compare_versions(
    models: dict[str, HybridModel], train_keys: DataFrame, probe: DataFrame
) -> DataFrame:
    """Evaluate both versions on the probe rows that both can predict and neither was trained on."""
    holdout = unrated_pairs(probe, train_keys)
    for model in models.values():
        for key, ids in (("user_id", model.users), ("movie_id", model.movies)):
            holdout = lookup(holdout, ids.select(key), key, "left_semi")
    holdout = materialize(holdout).df
    scores = {
        version: score_hybrid(model.predict(holdout), HYBRID_STEP).first()
        for version, model in models.items()
    }
    best_version = (
        "new" if scores["new"].n and scores["new"].rmse <= scores["old"].rmse else "old"
    )
    rows = [
        (
            name,
            models[name].n_ratings,
            score.n,
            score.base_rmse,
            score.rmse,
            name == best_version,
        )
        for name, score in scores.items()
    ]
    return literal_table(probe.sparkSession, rows, VERSION_SCHEMA)
