"""Data preparation jobs that filter ratings to their k-core or store them by user."""

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingloom.models.effects import fit_effects
from ratingloom.models.user_store import UserStore, write_store
from ratingloom.operators.support import MIN_PARTNERS, find_k_core_support
from ratingloom.sources.files import scratch_scope
from ratingloom.sources.outputs import JobOutputs
from ratingloom.sources.tables import Tables, union_all


def well_supported_ratings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    min_movies: int = MIN_PARTNERS,
    min_users: int = MIN_PARTNERS,
) -> DataFrame:
    """Iteratively prune users and movies below minimum support, and label why rows were pruned.

    Writes the k-core as `training`, and all other valid ratings as `set_aside`.
    """
    tables = Tables(spark, data_dir)
    inputs = tables.paths("ratings")
    thresholds = (min_movies, min_users)
    outputs = JobOutputs(
        spark, "well_supported_ratings", out_dir, inputs, minimums=thresholds
    )
    ratings = tables.ratings()
    label_ratings = cache(
        lambda: find_k_core_support(ratings, *thresholds).label(ratings)
    )
    with scratch_scope(spark):
        k_core = outputs.stage(
            "training", lambda: label_ratings().filter("status = 'kept'").drop("status")
        )
        pruned = outputs.stage(
            "set_aside", lambda: label_ratings().filter("status <> 'kept'")
        )
    return k_core.withColumn("status", F.lit("kept")).union(pruned)


def store_ratings_by_user(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ratings and effects to a `store` keyed by user, and report per-user errors."""
    tables = Tables(spark, data_dir)
    inputs = tables.paths("ratings", "probe_ratings")
    outputs = JobOutputs(spark, "store_ratings_by_user", out_dir, inputs)
    if not outputs.has("store"):
        splits = {"train": tables.ratings(), "probe": tables.probe()}
        with scratch_scope(spark):
            write_store(
                outputs.path("store"),
                fit_effects(splits["train"]),
                splits,
                outputs.run_id,
            )
    return report_user_errors(spark, outputs.path("store"))


def report_user_errors(spark: SparkSession, store_dir: str) -> DataFrame:
    """Compute per-user train and probe RMSE from the store alone, without shuffling its ratings."""
    store = UserStore(spark, store_dir)
    slot_errors = union_all(
        store.errors_by_slot(split).withColumn("is_probe", F.lit(split == "probe"))
        for split in ("train", "probe")
    )
    agg_exprs = [
        "sum(if(is_probe, 0, n)) AS n_train",
        "sum(if(is_probe, n, 0)) AS n_probe",
        "sum(if(is_probe, n_scored, 0)) AS n_scored",
        "sum(if(is_probe, 0, squares)) AS train_squares",
        "sum(if(is_probe, squares, 0)) AS probe_squares",
    ]
    user_totals = slot_errors.groupBy("user_id").agg(*map(F.expr, agg_exprs))
    return user_totals.selectExpr(
        *user_totals.columns[:4],
        "sqrt(try_divide(train_squares, n_train)) AS train_rmse",
        "sqrt(try_divide(probe_squares, n_scored)) AS probe_rmse",
    )
