"""Jobs that sample, repair and audit holdout sets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingloom.operators import splitting
from ratingloom.operators.lookup import with_catalogue
from ratingloom.operators.profiling import invalid_rows
from ratingloom.operators.sampling import (
    HOLDOUT_FRACTION,
    SEED,
    mark_sample,
    quartile_strata,
)
from ratingloom.session import run_concurrently
from ratingloom.sources.outputs import JobOutputs
from ratingloom.sources.tables import Tables, literal_table


def compute_rating_strata(
    spark: SparkSession, data_dir: str, share: float = HOLDOUT_FRACTION
) -> DataFrame:
    """Return the rating quartiles used as sampling strata, with their row counts and quotas."""
    strata = quartile_strata(Tables(spark, data_dir).ratings())
    rows = [(*stratum, stratum.quota(share)) for stratum in strata]
    return literal_table(
        spark, rows, "stratum int, lo double, hi double, n bigint, quota bigint"
    )


def stratified_sample(
    spark: SparkSession,
    data_dir: str,
    share: float = HOLDOUT_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Flag a reproducible random sample with an exact fraction of each rating quartile."""
    return mark_sample(Tables(spark, data_dir).ratings(), share, seed)


def holdout_split(
    spark: SparkSession,
    data_dir: str,
    share: float = HOLDOUT_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Split ratings into train and holdout sets, with every holdout user and movie in train."""
    return splitting.split_two_ways(Tables(spark, data_dir).ratings(), share, seed)


def three_way_split(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    share: float = HOLDOUT_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Write train, test and validation sets with titles and genres; quarantine invalid ratings."""
    tables = Tables(spark, data_dir)
    input_paths = tables.paths("ratings", "movies")
    outputs = JobOutputs(
        spark, "three_way_split", out_dir, input_paths, share=share, seed=seed
    )
    splits_df, _ = run_concurrently(
        spark,
        lambda: stage_splits(
            outputs, tables.ratings(), tables.read("movies"), share, seed
        ),
        lambda: outputs.stage(
            "quarantine", lambda: invalid_rows(tables.read("ratings"))
        ),
    )
    return splits_df


def filter_known_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probe ratings whose user and movie both appear in the training set."""
    tables = Tables(spark, data_dir)
    flagged_df = splitting.mark_unseen(tables.ratings(), tables.probe())
    return flagged_df.filter("unseen IS NULL").drop("unseen")


def find_cold_start_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cold-start probe ratings with titles, flagging which ids are unseen in training."""
    tables = Tables(spark, data_dir)
    cold_start_df = splitting.mark_unseen(tables.ratings(), tables.probe()).filter(
        "unseen IS NOT NULL"
    )
    enriched_df = with_catalogue(cold_start_df, tables.read("movies"))
    return enriched_df.select(*enriched_df.drop("unseen").columns, "unseen")


def repair_given_split(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Move probe ratings with an unseen user or movie into training, and write both sets."""
    tables = Tables(spark, data_dir)
    input_paths = tables.paths("ratings", "probe_ratings")
    outputs = JobOutputs(spark, "repair_given_split", out_dir, input_paths)
    train_table = outputs.table("train")
    _, flagged_df = run_concurrently(
        spark,
        lambda: outputs.stage(
            train_table, lambda: tables.ratings().withColumn("moved", F.lit(False))
        ),
        lambda: splitting.mark_unseen(tables.ratings(), tables.probe()),
    )
    probe_df = flagged_df.withColumn("moved", F.isnotnull("unseen")).drop("unseen")
    _, holdout_df = run_concurrently(
        spark,
        lambda: train_table.append(probe_df.filter("moved"), "moved"),
        lambda: outputs.stage("holdout", lambda: probe_df.filter("NOT moved")),
    )
    return splitting.flag_holdout(train_table.read(), holdout_df).selectExpr(
        "* EXCEPT (moved, held)", "if(held, 'holdout', 'train') AS split", "moved"
    )


def audit_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the probe set against the training set for unseen ids, data leakage and mean shift."""
    tables = Tables(spark, data_dir)
    return splitting.audit_holdout(tables.ratings(), tables.probe())


def stage_splits(
    outputs: JobOutputs,
    ratings_df: DataFrame,
    movies_df: DataFrame,
    share: float,
    seed: int,
) -> DataFrame:
    """Write the three splits as partitions of one table and validate the output."""
    splits_df = outputs.stage(
        "splits",
        lambda: with_catalogue(
            splitting.split_three_ways(ratings_df, share, seed), movies_df
        ),
        partition_by=["split"],
    )
    splitting.require_known_ids(splits_df)
    return splits_df.selectExpr(
        "* EXCEPT (drawn_first, drawn_second, split)",
        "drawn_first",
        "drawn_second",
        "split",
    )
