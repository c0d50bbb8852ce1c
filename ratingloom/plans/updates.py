"""Jobs that incrementally update stored ratings and models."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingloom.functions.ratings import RATING_COLUMNS
from ratingloom.models.refresh import RefreshableModel
from ratingloom.operators import changes
from ratingloom.operators.skew import UserCounts
from ratingloom.session import run_concurrently
from ratingloom.sources.files import compute_content_hash, new_folder_path
from ratingloom.sources.outputs import JobOutputs
from ratingloom.sources.replay import MIN_BATCHES, iter_table_batches
from ratingloom.sources.tables import SCHEMAS, Tables

# Keep the latest stored rating per user-movie pair, breaking ties by highest rating.
RECENCY_ORDER = ["ts", "rating"]
# Stored rows have a null event id, which sorts first, so any event in the same second overrides them.
MERGE_ORDER = ["ts", "event_id"]
MERGE_SCHEMA = f"{SCHEMAS['ratings']}, event_id bigint, retracted boolean"


def get_latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to the latest rating per user-movie pair, as required for a rating matrix."""
    ratings_df = Tables(spark, data_dir).ratings()
    return changes.latest_per_pair(ratings_df, RECENCY_ORDER, F.count("*").alias("n"))


def merge_rating_events(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_batches: int = MIN_BATCHES,
) -> DataFrame:
    """Merge inserts, updates and retractions into the current ratings table in batches."""
    tables = Tables(spark, data_dir)
    input_paths = tables.paths("ratings", "rating_events")
    outputs = JobOutputs(
        spark, "merge_rating_events", out_dir, input_paths, n_batches=n_batches
    )
    merged_df = stage_merge(outputs, tables, n_batches).read().filter("NOT retracted")
    return merged_df.selectExpr(
        *RATING_COLUMNS, "if(event_id IS NULL, 'stored', 'event') AS origin"
    )


def refresh_effects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update a saved effects model with the probe ratings and return the old and new effects."""
    tables = Tables(spark, data_dir)
    model = RefreshableModel(
        spark, f"{out_dir or new_folder_path(spark, 'refresh_effects')}/effects"
    )
    # Batches are identified by content hash, so a batch redelivered in different files is skipped.
    old_model = model.start(
        tables.ratings(), f"start-{compute_content_hash(tables.ratings())}"
    )
    new_model = model.add(
        tables.probe(), f"batch-{compute_content_hash(tables.probe())}"
    )
    old_effects_df = old_model.by_side().selectExpr(
        "side", "id", "effect AS old_effect"
    )
    comparison_df = new_model.by_side().join(old_effects_df, ["side", "id"], "left")
    return comparison_df.select("side", "id", "n", "old_effect", "effect")


def stage_merge(
    outputs: JobOutputs, tables: Tables, n_batches: int = MIN_BATCHES
) -> changes.PairTable:
    """Write each pair's latest stored rating, upsert valid events and quarantine invalid ones."""
    spark = outputs.spark
    ratings_df = tables.ratings()
    table = changes.PairTable(
        spark, outputs.path("current_ratings"), MERGE_SCHEMA, MERGE_ORDER
    )
    table.take_over()
    deduplicate = partial(changes.latest_per_pair, order=RECENCY_ORDER)
    snapshot_exprs = *RATING_COLUMNS, "bigint(NULL) AS event_id", "false AS retracted"

    def write_initial_snapshot() -> None:
        if not table.has(outputs.run_id):
            # Only high-volume users have enough duplicates of a pair to skew its bucket.
            reduced_df = UserCounts.of(ratings_df).shrink_busy(ratings_df, deduplicate)
            n_rows = tables.read("ratings").count()
            snapshot_df = deduplicate(table.in_buckets(reduced_df, n_rows)).selectExpr(
                *snapshot_exprs
            )
            table.replace(snapshot_df, outputs.run_id, n_rows)

    _, batches, _ = run_concurrently(
        spark,
        write_initial_snapshot,
        lambda: list(iter_table_batches(outputs, tables, "rating_events", n_batches)),
        lambda: outputs.stage(
            "quarantine",
            lambda: changes.get_invalid_events(tables.read("rating_events")),
        ),
    )
    for batch_id, events_df in enumerate(batches):
        changes_df = changes.events_to_changes(events_df).withColumn(
            "ts", changes.epoch_seconds("event_time")
        )
        table.upsert(
            changes_df.select(*RATING_COLUMNS, "event_id", "retracted"),
            f"events-{batch_id}",
        )
    return table
