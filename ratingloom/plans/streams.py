"""Jobs that replay a stored table through a streaming job and return its output table.

A table stored as a directory is an incremental source: a rerun with the same `out_dir` reads only
new files. A single-file table is replayed from the start if it has changed, as is any stream whose
static tables have changed.
"""

from pyspark.sql import DataFrame, SparkSession

from ratingloom.models.effects import EffectsModel, fit_effects
from ratingloom.session import run_concurrently
from ratingloom.sources import replay
from ratingloom.sources.outputs import JobOutputs
from ratingloom.sources.replay import MIN_BATCHES
from ratingloom.sources.tables import Tables
from ratingloom.streaming.ingest import CurrentRatings, RatingIngest
from ratingloom.streaming.monitoring import DailyProfile, RmseMonitor
from ratingloom.streaming.serving import LiveMovieEffects, RequestScorer


def stream_ingest_ratings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_batches: int = MIN_BATCHES,
) -> DataFrame:
    """Ingest incoming rating files, writing each line exactly once to a typed table or quarantine."""
    tables = Tables(spark, data_dir)
    outputs = _get_stream_outputs(
        tables, "stream_ingest_ratings", out_dir, "rating_lines"
    )
    lines_df = replay.stream_rating_lines(outputs, tables, n_batches)
    return RatingIngest(spark, get_stream_folder(outputs)).catch_up(lines_df)


def ingest_rating_files(
    spark: SparkSession,
    input_dir: str,
    out_dir: str,
    max_files: int = replay.MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Ingest the rating text files added to `input_dir` since the last run."""
    return RatingIngest(spark, out_dir).catch_up(
        replay.stream_lines(spark, input_dir, max_files)
    )


def stream_movie_effects(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_batches: int = MIN_BATCHES,
) -> DataFrame:
    """Update the global mean and the raw and regularized movie effects from a rating stream."""
    tables = Tables(spark, data_dir)
    outputs = _get_stream_outputs(tables, "stream_movie_effects", out_dir, "ratings")
    ratings_df = replay.stream_table(outputs, tables, "ratings", n_batches)
    return LiveMovieEffects(spark, get_stream_folder(outputs)).catch_up(ratings_df)


def stream_current_ratings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_batches: int = MIN_BATCHES,
) -> DataFrame:
    """Track the latest rating per user-movie pair, handling late data, duplicates and retractions."""
    tables = Tables(spark, data_dir)
    outputs = _get_stream_outputs(
        tables, "stream_current_ratings", out_dir, "rating_events"
    )
    events_df = replay.stream_table(outputs, tables, "rating_events", n_batches)
    return CurrentRatings(spark, get_stream_folder(outputs)).catch_up(events_df)


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_batches: int = MIN_BATCHES,
) -> DataFrame:
    """Score each request in a stream exactly once, using a saved effects model."""
    tables = Tables(spark, data_dir)
    static_tables = ("ratings", "movies")
    outputs = _get_stream_outputs(
        tables, "stream_score_requests", out_dir, "score_requests", *static_tables
    )
    model, requests_df = run_concurrently(
        spark,
        lambda: outputs.model(
            "model", EffectsModel, lambda: fit_effects(tables.ratings())
        ),
        lambda: replay.stream_table(outputs, tables, "score_requests", n_batches),
    )
    job = RequestScorer(spark, get_stream_folder(outputs), model, tables.read("movies"))
    return job.catch_up(requests_df)


def stream_rmse_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_batches: int = MIN_BATCHES,
) -> DataFrame:
    """Monitor each serving model's RMSE over sliding seven-day windows."""
    tables = Tables(spark, data_dir)
    outputs = _get_stream_outputs(
        tables, "stream_rmse_monitor", out_dir, "prediction_log"
    )
    prediction_log_df = replay.stream_table(
        outputs, tables, "prediction_log", n_batches
    )
    return RmseMonitor(spark, get_stream_folder(outputs)).catch_up(prediction_log_df)


def stream_daily_profile(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_batches: int = MIN_BATCHES,
) -> DataFrame:
    """Profile incoming ratings per day, and count those with a user or movie unseen in training."""
    tables = Tables(spark, data_dir)
    outputs = _get_stream_outputs(
        tables, "stream_daily_profile", out_dir, "rating_events", "ratings"
    )
    job, events_df = run_concurrently(
        spark,
        lambda: DailyProfile(spark, get_stream_folder(outputs), tables.ratings()),
        lambda: replay.stream_table(outputs, tables, "rating_events", n_batches),
    )
    return job.catch_up(events_df)


def get_stream_folder(outputs: JobOutputs) -> str:
    """Return the directory for a stream's checkpoint and output tables."""
    return outputs.path(f"stream-{outputs.run_id}")


def _get_stream_outputs(
    tables: Tables,
    job_name: str,
    out_dir: str | None,
    source_table: str,
    *static_tables: str,
) -> JobOutputs:
    """Return a stream's outputs, with a run id that is stable as `source_table` gains files."""
    fingerprint_tables = (
        static_tables
        if replay.is_folder_table(tables, source_table)
        else (source_table, *static_tables)
    )
    return JobOutputs(
        tables.spark,
        job_name,
        out_dir,
        tables.paths(*fingerprint_tables),
        feed=tables.path(source_table),
    )
