"""Monitor served models and incoming ratings to detect when retraining is needed.

These jobs use no watermark because late rows are never dropped; they update their day's totals.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingloom.functions.metrics import error_totals, scored_rmse
from ratingloom.functions.ratings import is_valid, is_valid_rating
from ratingloom.operators.changes import RATE
from ratingloom.operators.lookup import lookup, prune_lookup_table
from ratingloom.operators.sides import group_by_side, materialize_sides
from ratingloom.streaming.sink import ROCKSDB_STATE_CONF, StreamJob, computed_once

WINDOW_DAYS = 7
LATENESS_THRESHOLD = "INTERVAL 1 HOUR"


class RmseMonitor(StreamJob):
    """Tracks each logged model's RMSE over sliding windows that start at every UTC midnight.

    The state is one row per model and day. Daily totals are rolled up into windows at write time,
    so each prediction is aggregated once rather than once per window.
    """

    schema = "model_name string, window_start date, n bigint, n_missing bigint, rmse_scored double"
    output_mode = "complete"

    def __init__(
        self, spark: SparkSession, folder: str, window_days: int = WINDOW_DAYS
    ):
        super().__init__(spark, folder)
        self.window_days = window_days

    def transform(self, stream: DataFrame) -> DataFrame:
        daily_groups = stream.filter(is_valid_rating()).groupBy(
            "model_name", F.to_date("served_at").alias("day")
        )
        return daily_groups.agg(*error_totals(F.col("predicted"), F.col("rating")))

    def write(self, batch: DataFrame, label: str) -> None:
        window_starts = F.explode(
            F.sequence(F.date_sub("day", self.window_days - 1), F.col("day"))
        )
        window_metrics = (
            batch.withColumn("window_start", window_starts)
            .groupBy("model_name", "window_start")
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in ("n", "n_missing", "squared_error")
                )
            )
            .withColumn("rmse_scored", scored_rmse())
        )
        self.table.replace(window_metrics.drop("squared_error"), label)


class DailyProfile(StreamJob):
    """Profiles 'rate' events per UTC day and counts those whose user or movie is not in `train`.

    Each event expands into three per-day keys: its event, user and movie IDs. The keys are
    deduplicated in RocksDB, and each batch adds its new keys to the daily counts. State entries
    stay the same size regardless of traffic, and hot keys are pre-aggregated before the shuffle.
    """

    schema = (
        "event_day date, n_ratings bigint, n_users bigint, n_movies bigint, total double,"
        " n_unseen bigint, n_late bigint"
    )
    output_mode = "update"
    settings = ROCKSDB_STATE_CONF

    def __init__(self, spark: SparkSession, folder: str, train: DataFrame):
        super().__init__(spark, folder)
        self.known = materialize_sides(group_by_side(train, F.lit(True).alias("known")))

    def transform(self, stream: DataFrame) -> DataFrame:
        daily_keys = stream.filter(
            is_valid() & (F.col("event_kind") == RATE)
        ).selectExpr(
            "*",
            "date(event_time) AS event_day",
            f"received_at > event_time + {LATENESS_THRESHOLD} AS late",
            "current_timestamp() AS batch_time",
            "stack(3, 'event', event_id, 'user', user_id, 'movie', movie_id) AS (fact, id)",
        )
        attribute_aggs = [
            F.max(name).alias(name)
            for name in ("user_id", "movie_id", "rating", "late")
        ]
        # A retried batch keeps its timestamp, so a key is new if it has only one batch timestamp.
        is_new = (F.min("batch_time") == F.max("batch_time")).alias("is_new")
        return daily_keys.groupBy("event_day", "fact", "id").agg(
            is_new, *attribute_aggs
        )

    def write(self, batch: DataFrame, label: str) -> None:
        with computed_once(batch):
            self.table.replace(self._days_after(batch), label)

    def _days_after(self, batch: DataFrame) -> DataFrame:
        new_keys = batch.filter("is_new")
        for side, known_ids in self.known.items():
            pruned_ids = prune_lookup_table(known_ids, batch, f"{side}_id")
            new_keys = lookup(new_keys, pruned_ids, f"{side}_id").withColumnRenamed(
                "known", f"known_{side}"
            )
        increments = new_keys.selectExpr(
            "event_day",
            "bigint(fact = 'event') AS n_ratings",
            "bigint(fact = 'user') AS n_users",
            "bigint(fact = 'movie') AS n_movies",
            "if(fact = 'event', rating, 0) AS total",
            "bigint(fact = 'event' AND (known_user AND known_movie) IS NULL) AS n_unseen",
            "bigint(fact = 'event' AND late) AS n_late",
        )
        sums = [F.sum(name).alias(name) for name in increments.columns[1:]]
        return increments.unionByName(self.table.read()).groupBy("event_day").agg(*sums)

    def read(self) -> DataFrame:
        daily_stats = self.table.read().withColumn("total", F.expr("total / n_ratings"))
        return daily_stats.withColumnRenamed("total", "mean_rating")
