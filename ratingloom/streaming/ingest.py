"""Streaming ingestion of raw rating files and the change feed of rating updates and retractions."""

from pyspark.sql import DataFrame, SparkSession

from ratingloom.operators.changes import PairTable, events_to_changes
from ratingloom.sources.archive import (
    filter_accepted_ratings,
    parse_ratings,
    filter_rejected_ratings,
)
from ratingloom.sources.commits import CommitFolder, OutputTable
from ratingloom.streaming.sink import StreamJob, computed_once


class RatingIngest(StreamJob):
    """Parses (`file_name`, `line_text`) rows into a typed table and quarantines rejected lines."""

    schema = (
        "file_name string, user_id bigint, movie_id bigint, rating double, ts bigint"
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.quarantine = OutputTable(
            spark,
            f"{folder}/quarantine",
            "file_name string, line_text string, status string",
        )

    def outputs(self) -> list[CommitFolder]:
        return [self.quarantine, self.table]

    def transform(self, stream: DataFrame) -> DataFrame:
        return parse_ratings(stream)

    def write(self, batch: DataFrame, label: str) -> None:
        with computed_once(batch):
            self.quarantine.append(filter_rejected_ratings(batch), label)
            self.table.append(filter_accepted_ratings(batch), label)


class CurrentRatings(StreamJob):
    """Upserts the latest event per user-movie pair, breaking ties by highest `event_id`.

    Taking the maximum is order-independent and idempotent, so late and duplicate events need
    neither a watermark nor a state store. The output table is the only state.
    """

    schema = (
        "user_id bigint, movie_id bigint, event_time timestamp_ntz, event_id bigint,"
        " rating double, retracted boolean"
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = PairTable(
            spark, self.table.path, self.schema, ["event_time", "event_id"]
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return events_to_changes(stream)

    def write(self, batch: DataFrame, label: str) -> None:
        self.table.upsert(batch, label)

    def read(self) -> DataFrame:
        return self.table.read().drop("event_time")
