"""Shared streaming job infrastructure: output folder, checkpointing and idempotent batch writes."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ratingloom.session import configured
from ratingloom.sources.commits import CommitFolder, OutputTable
from ratingloom.sources.files import scratch_scope

# Keep state on executor disks instead of the heap, and checkpoint only each batch's changes.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_QUERY_START_LOCK = Lock()


@contextmanager
def computed_once(batch: DataFrame) -> Iterator[None]:
    """Keep a batch cached while several actions read it."""
    batch.persist()
    try:
        yield
    finally:
        batch.unpersist()


class StreamJob(ABC):
    """Base class for jobs that write a stream to an output table under `folder`.

    On restart, Spark retries the unfinished batch with the same batch ID. Every write is labelled
    with that ID, so writes that were already committed are detected and skipped.
    """

    schema: str
    output_mode = "append"
    settings: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.table = OutputTable(spark, f"{folder}/table", self.schema)

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operations."""
        return stream

    @abstractmethod
    def write(self, batch: DataFrame, label: str) -> None:
        """Write one micro-batch of the transformed stream. The write to `table` must come last."""

    def read(self) -> DataFrame:
        """Return the result as of the last committed batch."""
        return self.table.read()

    def outputs(self) -> list[CommitFolder]:
        """Return all outputs the job writes to."""
        return [self.table]

    def start(self, stream: DataFrame, **trigger_kwargs: Any) -> StreamingQuery:
        """Start the streaming query, passing `trigger_kwargs` to `DataStreamWriter.trigger`."""
        for output in self.outputs():
            output.take_over()
        writer = (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._write_once)
            .trigger(**trigger_kwargs)
        )
        # A query copies the session config when it starts.
        with _QUERY_START_LOCK, configured(stream.sparkSession, self.settings):
            return writer.start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run, then stop and return the result."""
        self.start(stream, availableNow=True).awaitTermination()
        return self.read()

    def _write_once(self, batch: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id}"
        if not self.table.has(label):
            with scratch_scope(batch.sparkSession):
                self.write(batch, label)
        else:
            # Spark only commits a batch's state when the batch is consumed, so run a no-op write.
            batch.write.format("noop").mode("append").save()
