"""Job output management, with support for resuming interrupted runs."""

import copy
import logging
import uuid
from collections.abc import Callable, Sequence
from threading import Lock
from typing import Any, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingloom.sources.commits import CommitFolder, OutputTable
from ratingloom.sources.files import fingerprint_inputs, new_folder_path

log = logging.getLogger(__name__)

Model = TypeVar("Model")


class JobOutputs:
    """Named outputs under one folder, each labelled with the ID of the run that wrote it.

    The run ID is a fingerprint of the job, its input files and its settings. A rerun skips
    committed outputs; a run with different inputs or settings overwrites them. If no `folder` is
    given, a new one is allocated under the session's shared folder and the run cannot be resumed.
    """

    def __init__(
        self,
        spark: SparkSession,
        job: str,
        folder: str | None,
        input_paths: Sequence[str],
        **settings: Any,
    ):
        self.spark = spark
        self.folder = folder or new_folder_path(spark, job)
        # A new folder has no previous run to compare against, so it needs no fingerprint.
        run_config = (job, sorted(settings.items()))
        self.run_id = (
            fingerprint_inputs(spark, input_paths, run_config)
            if folder
            else uuid.uuid4().hex[:16]
        )
        self._results_lock = Lock()
        log.info("%s: run %s writes to %s", job, self.run_id, self.folder)

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.folder}/{name}"

    def within(self, name: str) -> "JobOutputs":
        """Return a copy scoped to a subfolder, with the same run ID."""
        scoped_outputs = copy.copy(self)
        scoped_outputs.folder = self.path(name)
        return scoped_outputs

    def has(self, name: str) -> bool:
        """Return whether this run has committed the named output."""
        return CommitFolder(self.spark, self.path(name)).has(self.run_id)

    def table(self, name: str, **table_kwargs: Any) -> OutputTable:
        """Return the named output table, passing `table_kwargs` to `OutputTable`."""
        return OutputTable(self.spark, self.path(name), **table_kwargs)

    def stage(
        self,
        output: str | OutputTable,
        build: Callable[[], DataFrame],
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Build and write a table unless this run already committed it, then read it back."""
        table = self.table(output) if isinstance(output, str) else output
        if not table.has(self.run_id):
            table.replace(build(), self.run_id, partition_by)
        return table.read()

    def model(
        self, name: str, model_cls: type[Model], fit: Callable[[], Model]
    ) -> Model:
        """Fit and save a model unless this run already saved it, then load it from storage."""
        if not self.has(name):
            fit().save(self.path(name), self.run_id)
        return model_cls.load(self.spark, self.path(name))

    def add_results(self, name: str, build: Callable[[], DataFrame]) -> None:
        """Append rows to the results table, once per run and name.

        Rows from other runs are kept as history; the current rows have the latest `recorded_at`.
        """
        table = self.table("results")
        label = f"{self.run_id}-{name}"
        with self._results_lock:
            if not table.has(label):
                audit_columns = {
                    "run_id": F.lit(self.run_id),
                    "recorded_at": F.current_timestamp(),
                }
                table.append(build().withColumns(audit_columns), label)

    def results(self) -> DataFrame:
        """Return this run's rows from the results table."""
        run_results = (
            self.table("results").read().filter(F.col("run_id") == self.run_id)
        )
        return run_results.drop("run_id", "recorded_at")
