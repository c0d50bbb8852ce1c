"""Atomic output writes backed by a commit log.

Each write goes to a new subdirectory and becomes visible when a marker appears in `_commits`.
A job that fails midway therefore leaves the last committed state readable, and the marker's label
lets a rerun skip completed work. Nothing is overwritten or deleted. Each output supports only one
writer at a time.
"""

import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from typing import Any, NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ratingloom.session import configured_jointly
from ratingloom.sources.files import list_names, read_json, write_json
from ratingloom.sources.tables import literal_table

log = logging.getLogger(__name__)

REPLACE = "replace"
APPEND = "append"

# A task writes to this many partitions concurrently before falling back to sorting its rows.
CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "4"}


class Commit(NamedTuple):
    """A completed write that either replaces or appends to earlier commits."""

    number: int
    kind: str
    token: str
    label: str

    @property
    def marker(self) -> str:
        """The name of this commit's marker file."""
        return f"{self.number:010d}.{self.kind}.{self.token}.{quote(self.label, safe='')}.json"

    @classmethod
    def from_marker(cls, file_name: str) -> "Commit":
        """Parse a commit from its marker file name."""
        number, kind, token, label = file_name.removesuffix(".json").split(".", 3)
        return cls(int(number), kind, token, unquote(label))


class CommitFolder:
    """A directory of commits, independent of their data format."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._markers = f"{path}/_commits"
        self._names: list[str] = []
        self._present: list[Commit] | None = None

    def take_over(self) -> None:
        """Cache the active commits to avoid repeated listings. Assumes this is the only writer."""
        self._present = None
        self._present = self.current()

    def history(self) -> list[Commit]:
        """Return all commits, oldest first."""
        file_names = list_names(self.spark, self._markers, self._names)
        self._names = [name for name in file_names if name.endswith(".json")]
        return [Commit.from_marker(name) for name in self._names]

    def current(self) -> list[Commit]:
        """Return the active commits: the latest replace and all subsequent appends."""
        if self._present is not None:
            return self._present
        commits = self.history()
        replace_indices = [
            i for i, commit in enumerate(commits) if commit.kind == REPLACE
        ]
        return commits[max(replace_indices, default=0) :]

    def has(self, label: str) -> bool:
        """Return whether an active commit has this label."""
        return any(commit.label == label for commit in self.current())

    def folder(self, commit: Commit) -> str:
        """Return a commit's data directory."""
        return f"{self.path}/{commit.number:010d}-{commit.token}"

    def notes(self, commit: Commit) -> dict[str, Any]:
        """Read the metadata stored in a commit's marker file."""
        return read_json(self.spark, f"{self._markers}/{commit.marker}")

    def commit(
        self, kind: str, label: str, write_fn: Callable[[str], dict[str, Any]]
    ) -> None:
        """Call `write_fn` to write a new directory, then commit it with the returned metadata."""
        active_commits = self.current()
        commit = Commit(
            active_commits[-1].number + 1 if active_commits else 1,
            kind,
            uuid.uuid4().hex[:8],
            label,
        )
        write_json(
            self.spark, self._markers, commit.marker, write_fn(self.folder(commit))
        )
        if self._present is None:
            self._names = [*{*self._names, commit.marker}]
        else:
            self._present = [commit] if kind == REPLACE else [*active_commits, commit]
        log.info("wrote %s", self.folder(commit))


class OutputTable(CommitFolder):
    """A table that can be replaced atomically and appended to exactly once per label.

    If `schema` is provided, reading before the first write returns an empty DataFrame.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ):
        super().__init__(spark, path)
        self._schema = schema
        self._format = file_format
        self._options = options or {}

    def replace(
        self, df: DataFrame, label: str = "", partition_by: Sequence[str] = ()
    ) -> None:
        """Replace the table's contents with `df`. Partitioned tables do not support appends."""
        self.commit(
            REPLACE, label, lambda folder: self._write(df, folder, partition_by)
        )

    def append(self, df: DataFrame, label: str) -> None:
        """Append `df` unless an active commit already has this label."""
        if not self.has(label):
            self.commit(APPEND, label, lambda folder: self._write(df, folder, ()))

    def read(self, commits: Sequence[Commit] | None = None) -> DataFrame:
        """Read the current snapshot or the given commits. Later writes do not affect the result."""
        commits = self.current() if commits is None else commits
        if commits:
            schema = self._schema or StructType.fromJson(
                self.notes(commits[-1])["schema"]
            )
            folders = [self.folder(commit) for commit in commits]
            return self.spark.read.options(**self._options).load(
                folders, self._format, schema
            )
        if self._schema:
            return literal_table(self.spark, [], self._schema)
        raise FileNotFoundError(f"nothing has been written to {self.path}")

    def _write(
        self, df: DataFrame, folder: str, partition_by: Sequence[str]
    ) -> dict[str, Any]:
        writer = df.write.options(**self._options).partitionBy(*partition_by)
        with configured_jointly(
            df.sparkSession, CONCURRENT_WRITER_CONF if partition_by else {}
        ):
            writer.save(folder, self._format)
        return {"schema": df.schema.jsonValue()}
