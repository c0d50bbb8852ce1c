"""Maintain the latest rating per user-movie pair across inserts, updates and retractions."""

from collections.abc import Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingloom.functions.ratings import USER_MOVIE_KEY, has_ids, is_valid_rating
from ratingloom.operators.sizing import Sized, materialize
from ratingloom.sources.buckets import Bucketing
from ratingloom.sources.commits import APPEND, REPLACE, Commit, CommitFolder
from ratingloom.sources.files import scratch_scope
from ratingloom.sources.tables import literal_table, union_all

RATE = "rate"
RETRACT = "retract"

# Deltas are compacted into the base once they exceed this fraction of its row count.
MAX_DELTA_FRACTION = 0.25


def latest_per_pair(
    rows: DataFrame,
    order: Sequence[str],
    *aggregates: Column,
    keys: Sequence[str] = USER_MOVIE_KEY,
) -> DataFrame:
    """Return the latest row for each pair by `order`, with nulls sorting first.

    Uses an aggregate rather than a window, so duplicates are reduced map-side before the shuffle.
    """
    value_columns = [name for name in rows.columns if name not in (*keys, *order)]
    latest = F.max(F.struct(*order, *value_columns)).alias("latest")
    grouped = rows.groupBy(*keys).agg(latest, *aggregates)
    agg_columns = grouped.columns[len(keys) + 1 :]
    return grouped.select(*keys, "latest.*", *agg_columns).select(
        *rows.columns, *agg_columns
    )


def event_rejection_reason() -> Column:
    """Return an event's rejection reason ('id', 'kind' or 'rating'), or null if it is valid."""
    kind = F.col("event_kind")
    return (
        F.when(~has_ids(), "id")
        .when(kind.isNull() | ~kind.isin(RATE, RETRACT), "kind")
        .when((kind == RATE) & ~is_valid_rating(), "rating")
    )


def get_invalid_events(events: DataFrame) -> DataFrame:
    """Return the distinct invalid events with their rejection `reason`."""
    return (
        events.withColumn("reason", event_rejection_reason())
        .filter("reason IS NOT NULL")
        .distinct()
    )


def events_to_changes(events: DataFrame) -> DataFrame:
    """Convert valid events to change records. Retractions have `retracted` set and a null rating."""
    retracted = F.col("event_kind") == RETRACT
    rating = F.when(~retracted, F.col("rating")).alias("rating")
    return events.filter(event_rejection_reason().isNull()).select(
        *USER_MOVIE_KEY, "event_time", "event_id", rating, retracted.alias("retracted")
    )


def epoch_seconds(time_col: str) -> Column:
    """Convert a timezone-naive UTC timestamp to epoch seconds, regardless of session time zone."""
    return F.expr(
        f"unix_date(date({time_col})) * 86400L"
        f" + hour({time_col}) * 3600 + minute({time_col}) * 60 + second({time_col})"
    )


class _TableSegment(NamedTuple):
    """A base or delta folder of at most `n_rows` rows, one per pair. Only the base is bucketed."""

    name: str
    n_rows: int
    n_buckets: int = 0


class PairTable(CommitFolder):
    """A merge-on-read table that keeps the latest row by `order` for each user-movie pair.

    It consists of a base, bucketed by pair, and a few deltas. An upsert writes its batch as a new
    delta, compacting any deltas that are not much larger, so the delta count stays logarithmic.
    Reads repartition the deltas to match the base's buckets and never shuffle the base. The base is
    rewritten only when the deltas exceed a fraction of it, amortizing that cost over the changes.

    Retractions are kept as tombstones, so a late-arriving older rating cannot restore its pair. The
    contents are therefore independent of how upserts are ordered, batched or replayed.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, order: Sequence[str]
    ):
        super().__init__(spark, path)
        self.schema = schema
        self.order = order

    def replace(self, rows: DataFrame, label: str, n_rows: int) -> None:
        """Overwrite the table with the latest row per pair. `n_rows` is an estimated row count."""
        latest = latest_per_pair(rows, self.order)
        self.commit(
            REPLACE, label, lambda folder: self._write_base(latest, n_rows, folder)
        )

    def in_buckets(self, rows: DataFrame, n_rows: int) -> DataFrame:
        """Repartition rows to match the buckets that `replace` writes, avoiding a second shuffle."""
        return rows.repartition(
            Bucketing.sized(self.spark, USER_MOVIE_KEY, n_rows).n_buckets,
            *USER_MOVIE_KEY,
        )

    def upsert(self, changes: DataFrame, label: str) -> None:
        """Atomically merge a batch of inserts, updates and retractions. Idempotent per label."""
        if not self.has(label):
            with scratch_scope(self.spark):
                latest_changes = materialize(latest_per_pair(changes, self.order))
                self.commit(
                    APPEND, label, lambda folder: self._add(latest_changes, folder)
                )

    def read(
        self, commit: Commit | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest row per pair, including tombstones, optionally as of an earlier commit.

        `among` restricts the result to the given distinct pairs without shuffling the base.
        """
        return self._settled(self._parts(commit), among=among)

    def _parts(self, commit: Commit | None = None) -> list[_TableSegment]:
        """Return the base segment followed by the deltas, largest first."""
        commits = [commit] if commit else self.current()
        return (
            [_TableSegment(*fields) for fields in self.notes(commits[-1])["parts"]]
            if commits
            else []
        )

    def _add(self, latest_changes: Sized, folder: str) -> dict[str, Any]:
        segments = self._parts()
        n_rows = latest_changes.n_rows + sum(segment.n_rows for segment in segments)
        if not segments or n_rows > (1 + MAX_DELTA_FRACTION) * segments[0].n_rows:
            return self._write_base(
                self._settled(segments, latest_changes.df), n_rows, folder
            )
        n_rows = latest_changes.n_rows
        deltas_to_compact = []
        while len(segments) > 1 and segments[-1].n_rows <= 2 * n_rows:
            deltas_to_compact.append(segments.pop())
            n_rows += deltas_to_compact[-1].n_rows
        self._changes(deltas_to_compact, latest_changes.df).write.parquet(folder)
        return {"parts": [*segments, _TableSegment(folder.rpartition("/")[2], n_rows)]}

    def _write_base(self, rows: DataFrame, n_rows: int, folder: str) -> dict[str, Any]:
        bucketing = Bucketing.sized(self.spark, USER_MOVIE_KEY, n_rows)
        bucketing.write(rows, folder)
        n_rows = self.spark.read.schema(self.schema).parquet(folder).count()
        return {
            "parts": [
                _TableSegment(folder.rpartition("/")[2], n_rows, bucketing.n_buckets)
            ]
        }

    def _changes(
        self, deltas: Sequence[_TableSegment], *pending: DataFrame
    ) -> DataFrame:
        reader = self.spark.read.schema(self.schema)
        tables = [
            *(reader.parquet(f"{self.path}/{delta.name}") for delta in deltas),
            *pending,
        ]
        return (
            latest_per_pair(union_all(tables), self.order)
            if len(tables) > 1
            else tables[0]
        )

    def _settled(
        self,
        segments: Sequence[_TableSegment],
        *pending: DataFrame,
        among: DataFrame | None = None,
    ) -> DataFrame:
        if not segments:
            return union_all([literal_table(self.spark, [], self.schema), *pending])
        bucketing = Bucketing(USER_MOVIE_KEY, segments[0].n_buckets)
        path = f"{self.path}/{segments[0].name}"

        def filter_to_pairs(rows: DataFrame) -> DataFrame:
            if among is None:
                return rows
            pairs = among.repartition(bucketing.n_buckets, *USER_MOVIE_KEY)
            return rows.join(pairs, USER_MOVIE_KEY, "left_semi").select(*rows.columns)

        base = filter_to_pairs(bucketing.read(self.spark, path, self.schema))
        if len(segments) == 1 and not pending:
            return base
        row_struct = F.struct(
            *self.order, *base.drop(*USER_MOVIE_KEY, *self.order).columns
        )
        changes = self._changes(segments[1:], *pending).repartition(
            bucketing.n_buckets, *USER_MOVIE_KEY
        )
        old_df = base.select(*USER_MOVIE_KEY, row_struct.alias("old"))
        new_df = filter_to_pairs(changes).select(
            *USER_MOVIE_KEY, row_struct.alias("new")
        )
        merged = old_df.join(new_df, USER_MOVIE_KEY, "full").select(
            *USER_MOVIE_KEY, F.greatest("old", "new").alias("row")
        )
        return merged.select(*USER_MOVIE_KEY, "row.*").select(*base.columns)
