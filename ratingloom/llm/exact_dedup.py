"""Exact text deduplication using an extendible hash index on shared storage.

The leading bits of a text's hash select a directory slot, which points to a bucket: one Parquet
folder with the distinct texts in a hash range. A bucket that would overflow is split, and the
directory doubles when the split would exceed its global depth (Fagin et al., 1979).
An insert rewrites only the affected buckets, each in a single task.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingloom.llm.batches import arrow_schema
from ratingloom.llm.corpus import select_texts
from ratingloom.llm.spread import repartition_and_group, salted_join, tidy
from ratingloom.operators.lookup import lookup
from ratingloom.operators.sizing import Sized, materialize
from ratingloom.sources.commits import APPEND, CommitFolder
from ratingloom.sources.files import create_scratch_folder, scratch_scope
from ratingloom.sources.tables import literal_table

HASH_BITS = 62
BUCKET_BYTES = 32 << 20
ENTRY_OVERHEAD_BYTES = 200
# Cap each text's contribution to a bucket's load factor, so a huge one cannot deepen the directory.
MAX_ENTRY_SHARE = 1 / 8

ENTRY_SCHEMA = (
    "text_hash bigint, text binary, first_id bigint, last_id bigint, group_size bigint"
)
INDEX_SCHEMA = f"{ENTRY_SCHEMA}, text_sha256 string, n_bytes int"


@tidy
def find_copies(
    documents: DataFrame, keep: str = "last", bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Group exact duplicates and flag the row to keep: the 'first' or 'last' by `doc_id`.

    Returns `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each row. Texts are
    compared in full without normalization, and null equals empty. Every occurrence of a duplicate
    row counts towards its group and is returned. Rows with a null id are dropped, and empty input
    gives an empty result. Other columns are ignored.
    """
    spark = documents.sparkSession
    index = TextIndex(spark, create_scratch_folder(spark), bucket_bytes)
    index.insert(documents, "all")
    return index.look_up(documents, keep)


class BucketDirectory:
    """Maps each hash prefix of `depth` bits to a bucket.

    A bucket's id is a leading 1 bit followed by its hash prefix. So bucket 1 covers all hashes, and
    bucket `b` splits into `2b` and `2b + 1`.
    """

    def __init__(self, buckets: Iterable[int]):
        buckets = list(buckets)
        self.depth = max(buckets).bit_length() - 1
        self.slots = np.zeros(1 << self.depth, np.int64)
        for bucket in buckets:
            self._point_to(bucket)

    def split(self, bucket: int, times: int = 1) -> None:
        """Split a bucket into `2**times` equal hash ranges, doubling the directory as needed."""
        while self.depth < bucket.bit_length() - 1 + times:
            self.slots, self.depth = np.repeat(self.slots, 2), self.depth + 1
        for child_bucket in range(bucket << times, (bucket + 1) << times):
            self._point_to(child_bucket)

    def _point_to(self, bucket: int) -> None:
        suffix_bits = self.depth - (bucket.bit_length() - 1)
        first_slot = (bucket << suffix_bits) - len(self.slots)
        self.slots[first_slot : first_slot + (1 << suffix_bits)] = bucket


@dataclass(slots=True)
class _Entry:
    text_hash: int
    text: bytes
    first_id: int
    last_id: int
    group_size: int


class _ChainedHashTable:
    """A hash table of entries that resolves collisions by chaining and comparing text bytes."""

    def __init__(self, schema: pa.Schema):
        self.schema = schema
        self.chains: dict[int, list[_Entry]] = {}
        self.n_bytes = 0

    def add(self, batch: pa.RecordBatch) -> None:
        """Upsert each row: merge it into the entry with the same text or append it to its chain."""
        for incoming in map(
            _Entry, *(batch[name].to_pylist() for name in self.schema.names)
        ):
            chain = self.chains.setdefault(incoming.text_hash, [])
            existing = next(
                (entry for entry in chain if entry.text == incoming.text), None
            )
            if existing is None:
                chain.append(incoming)
                self.n_bytes += len(incoming.text) + ENTRY_OVERHEAD_BYTES
            else:
                existing.first_id = min(existing.first_id, incoming.first_id)
                existing.last_id = max(existing.last_id, incoming.last_id)
                existing.group_size += incoming.group_size

    def drain(self) -> pa.RecordBatch:
        """Return all entries as a record batch and clear the table."""
        entries = [entry for chain in self.chains.values() for entry in chain]
        self.chains, self.n_bytes = {}, 0
        columns = [
            [getattr(entry, name) for entry in entries] for name in self.schema.names
        ]
        return pa.record_batch(columns, self.schema)


class TextIndex:
    """A persistent index of distinct texts, each with its first id, last id and row count.

    `index_path` must be accessible to all executors and always be opened with the same `hash_bits`.
    Inserts are atomic.
    """

    def __init__(
        self,
        spark: SparkSession,
        index_path: str,
        bucket_bytes: int = BUCKET_BYTES,
        hash_bits: int = HASH_BITS,
    ):
        self.spark = spark
        self.bucket_bytes = bucket_bytes
        self.hash_bits = hash_bits
        self._commits = CommitFolder(spark, index_path)

    def buckets(self) -> dict[int, str | None]:
        """Map each bucket to its path relative to the index root, or to None if it is empty."""
        commits = self._commits.current()
        manifest = self._commits.notes(commits[-1])["buckets"] if commits else {1: None}
        return {int(bucket): path for bucket, path in manifest.items()}

    def insert(self, documents: DataFrame, label: str) -> None:
        """Insert `documents` idempotently: do nothing if `label` has already been committed."""
        if not self._commits.has(label):
            with scratch_scope(self.spark):
                hashed_df = self._hashed(documents)
                self._commits.commit(
                    APPEND,
                    label,
                    lambda commit_path: self._rewrite(hashed_df, commit_path),
                )

    def look_up(self, documents: DataFrame, keep: str = "last") -> DataFrame:
        """Return the same columns as `find_copies`. Unindexed texts are kept, with `group_size` 0."""
        if keep not in ("first", "last"):
            raise ValueError(f"keep must be 'first' or 'last', not {keep!r}")
        # Texts were compared byte by byte on insert; the digest only resolves hash collisions.
        join_keys = ["text_hash", "text_sha256"]
        entries_df = self._read(self.buckets().values()).select(
            *join_keys, f"{keep}_id", "group_size"
        )
        hashed_df = _with_text_metadata(self._hashed(documents)).select(
            "doc_id", *join_keys
        )
        keep_id = F.coalesce(f"{keep}_id", "doc_id")
        return salted_join(
            materialize(hashed_df).df, entries_df, join_keys, "doc_id", "left"
        ).select(
            "doc_id",
            keep_id.alias("keep_id"),
            F.coalesce("group_size", F.lit(0)).alias("group_size"),
            (keep_id == F.col("doc_id")).alias("kept"),
            "text_sha256",
        )

    def _hashed(self, documents: DataFrame) -> DataFrame:
        text_hash = F.shiftrightunsigned(F.xxhash64("text"), 64 - self.hash_bits)
        return select_texts(documents).select(
            "doc_id", text_hash.alias("text_hash"), F.col("text").cast("binary")
        )

    def _read(self, paths: Iterable[str | None]) -> DataFrame:
        full_paths = [f"{self._commits.path}/{path}" for path in paths if path]
        if not full_paths:
            return literal_table(self.spark, [], INDEX_SCHEMA)
        return self.spark.read.schema(INDEX_SCHEMA).parquet(*full_paths)

    def _rewrite(self, hashed_df: DataFrame, commit_path: str) -> dict:
        """Rewrite the buckets affected by `hashed_df` and return the manifest of all bucket paths."""
        manifest = self.buckets()
        directory, paths = BucketDirectory(manifest), {
            bucket: path for bucket, path in manifest.items() if path
        }
        sizes_df = hashed_df.select(
            "text_hash", F.octet_length("text").alias("n_bytes")
        )
        incoming_sizes_df = materialize(sizes_df.distinct()).df
        incoming_loads = self._loads(incoming_sizes_df, directory) if paths else {}
        existing_df = self._read([paths.pop(bucket, None) for bucket in incoming_loads])
        combined_sizes_df = (
            incoming_sizes_df.union(existing_df.select(*sizes_df.columns)).distinct()
            if incoming_loads
            else incoming_sizes_df
        )
        target_buckets = self._make_room(combined_sizes_df, directory)
        if target_buckets:
            incoming_df = hashed_df.selectExpr(
                "text_hash",
                "text",
                "doc_id AS first_id",
                "doc_id AS last_id",
                "1L AS group_size",
            )
            merged_df = self._merge(
                incoming_df.union(existing_df.select(*incoming_df.columns)),
                directory,
                target_buckets,
            )
            _with_text_metadata(merged_df).write.partitionBy("bucket").parquet(
                commit_path
            )
        paths |= {
            bucket: f"{commit_path.rpartition('/')[2]}/bucket={bucket}"
            for bucket in target_buckets
        }
        return {"buckets": dict.fromkeys(directory.slots.tolist()) | paths}

    def _loads(
        self, sizes_df: DataFrame, directory: BucketDirectory
    ) -> dict[int, float]:
        """Compute the load these texts put on each of their buckets, relative to `bucket_bytes`."""
        slot = F.shiftright("text_hash", self.hash_bits - directory.depth).alias("slot")
        entry_share = (F.col("n_bytes") + ENTRY_OVERHEAD_BYTES) / self.bucket_bytes
        load = F.sum(F.least(entry_share, F.lit(MAX_ENTRY_SHARE))).alias("load")
        slot_loads = sizes_df.groupBy(slot).agg(load).toArrow()
        buckets, bucket_indices = np.unique(
            directory.slots[slot_loads["slot"].to_numpy()], return_inverse=True
        )
        return dict(
            zip(
                buckets.tolist(),
                np.bincount(bucket_indices, slot_loads["load"].to_numpy()),
            )
        )

    def _make_room(self, sizes_df: DataFrame, directory: BucketDirectory) -> list[int]:
        """Split overflowing buckets until these texts fit, and return the buckets they map to."""
        while True:
            loads = self._loads(sizes_df, directory)
            splits = {
                bucket: min(
                    int(load).bit_length(), self.hash_bits + 1 - bucket.bit_length()
                )
                for bucket, load in loads.items()
                if load > 1 and bucket.bit_length() <= self.hash_bits
            }
            if not splits:
                return list(loads)
            for bucket, times in splits.items():
                directory.split(bucket, times)

    def _merge(
        self,
        entries_df: DataFrame,
        directory: BucketDirectory,
        target_buckets: list[int],
    ) -> DataFrame:
        """Merge duplicates into one entry per distinct text, and add its `bucket`.

        Each task runs a map-side combine before the shuffle, so even a text that makes up much
        of the corpus is shuffled only once per `bucket_bytes` of input.
        """
        schema = arrow_schema(ENTRY_SCHEMA)
        max_buffer_bytes = self.bucket_bytes

        def combine_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            hash_table = _ChainedHashTable(schema)
            for batch in batches:
                hash_table.add(batch)
                if hash_table.n_bytes > max_buffer_bytes:
                    yield hash_table.drain()
            yield hash_table.drain()

        def merge_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            hash_table = _ChainedHashTable(schema)
            for batch in batches:
                hash_table.add(batch)
                bucket = batch["bucket"][0]
            merged_batch = hash_table.drain()
            yield merged_batch.append_column(
                "bucket", pa.repeat(bucket, len(merged_batch))
            )

        slots = np.flatnonzero(np.isin(directory.slots, target_buckets))
        buckets = directory.slots[slots].astype(np.int32)
        partition_ids = np.searchsorted(target_buckets, buckets).astype(np.int32)
        routing_table = pa.table(
            {"slot": slots, "bucket": buckets, "owner": partition_ids}
        )
        routing_table = Sized.of_numbers(
            self.spark.createDataFrame(routing_table), len(slots), 3
        )
        slot = F.shiftright("text_hash", self.hash_bits - directory.depth)
        routed_df = lookup(
            entries_df.mapInArrow(combine_partition, ENTRY_SCHEMA).withColumn(
                "slot", slot
            ),
            routing_table,
            "slot",
        )
        return repartition_and_group(
            routed_df, "owner", len(target_buckets)
        ).applyInArrow(merge_bucket, f"{ENTRY_SCHEMA}, bucket int")


def _with_text_metadata(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"text_sha256": F.sha2("text", 256), "n_bytes": F.octet_length("text")}
    )
