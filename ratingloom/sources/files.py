"""Helpers for directories and small metadata files on Spark's configured file system."""

import hashlib
import json
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

LOCAL_FOLDER = "spark.ratingloom.localFolder"
SCRATCH_SCOPE = "ratingloom.scratchScope"


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(
    spark: SparkSession, folder: str, cached_names: Sequence[str] = ()
) -> list[str]:
    """Return the sorted names in an append-only directory, or an empty list if it does not exist.

    Fetching each name requires JVM calls, so `cached_names` is reused if the entry count matches.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    if len(entries) == len(cached_names):
        return sorted(cached_names)
    return sorted(entry.getPath().getName() for entry in entries)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether a path is an existing directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, overwriting any existing file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_json(spark: SparkSession, folder: str, file_name: str, content: Any) -> None:
    """Write a small JSON file atomically by renaming a temporary file."""
    temp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
    write_text(spark, temp_path, json.dumps(content))
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    if not fs.rename(
        hadoop_path, _resolve_hadoop_path(spark, f"{folder}/{file_name}")[1]
    ):
        raise OSError(f"could not publish {folder}/{file_name}")


def fingerprint_inputs(
    spark: SparkSession, paths: Sequence[str], settings: Any = None
) -> str:
    """Return a short hash of the settings and each input file's path, size and modification time."""
    metadata_checksum = ()
    if paths:
        files_df = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
        metadata_checksum = tuple(
            files_df.selectExpr(
                "bit_xor(xxhash64(path, length, modificationTime))"
            ).first()
        )
    return hashlib.sha256(repr((metadata_checksum, settings)).encode()).hexdigest()[:16]


def compute_content_hash(df: DataFrame) -> str:
    """Hash all rows, including duplicates, independently of row order and file layout."""
    n_rows, checksum = df.selectExpr(
        "count(*)", "sum(xxhash64(*)::decimal(20, 0))"
    ).first()
    return f"{n_rows}-rows-{int(checksum or 0) % 2**64:016x}"


def get_shared_folder(spark: SparkSession) -> str:
    """Return a directory that is accessible to all executors and survives executor loss.

    Set it through `spark.checkpoint.dir` when creating the session. A temporary directory is used
    as a fallback only in local mode, when no checkpoint directory is configured.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    if not spark.conf.get(LOCAL_FOLDER, None):
        spark.conf.set(LOCAL_FOLDER, tempfile.mkdtemp(prefix="ratingloom-"))
    return spark.conf.get(LOCAL_FOLDER)


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a unique scratch directory under the shared directory.

    It is deleted when the enclosing `scratch_scope` exits, or on application exit if there is none.
    """
    scope_dir = spark.sparkContext.getLocalProperty(SCRATCH_SCOPE)
    scratch_dir = f"{scope_dir or get_shared_folder(spark)}/scratch-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    if not scope_dir:
        fs.deleteOnExit(hadoop_path)
    return scratch_dir


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Place scratch directories created in this context under a parent that is deleted on exit."""
    sc = spark.sparkContext
    scope_dir = create_scratch_folder(spark)
    parent_scope_dir = sc.getLocalProperty(SCRATCH_SCOPE)
    sc.setLocalProperty(SCRATCH_SCOPE, scope_dir)
    try:
        yield
    finally:
        sc.setLocalProperty(SCRATCH_SCOPE, parent_scope_dir)
        fs, hadoop_path = _resolve_hadoop_path(spark, scope_dir)
        fs.cancelDeleteOnExit(hadoop_path)
        fs.delete(hadoop_path, True)
