"""Replay stored tables as source files, for reloads and stream backfills.

Rows are passed through unchanged; only the file format and layout differ.
"""

import math
from collections.abc import Iterator
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingloom.sources.files import is_folder
from ratingloom.sources.outputs import JobOutputs
from ratingloom.sources.tables import SCHEMAS, Tables

# Minimum batch count and maximum files per batch when processing a backlog.
MIN_BATCHES = 2
MAX_FILES_PER_BATCH = 1000

DELIVERY = "delivery"
# The only line separator in replayed files; a carriage return is part of the line's content.
LINE_END = "\n"


def files_per_batch(n_files: int, n_batches: int) -> int:
    """Return the per-batch file limit for spreading `n_files` over `n_batches`."""
    return max(1, min(MAX_FILES_PER_BATCH, math.ceil(n_files / n_batches)))


def write_text_files(
    outputs: JobOutputs, name: str, lines: DataFrame
) -> tuple[str, int]:
    """Write the `line_text` column as text files and return the folder and file count.

    If there is a `file_name` column, the output is partitioned by it. Multiple tasks can write to
    a partition, so a large source file is not bottlenecked on a single task.
    """
    partition_columns = [DELIVERY] if "file_name" in lines.columns else []
    encoded_names = [
        F.concat(F.lit("x"), F.hex("file_name")).alias(column)
        for column in partition_columns
    ]
    table = outputs.table(name, file_format="text")
    staged_df = outputs.stage(
        table, lambda: lines.select("line_text", *encoded_names), partition_columns
    )
    return table.folder(table.current()[0]), len(staged_df.inputFiles())


def stream_lines(
    spark: SparkSession,
    input_dir: str,
    max_files: int = MAX_FILES_PER_BATCH,
    line_sep: str | None = None,
) -> DataFrame:
    """Stream `file_name` and `line_text` from text files as they arrive in `input_dir`."""
    reader = spark.readStream.schema("line_text string").option(
        "maxFilesPerTrigger", max_files
    )
    lines = reader.text(input_dir, lineSep=line_sep, recursiveFileLookup=True)
    parent_dir = F.split_part("_metadata.file_path", F.lit("/"), F.lit(-2))
    original_name = F.unhex(F.substring_index(parent_dir, "=x", -1)).cast("string")
    base_name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    file_name = F.when(parent_dir.startswith(f"{DELIVERY}=x"), original_name).otherwise(
        base_name
    )
    return lines.select(file_name.alias("file_name"), "line_text")


def _ensure_enough_files(
    outputs: JobOutputs, tables: Tables, name: str, n_batches: int
) -> tuple[str, list[str]]:
    """Return the folder and file list for a table, splitting it for `n_batches` if needed.

    A table that already has enough files is read in place; otherwise a split copy is staged.
    """
    df = tables.read(name)
    if len(files := df.inputFiles()) >= max(n_batches, MIN_BATCHES):
        return tables.path(name), sorted(files)
    rows_per_file = math.ceil(df.count() / n_batches)
    split_table = outputs.table(
        f"{name}_in_pieces", options={"maxRecordsPerFile": str(rows_per_file)}
    )
    files = outputs.stage(split_table, lambda: df).inputFiles()
    return split_table.folder(split_table.current()[0]), sorted(files)


def is_folder_table(tables: Tables, name: str) -> bool:
    """Return whether a table is stored as a folder and can therefore receive new files."""
    return is_folder(tables.spark, tables.path(name))


def stream_table(
    outputs: JobOutputs, tables: Tables, name: str, n_batches: int = MIN_BATCHES
) -> DataFrame:
    """Stream a stored table using its declared schema. Folder tables are read in place."""
    if is_folder_table(tables, name):
        folder = tables.path(name)
        files = tables.read(name).inputFiles()
    else:
        folder, files = _ensure_enough_files(outputs, tables, name, n_batches)
    return tables.spark.readStream.load(
        folder,
        format="parquet",
        schema=SCHEMAS[name],
        maxFilesPerTrigger=files_per_batch(len(files), n_batches),
    )


def stream_rating_lines(
    outputs: JobOutputs, tables: Tables, n_batches: int = MIN_BATCHES
) -> DataFrame:
    """Stream the stored rating lines. A single-file table is first staged as text files."""
    if is_folder_table(tables, "rating_lines"):
        return stream_table(outputs, tables, "rating_lines", n_batches).drop("line_id")
    input_dir, n_files = write_text_files(outputs, "inbox", tables.read("rating_lines"))
    return stream_lines(
        tables.spark, input_dir, files_per_batch(n_files, n_batches), LINE_END
    )


def iter_table_batches(
    outputs: JobOutputs, tables: Tables, name: str, n_batches: int = MIN_BATCHES
) -> Iterator[DataFrame]:
    """Yield a stored table in batches that are deterministic across reruns."""
    _, files = _ensure_enough_files(outputs, tables, name, n_batches)
    batch_size = files_per_batch(len(files), n_batches)
    for start in range(0, len(files), batch_size):
        paths = [unquote(uri) for uri in files[start : start + batch_size]]
        yield tables.spark.read.schema(SCHEMAS[name]).parquet(*paths)
