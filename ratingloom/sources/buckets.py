"""Bucketed, sorted Parquet datasets that Spark can join and aggregate without a shuffle.

Spark reads bucketing metadata only from its catalog, so a directory is temporarily registered as an
external table while it is written or opened. Dropping that table leaves the data files intact.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from ratingloom.session import compute_task_count
from ratingloom.sources.files import qualify_path


class Bucketing(NamedTuple):
    """A bucket spec that hash-partitions rows by `keys` into `n_buckets` files."""

    keys: Sequence[str]
    n_buckets: int

    @classmethod
    def sized(
        cls, spark: SparkSession, keys: Sequence[str], n_rows: int
    ) -> "Bucketing":
        """Create a spec with one bucket per task, capped at Spark's maximum bucket count."""
        max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        return cls(keys, min(compute_task_count(spark, n_rows), max_buckets))

    def write(self, df: DataFrame, path: str) -> None:
        """Write `df` to a new directory with one file per bucket."""
        spark = df.sparkSession
        writer = df.repartition(self.n_buckets, *self.keys).write
        writer = writer.bucketBy(self.n_buckets, *self.keys).sortBy(*self.keys)
        with _temp_table_name(spark) as table_name:
            writer.saveAsTable(table_name, "parquet", path=qualify_path(spark, path))

    def read(self, spark: SparkSession, path: str, schema: str) -> DataFrame:
        """Read a directory written with this bucket spec by any session."""
        keys = ", ".join(self.keys)
        location = qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
        with _temp_table_name(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema}) USING parquet CLUSTERED BY ({keys})"
                f" SORTED BY ({keys}) INTO {self.n_buckets} BUCKETS LOCATION '{location}'"
            )
            return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"ratingloom_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
