"""The input tables of a rating site and their declared schemas."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratingloom.functions.ratings import is_valid
from ratingloom.functions.vectors import RANK, has_valid_features

# Timestamps are UTC values stored without a zone, so the session time zone cannot affect results.
SCHEMAS = {
    "ratings": "user_id bigint, movie_id bigint, rating double, ts bigint",
    "probe_ratings": "user_id bigint, movie_id bigint, rating double, ts bigint",
    "movies": "movie_id bigint, title string, genres string",
    "rating_lines": "line_id bigint, file_name string, line_text string",
    "movie_lines": "line_no bigint, line_text string",
    "rating_events": (
        "event_id bigint, user_id bigint, movie_id bigint, event_kind string, rating double,"
        " event_time timestamp_ntz, received_at timestamp_ntz"
    ),
    "score_requests": (
        "request_id bigint, user_id bigint, movie_id bigint, requested_at timestamp_ntz"
    ),
    "prediction_log": (
        "prediction_id bigint, model_name string, user_id bigint, movie_id bigint,"
        " predicted double, rating double, served_at timestamp_ntz"
    ),
    "user_vectors": "user_id bigint, features array<float>",
    "movie_vectors": "movie_id bigint, features array<float>",
}


@dataclass(frozen=True)
class Tables:
    """Reads input tables, each stored under `folder` as a `<name>.parquet` file or folder."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder}/{name}.parquet"

    def paths(self, *names: str) -> list[str]:
        """Return the paths of the named tables."""
        return [self.path(name) for name in names]

    def read(self, name: str) -> DataFrame:
        """Read a table as stored, including invalid rows."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def ratings(self) -> DataFrame:
        """Return the valid training ratings."""
        return self.read("ratings").where(is_valid())

    def probe(self) -> DataFrame:
        """Return the valid probe ratings, collected separately for model evaluation."""
        return self.read("probe_ratings").where(is_valid())

    def requests(self) -> DataFrame:
        """Return the user-movie pairs to score."""
        return self.read("score_requests").drop("requested_at")

    def vectors(self, side: str, rank: int = RANK) -> DataFrame:
        """Return the valid stored factor vectors for `side` ('user' or 'movie')."""
        return self.read(f"{side}_vectors").where(has_valid_features(rank))


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which can be read without a Spark job."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns, matching columns by name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)
