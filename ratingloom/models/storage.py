"""Save and load models that consist of a movie table, a user table and a few metadata fields."""

from typing import Any, Self

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from ratingloom.operators.sizing import Sized
from ratingloom.session import run_concurrently
from ratingloom.sources.commits import REPLACE, CommitFolder


class StoredModel:
    """Base class for dataclasses whose fields, except `movies` and `users`, are JSON-serializable."""

    movies: Sized
    users: Sized

    def save(self, path: str, label: str = "") -> None:
        """Save the model, replacing the one at `path` in a single commit."""
        spark = self.movies.df.sparkSession

        def write(folder: str) -> dict[str, Any]:
            movies, users = run_concurrently(
                spark,
                lambda: _write_side(self.movies, f"{folder}/movies"),
                lambda: _write_side(self.users, f"{folder}/users"),
            )
            return {**vars(self), "movies": movies, "users": users}

        CommitFolder(spark, path).commit(REPLACE, label, write)

    @classmethod
    def load(cls, spark: SparkSession, path: str, label: str | None = None) -> Self:
        """Load the latest model at `path`, or the latest with the given label."""
        store = CommitFolder(spark, path)
        commits = [
            commit for commit in store.history() if label in (None, commit.label)
        ]
        if not commits:
            raise FileNotFoundError(f"no such model at {path}")
        fields = store.notes(commits[-1])
        folder = store.folder(commits[-1])
        for side in ("movies", "users"):
            fields[side] = _read_side(spark, f"{folder}/{side}", **fields[side])
        return cls(**fields)


def _write_side(side: Sized, path: str) -> dict[str, Any]:
    side.df.write.parquet(path)
    return {
        "schema": side.df.schema.jsonValue(),
        "n_rows": side.n_rows,
        "n_bytes": side.n_bytes,
    }


def _read_side(
    spark: SparkSession, path: str, schema: dict, n_rows: int, n_bytes: int
) -> Sized:
    return Sized(
        spark.read.schema(StructType.fromJson(schema)).parquet(path), n_rows, n_bytes
    )
