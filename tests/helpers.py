"""Test helpers for building small input tables and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratingloom.plans.common_sql import RESIDUALS
from ratingloom.session import BROADCAST_BYTES, TASK_ROWS, configured
from ratingloom.sources.commits import CommitFolder, OutputTable
from ratingloom.sources.tables import SCHEMAS, literal_table

# Thresholds low enough that small tables exercise the large-data code paths.
LARGE_DATA_CONF = {
    BROADCAST_BYTES: 0,
    TASK_ROWS: 400,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def write_tables(folder: Path, **tables: Sequence[Sequence]) -> str:
    """Write the given rows as input tables; omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


def make_ratings_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a ratings DataFrame from (user, movie, rating) or (user, movie, rating, ts) rows."""
    return literal_table(spark, [(*row, None)[:4] for row in rows], SCHEMAS["ratings"])


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.sql(f"CREATE TABLE {name} AS FROM '{data_dir}/{name}.parquet'")
        return connection.sql(query).to_arrow_table()


def compute_training_residuals(data_dir: str) -> pd.DataFrame:
    """Return the valid ratings with their mean, effects and residuals, computed in DuckDB."""
    return run_sql(data_dir, f"WITH {RESIDUALS} SELECT * FROM residuals").to_pandas()


def to_factor_matrix(factors: DataFrame, key: str) -> pd.DataFrame:
    """Return user or movie `features` as a matrix with one row per ID, in ascending order."""
    factors_pdf = factors.toPandas().set_index(key).sort_index()
    return pd.DataFrame(list(factors_pdf.features), factors_pdf.index, dtype=float)


def get_physical_plan(df: DataFrame) -> str:
    """Return a DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def read_output_table(spark: SparkSession, out_dir: Path | str, name: str) -> DataFrame:
    """Read a job's output table."""
    return OutputTable(spark, f"{out_dir}/{name}").read()


def to_sorted_rows(table: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Return rows as tuples, sorted in an order that is robust to floating-point noise."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        table = zip(*(column.to_pylist() for column in table.columns))
    return sorted(map(tuple, table), key=_sort_key)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that two tables are equal as multisets of rows, within a numeric tolerance."""
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(result: DataFrame, data_dir: str, query: str) -> None:
    """Assert that a result has the same column names, types and rows as a DuckDB query."""
    actual = result.toArrow()
    expected = run_sql(data_dir, query)
    assert actual.column_names == expected.column_names
    assert list(map(_normalize_type, actual.schema)) == list(
        map(_normalize_type, expected.schema)
    )
    assert_same_rows(actual, expected)


def settings(
    spark: SparkSession, values: Mapping[str, object]
) -> AbstractContextManager:
    """Temporarily override session settings."""
    return configured(spark, {name: str(value) for name, value in values.items()})


class Stopped(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_before(output: str, label: str | None = None) -> Iterator[None]:
    """Simulate a crash after an output's files are written but before they are committed."""
    original_commit = CommitFolder.commit

    def patched_commit(self, kind, commit_label, write):
        def write_then_crash(folder):
            write(folder)
            raise Stopped

        should_crash = self.path.endswith(f"/{output}") and label in (
            None,
            commit_label,
        )
        original_commit(
            self, kind, commit_label, write_then_crash if should_crash else write
        )

    with patch.object(CommitFolder, "commit", patched_commit):
        yield


def _normalize_type(column: pa.Field) -> str:
    data_type = column.type
    return (
        f"list of {data_type.value_type}"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float | list)]
    return exact_values, [
        repr(round(value, 6) + 0.0) for value in row if isinstance(value, float)
    ]


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, tuple | list) and isinstance(expected, tuple | list):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in pairs
        )
    if isinstance(actual, float) and isinstance(expected, float | int):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
