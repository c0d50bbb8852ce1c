"""Table size measurement, so that broadcast decisions do not rely on estimates."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructField

from ratingloom.session import get_broadcast_limit
from ratingloom.sources.files import create_scratch_folder

ROW_OVERHEAD_BYTES = 16
VALUE_BYTES = 8


@dataclass(frozen=True)
class Sized:
    """A DataFrame with upper bounds on its row count and uncompressed size, and measured `totals`."""

    df: DataFrame
    n_rows: int
    n_bytes: int
    totals: Mapping[str, Any] = field(default_factory=dict)

    @classmethod
    def of_numbers(cls, df: DataFrame, n_rows: int, values_per_row: int) -> "Sized":
        """Wrap a table known to have at most `n_rows` rows of `values_per_row` numeric values."""
        return cls(
            df, n_rows, n_rows * (ROW_OVERHEAD_BYTES + values_per_row * VALUE_BYTES)
        )

    @property
    def fits_broadcast(self) -> bool:
        """Whether the table fits within the broadcast limit."""
        return self.n_bytes <= get_broadcast_limit(self.df.sparkSession)

    def select(self, *columns: Column | str) -> "Sized":
        """Select columns, keeping the size bounds. The projection must not widen the rows."""
        return Sized(self.df.select(*columns), self.n_rows, self.n_bytes)


def _payload_bytes(column: StructField) -> str:
    """Return SQL for a column's variable-length size in bytes, excluding its fixed-width slot."""
    quoted_name = f"`{column.name.replace('`', '``')}`"
    if isinstance(column.dataType, StringType | BinaryType):
        return f"coalesce(octet_length({quoted_name}), 0)"
    if not isinstance(column.dataType, ArrayType):
        return "0"
    slot_bytes = f"{VALUE_BYTES}L * coalesce(array_size({quoted_name}), 0)"
    if isinstance(column.dataType.elementType, StringType):
        return f"{slot_bytes} + octet_length(concat_ws('', {quoted_name}))"
    return slot_bytes


def _size_aggregates(df: DataFrame) -> list[Column]:
    fixed_bytes = ROW_OVERHEAD_BYTES + VALUE_BYTES * len(df.schema)
    row_bytes = " + ".join([f"{fixed_bytes}L", *map(_payload_bytes, df.schema)])
    return [
        F.expr("count(*) AS n_rows"),
        F.expr(f"coalesce(sum({row_bytes}), 0) AS n_bytes"),
    ]


def measure_size(df: DataFrame) -> Sized:
    """Measure a table without materializing it. Use for tables that are cheap to rescan."""
    return Sized(df, *df.agg(*_size_aggregates(df)).first())


def materialize(df: DataFrame, **totals: Column) -> Sized:
    """Write a table to the shared scratch folder, measuring its size and `totals` in the same pass.

    The result has no lineage and survives the loss of any executor.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    observation = Observation()
    total_exprs = [total.alias(name) for name, total in totals.items()]
    df.observe(observation, *_size_aggregates(df), *total_exprs).write.parquet(path)
    metrics = observation.get
    materialized = spark.read.schema(df.schema).parquet(path)
    return Sized(materialized, metrics.pop("n_rows"), metrics.pop("n_bytes"), metrics)
