"""Headerless, space-delimited text format for exchanging matrices with factorization tools.

Spark writes floating-point numbers with enough precision to round-trip exactly.
External tools cannot read commit markers, so each export has a `CURRENT` pointer file with the path
of a flat directory that contains only its latest version.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ratingloom.sources.commits import OutputTable
from ratingloom.sources.files import write_text
from ratingloom.sources.outputs import JobOutputs

TEXT_OPTIONS = {"sep": " ", "header": "false", "mode": "FAILFAST"}


def text_table(spark: SparkSession, path: str, schema: str) -> OutputTable:
    """Return a text table with the given schema. Reads fail on malformed lines."""
    return OutputTable(spark, path, schema, "csv", TEXT_OPTIONS)


def triplet_table(spark: SparkSession, path: str) -> OutputTable:
    """Return a text table of `user_id movie_id res` triplets."""
    return text_table(spark, path, "user_id bigint, movie_id bigint, res double")


def publish_text_table(
    outputs: JobOutputs, table: OutputTable, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Write a text table, point `CURRENT` at its data directory, and read the table back."""
    published_df = outputs.stage(table, build_fn)
    write_text(table.spark, f"{table.path}/CURRENT", table.folder(table.current()[0]))
    return published_df


def publish_factors(
    outputs: JobOutputs, side: str, factors_df: DataFrame, rank: int
) -> DataFrame:
    """Export each id and its `rank` factors as text; read them back as the id and `features`."""
    id_column = f"{side}_id"
    factor_columns = [f"f{i}" for i in range(rank)]
    schema = ", ".join(
        [f"{id_column} bigint", *(f"{name} float" for name in factor_columns)]
    )
    published_df = publish_text_table(
        outputs,
        text_table(outputs.spark, outputs.path(f"{side}_factors"), schema),
        lambda: factors_df.selectExpr(
            id_column, *(f"features[{i}] AS f{i}" for i in range(rank))
        ),
    )
    return published_df.selectExpr(
        id_column, f"array({', '.join(factor_columns)}) AS features"
    )
