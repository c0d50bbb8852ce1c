"""Top-k selection and global ranking without single-partition sorts."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingloom.operators.sizing import materialize

# `monotonically_increasing_id` stores a row's position within its partition in this many low bits.
POSITION_BITS = 33


def top_rows(df: DataFrame, keys: Sequence[Column | str], k: int) -> DataFrame:
    """Return the `k` rows with the lowest `keys`, ranked in `place`. Tasks emit at most `k` each."""
    entry = F.struct(F.struct(*keys).alias("keys"), F.struct(*df.columns).alias("row"))
    top_df = (
        df.orderBy(*keys)
        .limit(k)
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    )
    ranked_df = top_df.selectExpr("posexplode(entries) AS (position, entry)")
    return ranked_df.selectExpr("entry.row.*", "position + 1 AS place")


def top_rows_with_ties(df: DataFrame, sort_col: str, k: int) -> DataFrame:
    """Return the top `k` rows by descending `sort_col`, including ties, which share a `place`.

    Only the `k` highest values are collected to the driver, so tied rows stay distributed however
    many there are. `df` is read twice.
    """
    top_df = df.select(sort_col).orderBy(F.desc(sort_col)).limit(k)
    top_values = F.lit([row[sort_col] for row in top_df.collect()])
    top_values = top_values.cast(
        f"array<{df.schema[sort_col].dataType.simpleString()}>"
    )
    rank = F.size(F.filter(top_values, lambda value: value > F.col(sort_col))) + 1
    return df.filter(F.col(sort_col) >= F.array_min(top_values)).withColumn(
        "place", rank
    )


def top_rows_per_key(
    df: DataFrame, key: str, order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first `k` rows per key, ranked in `place`.

    Spark also applies the limit before the shuffle, so a hot key shuffles at most `k` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return df.withColumn("place", rank).filter(F.col("place") <= k)


def number_rows(
    df: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global 1-based row number, sorted by `order`.

    Rows are range-partitioned and numbered within each partition. One row count per partition is
    then collected to compute the partition offsets.
    """
    sorted_df = df.orderBy(*order).withColumn(
        output_col, F.monotonically_increasing_id()
    )
    materialized_df = materialize(sorted_df).df
    partition_id = F.shiftright(output_col, POSITION_BITS).cast("int")
    sizes = dict(materialized_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1
    )
    offset = F.expr(f"array({', '.join(f'{value}L' for value in offsets)})")[
        partition_id
    ]
    return materialized_df.withColumn(
        output_col, offset + F.col(output_col) % (1 << POSITION_BITS)
    )
