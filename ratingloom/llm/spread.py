"""Dealing rows out to tasks evenly, and tidying up after operators that take several passes."""

from collections.abc import Callable, Sequence
from functools import wraps

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from ratingloom.operators.lookup import lookup
from ratingloom.operators.sizing import Sized
from ratingloom.session import configured_jointly
from ratingloom.sources.files import create_scratch_folder, scratch_scope

SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Beyond this many groups, a task takes several of them one after the other.
MAX_TASKS = 200_000


def random_group(key: str, n_groups: Column | int, seed: object = 0) -> Column:
    """One of `n_groups` numbers, drawn by a hash of the key."""
    return F.pmod(F.xxhash64(F.lit(str(seed)), key), F.lit(n_groups)).cast("int")


def repartition_by_group(rows: DataFrame, group: str, n_groups: int) -> DataFrame:
    """Partition rows by a number below `n_groups`, with a task of its own for each number."""
    return rows.repartitionById(min(n_groups, MAX_TASKS), group)


def repartition_and_group(rows: DataFrame, group: str, n_groups: int) -> GroupedData:
    """The rows of `dealt_rows`, grouped by their number."""
    return repartition_by_group(rows, group, n_groups).groupBy(group)


def salted_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], by: str, how: str = "inner"
) -> DataFrame:
    """Join `rows`, inner or left, to a table with one row per key, however hot a key is.

    The column `by` salts the rows. Each table row is copied once for every salt that occurs with
    its key, so a rare key costs one copy, a hot key reaches all tasks, and nothing is broadcast.
    """
    n_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = rows.withColumn("salt", random_group(by, n_salts, "salt"))
    copies = salted.select(*keys, "salt").distinct().join(table, list(keys))
    return salted.join(copies, [*keys, "salt"], how).drop("salt")


def broadcast_or_salted_join(
    rows: DataFrame, table: Sized, key: str, by: str, how: str = "inner"
) -> DataFrame:
    """Like `spread_join`, but a table within the broadcast limit spares `rows` every shuffle."""
    if table.fits_broadcast:
        return lookup(rows, table, key, how)
    return salted_join(rows, table.df, [key], by, how)


def tidy(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make an operator run at once and leave nothing behind but its result.

    The result is a table in the shared folder, which survives the loss of any executor. Shuffle
    files go after each step, and the intermediate tables when the result is written.
    """

    @wraps(operator)
    def run(*args, **kwargs) -> DataFrame:
        tables = [
            given for given in (*args, *kwargs.values()) if isinstance(given, DataFrame)
        ]
        if not tables:
            raise TypeError(f"{operator.__name__} needs a DataFrame")
        spark = tables[0].sparkSession
        path = f"{create_scratch_folder(spark)}/rows"
        with scratch_scope(spark), configured_jointly(spark, SHUFFLE_CLEANUP_CONF):
            result = operator(*args, **kwargs)
            result.write.parquet(path)
        return spark.read.schema(result.schema).parquet(path)

    return run
