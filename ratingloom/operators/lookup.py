"""Lookup joins that handle skewed join keys and lookup tables of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingloom.operators.sizing import Sized, materialize, measure_size
from ratingloom.session import get_broadcast_limit, get_rows_per_task

# Hot keys are detected from a sample of this many rows per full task.
SAMPLED_PER_TASK = 50
# Maximum number of hot keys broadcast with their own salt count; all others use a default count.
MAX_LISTED_KEYS = 100_000
# Keys per 64-bit Bloom filter word; exceeded when the broadcast limit caps the filter size.
KEYS_PER_WORD = 4


def lookup(
    df: DataFrame, table: Sized, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join `df` to a lookup table with few rows per key, using a left, inner, semi or anti join.

    A table within the broadcast limit is broadcast, so `df` is not shuffled. A larger one uses a
    salted shuffle join that spreads each hot key over as many tasks as it needs.
    """
    keys = [on] if isinstance(on, str) else on
    if table.fits_broadcast:
        return df.join(F.broadcast(table.df), keys, how)
    return _salted_join(df, table.df, keys, how)


def prune_lookup_table(table: Sized, df: DataFrame, key: str) -> Sized:
    """Prune a numeric lookup table with one row per key to the keys of a relatively small `df`.

    Joining a small batch to the pruned table costs a scan of the large table instead of a shuffle.
    """
    if table.fits_broadcast:
        return table
    distinct_keys = measure_size(df.select(key).distinct())
    pruned_df = lookup(table.df, distinct_keys, key, "left_semi")
    return Sized.of_numbers(pruned_df, distinct_keys.n_rows, len(pruned_df.columns))


def bloom_filter_rows(df: DataFrame, table: Sized, keys: list[str]) -> DataFrame:
    """Prefilter to rows whose integer `keys` are in `table`, plus false positives, with no shuffle.

    If the table is too large to broadcast, a Bloom filter of it is broadcast instead, so a later
    exact `lookup` shuffles only a small fraction of the rows. Otherwise `df` is returned unchanged.
    """
    return df if table.fits_broadcast else split_by_bloom_filter(df, table, keys)[0]


def split_by_bloom_filter(
    df: DataFrame, table: Sized, keys: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into possible matches and definite non-matches in `table`, by integer `keys`.

    `df` is not shuffled, and rows with the same keys end up in the same output.
    """
    if table.fits_broadcast:
        return lookup(df, table, keys, "left_semi"), lookup(
            df, table, keys, "left_anti"
        )
    word_bytes = Sized.of_numbers(table.df, 1, 2).n_bytes
    max_words = get_broadcast_limit(df.sparkSession) // word_bytes
    n_words = min(table.n_rows // KEYS_PER_WORD + 1, max_words)
    if not n_words:
        return df, df.limit(0)
    key_hash = f"xxhash64({', '.join(f'bigint({key})' for key in keys)})"
    word_index = F.expr(f"pmod({key_hash} >> 12, {n_words})")
    bits = f"(shiftleft(1L, int({key_hash} & 63)) | shiftleft(1L, int(({key_hash} >> 6) & 63)))"
    words_df = table.df.groupBy(word_index.alias("word")).agg(
        F.expr(f"bit_or({bits}) AS mask")
    )
    may_match = (word_index == F.col("word")) & F.expr(f"(mask & {bits}) = {bits}")
    bloom_df = F.broadcast(materialize(words_df).df)
    return df.join(bloom_df, may_match, "left_semi"), df.join(
        bloom_df, may_match, "left_anti"
    )


def with_catalogue(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Append the movie catalogue's columns to `df`; they are null for unmatched movies."""
    catalogue_cols = [name for name in movies.columns if name != "movie_id"]
    return lookup(df, measure_size(movies), "movie_id").select(
        *df.columns, *catalogue_cols
    )


def estimate_salt_counts(df: DataFrame, keys: list[str]) -> tuple[DataFrame, int]:
    """Return the hottest keys with their `n_salts`, and a default salt count for all other keys.

    The default is 1 unless the number of hot keys reaches `MAX_LISTED_KEYS`. Sampling only affects
    how rows are partitioned, never the results.
    """
    rows_per_task = get_rows_per_task(df.sparkSession)
    fraction = min(1.0, SAMPLED_PER_TASK / rows_per_task)
    n_salts = F.ceil(F.count("*") / (fraction * rows_per_task)).alias("n_salts")
    salts_df = df.select(*keys).sample(fraction, seed=0).groupBy(*keys).agg(n_salts)
    hot_keys_df = (
        salts_df.filter("n_salts > 1").orderBy(F.desc("n_salts")).limit(MAX_LISTED_KEYS)
    )
    hot_keys = materialize(hot_keys_df, fewest=F.min("n_salts"))
    return hot_keys.df, (
        hot_keys.totals["fewest"] if hot_keys.n_rows == MAX_LISTED_KEYS else 1
    )


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: list[str], how: str
) -> DataFrame:
    salts_df, default_salts = estimate_salt_counts(df, keys)
    hot_keys_df = F.broadcast(salts_df)
    n_salts = F.coalesce("n_salts", F.lit(default_salts))
    # Salting by partition id spreads even exact duplicates and is deterministic on task retries.
    partition_hash = F.xxhash64(F.spark_partition_id())
    # Null join keys never match, so these rows can go to any partition.
    has_null_key = F.expr(" OR ".join(f"{key} IS NULL" for key in keys))
    salt = F.when(has_null_key, partition_hash).otherwise(
        F.pmod(partition_hash, n_salts)
    )
    salted_df = (
        df.join(hot_keys_df, keys, "left").withColumn("salt", salt).drop("n_salts")
    )
    all_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
    replicated_df = (
        lookup_df.join(hot_keys_df, keys, "left")
        .withColumn("salt", all_salts)
        .drop("n_salts")
    )
    return salted_df.join(replicated_df, [*keys, "salt"], how).drop("salt")
