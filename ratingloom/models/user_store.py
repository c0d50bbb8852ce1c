"""Bucketed storage for ratings and an effects model, so per-user work never reshuffles ratings.

All rating sets and the user effects are co-bucketed by user and `slot`, a salt column. Most users
have one slot. Heavy users get enough slots to avoid bucket skew, with their effect replicated to
each. Movie effects are denormalized onto the ratings, which avoids a shuffle even when the
catalogue is too large to broadcast.
"""

from collections.abc import Mapping
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingloom.functions.ratings import RATING_COLUMNS
from ratingloom.models.effects import EffectsModel
from ratingloom.operators.lookup import lookup
from ratingloom.operators.sizing import Sized, materialize
from ratingloom.operators.skew import UserCounts
from ratingloom.session import run_concurrently
from ratingloom.sources.buckets import Bucketing
from ratingloom.sources.commits import REPLACE, CommitFolder
from ratingloom.sources.tables import SCHEMAS, union_all

KEYS = ["user_id", "slot"]
# Maximum slot size as a fraction of a bucket, with a floor of `MIN_SLOT_ROWS` rows.
SLOT_FRACTION = 1 / 64
MIN_SLOT_ROWS = 64

RATING_SCHEMA = f"{SCHEMAS['ratings']}, b_i double, slot int"
USER_SCHEMA = "user_id bigint, n bigint, b_u double, slot int"
MOVIE_SCHEMA = "movie_id bigint, n bigint, b_i double"


def write_store(
    path: str, model: EffectsModel, rating_sets: Mapping[str, DataFrame], label: str
) -> None:
    """Write named sets of valid ratings and a model, replacing the entire store at `path`."""
    spark = model.users.df.sparkSession
    counts = UserCounts.of(
        union_all(df.select("user_id") for df in rating_sets.values())
    )
    bucketing = Bucketing.sized(spark, KEYS, counts.n_ratings)
    rows_per_slot = max(
        MIN_SLOT_ROWS, SLOT_FRACTION * counts.n_ratings / bucketing.n_buckets
    )
    slot_counts = counts.users.select(
        "user_id", F.ceil(F.col("n") / rows_per_slot).alias("n_slots")
    )
    heavy_users = materialize(slot_counts.filter("n_slots > 1"))
    exploded_slots = F.explode(
        F.expr("sequence(0, int(coalesce(n_slots, 1)) - 1)")
    ).alias("slot")
    users = lookup(model.users.df, heavy_users, "user_id").select(
        "user_id", "n", "b_u", exploded_slots
    )
    movies = model.movies.select("movie_id", "n", "b_i")

    def write_set(name: str, folder: str) -> None:
        ratings = lookup(
            rating_sets[name], movies.select("movie_id", "b_i"), "movie_id"
        )
        salted_df = _assign_slots(ratings.select(*RATING_COLUMNS, "b_i"), heavy_users)
        bucketing.write(salted_df, f"{folder}/sets/{name}")

    def write_tables(folder: str) -> dict[str, Any]:
        run_concurrently(
            spark,
            *(partial(write_set, name, folder) for name in rating_sets),
            lambda: bucketing.write(users, f"{folder}/users"),
            lambda: movies.df.write.parquet(f"{folder}/movies"),
        )
        return {
            "mu": model.mean_rating,
            "n_buckets": bucketing.n_buckets,
            "sets": list(rating_sets),
        }

    CommitFolder(spark, path).commit(REPLACE, label, write_tables)


def _assign_slots(df: DataFrame, heavy_users: Sized) -> DataFrame:
    """Salt heavy users' rows by row position, so even exact duplicates spread across slots."""
    slot = F.expr("int(pmod(xxhash64(monotonically_increasing_id()), n_slots)) AS slot")
    salted_df = lookup(df, heavy_users, "user_id", "inner").select(*df.columns, slot)
    unsalted_df = lookup(df, heavy_users, "user_id", "left_anti").withColumn(
        "slot", F.lit(0)
    )
    # Materialize the nondeterministic salt so that a task retry cannot assign different slots.
    return materialize(salted_df).df.unionByName(unsalted_df)


class UserStore:
    """Reader for the latest committed store at a path. The store is self-contained."""

    def __init__(self, spark: SparkSession, path: str):
        commits = CommitFolder(spark, path)
        if not commits.current():
            raise FileNotFoundError(f"no ratings have been stored at {path}")
        [latest] = commits.current()
        self._spark = spark
        self._folder = commits.folder(latest)
        metadata = commits.notes(latest)
        self._bucketing = Bucketing(KEYS, metadata["n_buckets"])
        self.sets: list[str] = metadata["sets"]
        self.mu: Column = F.lit(metadata["mu"]).cast("double")

    def ratings(self, name: str) -> DataFrame:
        """Read one of the rating `sets`, including `b_i` and `slot`."""
        return self._bucketing.read(
            self._spark, f"{self._folder}/sets/{name}", RATING_SCHEMA
        )

    def users(self) -> DataFrame:
        """Read each training user's rating count and effect, with one row per `slot`."""
        return self._bucketing.read(self._spark, f"{self._folder}/users", USER_SCHEMA)

    def movies(self) -> DataFrame:
        """Read each training movie's rating count and effect."""
        return self._spark.read.schema(MOVIE_SCHEMA).parquet(f"{self._folder}/movies")

    def residuals(self, name: str) -> DataFrame:
        """Return a rating set with both effects and the residual `res`, each null for unseen ids.

        The join is bucketed, so neither it nor grouping the result by `KEYS` needs a shuffle.
        """
        joined = self.ratings(name).join(self.users(), KEYS, "left")
        residual = F.col("rating") - (self.mu + F.col("b_i") + F.col("b_u"))
        return joined.select(
            *RATING_COLUMNS, "b_i", "b_u", residual.alias("res"), "slot"
        )

    def errors_by_slot(self, name: str) -> DataFrame:
        """Aggregate errors by user and slot.

        `n` counts all rows, `n_scored` those with both effects; `squares` sums squared residuals.
        """
        agg_exprs = (
            "count(*) AS n",
            "count(res) AS n_scored",
            "sum(res * res) AS squares",
        )
        return self.residuals(name).groupBy(*KEYS).agg(*map(F.expr, agg_exprs))
