"""Skew mitigation for partitioning ratings by user."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingloom.operators.lookup import lookup
from ratingloom.operators.sizing import Sized, materialize
from ratingloom.session import compute_task_count

# A user is a hot key if this many users of that size would fill a task.
HOT_USERS_PER_TASK = 4


class UserCounts(NamedTuple):
    """A table's per-user row counts `n` and total row count `n_ratings`."""

    users: DataFrame
    n_ratings: int

    @classmethod
    def of(cls, ratings: DataFrame, *aggregates: Column) -> "UserCounts":
        """Count the ratings per user, and compute any additional aggregates in the same scan."""
        users = ratings.groupBy("user_id").agg(F.count("*").alias("n"), *aggregates)
        counts = materialize(users, n_ratings=F.expr("coalesce(sum(n), 0)"))
        return cls(counts.df, counts.totals["n_ratings"])

    def merge_busy(self, df: DataFrame, sum_columns: Sequence[str] = ()) -> DataFrame:
        """Deduplicate hot users' rows on all columns except `sum_columns`, which are summed.

        Only duplicates can give a user more rows than there are movies, so afterwards every user
        fits in a task. Other users' rows would barely shrink, so they skip the shuffle.
        """
        keys = [name for name in df.columns if name not in sum_columns]
        totals = [F.sum(name).alias(name) for name in sum_columns]
        return self.shrink_busy(
            df,
            lambda hot_rows: (
                hot_rows.groupBy(*keys).agg(*totals) if totals else hot_rows.distinct()
            ),
        )

    def shrink_busy(
        self, df: DataFrame, reduce_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply `reduce_fn` to hot users' rows, leaving all other rows unchanged."""
        max_hot_users = HOT_USERS_PER_TASK * compute_task_count(
            df.sparkSession, self.n_ratings
        )
        hot_users = self.users.filter(
            F.col("n") > self.n_ratings / max_hot_users
        ).select("user_id")
        hot_users = Sized.of_numbers(hot_users, max_hot_users, 1)
        reduced = reduce_fn(lookup(df, hot_users, "user_id", "left_semi"))
        return lookup(df, hot_users, "user_id", "left_anti").unionByName(reduced)
