"""Train/holdout splits with no cold-start users or movies in the holdout.

A model cannot score an id it was not trained on, so held-out rows with such ids are returned to
training. This is done in a single pass: a returned row does not make other rows eligible.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingloom.functions.ratings import USER_MOVIE_KEY, RATING_COLUMNS, label_sides
from ratingloom.operators.lookup import lookup, bloom_filter_rows
from ratingloom.operators.sampling import (
    HOLDOUT_FRACTION,
    SEED,
    number_duplicates,
    stratified_sample,
)
from ratingloom.operators.sides import group_by_side, materialize_sides
from ratingloom.operators.sizing import Sized, materialize


@dataclass(frozen=True)
class UnseenIds:
    """The users and movies that occur only in held-out rows.

    Joins use these ids because there are far fewer of them than training ids.
    """

    by_side: dict[str, Sized]

    @classmethod
    def among(cls, df: DataFrame, is_holdout: Column) -> "UnseenIds":
        """Find the unseen ids in a table whose held-out rows are flagged by `is_holdout`."""
        per_id = group_by_side(df, F.bool_and(is_holdout).alias("unseen"))
        return cls(materialize_sides(per_id.filter("unseen")))

    def mark(self, df: DataFrame) -> DataFrame:
        """Add `unseen`: which id is missing from training ('user', 'movie' or 'both'), or null."""
        marked, flags = df, []
        for side, ids in self.by_side.items():
            key, flag_column = f"{side}_id", f"unseen_{side}"
            if ids.n_rows:
                marked = lookup(
                    marked, ids.select(key, F.col("unseen").alias(flag_column)), key
                )
            flags.append(F.col(flag_column) if ids.n_rows else F.lit(False))
        return marked.select(*df.columns, label_sides(*flags).alias("unseen"))


def flag_holdout(train: DataFrame, holdout: DataFrame) -> DataFrame:
    """Union both tables, with `held` set to true on the holdout rows."""
    flagged_holdout = holdout.withColumn("held", F.lit(True))
    return train.withColumn("held", F.lit(False)).unionByName(flagged_holdout)


def mark_unseen(train: DataFrame, holdout: DataFrame) -> DataFrame:
    """Add `unseen` to `holdout`: which id is not in `train` ('user', 'movie' or 'both'), or null."""
    return UnseenIds.among(flag_holdout(train, holdout), F.col("held")).mark(holdout)


def _assign_holdout(
    df: DataFrame, n_rows: int, split: str, flag_column: str, share: float, seed: int
) -> DataFrame:
    """Sample 'train' rows, mark them in `flag_column`, and assign the eligible ones to `split`."""
    in_train = F.col("split") == "train"
    sample = stratified_sample(df.filter(in_train), n_rows, share, seed, split)
    flagged = df.withColumn(flag_column, in_train & sample.picked)
    unseen = UnseenIds.among(flagged.filter(in_train), F.col(flag_column))
    if all(ids.fits_broadcast for ids in unseen.by_side.values()):
        marked = unseen.mark(flagged)
    else:
        # This join needs a shuffle, so join only the sampled rows and materialize to run it once.
        marked_sample = materialize(unseen.mark(flagged.filter(flag_column))).df
        marked = marked_sample.unionByName(
            flagged.filter(~F.col(flag_column)), allowMissingColumns=True
        )
    is_holdout = F.col(flag_column) & F.col("unseen").isNull()
    return marked.withColumn(
        "split", F.when(is_holdout, split).otherwise(F.col("split"))
    ).drop("unseen")


def split_two_ways(
    ratings: DataFrame,
    share: float = HOLDOUT_FRACTION,
    seed: int = SEED,
    holdout_name: str = "holdout",
) -> DataFrame:
    """Assign each rating a `split`, 'train' or `holdout_name`, and flag sampled rows as `drawn`."""
    df, n_rows = number_duplicates(ratings)
    df = df.withColumn("split", F.lit("train"))
    df = _assign_holdout(df, n_rows, holdout_name, "drawn", share, seed)
    return df.select(*RATING_COLUMNS, "drawn", "split")


def split_three_ways(
    ratings: DataFrame, share: float = HOLDOUT_FRACTION, seed: int = SEED
) -> DataFrame:
    """Hold out 'validation' from all ratings, then 'test' from the rest, leaving 'train'."""
    df, n_rows = number_duplicates(ratings)
    df = df.withColumn("split", F.lit("train"))
    df = _assign_holdout(df, n_rows, "validation", "drawn_first", share, seed)
    df = _assign_holdout(df, n_rows, "test", "drawn_second", share, seed)
    return df.select(*RATING_COLUMNS, "drawn_first", "drawn_second", "split")


def read_split(splits: DataFrame, *names: str) -> DataFrame:
    """Return the ratings in the named splits, reading only their partitions."""
    return splits.filter(F.col("split").isin(*names)).select(*RATING_COLUMNS)


def require_known_ids(splits: DataFrame) -> None:
    """Raise ValueError if any held-out user or movie is missing from the 'train' split."""
    unseen = UnseenIds.among(splits, F.col("split") != "train").by_side
    n_users = unseen["user"].n_rows
    n_movies = unseen["movie"].n_rows
    if n_users or n_movies:
        raise ValueError(
            f"training lacks {n_users} held-out users and {n_movies} held-out movies"
        )


def unrated_pairs(holdout: DataFrame, train: DataFrame) -> DataFrame:
    """Return the held-out rows whose user-movie pair is not in `train`, scanning `train` once."""
    holdout_pairs = materialize(holdout.select(*USER_MOVIE_KEY).distinct())
    candidates = bloom_filter_rows(
        train.select(*USER_MOVIE_KEY), holdout_pairs, USER_MOVIE_KEY
    )
    rated = materialize(
        lookup(candidates, holdout_pairs, USER_MOVIE_KEY, "left_semi").distinct()
    )
    return lookup(holdout, rated, USER_MOVIE_KEY, "left_anti")


def audit_holdout(train: DataFrame, probe: DataFrame) -> DataFrame:
    """Return one row with both sets' sizes and mean ratings, and unseen and leaked probe counts."""
    is_holdout = F.col("held")
    is_user = F.col("side") == "user"
    per_id = group_by_side(
        flag_holdout(train, probe),
        F.count_if(~is_holdout).alias("n_train"),
        F.count_if(is_holdout).alias("n_probe"),
        F.sum(F.when(~is_holdout, F.col("rating"))).alias("train_total"),
        F.sum(F.when(is_holdout, F.col("rating"))).alias("probe_total"),
    )

    def sum_if(name: str, condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col(name))), F.lit(0))

    is_unseen = F.col("n_train") == 0
    is_pair = F.col("side").isNull()
    return per_id.unionByName(
        _leaked_pairs(train, probe), allowMissingColumns=True
    ).agg(
        sum_if("n_train", is_user).alias("n_train"),
        sum_if("n_probe", is_user).alias("n_probe"),
        F.try_divide(sum_if("train_total", is_user), sum_if("n_train", is_user)).alias(
            "train_mean"
        ),
        F.try_divide(sum_if("probe_total", is_user), sum_if("n_probe", is_user)).alias(
            "probe_mean"
        ),
        sum_if("n_probe", is_unseen & is_user).alias("n_unseen_user"),
        sum_if("n_probe", is_unseen & ~is_user).alias("n_unseen_movie"),
        sum_if("n_probe", is_pair).alias("n_shared_pair"),
        sum_if("n_copied", is_pair).alias("n_copied"),
    )


def _leaked_pairs(train: DataFrame, probe: DataFrame) -> DataFrame:
    """For each pair in both sets, count its probe rows and those that duplicate a training row."""
    probe_pairs = materialize(probe.select(*USER_MOVIE_KEY).distinct())
    is_holdout = F.col("held")
    return (
        flag_holdout(lookup(train, probe_pairs, USER_MOVIE_KEY, "left_semi"), probe)
        .groupBy(*RATING_COLUMNS)
        .agg(F.count_if(is_holdout).alias("n"), F.bool_or(~is_holdout).alias("trained"))
        .groupBy(*USER_MOVIE_KEY)
        .agg(
            F.sum("n").alias("n_probe"),
            F.expr("sum(n) FILTER (WHERE trained) AS n_copied"),
            F.bool_or("trained").alias("shared"),
        )
        .filter("shared")
        .select("n_probe", "n_copied")
    )
