"""Predict ratings for cold-start movies from their genres and each user's genre preferences.

A movie with k genres has a weight of 1/k in each. A user's preference for a genre is the ridge
regression coefficient of their residuals on that weight, and a prediction uses the mean preference
over the movie's genres. Fitting needs only sums. Movies are split into folds, and since a movie's
mean rating depends on no other movie, the same scans fit every leave-one-fold-out model as well as
the full model.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingloom.functions.ratings import USER_MOVIE_KEY, clamp
from ratingloom.functions.text import parse_genres
from ratingloom.models.effects import MovieTotals
from ratingloom.operators.lookup import lookup
from ratingloom.operators.sizing import Sized, materialize, measure_size
from ratingloom.operators.skew import UserCounts
from ratingloom.session import run_concurrently, compute_task_count

N_FOLDS = 5
# Ridge penalty, equivalent to this many extra single-genre ratings with zero residual.
GENRE_PENALTY = 1.5
# Approximate row multiplier for task sizing, to account for the per-genre aggregates.
RATING_WEIGHT = 4


@dataclass(frozen=True)
class GenreModel:
    """The mean rating, user effects and genre preferences, with one entry per held-out fold.

    Entry `n_folds` is fitted on all folds. A user's `likings` is a flattened array with these
    entries for each of their `rated_genres`, in order.
    """

    n_folds: int
    means: list[float | None]
    catalogue: Sized
    users: Sized

    def predict(self, pairs: DataFrame, as_unseen: bool = False) -> DataFrame:
        """Add the movie's `fold`, the `base` (mean plus user effect) and the clamped `pred`.

        With `as_unseen`, all ratings in the movie's fold are held out. The genre adjustment is zero
        for an unknown user or a movie without genres. `base` and `pred` are null if there are no
        usable ratings.
        """
        # Join users first so that the rows are still narrow if that join needs a shuffle.
        joined = lookup(
            lookup(pairs, self.users, "user_id"), self.catalogue, "movie_id"
        )
        fold_index = "fold" if as_unseen else str(self.n_folds)
        flat_index = f"int(array_position(rated_genres, genre) - 1) * {self.n_folds + 1} + {fold_index}"
        total = f"aggregate(genres, 0D, (x, genre) -> x + coalesce(get(likings, {flat_index}), 0))"
        mu = F.lit(self.means).cast("array<double>")[F.expr(fold_index)]
        base = mu + F.expr(f"coalesce(effects[{fold_index}], 0)")
        preference = F.expr(f"coalesce(try_divide({total}, array_size(genres)), 0)")
        scored = joined.withColumn("fold", _fold_id(self.n_folds)).withColumn(
            "base", base
        )
        scored = scored.withColumn("score", F.col("base") + preference)
        return scored.select(
            *pairs.columns, "fold", "base", clamp(F.col("score")).alias("pred")
        )


def fit_genres(
    ratings: DataFrame,
    movies: DataFrame,
    n_folds: int = N_FOLDS,
    penalty: float = GENRE_PENALTY,
) -> GenreModel:
    """Fit on valid ratings and a catalogue with one row of `genres` per movie."""
    if n_folds < 1 or penalty <= 0:
        raise ValueError("the number of folds and the penalty must be positive")

    def out_of_fold_sums(value: str) -> Column:
        """Return an array of sums excluding each fold in turn, followed by the overall sum."""
        sums = (f"sum(if(fold <> {fold}, {value}, 0))" for fold in range(n_folds + 1))
        return F.expr(f"array({', '.join(sums)})")

    def out_of_fold_means(value: str, weight: str) -> Column:
        return F.zip_with(
            out_of_fold_sums(value),
            out_of_fold_sums(weight),
            lambda x, n: F.try_divide(x, n),
        )

    spark = ratings.sparkSession
    totals, counts = run_concurrently(
        spark, lambda: MovieTotals.of(ratings).table, lambda: UserCounts.of(ratings)
    )
    [means] = (
        totals.df.withColumn("fold", _fold_id(n_folds))
        .agg(out_of_fold_means("total", "n"))
        .first()
    )
    catalogue = measure_size(
        movies.select("movie_id", parse_genres(F.col("genres")).alias("genres"))
    )
    movie_means = totals.select("movie_id", F.expr("total / n AS level"))
    # Repartition the narrow ratings by user once to avoid shuffling the wide per-genre aggregates.
    narrow = counts.merge_busy(
        ratings.selectExpr(*USER_MOVIE_KEY, "1L AS n", "rating"), ["n", "rating"]
    )
    by_user = narrow.repartition(
        compute_task_count(spark, RATING_WEIGHT * counts.n_ratings), "user_id"
    )
    residuals = lookup(by_user, movie_means, "movie_id", "inner").withColumns(
        {"fold": _fold_id(n_folds), "excess": F.expr("rating - n * level")}
    )
    effects = residuals.groupBy("user_id").agg(
        out_of_fold_means("excess", "n").alias("effects")
    )
    exploded = lookup(residuals, catalogue, "movie_id", "inner").selectExpr(
        "user_id",
        "fold",
        "n",
        "excess",
        "explode(genres) AS genre",
        "1 / size(genres) AS share",
    )
    sums = F.arrays_zip(
        out_of_fold_sums("share * excess").alias("pull"),
        out_of_fold_sums("n * share").alias("weight"),
        out_of_fold_sums("n * share * share").alias("mass"),
    )
    by_genre = exploded.groupBy("user_id", "genre").agg(sums.alias("sums"))
    genre_stats = by_genre.groupBy("user_id").agg(
        F.expr("collect_list(struct(genre, sums)) AS tastes")
    )
    preference = f"(s, entry) -> (s.pull - s.weight * effects[entry]) / (s.mass + {float(penalty)}D)"
    users = effects.join(genre_stats, "user_id", "left").selectExpr(
        "user_id",
        "effects",
        "tastes.genre AS rated_genres",
        f"flatten(transform(tastes, taste -> transform(taste.sums, {preference}))) AS likings",
    )
    return GenreModel(n_folds, means, catalogue, materialize(users))


def _fold_id(n_folds: int) -> Column:
    return F.expr(f"int(pmod(movie_id, {n_folds}))")
