"""The effects model: rating = global mean `mu` + movie effect `b_i` + user effect `b_u`.

Movie effects are fitted first, then user effects on the residuals. Each effect is a sum divided by
its row count plus a penalty, which shrinks effects with few ratings towards zero. Both are plain
aggregates, so hot movie or user keys are reduced by map-side aggregation before the shuffle.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingloom.functions.ratings import USER_MOVIE_KEY
from ratingloom.models.storage import StoredModel
from ratingloom.operators.blocks import BlockMatrix
from ratingloom.operators.lookup import lookup
from ratingloom.operators.sides import stack_sides
from ratingloom.operators.sizing import Sized, materialize
from ratingloom.operators.skew import UserCounts

# Default regularization penalty, used when it is not tuned.
PENALTY = 5.0

# How to handle a row with an unseen user or movie: keep it with a null prediction, drop it, or
# treat the missing effect as zero.
COLD_START_POLICIES = ("strict", "drop", "zero")

# Per-rating SQL expressions that are summed into the movie totals.
TOTAL_EXPRESSIONS = {"n": "1L", "total": "rating", "squares": "rating * rating"}


def regularized_mean(mean: Column, n: Column, penalty: float | Column) -> Column:
    """Shrink a mean over `n` rows as if it included `penalty` additional zeros."""
    return mean * (n / (n + penalty))


@dataclass(frozen=True)
class MovieTotals:
    """Per-movie `n`, rating `total` and sum of `squares`, which yield effects for any penalty."""

    table: Sized

    @classmethod
    def of(cls, ratings: DataFrame, earlier: DataFrame | None = None) -> "MovieTotals":
        """Aggregate valid ratings per movie, merging in the `earlier` totals if given."""
        partials = ratings.selectExpr(
            "movie_id",
            *(f"{expr} AS {name}" for name, expr in TOTAL_EXPRESSIONS.items()),
        )
        if earlier is not None:
            partials = partials.unionByName(earlier.select(*partials.columns))
        return cls.of_parts(partials)

    @staticmethod
    def parts(ratings: DataFrame, key: str) -> DataFrame:
        """Compute partial totals by `key` and movie. Any subset can be passed to `of_parts`."""
        sums = (
            F.expr(f"sum({expr}) AS {name}") for name, expr in TOTAL_EXPRESSIONS.items()
        )
        return ratings.groupBy(key, "movie_id").agg(*sums)

    @classmethod
    def of_parts(cls, partials: DataFrame) -> "MovieTotals":
        """Merge partial totals, which may have any number of rows per movie."""
        totals = (
            partials.groupBy("movie_id")
            .sum(*TOTAL_EXPRESSIONS)
            .toDF("movie_id", *TOTAL_EXPRESSIONS)
        )
        stats = {
            "n_ratings": F.expr("coalesce(sum(n), 0)"),
            "mu": F.expr("sum(total) / sum(n)"),
        }
        return cls(materialize(totals, **stats))

    @property
    def mu(self) -> Column:
        """The mean of all ratings; null if there are none."""
        return F.lit(self.table.totals["mu"]).cast("double")

    def effect(self, penalty: float = 0.0) -> Column:
        """Return the movie effect as an expression over the totals."""
        return regularized_mean(F.expr("total / n") - self.mu, F.col("n"), penalty)

    def with_effects(self, **penalties: float) -> Sized:
        """Return the totals with one effect column for each named penalty."""
        effects = [
            self.effect(penalty).alias(name) for name, penalty in penalties.items()
        ]
        movies = self.table.df.select("*", *effects)
        return Sized.of_numbers(movies, self.table.n_rows, len(movies.columns))

    def user_effects(self, ratings: DataFrame, penalty: float = 0.0) -> DataFrame:
        """Compute each user's `n`, `raw_offset` from the mean, and `b_u` net of movie effects."""
        movies = self.with_effects(b_i=penalty).select("movie_id", "b_i")
        offset = F.col("rating") - self.mu
        n = F.count("*")
        return (
            lookup(ratings, movies, "movie_id", "inner")
            .groupBy("user_id")
            .agg(
                n.alias("n"),
                F.avg(offset).alias("raw_offset"),
                regularized_mean(F.avg(offset - F.col("b_i")), n, penalty).alias("b_u"),
            )
        )


@dataclass(frozen=True)
class EffectsModel(StoredModel):
    """A fitted model: `movies` holds the totals and `b_i`; `users` holds `n` and `b_u`."""

    mean_rating: float | None
    penalty: float
    n_ratings: int
    movies: Sized
    users: Sized

    @property
    def mu(self) -> Column:
        """The mean training rating; null if the training set was empty."""
        return F.lit(self.mean_rating).cast("double")

    @property
    def base(self) -> Column:
        """The baseline prediction `mu + b_i + b_u`, for use on the output of `attach`."""
        return self.mu + F.col("b_i") + F.col("b_u")

    @property
    def lenient_base(self) -> Column:
        """Like `base`, but missing effects are treated as zero."""
        return self.mu + F.expr("coalesce(b_i, 0)") + F.expr("coalesce(b_u, 0)")

    @property
    def totals(self) -> MovieTotals:
        """The movie totals of the training ratings. Reusing them saves a scan when refitting."""
        stats = {"mu": self.mean_rating, "n_ratings": self.n_ratings}
        sums = self.movies.select("movie_id", "n", "total", "squares")
        return MovieTotals(replace(sums, totals=stats))

    @property
    def user_counts(self) -> UserCounts:
        """The number of training ratings per user."""
        return UserCounts(self.users.df, self.n_ratings)

    def predictions_by_method(self) -> dict[str, Column]:
        """Return the three nested models' predictions over `attach` output, simplest first."""
        return {
            "mean": self.mu,
            "movie": self.mu + F.col("b_i"),
            "movie_user": self.base,
        }

    def attach(self, df: DataFrame, known_only: bool = False) -> DataFrame:
        """Join `b_i` and `b_u`. Rows with unseen ids get nulls, or are dropped if `known_only`."""
        return self._attach(df, ["b_i"], ["b_u"], known_only)

    def residuals(self, ratings: DataFrame) -> DataFrame:
        """Add both effects and the residual `res`, the rating minus the baseline prediction."""
        return self.attach(ratings).withColumn("res", F.col("rating") - self.base)

    def residual_matrix(self, ratings: DataFrame) -> BlockMatrix:
        """Build the user-movie matrix of mean residuals from the training ratings or a subset."""
        entries = ratings.selectExpr(
            *USER_MOVIE_KEY, "1 AS weight", "double(rating) AS total"
        )
        entries = self.user_counts.merge_busy(entries, ["weight", "total"])
        movie_baselines = self.movies.select(
            "movie_id", (self.mu + F.col("b_i")).alias("level")
        )
        return BlockMatrix(entries, self.users.df, self.n_ratings, movie_baselines)

    def predict(self, pairs: DataFrame, cold_start: str = "strict") -> DataFrame:
        """Add both effects and the unclamped `pred`, using one of the `COLD_START_POLICIES`."""
        if cold_start not in COLD_START_POLICIES:
            raise ValueError(
                f"cold_start must be one of {COLD_START_POLICIES}, not {cold_start!r}"
            )
        joined = self.attach(pairs, known_only=cold_start == "drop")
        return joined.withColumn(
            "pred", self.lenient_base if cold_start == "zero" else self.base
        )

    def by_side(self) -> DataFrame:
        """Union the user and movie effects into one table: `side`, `id`, `n` and `effect`."""
        return stack_sides(
            self.users.df.selectExpr("user_id", "n", "b_u AS effect"),
            self.movies.df.selectExpr("movie_id", "n", "b_i AS effect"),
        )

    def _attach(
        self,
        df: DataFrame,
        movie_cols: list[Column | str],
        user_cols: list[Column | str],
        known_only: bool,
    ) -> DataFrame:
        how = "inner" if known_only else "left"
        movies = self.movies.select("movie_id", *movie_cols)
        users = self.users.select("user_id", *user_cols)
        # Join users first, so the rows are still narrow if that join needs a shuffle.
        joined = lookup(lookup(df, users, "user_id", how), movies, "movie_id", how)
        return joined.select(*df.columns, *movies.df.columns[1:], *users.df.columns[1:])


def fit_effects(
    ratings: DataFrame, penalty: float = 0.0, totals: MovieTotals | None = None
) -> EffectsModel:
    """Fit the model on valid ratings in two scans, or in one given precomputed `totals`."""
    if penalty < 0:
        raise ValueError(f"the penalty must not be negative, but is {penalty}")
    totals = totals or MovieTotals.of(ratings)
    users = materialize(totals.user_effects(ratings, penalty).drop("raw_offset"))
    stats = totals.table.totals
    movies = totals.with_effects(b_i=penalty)
    return EffectsModel(stats["mu"], penalty, stats["n_ratings"], movies, users)
