"""Hybrid model: unpenalized effects plus factorized residuals, clamped to the rating scale."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingloom.functions.ratings import clamp
from ratingloom.functions.vectors import (
    dot,
    slice_vector,
    features_as_double,
    cast_vectors_to_double,
)
from ratingloom.models.effects import EffectsModel, fit_effects
from ratingloom.models.factorization import FactorSettings, factorize, spans
from ratingloom.operators.blocks import BlockMatrix
from ratingloom.operators.recommending import N_RECOMMENDATIONS, top_unrated
from ratingloom.operators.sampling import SEED
from ratingloom.operators.sides import stack_sides
from ratingloom.operators.sizing import Sized


@dataclass(frozen=True)
class HybridModel(EffectsModel):
    """An effects model whose movies and users also have `features`, keyed by their original ids.

    `training` records the settings and seed, the number of `passes`, the final `objective`, and
    whether the fit `converged`.
    """

    n_factors: int
    training: dict[str, Any]

    @classmethod
    def load_complete(cls, spark: SparkSession, path: str) -> Self:
        """Like `load`, but raise if the row counts differ from the stored metadata."""
        model = cls.load(spark, path)
        if any(side.df.count() != side.n_rows for side in (model.movies, model.users)):
            raise ValueError(f"the model at {path} is incomplete")
        return model

    def attach(self, rows: DataFrame, known_only: bool = False) -> DataFrame:
        """Add both effects, the user's factors `p` and the movie's factors `q`."""
        features = F.col("features")
        movie_cols = ["b_i", features.alias("q")]
        user_cols = ["b_u", features.alias("p")]
        return cast_vectors_to_double(
            self._attach(rows, movie_cols, user_cols, known_only), "p", "q"
        )

    def predict(self, pairs: DataFrame, cold_start: str = "strict") -> DataFrame:
        """Add the effects-only `base` and the clamped `pred`, which includes the factors."""
        attached = super().predict(pairs, cold_start).withColumnRenamed("pred", "base")
        interaction = F.coalesce(dot("p", "q", slice(0, self.n_factors)), F.lit(0.0))
        scored = attached.withColumn("score", F.col("base") + interaction)
        return scored.select(
            *pairs.columns, "base", clamp(F.col("score")).alias("pred")
        )

    def predict_each(self, pairs: DataFrame, widths: Sequence[int]) -> DataFrame:
        """For known pairs, add `base` and clamped `preds`, one per concatenated set of factors."""
        # As separate columns, these terms would generate a method too large for the JVM to compile.
        interactions = F.array(*(dot("p", "q", span) for span in spans(widths)))
        preds = F.transform(interactions, lambda x: clamp(self.base + x)).alias("preds")
        known = self.attach(pairs, known_only=True)
        return known.select(*pairs.columns, self.base.alias("base"), preds)

    def recommend(self, ratings: DataFrame, k: int = N_RECOMMENDATIONS) -> DataFrame:
        """Return each user's top `k` movies not rated in `ratings`, with the clamped `pred`."""
        # Append two dimensions so the full score, including effects, is a single dot product.
        one = F.lit(1.0)
        users = _extend_features(self.users, "user_id", one, self.mu + F.col("b_u"))
        movies = _extend_features(self.movies, "movie_id", F.col("b_i"), one)
        top_movies = top_unrated(users, movies, ratings, self.user_counts, k)
        return top_movies.withColumn("pred", clamp(F.col("score"))).drop("score")

    def factors_by_side(self) -> DataFrame:
        """Return user and movie factors in one table: `side`, `id`, `n` and `features`."""
        return stack_sides(
            self.users.df.select("user_id", "n", "features"),
            self.movies.df.select("movie_id", "n", "features"),
        )

    def objective(self, ratings: DataFrame, settings: FactorSettings) -> float:
        """Return the squared error on the training ratings plus the L1 and L2 penalties."""
        error = F.col("rating") - self.base - dot("p", "q", slice(0, self.n_factors))
        costs = self.attach(ratings, known_only=True).select((error**2).alias("cost"))
        for side, l2, l1 in (
            (self.users, settings.user_l2, settings.user_l1),
            (self.movies, settings.movie_l2, settings.movie_l1),
        ):
            factors = side.df.select("n", F.explode(features_as_double()).alias("x"))
            costs = costs.union(
                factors.selectExpr(f"n * ({l2}D * x * x + {l1}D * abs(x))")
            )
        return costs.agg(F.sum("cost")).first()[0] or 0.0

    def zero_share(self) -> float | None:
        """Return the fraction of factor values that are exactly zero."""
        factors = self.factors_by_side().selectExpr("explode(features) AS x")
        return factors.selectExpr("avg(double(x = 0))").first()[0]


def fit_hybrid(
    ratings: DataFrame,
    settings: FactorSettings = FactorSettings(),
    seed: int = SEED,
    effects: EffectsModel | None = None,
) -> HybridModel:
    """Fit on valid ratings, reusing their `effects` if those have been fitted already."""
    _, (model,) = fit_hybrid_candidates(
        ratings, effects or fit_effects(ratings), [settings], seed
    )
    return model


def fit_hybrid_candidates(
    ratings: DataFrame,
    effects: EffectsModel,
    candidates: Sequence[FactorSettings],
    seed: int,
    initial_factors: DataFrame | None = None,
    residuals: BlockMatrix | None = None,
) -> tuple[HybridModel, list[HybridModel]]:
    """Fit in shared passes; return a model with all factors concatenated, and one per candidate."""
    factors = factorize(ratings, effects, candidates, seed, initial_factors, residuals)
    build_model = partial(with_factors, effects, factors.users, factors.movies)
    slices = spans([settings.n_factors for settings in candidates])
    metadata = [
        _build_training_metadata(settings, factors.objectives[settings], seed)
        for settings in candidates
    ]
    return build_model(slice(0, slices[-1].stop), {}), list(
        map(build_model, slices, metadata)
    )


def with_factors(
    effects: EffectsModel,
    users: DataFrame,
    movies: DataFrame,
    span: slice,
    training: dict,
) -> HybridModel:
    """Build a hybrid model by joining `effects` to a `span` of the user and movie `features`.

    The join is skipped for a factor table that already contains its side's effect columns.
    """
    width = span.stop - span.start

    def join_factors(side: Sized, factors: DataFrame, join_key: str) -> Sized:
        has_effects = set(side.df.columns) < set(factors.columns)
        df = factors if has_effects else side.df.join(factors, join_key)
        df = df.withColumn("features", slice_vector("features", span))
        return Sized.of_numbers(df, side.n_rows, len(df.columns) + width)

    scalar_fields = effects.mean_rating, effects.penalty, effects.n_ratings
    sides = join_factors(effects.movies, movies, "movie_id"), join_factors(
        effects.users, users, "user_id"
    )
    return HybridModel(*scalar_fields, *sides, width, training)


def _build_training_metadata(
    settings: FactorSettings, objectives: Sequence[float], seed: int
) -> dict[str, Any]:
    return settings._asdict() | {
        "seed": seed,
        "passes": len(objectives),
        "objective": objectives[-1] if objectives else None,
        "converged": settings.has_converged(objectives),
    }


def _extend_features(side: Sized, key: str, *extra_features: Column) -> Sized:
    features = F.concat(features_as_double(), F.array(*extra_features))
    return side.select(key, features.alias("features"))
