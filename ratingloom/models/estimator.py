"""A `pyspark.ml` estimator that wraps the rating models for use with Spark's tuning tools."""

from typing import Any

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasLabelCol, HasPredictionCol, HasSeed
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingloom.functions.ratings import is_valid
from ratingloom.functions.vectors import RANK
from ratingloom.models.effects import EffectsModel, fit_effects
from ratingloom.models.factorization import MOVIE_L2, USER_L2, FactorSettings
from ratingloom.models.hybrid import HybridModel, fit_hybrid
from ratingloom.operators.sampling import SEED


class _RatingParams(HasLabelCol, HasPredictionCol, HasSeed):
    userCol = Param(
        Params._dummy(), "userCol", "integer user ids", TypeConverters.toString
    )
    movieCol = Param(
        Params._dummy(), "movieCol", "integer movie ids", TypeConverters.toString
    )
    penalty = Param(
        Params._dummy(), "penalty", "shrinks both effects", TypeConverters.toFloat
    )
    nFactors = Param(
        Params._dummy(), "nFactors", "0 fits effects alone", TypeConverters.toInt
    )
    userL2 = Param(
        Params._dummy(), "userL2", "shrinks user factors", TypeConverters.toFloat
    )
    movieL2 = Param(
        Params._dummy(), "movieL2", "shrinks movie factors", TypeConverters.toFloat
    )
    coldStart = Param(
        Params._dummy(), "coldStart", "strict, drop or zero", TypeConverters.toString
    )

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(
            userCol="user_id",
            movieCol="movie_id",
            labelCol="rating",
            penalty=0.0,
            nFactors=RANK,
            userL2=USER_L2,
            movieL2=MOVIE_L2,
            coldStart="strict",
            seed=SEED,
        )

    def _pair(self) -> list[Column]:
        return [
            F.col(self.getOrDefault(self.userCol)).cast("long").alias("user_id"),
            F.col(self.getOrDefault(self.movieCol)).cast("long").alias("movie_id"),
        ]


class _PredictorWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.fitted.save(f"{path}/model")


class _PredictorReader(DefaultParamsReader):
    def load(self, path: str) -> "RatingPredictor":
        predictor = super().load(path)
        model_class = (
            HybridModel if predictor.getOrDefault(predictor.nFactors) else EffectsModel
        )
        predictor.fitted = model_class.load(self.sparkSession, f"{path}/model")
        return predictor


class RatingPredictor(Model, _RatingParams, MLReadable, MLWritable):
    """Adds predictions from the `fitted` model. Supports standard ML pipeline persistence."""

    def __init__(self, fitted: EffectsModel | None = None):
        super().__init__()
        self.fitted = fitted

    def write(self) -> DefaultParamsWriter:
        """Return a writer that saves the parameters and the fitted model."""
        return _PredictorWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        """Return a reader that loads a predictor saved with `write`."""
        return _PredictorReader(cls)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        pairs = dataset.select(*self._pair(), F.struct("*").alias("row"))
        predictions = self.fitted.predict(pairs, self.getOrDefault(self.coldStart))
        return predictions.select("row.*", F.col("pred").alias(self.getPredictionCol()))


class RatingEstimator(
    Estimator, _RatingParams, DefaultParamsReadable, DefaultParamsWritable
):
    """Fits the hybrid model, or the effects model if `nFactors=0`, on a dataset's valid ratings."""

    def __init__(self, **params: Any):
        super().__init__()
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> RatingPredictor:
        rating = F.col(self.getLabelCol()).cast("double").alias("rating")
        ratings = dataset.select(*self._pair(), rating).filter(is_valid())
        model = fit_effects(ratings, self.getOrDefault(self.penalty))
        factor_params = (self.nFactors, self.userL2, self.movieL2)
        settings = FactorSettings(*map(self.getOrDefault, factor_params))
        if settings.n_factors:
            model = fit_hybrid(ratings, settings, self.getSeed(), model)
        return self._copyValues(RatingPredictor(model))
