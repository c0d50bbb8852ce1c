"""Streaming model serving: update movie effects from ratings and score prediction requests."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingloom.functions.ratings import USER_MOVIE_KEY, is_valid
from ratingloom.models.effects import PENALTY, EffectsModel, regularized_mean
from ratingloom.operators.lookup import lookup, prune_lookup_table
from ratingloom.operators.sizing import measure_size
from ratingloom.streaming.sink import StreamJob, computed_once


class LiveMovieEffects(StreamJob):
    """Maintains the global mean rating and each movie's raw and regularized effects.

    The state is a count and a sum per movie. Each batch changes the global mean and therefore
    every effect, so the table (one row per movie) is fully overwritten.
    """

    schema = "movie_id bigint, n bigint, mu double, plain_effect double, shrunk_effect double"
    output_mode = "complete"

    def __init__(self, spark: SparkSession, folder: str, penalty: float = PENALTY):
        super().__init__(spark, folder)
        self.penalty = penalty

    def transform(self, stream: DataFrame) -> DataFrame:
        totals = [F.count("*").alias("n"), F.sum("rating").alias("total")]
        return stream.filter(is_valid()).groupBy("movie_id").agg(*totals)

    def write(self, batch: DataFrame, label: str) -> None:
        with computed_once(batch):
            mu = F.lit(batch.selectExpr("sum(total) / sum(n)").first()[0]).cast(
                "double"
            )
            raw_effect = F.expr("total / n") - mu
            effects = batch.select(
                "movie_id",
                "n",
                mu.alias("mu"),
                raw_effect.alias("plain_effect"),
                regularized_mean(raw_effect, F.col("n"), self.penalty).alias(
                    "shrunk_effect"
                ),
            )
            self.table.replace(effects, label)


class RequestScorer(StreamJob):
    """Scores each request with a static model and appends the prediction and movie title."""

    schema = (
        "request_id bigint, user_id bigint, movie_id bigint, title string, pred double"
    )

    def __init__(
        self, spark: SparkSession, folder: str, model: EffectsModel, movies: DataFrame
    ):
        super().__init__(spark, folder)
        self.model = model
        self.titles = measure_size(movies.select("movie_id", "title"))

    def write(self, batch: DataFrame, label: str) -> None:
        model = replace(
            self.model, users=prune_lookup_table(self.model.users, batch, "user_id")
        )
        predictions = lookup(model.predict(batch), self.titles, "movie_id")
        self.table.append(
            predictions.select("request_id", *USER_MOVIE_KEY, "title", "pred"), label
        )
