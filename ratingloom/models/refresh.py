"""Incrementally refresh a stored effects model with new batches of ratings."""

from pyspark.sql import DataFrame, SparkSession

from ratingloom.functions.ratings import USER_MOVIE_KEY
from ratingloom.models.effects import EffectsModel, MovieTotals, fit_effects
from ratingloom.sources.commits import CommitFolder, OutputTable


class RefreshableModel:
    """A stored model that stays equivalent to a full fit on all ingested batches.

    Movie totals are additive. A user's effect, however, depends on every movie the user has
    rated, so the folder also stores the ratings, and a refresh scans them once.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._ratings = OutputTable(spark, f"{path}/ratings")
        self._models = CommitFolder(spark, f"{path}/model")

    def start(
        self, ratings: DataFrame, label: str, penalty: float = 0.0
    ) -> EffectsModel:
        """Reinitialize from valid ratings and return that initial model. Idempotent per label."""
        if not self._ratings.has(label):
            fit_effects(ratings, penalty).save(self._models.path, label)
            self._ratings.replace(ratings.select(*USER_MOVIE_KEY, "rating"), label)
        return EffectsModel.load(self._spark, self._models.path, label)

    def add(self, batch: DataFrame, label: str) -> EffectsModel:
        """Ingest a batch of valid ratings and return the updated model. Idempotent per label."""
        self._ratings.append(batch.select(*USER_MOVIE_KEY, "rating"), label)
        commits = self._ratings.current()
        # The model is labelled with the last batch applied. It may lag after an interrupted run.
        last_applied = [commit.label for commit in commits].index(
            self._models.current()[-1].label
        )
        if pending := commits[last_applied + 1 :]:
            old_model = self.current()
            totals = MovieTotals.of(
                self._ratings.read(pending), earlier=old_model.movies.df
            )
            new_model = fit_effects(
                self._ratings.read(commits), old_model.penalty, totals
            )
            new_model.save(self._models.path, pending[-1].label)
        return self.current()

    def current(self) -> EffectsModel:
        """Load the latest model."""
        return EffectsModel.load(self._spark, self._models.path)
