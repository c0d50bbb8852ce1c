"""Jobs that fit, inspect and apply the mean, movie and user effects."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingloom.functions.metrics import tie_key
from ratingloom.functions.ratings import RATING_COLUMNS
from ratingloom.models.effects import MovieTotals, fit_effects
from ratingloom.models.evaluation import score_baselines
from ratingloom.operators.histograms import offset_histogram, offsets_by_id
from ratingloom.operators.ranking import top_rows
from ratingloom.operators.splitting import flag_holdout
from ratingloom.sources.outputs import JobOutputs
from ratingloom.sources.tables import Tables

N_EXTREMES = 10


def movie_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how far above or below the global mean each movie is rated."""
    totals = MovieTotals.of(Tables(spark, data_dir).ratings())
    return totals.with_effects(b_i=0.0).df.select(
        "movie_id", "n", totals.mu.alias("mu"), "b_i"
    )


def user_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each user's rating bias, both raw and adjusted for movie effects."""
    ratings = Tables(spark, data_dir).ratings()
    return MovieTotals.of(ratings).user_effects(ratings)


def effect_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin the movie effects and the users' raw offsets from the global mean."""
    return offset_histogram(offsets_by_id(Tables(spark, data_dir).ratings()))


def extreme_movies_report(
    spark: SparkSession, data_dir: str, k: int = N_EXTREMES
) -> DataFrame:
    """List the best and the worst movies by effect, with titles and rating counts."""
    tables = Tables(spark, data_dir)
    effects = MovieTotals.of(tables.ratings()).with_effects(b_i=0.0)
    return best_and_worst(effects.df, tables.read("movies"), k)


def predict_effect_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each request with the global mean, the movie model and the movie-plus-user model."""
    tables = Tables(spark, data_dir)
    model = fit_effects(tables.ratings())
    requests = tables.requests()
    methods = model.predictions_by_method()
    predictions = [column.alias(f"pred_{method}") for method, column in methods.items()]
    return model.attach(requests).select(*requests.columns, *predictions)


def residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the movie effect, user effect and residual to every training and probe rating."""
    tables = Tables(spark, data_dir)
    all_ratings = flag_holdout(tables.ratings(), tables.probe())
    all_ratings = all_ratings.selectExpr(
        "if(held, 'probe', 'train') AS origin", *RATING_COLUMNS
    )
    return fit_effects(tables.ratings()).residuals(all_ratings)


def baseline_model_comparison(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare the three nested effects models by their RMSE on the probe ratings."""
    tables = Tables(spark, data_dir)
    inputs = tables.paths("ratings", "probe_ratings")
    outputs = JobOutputs(spark, "baseline_model_comparison", out_dir, inputs)
    outputs.add_results(
        "baselines",
        lambda: score_baselines(fit_effects(tables.ratings()), tables.probe()),
    )
    return outputs.results()


def best_and_worst(
    effects: DataFrame, movies: DataFrame, k: int = N_EXTREMES
) -> DataFrame:
    """Return the top and bottom `k` movies by `b_i` with titles, breaking ties by ascending id."""
    sort_key = tie_key(F.col("b_i"))
    best, worst = (
        top_rows(effects, [order, "movie_id"], k).withColumn(
            "direction", F.lit(direction)
        )
        for direction, order in (("best", -sort_key), ("worst", sort_key))
    )
    with_titles = best.unionByName(worst).join(movies, "movie_id", "left")
    return with_titles.select("direction", "place", "movie_id", "title", "b_i", "n")
