"""Jobs that evaluate top-k recommendation lists: significance tests, coverage and diversity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingloom.models.effects import fit_effects
from ratingloom.models.evaluation import LIST_METRICS, score_user_lists
from ratingloom.models.ranking import RankingSettings
from ratingloom.operators import bootstrap
from ratingloom.operators.reach import compute_reach_metrics
from ratingloom.operators.recommending import N_RECOMMENDATIONS
from ratingloom.operators.sampling import SEED
from ratingloom.plans.backtests import held_out_likes, same_order_for_all, stage_lists
from ratingloom.plans.patterns import recommend_top_movies
from ratingloom.plans.ranking import stage_rivals
from ratingloom.session import run_concurrently
from ratingloom.sources.outputs import JobOutputs
from ratingloom.sources.tables import Tables, union_all


def list_difference_intervals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: int = N_RECOMMENDATIONS,
    n_replicates: int = bootstrap.N_REPLICATES,
    confidence: float = bootstrap.CONFIDENCE,
    seed: int = SEED,
    settings: RankingSettings = RankingSettings(),
) -> DataFrame:
    """Compare the ranking, most-rated and hybrid lists using bootstrap confidence intervals.

    For precision, recall and NDCG on the probe ratings, `gain` is the improvement of `method_a`
    over `method_b`. The bootstrap is paired: all methods share each replicate's user weights.
    """
    tables = Tables(spark, data_dir)
    inputs = tables.paths("ratings", "probe_ratings")
    fit_params = (k, n_replicates, settings, seed)
    outputs = JobOutputs(
        spark, "list_difference_intervals", out_dir, inputs, fit=fit_params
    )
    model, builders = stage_rivals(outputs, tables.ratings(), k, settings, seed)
    methods = list(builders)

    def score_lists() -> DataFrame:
        liked = held_out_likes(tables, model, settings.liked_from)
        return score_user_lists(stage_lists(outputs, builders), liked, methods, k)

    def resample() -> DataFrame:
        user_scores = outputs.stage("user_scores", score_lists).withColumnRenamed(
            "n_liked", "n"
        )
        score_cols = user_scores.drop("user_id", "n").columns
        return bootstrap.replicate_means(user_scores, score_cols, n_replicates, seed)

    replicates = outputs.stage("replicate_scores", resample)

    def compute_intervals(metric: str) -> DataFrame:
        scores = replicates.withColumnsRenamed(
            {f"{metric}_{method}": method for method in methods}
        )
        return _with_label(
            "metric", metric, bootstrap.gain_intervals(scores, methods, confidence)
        )

    return union_all(map(compute_intervals, LIST_METRICS))


def recommendation_reach(
    spark: SparkSession, data_dir: str, k: int = N_RECOMMENDATIONS
) -> DataFrame:
    """Compare the diversity and personalization of stored-factor and most-rated recommendations.

    Per `method`, reports catalogue coverage, the Gini coefficient of movie exposure, the mean
    rating count per list entry, and the mean number of movies shared by a pair of lists.
    """
    tables = Tables(spark, data_dir)
    effects, factor_recs = run_concurrently(
        spark,
        lambda: fit_effects(tables.ratings()),
        lambda: recommend_top_movies(spark, data_dir, k),
    )
    rating_counts = effects.movies.df.select("movie_id", "n")
    factor_movies = (
        tables.vectors("movie")
        .select("movie_id")
        .join(rating_counts, "movie_id", "left")
    )
    metrics_by_method = {
        "stored_factors": compute_reach_metrics(factor_recs, factor_movies),
        "most_rated": compute_reach_metrics(
            same_order_for_all(effects, tables.ratings(), "n", k), rating_counts
        ),
    }
    return union_all(_with_label("method", *item) for item in metrics_by_method.items())


def _with_label(column: str, label: str, df: DataFrame) -> DataFrame:
    return df.select(F.lit(label).alias(column), "*")
