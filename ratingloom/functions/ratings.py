"""Rating scale constants and validation expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The rating scale, in stars.
MIN_RATING = 0.5
MAX_RATING = 5.0
RATING_STEP = 0.5

USER_MOVIE_KEY = ["user_id", "movie_id"]
RATING_COLUMNS = ["user_id", "movie_id", "rating", "ts"]


def has_ids() -> Column:
    """Check that `user_id` and `movie_id` are both non-null."""
    return F.expr("user_id IS NOT NULL AND movie_id IS NOT NULL")


def is_valid_rating() -> Column:
    """Check that `rating` is in range. False for null, and for NaN, which Spark sorts last."""
    return F.expr(
        f"rating IS NOT NULL AND rating >= {MIN_RATING}D AND rating <= {MAX_RATING}D"
    )


def is_valid() -> Column:
    """Check that the row is valid for aggregation, splitting and training. Never null."""
    return has_ids() & is_valid_rating()


def clamp(prediction: Column) -> Column:
    """Clamp a prediction to the rating range. Null and NaN map to null rather than to a bound."""
    clamped = F.least(F.greatest(prediction, F.lit(MIN_RATING)), F.lit(MAX_RATING))
    return F.when(prediction != float("nan"), clamped)


def clamp_outcome(prediction: Column) -> Column:
    """Label the effect of `clamp` on a prediction: 'missing', 'capped', 'floored' or 'kept'."""
    return (
        F.when(prediction.isNull() | F.isnan(prediction), "missing")
        .when(prediction > MAX_RATING, "capped")
        .when(prediction < MIN_RATING, "floored")
        .otherwise("kept")
    )


def label_sides(user_flag: Column, movie_flag: Column) -> Column:
    """Label which flags are true: 'both', 'user', 'movie', or null for neither."""
    return (
        F.when(user_flag & movie_flag, "both")
        .when(user_flag, "user")
        .when(movie_flag, "movie")
    )
