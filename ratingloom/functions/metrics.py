"""Error metrics and sort keys for scores."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scores that agree to this many decimals are tied.
TIE_DECIMALS = 9


def is_finite(value: Column) -> Column:
    """Check that a value is not null, NaN or infinite."""
    return value.isNotNull() & (F.abs(value) < float("inf"))


def root_mean_square(error: Column) -> Column:
    """Aggregate errors into an RMSE, ignoring nulls."""
    return F.sqrt(F.avg(error * error))


def base_and_model_errors() -> list[Column]:
    """Return the `n`, `base_rmse` and `rmse` aggregates over `rating`, `base` and `pred`."""
    return [
        F.count("*").alias("n"),
        root_mean_square(F.expr("base - rating")).alias("base_rmse"),
        root_mean_square(F.expr("pred - rating")).alias("rmse"),
    ]


def error_totals(prediction: Column, actual: Column) -> list[Column]:
    """Return the `n`, `n_missing` and `squared_error` aggregates, all additive across groups."""
    error = F.when(is_finite(prediction), prediction - actual)
    return [
        F.count("*").alias("n"),
        F.count_if(~is_finite(prediction)).alias("n_missing"),
        F.sum(error * error).alias("squared_error"),
    ]


def scored_rmse() -> Column:
    """Compute RMSE from `error_totals` over the rows that have a prediction."""
    return F.expr("sqrt(try_divide(squared_error, n - n_missing))")


def strict_rmse() -> Column:
    """Compute RMSE from `error_totals`, or null if any prediction is missing.

    This prevents a model from scoring better by omitting predictions.
    """
    return F.when(F.col("n_missing") == 0, scored_rmse())


def tie_key(score: Column) -> Column:
    """Return an integer-valued sort key for `score` that ignores floating-point summation noise."""
    return F.rint(score * 10.0**TIE_DECIMALS)
