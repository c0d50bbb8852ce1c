"""Column expressions for arrays with one value per class."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def double_array(values: Sequence[Column | float]) -> Column:
    """Build an `array<double>` column, keeping that type even if `values` is empty."""
    return F.array(*map(F.lit, values)).cast("array<double>")


def sums(column: str, n_classes: int, weight: Column | float = 1.0) -> Column:
    """Aggregate arrays into a weighted element-wise sum. Null arrays count as zeros."""
    totals = [
        F.coalesce(F.sum(F.col(column)[k] * weight), F.lit(0.0))
        for k in range(n_classes)
    ]
    return double_array(totals)


def total(values: Column | str) -> Column:
    """Sum the elements of an array."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def l1_normalize(values: Column) -> Column:
    """Scale an array so that its elements sum to 1."""
    return F.zip_with(
        values, F.array_repeat(total(values), F.size(values)), lambda x, n: x / n
    )


def softmax(df: DataFrame, logits: Column, output_col: str) -> DataFrame:
    """Convert an array of logits to probabilities and add them as `output_col`."""
    max_logits = F.array_repeat(F.array_max(output_col), F.size(output_col))
    exp_logits = F.zip_with(output_col, max_logits, lambda x, x_max: F.exp(x - x_max))
    unnormalized_df = df.withColumn(output_col, logits).withColumn(
        output_col, exp_logits
    )
    return unnormalized_df.withColumn(output_col, l1_normalize(F.col(output_col)))


def argmax_class(column: str, classes: Sequence[str]) -> Column:
    """Return the class with the highest value, or null if there is none. Ties go to the first."""
    class_names = F.array(*map(F.lit, classes)).cast("array<string>")
    return F.get(
        class_names, (F.array_position(column, F.array_max(column)) - 1).cast("int")
    )
