"""Significance testing for many estimates, with false discovery rate (FDR) control.

Among a million users, tens of thousands are two standard errors from zero by chance. The step-up
procedure (Benjamini and Hochberg, 1995) raises the threshold just enough to keep the expected share
of false positives among significant results within a target rate. It is defined on sorted values,
but this implementation needs no sort.
"""

from statistics import NormalDist

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingloom.operators.selection import lowest_passing

FALSE_DISCOVERY_RATE = 0.05
# Thresholds rarely fall outside this range of z-scores.
EXPECTED_THRESHOLD_RANGE = (0.0, 8.0)


def find_fdr_threshold(
    df: DataFrame, z: Column, fdr: float = FALSE_DISCOVERY_RATE
) -> float | None:
    """Return the smallest significant absolute z-score, or None if nothing is significant.

    `z` is an estimate divided by its standard error. A null counts as a non-significant test.
    """
    if not 0 < fdr < 1:
        raise ValueError(f"the false share must lie between 0 and 1, but is {fdr}")
    n_tests = df.count()
    quantile = np.vectorize(NormalDist().inv_cdf, otypes=[float])

    def critical_values(n_discoveries: np.ndarray) -> np.ndarray:
        return -quantile(fdr / 2 * n_discoveries / n_tests)

    return lowest_passing(
        df, F.coalesce(F.abs(z), F.lit(0.0)), critical_values, EXPECTED_THRESHOLD_RANGE
    )


def with_significance(
    df: DataFrame, z: Column, fdr: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Add a `verdict` column: 'above' or 'below' zero if significant, otherwise 'unclear'."""
    threshold = F.lit(find_fdr_threshold(df, z, fdr)).cast("double")
    verdict = (
        F.when(z >= threshold, "above")
        .when(z <= -threshold, "below")
        .otherwise("unclear")
    )
    return df.withColumn("verdict", verdict)
