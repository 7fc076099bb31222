"""Correlation coefficients and significance tests."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    covar_pop,
    greatest,
    least,
    lit,
    pandas_udf,
    stddev_pop,
    try_divide,
    when,
)

from tramlake.functions.columns import ColumnOrName, as_column


def pearson(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Aggregate complete pairs to Pearson's r, or null if either column is constant.

    The built-in ``corr`` raises on a constant column in ANSI mode.
    """
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    r = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(both_vary, greatest(lit(-1.0), least(lit(1.0), r)))


def round_coefficient(coefficient: ColumnOrName) -> Column:
    """Round half away from zero to four places, first removing floating-point error that could mask a tie."""
    return as_column(coefficient).cast("decimal(15,13)").cast("decimal(6,4)")


def correlation_p_value(r: ColumnOrName, sample_size: ColumnOrName) -> Column:
    """Return the two-sided t-test p-value for a correlation, or null if r is null or there are under three pairs.

    For integer degrees of freedom, the t distribution is a finite series in 1 - r^2
    (Abramowitz and Stegun, 26.7.3 and 26.7.4).
    """

    def two_sided_p_value(abs_r: float, dof: int) -> float:
        if dof < 1 or math.isnan(abs_r):
            return math.nan
        unexplained_variance = 1 - abs_r**2
        steps = np.arange(2 + dof % 2, dof, 2)
        series = 1 + np.cumprod((steps - 1) / steps * unexplained_variance).sum()
        if dof % 2 == 0:
            return max(0.0, 1 - abs_r * series)
        series_term = (
            abs_r * math.sqrt(unexplained_variance) * series if dof > 1 else 0.0
        )
        return max(0.0, 1 - 2 / math.pi * (math.asin(abs_r) + series_term))

    @pandas_udf("double")
    def p_value(abs_r: pd.Series, dof: pd.Series) -> pd.Series:
        return pd.Series(map(two_sided_p_value, abs_r, dof), dtype="float64")

    return p_value(F.abs(r), as_column(sample_size) - 2)
