"""Correlation and regression between transport activity and weather.

``aligned`` is the result of :func:`tramlake.operators.weather.align_usage_weather`. It has one row per
hour or day, so its size depends on the date range rather than the fleet size.
"""

from collections.abc import Iterator, Sequence
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, covar_pop, rank

from tramlake.functions.routes import is_known_route
from tramlake.functions.statistics import (
    correlation_p_value,
    round_coefficient,
    pearson,
)
from tramlake.operators.frames import literal_rows, metrics_to_long, union_all
from tramlake.operators.weather import GRAINS, explode_by_grain, weather_by_period
from tramlake.settings import WEATHER_MEASURES

ACTIVITY_METRICS = ("total_trips", "unique_vehicles")

# Features are treated as collinear unless the smallest eigenvalue of their correlation matrix exceeds this.
_COLLINEARITY_TOLERANCE = 1e-12


def _unpivot_weather(df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    return metrics_to_long(df, id_cols, WEATHER_MEASURES, "metric_x", "x")


def _with_empty_groups(pairs: DataFrame, **key_values: Sequence[str]) -> DataFrame:
    """Add a null placeholder row for every key combination so that empty groups appear in the output."""
    groups = [
        dict(zip(key_values, combination))
        for combination in product(*key_values.values())
    ]
    return union_all([pairs, literal_rows(pairs.sparkSession, groups)])


def _correlate(pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    return pairs.groupBy(*keys).agg(
        count("x").alias("pairs"), pearson("x", "y").alias("r")
    )


def _with_significance(correlations: DataFrame) -> DataFrame:
    rounded = {
        "pearson_r": round_coefficient("r"),
        "p_value": round_coefficient(correlation_p_value("r", "pairs")),
    }
    return correlations.withColumns(rounded).drop("r")


def weather_correlation(aligned: DataFrame) -> DataFrame:
    """Compute Pearson's r and its p-value for every grain, weather measure and activity metric."""
    by_measure = _unpivot_weather(aligned, ["grain", *ACTIVITY_METRICS])
    pairs = metrics_to_long(
        by_measure, ["grain", "metric_x", "x"], ACTIVITY_METRICS, "metric_y", "y"
    )
    pairs = _with_empty_groups(
        pairs, grain=GRAINS, metric_x=WEATHER_MEASURES, metric_y=ACTIVITY_METRICS
    )
    return _with_significance(_correlate(pairs, ["grain", "metric_x", "metric_y"]))


def route_weather_correlation(performance: DataFrame, readings: DataFrame) -> DataFrame:
    """Correlate each known route's trips with each weather measure over the periods in which the route ran."""
    trips = (
        explode_by_grain(performance.where(is_known_route()))
        .groupBy("grain", "period_start", "route_id")
        .agg(F.sum("total_trips").alias("y"))
    )
    aligned = trips.join(weather_by_period(readings), ["grain", "period_start"])
    pairs = _unpivot_weather(aligned, ["grain", "route_id", "y"])
    return _with_significance(_correlate(pairs, ["grain", "route_id", "metric_x"]))


def weather_rank_correlation(aligned: DataFrame) -> DataFrame:
    """Compute Spearman's rho between trips and each weather measure.

    Measures are rounded to two decimals before ranking. Ties get their average rank.
    """
    keys = ["grain", "metric_x"]

    def average_rank(column: str) -> Column:
        rank_window = Window.partitionBy(*keys).orderBy(column)
        return (rank().over(rank_window) + count("*").over(rank_window)) / 2

    ranks = (
        _unpivot_weather(aligned, ["grain", "total_trips"])
        .withColumn("x", F.round("x", 2))
        .select(
            *keys, average_rank("x").alias("x"), average_rank("total_trips").alias("y")
        )
    )
    correlations = _correlate(
        _with_empty_groups(ranks, grain=GRAINS, metric_x=WEATHER_MEASURES), keys
    )
    return correlations.select(
        *keys, "pairs", round_coefficient("r").alias("spearman_rho")
    )


def fit_least_squares(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Fit ordinary least squares with an intercept on the complete rows and return one row per term.

    Spark aggregates the rows to means and covariances, leaving only a small linear system to solve.
    Coefficients are null if there is no unique solution, whereas Spark ML would return an arbitrary one.
    """
    columns = [*features, label]
    terms = ["intercept", *features]

    def solve_normal_equations(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for stats in (row for batch in batches for row in batch.itertuples()):
            coefficients = r2 = np.nan
            if stats.row_count and all(stats.varies[:-1]):
                covariance = np.reshape(stats.covariances, (len(columns), -1))
                stddevs = np.sqrt(covariance.diagonal()[:-1])
                correlation = covariance[:-1, :-1] / np.outer(stddevs, stddevs)
                if np.linalg.eigvalsh(correlation)[0] > _COLLINEARITY_TOLERANCE:
                    slopes = (
                        np.linalg.solve(correlation, covariance[-1, :-1] / stddevs)
                        / stddevs
                    )
                    coefficients = [
                        stats.means[-1] - slopes @ stats.means[:-1],
                        *slopes,
                    ]
                    r2 = (
                        slopes @ covariance[-1, :-1] / covariance[-1, -1]
                        if stats.varies[-1]
                        else np.nan
                    )
            yield pd.DataFrame(
                {
                    "term": terms,
                    "coefficient": coefficients,
                    "row_count": stats.row_count,
                    "r2": r2,
                }
            )

    moments = df.dropna(subset=columns).agg(
        count("*").alias("row_count"),
        array(*[avg(name) for name in columns]).alias("means"),
        array(*[F.min(name) < F.max(name) for name in columns]).alias("varies"),
        array(*[covar_pop(a, b) for a, b in product(columns, repeat=2)]).alias(
            "covariances"
        ),
    )
    return moments.mapInPandas(
        solve_normal_equations,
        "term string, coefficient double, row_count bigint, r2 double",
    )
