"""Stored forecasts and their accuracy metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc

from tramlake.dashboards.fleet import with_transport_mode
from tramlake.functions.times import hour_of_day, utc_date
from tramlake.models.evaluation import error_metrics, evaluate_r2
from tramlake.operators.ranking import number_rows


def predicted_vs_actual(predictions: DataFrame, performance: DataFrame) -> DataFrame:
    """Join forecasts to actual trip counts and add the error. An hour without usage has a null actual, not zero."""
    actuals = performance.select(
        utc_date("hour_ts").alias("forecast_date"),
        "route_id",
        hour_of_day("hour_ts").alias("hour_of_day"),
        col("total_trips").alias("actual_trips"),
    )
    comparison = predictions.join(
        actuals, ["forecast_date", "route_id", "hour_of_day"], "left"
    )
    return comparison.withColumn(
        "error_trips", col("predicted_trips") - col("actual_trips")
    )


def _matched_forecasts(comparison: DataFrame) -> DataFrame:
    return comparison.filter(col("error_trips").isNotNull()).fillna(
        {"model_version": "unknown"}
    )


def _accuracy_metrics() -> list[Column]:
    return [count("*").alias("pairs"), *error_metrics("error_trips")]


def accuracy_by_route_type(comparison: DataFrame, routes: DataFrame) -> DataFrame:
    """Compute error metrics per transport mode, across all dates and model versions."""
    matched = with_transport_mode(
        _matched_forecasts(comparison),
        routes,
        spread_by=["forecast_date", "hour_of_day"],
    )
    return matched.groupBy("transport_mode").agg(*_accuracy_metrics())


def accuracy_trend(comparison: DataFrame) -> DataFrame:
    """Compute error metrics per date and model version. A positive ``bias`` means trips were overpredicted."""
    by_date_and_version = _matched_forecasts(comparison).groupBy(
        "forecast_date", "model_version"
    )
    return by_date_and_version.agg(
        *_accuracy_metrics(), avg("error_trips").alias("bias")
    )


def explained_variance(comparison: DataFrame) -> DataFrame:
    """Compute the R-squared of predicted versus actual trips for each model version."""
    return evaluate_r2(
        _matched_forecasts(comparison),
        "actual_trips",
        "predicted_trips",
        by=["model_version"],
    )


def route_forecast_totals(predictions: DataFrame, routes: DataFrame) -> DataFrame:
    """Sum predicted trips per date and route, and rank the routes within each date."""
    totals = (
        predictions.filter(col("predicted_trips").isNotNull())
        .groupBy("forecast_date", "route_id")
        .agg(
            F.sum("predicted_trips").alias("predicted_trips"),
            count("*").alias("hours_forecast"),
        )
    )
    ranked = number_rows(
        totals, [desc("predicted_trips"), "route_id"], "route_rank", ["forecast_date"]
    )
    return ranked.join(routes, "route_id", "left").select(
        "forecast_date",
        "route_id",
        "route_name",
        "predicted_trips",
        "hours_forecast",
        col("route_rank").cast("int"),
    )
