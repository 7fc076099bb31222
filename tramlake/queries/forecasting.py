"""Queries for training data, forecasts and forecast accuracy."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tramlake.dashboards import forecasts
from tramlake.functions.routes import is_known_route
from tramlake.models import backtest, delay_risk, features
from tramlake.models.demand import read_route_codes
from tramlake.models.evaluation import split_train_test
from tramlake.models.seasonal import seasonal_forecast
from tramlake.periods import DateRange
from tramlake.plans import forecast
from tramlake.queries.snapshot import NEXT_DAY, SNAPSHOT_TIME, Snapshot
from tramlake.queries.warehouses import warehouse_with_predictions
from tramlake.session import checkpoint, make_scratch_path
from tramlake.sources.exports import read_training_csv, write_csv
from tramlake.warehouse import tables
from tramlake.warehouse.store import Warehouse

LAST_WEEK = NEXT_DAY - timedelta(7)


def _export_training_csv(spark: SparkSession, data_dir: str) -> str:
    export_dir = make_scratch_path(spark, "export")
    write_csv(Snapshot(spark, data_dir).table("demand_export"), export_dir)
    return export_dir


def _recent_performance(snapshot: Snapshot, target: date) -> DataFrame:
    return snapshot.performance(DateRange.before(target, features.DEMAND_HISTORY_DAYS))


def _recent_readings(snapshot: Snapshot, target: date) -> DataFrame:
    return snapshot.readings(DateRange.before(target, features.WEATHER_HISTORY_DAYS))


def clean_demand_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the exported training CSV and convert every feature and the label to numeric values."""
    columns = [*features.EXPORT_FEATURES, features.LABEL]
    return features.clean_training_rows(
        read_training_csv(spark, _export_training_csv(spark, data_dir), columns)
    )


def split_demand_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a reproducible random 75/25 train/test split to the training export."""
    return split_train_test(
        Snapshot(spark, data_dir).table("demand_export").select("line_no"), ["line_no"]
    )


def train_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the random forest demand model on the export, save it and score every row with the saved model."""
    scored = forecast.train_on_export(
        Warehouse.scratch(spark), _export_training_csv(spark, data_dir)
    )
    return scored.select(
        "line_no", features.LABEL, "is_test", "prediction", "holdout_r2"
    )


def build_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one labelled row per route and hour with the demand model's twelve features."""
    snapshot = Snapshot(spark, data_dir)
    export_dir = make_scratch_path(spark, "training-set")
    examples = checkpoint(
        features.observed_examples(snapshot.performance(), snapshot.readings())
    )
    training_set = features.build_training_set(examples)
    write_csv(training_set, export_dir)
    return training_set


def encode_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a label encoding of the routes seen in the usage data, and apply it to all known routes."""
    snapshot = Snapshot(spark, data_dir)
    path = make_scratch_path(spark, "route-codes")
    features.route_codes(snapshot.usage()).write.parquet(path)
    known_routes = snapshot.routes().select("route_id").filter(is_known_route())
    return features.encode_routes(known_routes, read_route_codes(spark, path))


def demand_profile(
    spark: SparkSession, data_dir: str, target: date = NEXT_DAY
) -> DataFrame:
    """Average demand per route and hour over the last four occurrences of the target's day of week."""
    performance = _recent_performance(Snapshot(spark, data_dir), target)
    return features.demand_profile(performance, DateRange.single(target)).drop(
        "forecast_date"
    )


def weather_profile(
    spark: SparkSession, data_dir: str, target: date = NEXT_DAY
) -> DataFrame:
    """Estimate the target date's hourly weather as the mean of the previous seven days."""
    readings = _recent_readings(Snapshot(spark, data_dir), target)
    return features.weather_profile(readings, DateRange.single(target)).drop(
        "forecast_date"
    )


def forecast_features(
    spark: SparkSession, data_dir: str, target: date = NEXT_DAY
) -> DataFrame:
    """Build the target date's feature rows and assign row numbers."""
    snapshot = Snapshot(spark, data_dir)
    history = _recent_performance(snapshot, target), _recent_readings(snapshot, target)
    feature_rows = features.features_for_date(snapshot.routes(), *history, target)
    key_cols = ["route_id", "hour_of_day", "forecast_date"]
    return features.ordered_features(feature_rows).select(
        *key_cols, "row_no", *feature_rows.drop(*key_cols).columns
    )


def forecast_next_day(
    spark: SparkSession, data_dir: str, target: date = NEXT_DAY
) -> DataFrame:
    """Train on historical data, upsert the target date's forecast and return that date's stored rows."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = warehouse_with_predictions(snapshot)
    join_keys = list(tables.PREDICTIONS.key)
    target_range = DateRange.single(target)
    examples = features.observed_examples(snapshot.performance(), snapshot.readings())
    model_path = forecast.train_on_history(warehouse, examples)
    published = forecast.forecast_next_day(
        warehouse, SNAPSHOT_TIME, target, model_path, history=snapshot
    )
    rescored = published.select(*join_keys, lit(True).alias("rescored"))
    return (
        warehouse.read(tables.PREDICTIONS, target_range)
        .join(rescored, join_keys, "left")
        .fillna(False)
    )


def upsert_profile_forecast(
    spark: SparkSession, data_dir: str, target: date = NEXT_DAY
) -> DataFrame:
    """Upsert a historical-average baseline forecast into the predictions table."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = warehouse_with_predictions(snapshot)
    forecast.publish_profile_forecast(
        warehouse, _recent_performance(snapshot, target), target
    )
    return warehouse.read(tables.PREDICTIONS)


def retrain_demand_model(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME, weeks: int = 2
) -> DataFrame:
    """Run weekly retraining for the last ``weeks`` weeks, and return each model version with its evaluation results."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = warehouse_with_predictions(snapshot)
    examples = checkpoint(
        features.day_ahead_examples(
            checkpoint(snapshot.performance()), snapshot.readings()
        )
    )
    for weeks_ago in reversed(range(weeks)):
        forecast.retrain_demand_model(
            warehouse, examples, as_of - timedelta(weeks=weeks_ago)
        )
    serving = forecast.serving_version(warehouse)
    is_serving = col("model_version").eqNullSafe(
        serving.model_version if serving else None
    )
    return (
        warehouse.read(tables.MODEL_VERSIONS)
        .drop("path")
        .withColumn("in_service", is_serving)
    )


def demand_backtest(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_WEEK
) -> DataFrame:
    """Backtest the demand model from the cutoff onward, using only features available the previous evening."""
    snapshot = Snapshot(spark, data_dir)
    return backtest.demand_backtest(snapshot.performance(), snapshot.readings(), cutoff)


def delay_risk_scores(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 1, 1)
) -> DataFrame:
    """Predict the probability of delay for each route-hour from the cutoff onward."""
    snapshot = Snapshot(spark, data_dir)
    history = snapshot.performance(), snapshot.readings(), snapshot.routed_positions()
    return delay_risk.delay_risk_scores(
        *history, cutoff, make_scratch_path(spark, "delay-risk")
    )


def seasonal_route_forecast(
    spark: SparkSession, data_dir: str, first_day: date = LAST_WEEK
) -> DataFrame:
    """Forecast a week of hourly trips per route with the seasonal model, and join the actual trip counts."""
    performance = Snapshot(spark, data_dir).performance(
        DateRange.before(first_day + timedelta(7))
    )
    trips = checkpoint(performance.select("hour_ts", "route_id", "total_trips"))
    joined = seasonal_forecast(trips, first_day).join(
        trips, ["hour_ts", "route_id"], "left"
    )
    actual = coalesce("total_trips", lit(0)).alias("actual_trips")
    return joined.select("hour_ts", "route_id", actual, "predicted_trips")


def predicted_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each stored prediction to the actual trip count."""
    snapshot = Snapshot(spark, data_dir)
    predictions = snapshot.table("route_predictions")
    forecast_range = DateRange(
        *predictions.agg(F.min("forecast_date"), F.max("forecast_date")).first()
    )
    return forecasts.predicted_vs_actual(
        predictions, snapshot.performance(forecast_range)
    )


def accuracy_by_route_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forecast error per transport mode."""
    routes = Snapshot(spark, data_dir).routes()
    return forecasts.accuracy_by_route_type(
        predicted_vs_actual(spark, data_dir), routes
    )


def accuracy_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forecast error per day and model version."""
    return forecasts.accuracy_trend(predicted_vs_actual(spark, data_dir))


def forecast_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the R-squared of stored predictions against actual trips for each model version."""
    return forecasts.explained_variance(predicted_vs_actual(spark, data_dir))


def route_forecast_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each route's predicted trips per day and rank the routes."""
    snapshot = Snapshot(spark, data_dir)
    return forecasts.route_forecast_totals(
        snapshot.table("route_predictions"), snapshot.routes()
    )
