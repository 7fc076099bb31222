"""Week-ahead trip and delay risk forecasts per route, trained on stored facts and reports."""

import logging
import uuid
from datetime import date, datetime

from pyspark.sql import Row
from pyspark.sql.functions import col

from tramlake.functions.times import hour_of_day
from tramlake.models import delay_risk
from tramlake.models.features import WEATHER_DEFAULTS, weather_profile
from tramlake.models.seasonal import predict_next_week, fit_weekly_profiles
from tramlake.operators.frames import coverage_counts
from tramlake.operators.weather import get_latest_hourly_readings
from tramlake.periods import DateRange, as_utc
from tramlake.session import checkpoint
from tramlake.warehouse import tables, views
from tramlake.warehouse.store import Warehouse
from tramlake.warehouse.table import conform_to_schema

log = logging.getLogger(__name__)


def _new_model_folder(warehouse: Warehouse, model_name: str) -> str:
    return f"{warehouse.root}/models/{model_name}-{uuid.uuid4().hex}"


def publish_route_outlook(warehouse: Warehouse, as_of: datetime) -> Row:
    """Upsert a 168-hour forecast for every route with history, and return the row, route and hour counts.

    The forecast starts at ``as_of`` truncated to the hour. It uses only data recorded before that hour and loaded
    by ``as_of``. Expected weather is the mean for each hour of day over the previous week. Both models are saved
    and then reloaded for prediction.
    """
    as_of = as_utc(as_of)
    model_folder = _new_model_folder(warehouse, "outlook")
    start = as_of.replace(minute=0, second=0, microsecond=0)
    train_days = DateRange(last=as_of.date())
    before_start = col("recorded_at") < start
    route_hours = views.route_hours(warehouse, train_days).filter(
        col("hour_ts") < start
    )
    history = checkpoint(
        route_hours.select("hour_ts", "route_id", "total_trips", "avg_delay_seconds")
    )
    observations = warehouse.read(tables.WEATHER_OBSERVATIONS, train_days).filter(
        before_start & (col("loaded_at") < as_of)
    )
    readings = checkpoint(
        get_latest_hourly_readings(observations).select("hour_ts", *WEATHER_DEFAULTS)
    )

    fit_weekly_profiles(history, start).write.parquet(f"{model_folder}/rhythms")
    forecast = predict_next_week(
        warehouse.spark.read.parquet(f"{model_folder}/rhythms"), start
    )
    mean_weather = weather_profile(readings, DateRange.single(start.date())).select(
        "hour_of_day", *WEATHER_DEFAULTS
    )
    forecast = forecast.withColumn("hour_of_day", hour_of_day("hour_ts")).join(
        mean_weather, "hour_of_day", "left"
    )

    examples = delay_risk.build_delay_examples(history, readings)
    reports = views.reports(warehouse, train_days).filter(before_start)
    scored = delay_risk.train_and_score(
        examples,
        reports,
        delay_risk.add_time_weather_features(forecast),
        f"{model_folder}/delay_risk",
    )
    outlook = checkpoint(conform_to_schema(scored, tables.ROUTE_OUTLOOK, as_of))
    warehouse.upsert(tables.ROUTE_OUTLOOK, outlook)
    coverage = coverage_counts(
        outlook, {"routes": "route_id", "hours": "hour_ts"}
    ).first()
    log.info("Published an outlook of %d rows for %d routes and %d hours", *coverage)
    return coverage


def review_delay_risk(warehouse: Warehouse, cutoff: date) -> int:
    """Backtest delay risk: train on days before ``cutoff``, then upsert scores and actuals for later route-hours."""
    facts = views.route_hours(warehouse), views.readings(warehouse)
    reports = views.reports(warehouse, DateRange.before(cutoff))
    scores = delay_risk.delay_risk_scores(
        *facts, reports, cutoff, _new_model_folder(warehouse, "delay-risk")
    )
    return warehouse.upsert(tables.DELAY_RISK, scores)
