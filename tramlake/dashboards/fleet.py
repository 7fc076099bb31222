"""Fleet, route and stop performance."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    desc,
    explode,
    grouping,
    lit,
    map_from_entries,
    mode,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
)

from tramlake.functions import measures
from tramlake.functions.routes import is_known_route, transport_mode
from tramlake.functions.times import hour_of_day, utc_date
from tramlake.operators.lookups import join_dimension
from tramlake.operators.ranking import top_k
from tramlake.periods import as_utc

_ROLLUP_LEVELS = (
    ("date", "route"),
    ("date", "mode"),
    ("date",),
    ("route",),
    ("mode",),
    (),
)


def active_vehicles(usage: DataFrame, as_of: datetime) -> DataFrame:
    """Return one row with the latest usage hour at or before ``as_of`` and its distinct vehicle count."""
    usage_as_of = usage.filter(col("hour_ts") <= as_utc(as_of))
    return usage_as_of.filter(
        col("hour_ts") == usage_as_of.agg(F.max("hour_ts")).scalar()
    ).agg(
        F.max("hour_ts").alias("latest_hour"),
        count_distinct("vehicle_id").alias("active_vehicles"),
    )


def active_routes(usage: DataFrame, service_date: date) -> DataFrame:
    """Return one row with the number of known routes that ran on ``service_date``."""
    return usage.filter(utc_date("hour_ts") == service_date).agg(
        measures.active_route_count()
    )


def vehicles_by_hour(usage: DataFrame) -> DataFrame:
    """Count distinct vehicles per hour for every date with usage, filling missing hours with zero."""
    hourly_counts = usage.groupBy("hour_ts").agg(measures.hourly_vehicle_count())
    counts_by_date = hourly_counts.groupBy(
        utc_date("hour_ts").alias("service_date")
    ).agg(
        map_from_entries(
            collect_list(struct(hour_of_day("hour_ts"), "unique_vehicles"))
        ).alias("fleet")
    )
    return counts_by_date.withColumn(
        "hour_of_day", explode(sequence(lit(0), lit(23)))
    ).select(
        "service_date",
        "hour_of_day",
        coalesce(try_element_at("fleet", "hour_of_day"), lit(0)).alias(
            "unique_vehicles"
        ),
    )


def top_routes(usage: DataFrame, routes: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` known routes by distinct vehicle count."""
    by_route = usage.filter(is_known_route()).groupBy("route_id")
    totals = by_route.agg(measures.total_trips(), measures.unique_vehicles())
    ranked = top_k(totals, [desc("unique_vehicles"), "route_id"], k, "route_rank")
    return ranked.join(routes, "route_id").select(
        "route_id", "route_rank", "route_name", "total_trips", "unique_vehicles"
    )


def busiest_stops(usage: DataFrame, stops: DataFrame, k: int = 50) -> DataFrame:
    """Return the top ``k`` stops by trip count, with their coordinates."""
    by_stop = usage.dropna(subset="stop_id").groupBy("stop_id")
    totals = by_stop.agg(measures.total_trips(), measures.unique_vehicles())
    ranked = top_k(totals, [desc("total_trips"), "stop_id"], k, "stop_rank")
    return ranked.join(stops, "stop_id").select(
        "stop_id",
        "stop_rank",
        "stop_name",
        "latitude",
        "longitude",
        "total_trips",
        "unique_vehicles",
    )


def with_transport_mode(
    df: DataFrame, routes: DataFrame, spread_by: Sequence[str]
) -> DataFrame:
    """Add the ``transport_mode`` of each row's route."""
    joined = join_dimension(
        df,
        routes.select("route_id", col("route_type").alias("_type")),
        "route_id",
        spread_by,
    )
    return joined.withColumn("transport_mode", transport_mode("_type")).drop("_type")


def route_type_distribution(usage: DataFrame, routes: DataFrame) -> DataFrame:
    """Compute activity and share of total trips per transport mode."""
    route_vehicle_trips = usage.groupBy("route_id", "vehicle_id").agg(
        measures.total_trips()
    )
    return (
        with_transport_mode(route_vehicle_trips, routes, spread_by=["vehicle_id"])
        .groupBy("transport_mode")
        .agg(
            F.sum("total_trips").alias("total_trips"),
            measures.unique_vehicles(),
            measures.active_route_count(),
        )
        .withColumn("share", measures.share_of_total("total_trips"))
    )


def speed_by_route(reports: DataFrame) -> DataFrame:
    """Compute mean speed per route and hour of day. Uses route-matched reports because usage has no speed column."""
    return (
        reports.filter(col("speed").isNotNull() & col("recorded_at").isNotNull())
        .groupBy("route_id", hour_of_day("recorded_at").alias("hour_of_day"))
        .agg(count("*").alias("reports"), measures.mean_speed())
    )


def delay_by_route(usage: DataFrame) -> DataFrame:
    """Compute each route's mean and maximum delay, and the number of trips with a non-null delay."""
    return usage.groupBy("route_id").agg(
        measures.total_trips(),
        count("delay_seconds").alias("delay_reports"),
        measures.mean_delay(),
        F.max("delay_seconds").alias("max_delay_seconds"),
    )


def route_days(usage: DataFrame) -> DataFrame:
    """Compute activity, stops served, mean delay and peak hour per date and route for the drill-down chart."""
    return usage.groupBy(utc_date("hour_ts").alias("service_date"), "route_id").agg(
        measures.total_trips(),
        measures.unique_vehicles(),
        measures.active_hours(),
        count_distinct("stop_id").alias("stops_served"),
        measures.mean_delay(),
        mode(hour_of_day("hour_ts"), deterministic=True).alias("peak_hour"),
    )


def filter_by_route(df: DataFrame, route_id: str | None) -> DataFrame:
    """Filter a chart's input to a single route."""
    return df.filter(col("route_id") == route_id)


def activity_rollups(usage: DataFrame, routes: DataFrame) -> DataFrame:
    """Aggregate activity by date, route and mode, with subtotals. Distinct vehicle counts are exact at every level."""
    # Pre-aggregate by date, route and vehicle so the six grouping sets have far fewer rows to expand.
    daily_vehicle_totals = usage.groupBy(
        utc_date("hour_ts").alias("date"), "route_id", "vehicle_id"
    ).agg(
        count("*").alias("trips"),
        F.sum("delay_seconds").alias("delay"),
        count("delay_seconds").alias("delays"),
    )
    dimensions = ("date", "route", "mode")
    level = concat_ws("_", *[when(grouping(name) == 0, name) for name in dimensions])
    return (
        with_transport_mode(
            daily_vehicle_totals, routes, spread_by=["date", "vehicle_id"]
        )
        .withColumnsRenamed({"route_id": "route", "transport_mode": "mode"})
        .groupingSets(_ROLLUP_LEVELS, *dimensions)
        .agg(
            when(level == "", "total").otherwise(level).alias("rollup_level"),
            coalesce(col("date").cast("string"), lit("all")).alias("period"),
            coalesce("route", "mode", lit("all")).alias("member"),
            F.sum("trips").alias("total_trips"),
            measures.unique_vehicles(),
            try_divide(F.sum("delay"), F.sum("delays")).alias("avg_delay_seconds"),
        )
        .drop(*dimensions)
    )
