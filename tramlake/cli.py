"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tramlake.dashboards.board import CHARTS, Board
from tramlake.dashboards.overview import compare_filters
from tramlake.models import features
from tramlake.models.demand import ForestSize
from tramlake.periods import DateRange, as_utc
from tramlake.plans import (
    build,
    catalogue,
    forecast,
    hours,
    kpis,
    operate,
    outlook,
    quality,
    retention,
    summaries,
    vehicles,
    weather,
)
from tramlake.queries.registry import all_queries
from tramlake.session import build_session, checkpoint
from tramlake.sources import gtfs, landing
from tramlake.sources.inputs import read_input
from tramlake.streaming import feeds, fleet
from tramlake.streaming.runner import TriggerConfig
from tramlake.warehouse import tables, views
from tramlake.warehouse.store import Warehouse

STREAMS = {
    "vehicles": feeds.stream_vehicles,
    "weather": feeds.stream_weather,
    "quality-gate": feeds.stream_quality_gate,
    "route-hours": feeds.stream_route_hourly,
    "timely-readings": feeds.stream_timely_readings,
    "usage-with-weather": feeds.stream_usage_with_weather,
    "first-per-hour": fleet.stream_first_per_hour,
    "active-fleet": fleet.stream_active_fleet,
    "sessions": fleet.stream_vehicle_sessions,
}
_TWO_SOURCE_STREAMS = ("quality-gate", "usage-with-weather")


def _build_warehouse(warehouse: Warehouse, args: Namespace) -> None:
    """Build the warehouse from the input tables. Rerun with the same --as-of to resume after a failure."""
    build.build_warehouse(warehouse, args.inputs, args.as_of)


def _run_incremental_load(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Incrementally load the input tables through all layers, apply retention and report table sizes."""
    operate.operate(warehouse.spark, args.inputs, warehouse.root, args.as_of)
    return warehouse.read(tables.TABLE_SIZES).filter(col("run_time") == args.as_of)


def _update_catalogue(warehouse: Warehouse, args: Namespace) -> None:
    """Update the route and stop dimensions from a folder of GTFS zips, or from one unpacked feed."""
    if args.unpacked:
        records = gtfs.read_gtfs_folder(warehouse.spark, args.folder, args.as_of)
    else:
        records = gtfs.read_gtfs_archives(warehouse.spark, args.folder)
    catalogue.load_gtfs_dimensions(warehouse, records)


def _update_weather_types(warehouse: Warehouse, args: Namespace) -> None:
    """Update the weather type dimension from the weather_types input table."""
    weather.load_weather_types(
        warehouse, read_input(warehouse.spark, args.inputs, "weather_types")
    )


def _extend_calendar(warehouse: Warehouse, args: Namespace) -> None:
    """Extend the time dimension to two days ahead and flag each --holiday date."""
    hours.extend_time_dimension(
        warehouse, warehouse.read(tables.VEHICLE_REPORTS), args.as_of
    )
    hours.flag_holidays(warehouse, args.holiday)


def _stage_responses(warehouse: Warehouse, args: Namespace) -> None:
    """Load feed responses from a landing folder into the staging layer."""
    if args.feed == "vehicles":
        vehicles.stage_vehicle_polls(
            warehouse, landing.read_vehicle_feed(warehouse.spark, args.folder)
        )
    else:
        weather.stage_weather_polls(
            warehouse, landing.read_weather_feed(warehouse.spark, args.folder)
        )


def _load_events(warehouse: Warehouse, args: Namespace) -> None:
    """Load raw reports that are missing from the transport event layer, for example after a backfill."""
    vehicles.load_transport_events(
        warehouse,
        warehouse.read(tables.VEHICLE_POSITIONS, _date_range_from_args(args)),
        as_of=args.as_of,
    )


def _run_stream(warehouse: Warehouse, args: Namespace) -> None:
    """Run a stream at its default trigger interval, or with --drain process all available files and stop."""
    start_stream = STREAMS[args.name]
    default_trigger = inspect.signature(start_stream).parameters["pace"].default
    start_stream(
        warehouse,
        *args.folders,
        TriggerConfig(None if args.drain else default_trigger.every, args.batch_bytes),
    ).awaitTermination()


def _refresh_route_kpis(warehouse: Warehouse, args: Namespace) -> None:
    """Refresh the daily route and stop KPIs and fleet utilization for yesterday, --date or all completed days."""
    date_range = (
        DateRange.before(args.as_of.date())
        if args.catch_up
        else args.date and DateRange.single(args.date)
    )
    kpis.refresh_route_kpis(warehouse, args.as_of, date_range)
    kpis.refresh_activity_kpis(warehouse, args.as_of, date_range)
    kpis.refresh_fleet_utilization(warehouse, args.as_of, date_range)


def _refresh_weather_kpis(warehouse: Warehouse, args: Namespace) -> None:
    """Overwrite the daily weather KPIs for the lookback window, or for all dates with --backfill."""
    kpis.refresh_weather_kpis(
        warehouse, args.as_of, None if args.backfill else args.days_back
    )


def _refresh_summaries(warehouse: Warehouse, args: Namespace) -> None:
    """Refresh the dashboard rollups, sketches and correlations. The date range applies only to the sketches."""
    summaries.refresh_summaries(warehouse, args.as_of, _date_range_from_args(args))


def _run_quality_checks(warehouse: Warehouse, args: Namespace) -> None:
    """Audit the star schema, check the data quality of the raw layer (or --inputs, if given) and log the results."""
    quality.audit_tables(warehouse, args.as_of)
    if args.inputs:
        positions = read_input(warehouse.spark, args.inputs, "vehicle_positions")
        observations = read_input(warehouse.spark, args.inputs, "weather_observations")
        quality.report_feed_quality(warehouse, positions, observations, args.as_of)
    else:
        quality.report_stored_quality(
            warehouse, args.as_of, _date_range_from_args(args)
        )


def _apply_retention(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Apply retention to the staging and raw layers, and list the expired dates and their folders."""
    retention.apply_retention(warehouse, args.as_of)
    return warehouse.read(tables.EXPIRED_DAYS)


def _train_demand_model(warehouse: Warehouse, args: Namespace) -> None:
    """Train and save a demand model on the stored history, or on a CSV export."""
    if args.csv:
        forecast.train_on_export(warehouse, args.csv, args.forest)
    else:
        history = views.route_hours(warehouse), views.readings(warehouse)
        forecast.train_on_history(
            warehouse, features.observed_examples(*history, args.holiday), args.forest
        )


def _retrain_demand_model(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Train a new demand model, promote it if it outperforms the current one, and list all versions."""
    history = views.route_hours(warehouse), views.readings(warehouse)
    examples = checkpoint(features.day_ahead_examples(*history, args.holiday))
    forecast.retrain_demand_model(warehouse, examples, args.as_of, size=args.forest)
    return warehouse.read(tables.MODEL_VERSIONS)


def _upsert_forecast(warehouse: Warehouse, args: Namespace) -> None:
    """Upsert the forecast for tomorrow, or for --date."""
    forecast.forecast_next_day(
        warehouse, args.as_of, args.date, args.model, args.holiday
    )


def _publish_outlook(warehouse: Warehouse, args: Namespace) -> None:
    """Publish every route's expected trips and delay risk for the coming week."""
    outlook.publish_route_outlook(warehouse, args.as_of)


def _train_delay_risk_model(warehouse: Warehouse, args: Namespace) -> None:
    """Train the delay risk model on data before the cutoff, evaluate it on the remaining hours and save the results."""
    outlook.review_delay_risk(warehouse, args.cutoff)


def _compute_overview(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Compare the headline metrics of two date ranges."""
    return compare_filters(
        Board(warehouse, args.as_of, route_id=args.route), args.earlier, args.later
    )


def _compute_chart(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Compute a dashboard chart from the warehouse."""
    periods = {text: _parse_date_range(text) for text in args.period}
    return Board(
        warehouse, args.as_of, _date_range_from_args(args), args.route, periods
    ).chart(args.name)


def _run_query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query directly against the input tables."""
    return all_queries()[args.name](spark, args.inputs)


def _parse_utc_time(text: str) -> datetime:
    return as_utc(datetime.fromisoformat(text))


def _date_range_from_args(args: Namespace) -> DateRange:
    return DateRange(args.first, args.last)


def _parse_date_range(text: str) -> DateRange:
    start_date, end_date = (
        date.fromisoformat(bound) if bound else None for bound in text.split("..")
    )
    return DateRange(start_date, end_date)


def _parse_forest_size(text: str) -> ForestSize:
    return ForestSize(*map(int, text.split(",")))


def _build_parser() -> argparse.ArgumentParser:
    job_opts, output_opts, holiday_opts, date_opts, forest_opts = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    job_opts.add_argument(
        "--warehouse", required=True, help="the warehouse's root folder"
    )
    job_opts.add_argument(
        "--as-of",
        type=_parse_utc_time,
        default=datetime.now(UTC),
        help="the run time; now by default",
    )
    output_opts.add_argument(
        "--output",
        help="a new folder for the whole result, instead of printing its start",
    )
    holiday_opts.add_argument(
        "--holiday", type=date.fromisoformat, action="append", default=[]
    )
    date_opts.add_argument("--from", dest="first", type=date.fromisoformat)
    date_opts.add_argument("--to", dest="last", type=date.fromisoformat)
    forest_opts.add_argument(
        "--forest",
        type=_parse_forest_size,
        metavar="DEPTH,BINS",
        help="chosen by validation if left out",
    )

    parser = argparse.ArgumentParser(prog="tramlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        summary = inspect.getdoc(handler)
        subparser = subparsers.add_parser(
            name, parents=parents, help=summary, description=summary
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("build", _build_warehouse, job_opts).add_argument("inputs")
    add_command("weather-types", _update_weather_types, job_opts).add_argument("inputs")
    add_command("operate", _run_incremental_load, job_opts, output_opts).add_argument(
        "inputs"
    )
    add_command("events", _load_events, job_opts, date_opts)
    add_command("calendar", _extend_calendar, job_opts, holiday_opts)

    command = add_command("catalogue", _update_catalogue, job_opts)
    command.add_argument("folder")
    command.add_argument("--unpacked", action="store_true")

    command = add_command("stage", _stage_responses, job_opts)
    command.add_argument("feed", choices=["vehicles", "weather"])
    command.add_argument("folder")

    command = add_command("stream", _run_stream, job_opts)
    command.add_argument("name", choices=STREAMS)
    command.add_argument(
        "folders", nargs="+", help="where a stream takes two: vehicles, then weather"
    )
    command.add_argument("--drain", action="store_true")
    command.add_argument("--batch-bytes", type=int, default=landing.BATCH_BYTES)

    date_group = add_command(
        "route-kpis", _refresh_route_kpis, job_opts
    ).add_mutually_exclusive_group()
    date_group.add_argument("--date", type=date.fromisoformat)
    date_group.add_argument("--catch-up", action="store_true")

    date_group = add_command(
        "weather-kpis", _refresh_weather_kpis, job_opts
    ).add_mutually_exclusive_group()
    date_group.add_argument("--days-back", type=int, default=7)
    date_group.add_argument("--backfill", action="store_true")

    add_command("summaries", _refresh_summaries, job_opts, date_opts)
    add_command("quality", _run_quality_checks, job_opts, date_opts).add_argument(
        "--inputs"
    )
    add_command("retention", _apply_retention, job_opts, output_opts)
    add_command(
        "train", _train_demand_model, job_opts, holiday_opts, forest_opts
    ).add_argument("--csv")
    add_command(
        "retrain",
        _retrain_demand_model,
        job_opts,
        holiday_opts,
        forest_opts,
        output_opts,
    )
    add_command("outlook", _publish_outlook, job_opts)
    add_command("delay-risk", _train_delay_risk_model, job_opts).add_argument(
        "cutoff", type=date.fromisoformat
    )

    command = add_command("forecast", _upsert_forecast, job_opts, holiday_opts)
    command.add_argument("--date", type=date.fromisoformat)
    command.add_argument(
        "--model", help="a saved model's folder; by default the model in service"
    )

    command = add_command("chart", _compute_chart, job_opts, date_opts, output_opts)
    command.add_argument("name", choices=CHARTS)
    command.add_argument("--route")
    command.add_argument(
        "--period",
        action="append",
        default=[],
        metavar="FIRST..LAST",
        help="for compare_periods",
    )

    command = add_command("overview", _compute_overview, job_opts, output_opts)
    command.add_argument("earlier", type=_parse_date_range, metavar="FIRST..LAST")
    command.add_argument("later", type=_parse_date_range, metavar="FIRST..LAST")
    command.add_argument("--route")

    command = add_command("query", _run_query, output_opts)
    command.add_argument(
        "name", choices=all_queries(), metavar="name", help=", ".join(all_queries())
    )
    command.add_argument("inputs")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a subcommand, creating a Spark session if none is given."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.run is _run_stream and len(args.folders) != (
        2 if args.name in _TWO_SOURCE_STREAMS else 1
    ):
        parser.error(
            f"{' and '.join(_TWO_SOURCE_STREAMS)} take two landing folders, and every other stream takes one"
        )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tramlake").setLevel(logging.INFO)
    spark = spark or build_session()
    result = args.run(
        Warehouse(spark, args.warehouse) if "warehouse" in args else spark, args
    )
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        rank_cols = [name for name in result.columns if name.endswith("_rank")]
        result.orderBy(*rank_cols, *result.columns).show(50, truncate=False)
