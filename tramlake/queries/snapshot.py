"""Access to a directory of input tables and the base DataFrames shared by most reports."""

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tramlake.functions.times import in_time_range
from tramlake.operators import catalogue, kpis, usage, weather
from tramlake.periods import ALL_DAYS, DateRange
from tramlake.sources.inputs import read_input

# When the snapshot of the input tables was taken; used as the default query run time.
SNAPSHOT_TIME = datetime(2025, 1, 14, 23, 30, tzinfo=UTC)
NEXT_DAY = SNAPSHOT_TIME.date() + timedelta(1)


@dataclass(frozen=True)
class Snapshot:
    """Lazily derives warehouse datasets from the input tables without persisting them."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return read_input(self.spark, self.folder, name)

    def positions(self, date_range: DateRange = ALL_DAYS) -> DataFrame:
        return self.table("vehicle_positions").filter(
            in_time_range("recorded_at", date_range.start, date_range.end)
        )

    def observations(self, date_range: DateRange = ALL_DAYS) -> DataFrame:
        return self.table("weather_observations").filter(
            in_time_range("recorded_at", date_range.start, date_range.end)
        )

    def routes(self) -> DataFrame:
        return catalogue.build_route_dimension(self.table("gtfs_routes_raw"))

    def stops(self) -> DataFrame:
        return catalogue.build_stop_dimension(self.table("gtfs_stops_raw"))

    def routed_positions(self) -> DataFrame:
        return usage.resolve_route(self.positions(), self.routes())

    def vehicle_hours(self) -> DataFrame:
        """Return usage projected to hour and vehicle, for reports that need no other columns."""
        return usage.vehicle_hours(self.positions())

    def usage(self, date_range: DateRange = ALL_DAYS) -> DataFrame:
        return usage.resolve_route(
            usage.first_per_hour(self.positions(date_range)), self.routes()
        )

    def performance(self, date_range: DateRange = ALL_DAYS) -> DataFrame:
        return kpis.route_hourly_performance(self.usage(date_range))

    def readings(self, date_range: DateRange = ALL_DAYS) -> DataFrame:
        return weather.get_latest_hourly_readings(self.observations(date_range))

    def described(self, observations: DataFrame) -> DataFrame:
        weather_types = weather.build_weather_type_dimension(
            self.table("weather_types")
        )
        return weather.resolve_weather_type(observations, weather_types)
