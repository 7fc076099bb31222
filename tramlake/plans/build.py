"""Full warehouse build from a folder of input tables, resumable from the job log."""

import logging
from collections.abc import Callable, Mapping
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tramlake.operators.frames import literal_rows
from tramlake.periods import DateRange, as_utc
from tramlake.plans import catalogue, hours, kpis, vehicles, weather
from tramlake.plans.batches import consume_once
from tramlake.sources.inputs import read_input
from tramlake.warehouse import tables
from tramlake.warehouse.store import Warehouse

log = logging.getLogger(__name__)

# A Job returns the number of records processed. A Source returns an input table by name.
Job = Callable[[], int]
Source = Callable[[str], DataFrame]


def create_warehouse_jobs(
    warehouse: Warehouse, source: Source, as_of: datetime
) -> dict[str, Job]:
    """Return the warehouse build jobs in dependency order."""

    def load_vehicle_facts() -> int:
        backfill = partial(
            vehicles.backfill_vehicles, warehouse, source("vehicle_positions")
        )
        return consume_once(
            warehouse, f"vehicle_positions@{as_utc(as_of).isoformat()}", backfill
        )

    def load_weather_facts() -> int:
        polls = source("weather_polls")
        history = source("weather_observations")
        weather.load_weather_types(warehouse, source("weather_types"))
        return weather.backfill_weather(warehouse, polls, history)

    return {
        "load_route_dimension": lambda: catalogue.load_route_dimension(
            warehouse, source("gtfs_routes_raw")
        ),
        "load_stop_dimension": lambda: catalogue.load_stop_dimension(
            warehouse, source("gtfs_stops_raw")
        ),
        "extend_time_dimension": lambda: hours.extend_time_dimension(
            warehouse, source("vehicle_positions"), as_of
        ),
        "load_vehicle_facts": load_vehicle_facts,
        "load_weather_facts": load_weather_facts,
        "refresh_route_kpis": lambda: kpis.catch_up_route_kpis(
            warehouse, as_of
        ).rows_written,
    }


def run_jobs(warehouse: Warehouse, jobs: Mapping[str, Job], as_of: datetime) -> None:
    """Run jobs in order, logging every attempt and stopping at the first failure.

    A rerun with the same ``as_of`` skips jobs that already succeeded. If the process is killed mid-job,
    no log entry is written and the job is retried on the next run.
    """
    as_of = as_utc(as_of)
    job_log = warehouse.read(tables.JOB_LOG, DateRange.single(as_of.date()))
    previous_attempts = (
        job_log.filter(col("run_time") == as_of).select("job_name", "status").collect()
    )
    for step_no, (name, job) in enumerate(jobs.items(), 1):
        statuses = [
            attempt.status for attempt in previous_attempts if attempt.job_name == name
        ]
        if "success" in statuses:
            log.info("Skipping %s, which has finished", name)
            continue
        log_entry = {
            "run_time": as_of,
            "job_name": name,
            "step_no": step_no,
            "attempt": len(statuses) + 1,
        }
        _run_logged(warehouse, job, log_entry)


def _run_logged(warehouse: Warehouse, job: Job, log_entry: dict[str, object]) -> None:
    log_entry = log_entry | {"status": "failed", "start_time": datetime.now(UTC)}
    try:
        log_entry |= {"records_processed": job(), "status": "success"}
    except BaseException as error:
        log_entry["error_message"] = f"{type(error).__name__}: {error}"
        raise
    finally:
        log_entry["end_time"] = datetime.now(UTC)
        warehouse.append(tables.JOB_LOG, literal_rows(warehouse.spark, [log_entry]))
        log.info("%(job_name)s, attempt %(attempt)d: %(status)s", log_entry)


def build_from_source(warehouse: Warehouse, source: Source, as_of: datetime) -> None:
    """Create the tables of all four layers and run the build jobs, resuming a failed run if there is one."""
    for table in tables.STAGING + tables.RAW + tables.STAR_SCHEMA + tables.METADATA:
        warehouse.create(table)
    run_jobs(warehouse, create_warehouse_jobs(warehouse, source, as_of), as_of)


def build_warehouse(warehouse: Warehouse, input_folder: str, as_of: datetime) -> None:
    """Build or update the warehouse from a folder of input tables."""
    build_from_source(
        warehouse, partial(read_input, warehouse.spark, input_folder), as_of
    )
