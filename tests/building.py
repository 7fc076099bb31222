"""Builders for small test inputs. All IDs, locations and readings are synthetic."""

import csv
import io
import json
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tramlake.sources import inputs

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "smallint": pa.int16(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.utf8(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(text: str) -> datetime:
    """Parse an ISO timestamp as a naive UTC datetime, the form used to compare results."""
    return datetime.fromisoformat(text)


def _arrow_column(data_type: str, values: list) -> pa.Array:
    if data_type.startswith("decimal"):
        precision, scale = map(int, data_type[len("decimal(") : -1].split(","))
        decimals = [
            None if value is None else Decimal(f"{value:.{scale}f}") for value in values
        ]
        return pa.array(decimals, pa.decimal128(precision, scale))
    if parse := {"timestamp": at, "date": date.fromisoformat}.get(data_type):
        values = [parse(value) if isinstance(value, str) else value for value in values]
    return pa.array(values, _ARROW_TYPES[data_type])


def arrow_table(schema: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Missing keys become null; dates and timestamps may be ISO strings."""
    column_types = dict(column.split() for column in schema.split(", "))
    records = [
        row if isinstance(row, Mapping) else dict(zip(column_types, row, strict=True))
        for row in rows
    ]
    return pa.table(
        {
            name: _arrow_column(data_type, [r.get(name) for r in records])
            for name, data_type in column_types.items()
        }
    )


def create_df(schema: str, rows: Iterable[Mapping | Sequence]) -> DataFrame:
    return SparkSession.active().createDataFrame(arrow_table(schema, rows))


def write_inputs(data_dir: Path, **tables: Iterable[Mapping | Sequence]) -> str:
    """Write every input table as Parquet. Omitted tables are written empty."""
    for name, schema in inputs.INPUT_SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def position(
    position_id: int,
    vehicle_id: str | None,
    recorded_at: str | datetime | None,
    **overrides,
) -> dict:
    fields = {
        "position_id": position_id,
        "vehicle_id": vehicle_id,
        "recorded_at": recorded_at,
    }
    return {
        "route_id": "BKK_7",
        "latitude": 47.5,
        "longitude": 19.0,
        **fields,
        **overrides,
    }


def positions(*rows: dict) -> DataFrame:
    return create_df(inputs.VEHICLE_POSITIONS, rows)


def observation(
    observation_id: str,
    recorded_at: str | datetime,
    loaded_at: str | datetime,
    **overrides,
) -> dict:
    fields = {
        "observation_id": observation_id,
        "recorded_at": recorded_at,
        "loaded_at": loaded_at,
    }
    return {
        "location_code": "NORTH",
        "source_system": "WEATHER_FEED",
        **fields,
        **overrides,
    }


def observations(*rows: dict) -> DataFrame:
    return create_df(inputs.WEATHER_OBSERVATIONS, rows)


def _text(payload: object) -> str:
    return (
        payload if isinstance(payload, str) else json.dumps(payload, ensure_ascii=False)
    )


def poll(
    poll_id: str,
    payload: object,
    received_at: str | datetime = "2025-01-14T08:20",
    **overrides,
) -> dict:
    fields = {"poll_id": poll_id, "received_at": received_at, "payload": _text(payload)}
    return {"source_system": "FEED", "location_code": "NORTH", **fields, **overrides}


def polls(*rows: dict) -> DataFrame:
    return create_df(inputs.WEATHER_POLLS, rows)


def vehicle_list_payload(*records: object) -> dict:
    return {"data": {"list": records}}


def staged_row(staged_id: str, loaded_at: str, **fields) -> dict:
    return {"staged_id": staged_id, "loaded_at": loaded_at, "payload": _text(fields)}


def staged(*rows: dict) -> DataFrame:
    return create_df(inputs.STAGED_CATALOGUE, rows)


def build_zip(**members: str | bytes) -> bytes:
    """Build a ZIP archive with one ``<name>.txt`` per argument, uncompressed so tests can corrupt its contents."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in members.items():
            archive.writestr(f"{name}.txt", text)
    return buffer.getvalue()


def read_archive_records(archives: pa.Table) -> pa.Table:
    """Read all route and stop records from the readable archives (reference implementation)."""
    records = []
    for row in archives.to_pylist():
        if not zipfile.is_zipfile(io.BytesIO(row["zip_bytes"])):
            continue
        archive = zipfile.ZipFile(io.BytesIO(row["zip_bytes"]))
        for member in {"routes.txt", "stops.txt"}.intersection(archive.namelist()):
            reader = csv.DictReader(
                io.StringIO(archive.read(member).decode("utf-8-sig"), newline="")
            )
            loaded_at = row["fetched_at"].astimezone(UTC)
            records += [
                (row["archive_id"], member, record_no, loaded_at, json.dumps(fields))
                for record_no, fields in enumerate(reader, 1)
            ]
    schema = "archive_id bigint, member string, record_no bigint, loaded_at timestamp, payload string"
    return arrow_table(schema, records)


def create_points_df(
    id_column: str, points: Iterable[tuple[object, tuple[int | None, int | None]]]
) -> DataFrame:
    """Create a DataFrame of points from ``(id, (latitude, longitude))`` pairs given in microdegrees."""
    rows = [
        (str(point_id), *[None if coord is None else coord / 1e6 for coord in coords])
        for point_id, coords in points
    ]
    return create_df(
        f"{id_column} string, latitude decimal(9,6), longitude decimal(9,6)", rows
    )
