"""Tests for GTFS feed ingestion and dimension loads. All feeds, including corrupt ones, are synthetic test data."""

from datetime import date

import pytest

from tests.building import at, staged, staged_row, build_zip
from tests.comparing import records, rows, values
from tramlake.operators.catalogue import build_route_dimension
from tramlake.plans.catalogue import (
    load_gtfs_dimensions,
    load_route_dimension,
    load_stop_dimension,
)
from tramlake.sources.gtfs import read_gtfs_archives, read_gtfs_folder
from tramlake.warehouse import tables, views

ROUTES_CSV = 'route_long_name,route_id\r\n"Ring, ""inner""\nline",7\r\n\r\n, 8\r\n'
ROUTE_RECORDS = [
    {"route_long_name": 'Ring, "inner"\nline', "route_id": "7"},
    {"route_long_name": "", "route_id": " 8"},
]


def collect_ordered_records(feed_df):
    return [dict(record["cells"]) for record in records(feed_df.orderBy("record_no"))]


def test_zipped_and_extracted_feeds_produce_same_records(spark, tmp_path):
    (tmp_path / "routes.txt").write_bytes(ROUTES_CSV.encode())
    (tmp_path / "weekly feed.zip").write_bytes(
        build_zip(routes=ROUTES_CSV, trips="trip_id\n1\n")
    )
    assert (
        collect_ordered_records(read_gtfs_archives(spark, str(tmp_path)))
        == ROUTE_RECORDS
    )
    assert (
        collect_ordered_records(
            read_gtfs_folder(spark, str(tmp_path), at("2025-01-01"))
        )
        == ROUTE_RECORDS
    )


def test_folder_without_gtfs_files_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="routes.txt"):
        read_gtfs_folder(spark, str(tmp_path), at("2025-01-01"))


def test_large_field_and_archive_member_are_not_truncated(spark, tmp_path):
    stops_csv = "stop_id\n" + "x" * 500_000 + "\n" + "s\n" * 25_000
    (tmp_path / "1_0.zip").write_bytes(build_zip(stops=stops_csv))
    feed_df = read_gtfs_archives(spark, str(tmp_path))
    assert rows(feed_df.selectExpr("max(record_no)", "sum(length(cells.stop_id))")) == [
        (25_001, 525_000)
    ]


def test_corrupt_archives_are_quarantined_and_produce_no_records(
    spark, warehouse, tmp_path
):
    valid_zip = build_zip(routes="route_id\nlost\n", stops="stop_id\nintact\n")
    (tmp_path / "1_0.zip").write_bytes(valid_zip[:-10])
    (tmp_path / "2_0.zip").write_bytes(valid_zip.replace(b"intact", b"broken"))
    (tmp_path / "3_0.zip").write_bytes(build_zip(routes=b"route_id\n\xff\n"))
    (tmp_path / "4_0.zip").write_bytes(build_zip(routes="route_id\nkept\n"))
    load_gtfs_dimensions(warehouse, read_gtfs_archives(spark, str(tmp_path)))

    assert values(views.quarantined_records(warehouse), "source_id") == ["1", "2", "3"]
    assert values(warehouse.read(tables.DIM_ROUTE), "route_id") == ["UNKNOWN", "kept"]


def test_reloading_old_feed_is_idempotent(spark, warehouse, tmp_path):
    for i, name in enumerate(["Old", "New"]):
        (tmp_path / name).mkdir()
        (tmp_path / name / f"{i}_{i}.zip").write_bytes(
            build_zip(stops=f"stop_id,stop_name\ns,{name}\n")
        )
    for name in ["Old", "New", "Old"]:
        load_gtfs_dimensions(warehouse, read_gtfs_archives(spark, str(tmp_path / name)))

    assert values(warehouse.read(tables.DIM_STOP), "stop_name") == ["New"]
    assert warehouse.read(tables.GTFS_STOPS).count() == 2


def test_route_upsert_updates_only_name_and_type(warehouse):
    initial_row = staged_row(
        "1",
        "2024-10-01",
        route_id="7",
        route_long_name="Old",
        agency_id="A",
        route_type="03",
    )
    updated_row = staged_row(
        "2", "2024-12-01", route_id="7", route_long_name="New", agency_id="B"
    )
    load_route_dimension(warehouse, staged(initial_row))
    (before,) = records(warehouse.read(tables.DIM_ROUTE).filter("route_id = '7'"))
    load_route_dimension(warehouse, staged(updated_row))
    (after,) = records(warehouse.read(tables.DIM_ROUTE).filter("route_id = '7'"))

    assert (before["agency_id"], before["route_type"], before["valid_from"]) == (
        "A",
        "3",
        date(2024, 10, 1),
    )
    assert after == before | {"route_name": "New", "route_type": None}


@pytest.mark.parametrize("load", [load_route_dimension, load_stop_dimension])
def test_upsert_into_existing_dimension_does_not_rescan_staging(
    spark, warehouse, tmp_path, monkeypatch, load
):
    staging_dir = str(tmp_path / "staged")
    original_upsert = warehouse.upsert
    files_read = []

    def spy_upsert(table, entries, **options):
        files_read.extend(entries.inputFiles())
        return original_upsert(table, entries, **options)

    staged_df = staged(
        *[
            staged_row(str(n), "2024-10-01", route_id=f"r{n % 3}", stop_id=f"s{n % 3}")
            for n in range(6)
        ]
    )
    staged_df.write.parquet(staging_dir)
    initial_result = load(warehouse, staged_df)
    monkeypatch.setattr(warehouse, "upsert", spy_upsert)
    assert load(warehouse, spark.read.parquet(staging_dir)) == initial_result
    assert files_read and not any(staging_dir in path for path in files_read)


@pytest.mark.parametrize(("blank_is_null", "name"), [(False, ""), (True, "Spare")])
def test_staged_unknown_route_overrides_default_member(blank_is_null, name):
    fields = {
        "route_id": "UNKNOWN",
        "route_long_name": "",
        "route_short_name": "Spare",
        "agency_id": "A",
    }
    routes_df = build_route_dimension(
        staged(staged_row("1", "2024-10-01", **fields)), blank_is_null
    )
    assert rows(routes_df, "route_name", "agency_id") == [(name, "A")]
