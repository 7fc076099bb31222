import dataclasses
import os
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, raise_error

from tests.building import at, create_df, position, positions
from tests.comparing import rows, values
from tramlake.periods import DateRange
from tramlake.plans.retention import apply_retention
from tramlake.session import CHECKPOINT_SETTING, get_shared_dir, run_concurrently
from tramlake.warehouse import tables
from tramlake.warehouse.store import Warehouse
from tramlake.warehouse.table import Table, conform_to_schema

COUNTS = Table(
    "warehouse.counts",
    "counted_on date, name string, amount int, loaded_at timestamp",
    key=("counted_on", "name"),
    dated_by="counted_on",
    required=("name", "amount"),
    defaults={"amount": 1},
    stamped="loaded_at",
)
NOW = at("2025-01-14T23:30")


def counts(*entries):
    return create_df("counted_on date, name string, amount int", entries)


def get_file_mtimes(warehouse, table, partition=None):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(warehouse.path(table, partition)).rglob("*.parquet")
    }


def test_unwritten_table_reads_as_empty_with_declared_schema(warehouse):
    empty_df = warehouse.read(tables.FACT_USAGE)
    assert empty_df.isEmpty()
    assert dict(empty_df.dtypes) == tables.FACT_USAGE.columns


def test_conform_to_schema_fills_defaults_and_rejects_missing_required_columns():
    conformed_df = conform_to_schema(
        create_df("name string, other int", [("a", 5)]), COUNTS, NOW
    )
    assert rows(conformed_df) == [(None, "a", 1, NOW)]
    with pytest.raises(ValueError, match="Missing columns: name"):
        conform_to_schema(create_df("amount int", []), COUNTS)


def test_insert_new_skips_existing_keys_including_null_dates(warehouse):
    assert (
        warehouse.insert_new(COUNTS, counts(("2025-01-01", "a", 1), (None, "a", 1)))
        == 2
    )
    assert (
        warehouse.insert_new(
            COUNTS, counts(("2025-01-01", "a", 2), (None, "a", 2), (None, "b", 3))
        )
        == 1
    )
    assert values(warehouse.read(COUNTS), "amount") == [1, 1, 3]


def test_upsert_rewrites_only_affected_partitions(warehouse):
    warehouse.append(
        COUNTS,
        counts(("2025-01-01", "a", 1), ("2025-01-02", "a", 2), ("2025-01-02", "b", 3)),
    )
    mtimes_before = get_file_mtimes(warehouse, COUNTS, "2025-01-01")
    assert (
        warehouse.upsert(
            COUNTS, counts(("2025-01-02", "a", 20), ("2025-01-03", "a", 40))
        )
        == 2
    )
    assert values(warehouse.read(COUNTS), "amount") == [1, 3, 20, 40]
    assert get_file_mtimes(warehouse, COUNTS, "2025-01-01") == mtimes_before


@pytest.mark.parametrize("period", ["day", "month"])
def test_replace_clears_days_with_no_new_rows(warehouse, period):
    table = dataclasses.replace(COUNTS, partitioned_by=period)
    warehouse.append(
        table,
        counts(
            *[(f"2025-01-0{day}", "a", day) for day in (1, 2, 3)],
            ("2025-01-03", "b", 4),
        ),
    )
    date_range = DateRange(first=date(2025, 1, 2))
    warehouse.replace(
        table, counts(("2025-01-04", "a", 5)), date_range, where=col("name") == "a"
    )
    assert values(warehouse.read(table), "amount") == [1, 4, 5]
    assert values(pq.read_table(warehouse.path(table)), "amount") == [1, 4, 5]
    assert values(
        warehouse.read(table, DateRange.single(date(2025, 1, 3))), "amount"
    ) == [4]


def test_failed_rewrite_leaves_table_unchanged(warehouse):
    types_df = create_df(tables.DIM_WEATHER_TYPE.schema, [(1, "0", "Clear", 0)])
    warehouse.append(tables.DIM_WEATHER_TYPE, types_df)
    with pytest.raises(SparkRuntimeException, match="task lost"):
        warehouse.rewrite(
            tables.DIM_WEATHER_TYPE,
            types_df,
            lambda df, _: df.withColumn("severity", raise_error("task lost")),
        )
    assert rows(warehouse.read(tables.DIM_WEATHER_TYPE)) == rows(types_df)


def test_scan_prunes_partitions_outside_range(warehouse):
    times = [
        "2025-01-01T23:00",
        "2025-01-02T05:59:59.999999",
        "2025-01-02T06:00",
        "2025-01-03T00:00",
        None,
    ]
    warehouse.append(
        tables.VEHICLE_POSITIONS,
        positions(*[position(n, "", ts) for n, ts in enumerate(times)]),
    )
    scanned_df = warehouse.scan(
        tables.VEHICLE_POSITIONS, at("2025-01-02T06:00"), at("2025-01-03T00:00")
    )
    assert rows(scanned_df, "position_id", "vehicle_id") == [(2, "")]
    assert {Path(path).parent.name for path in scanned_df.inputFiles()} == {
        "day=2025-01-02"
    }


@pytest.fixture
def aged_warehouse(warehouse):
    times = [
        "2024-10-15T23:59:59",
        "2024-10-15T00:00",
        "2024-10-16T00:00",
        "2030-01-01",
        None,
    ]
    warehouse.append(
        tables.VEHICLE_POSITIONS,
        positions(*[position(n, "V", ts) for n, ts in enumerate(times)]),
    )
    warehouse.append(COUNTS, counts(("2000-01-01", "a", 1)))
    return warehouse


def test_retention_drops_fully_expired_partitions_idempotently(aged_warehouse):
    mtimes_before = get_file_mtimes(
        aged_warehouse, tables.VEHICLE_POSITIONS, "2024-10-16"
    )
    assert apply_retention(aged_warehouse, NOW, [tables.VEHICLE_POSITIONS, COUNTS]) == 1
    assert apply_retention(aged_warehouse, NOW, [tables.VEHICLE_POSITIONS, COUNTS]) == 0

    assert values(aged_warehouse.read(tables.VEHICLE_POSITIONS), "position_id") == [
        2,
        3,
        4,
    ]
    assert not Path(
        aged_warehouse.path(tables.VEHICLE_POSITIONS, "2024-10-15")
    ).exists()
    assert (
        get_file_mtimes(aged_warehouse, tables.VEHICLE_POSITIONS, "2024-10-16")
        == mtimes_before
    )
    assert aged_warehouse.read(COUNTS).count() == 1


def test_retention_soft_deletes_partitions_from_earlier_runs_and_scans_them_once(
    spark, aged_warehouse
):
    later_warehouse = Warehouse(spark, aged_warehouse.root)
    table = tables.VEHICLE_POSITIONS
    later_warehouse.append(table, positions(position(9, "V", NOW)))
    mtimes_before = get_file_mtimes(later_warehouse, table)
    assert apply_retention(later_warehouse, NOW, [table, COUNTS]) == 1
    assert get_file_mtimes(later_warehouse, table) == mtimes_before

    # Deliberately corrupt the expired partition so that any further read of it fails.
    for path, mtime_ns in get_file_mtimes(later_warehouse, table, "2024-10-15").items():
        path.write_bytes(b"not parquet")
        os.utime(path, ns=(mtime_ns, mtime_ns))
    reopened = Warehouse(spark, aged_warehouse.root)
    assert apply_retention(reopened, NOW) == 0
    assert values(reopened.read(table), "position_id") == [2, 3, 4, 9]
    assert reopened.read(table, DateRange.single(date(2024, 10, 15))).isEmpty()
    assert reopened.read(COUNTS).count() == 1
    expired_days = rows(
        reopened.read(tables.EXPIRED_DAYS),
        "expired_day",
        "row_count",
        "removed",
        "folder",
    )
    assert expired_days == [
        (date(2024, 10, 15), 2, False, reopened.path(table, "2024-10-15"))
    ]


def mock_cluster_session(settings):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_cluster_session_requires_shared_dir_setting():
    assert (
        get_shared_dir(mock_cluster_session({CHECKPOINT_SETTING: "hdfs:///shared/"}))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_dir(mock_cluster_session({}))


def test_failed_step_does_not_cancel_concurrent_step(spark, warehouse):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark,
            lambda: 1 / 0,
            lambda: warehouse.append(COUNTS, counts((None, "a", 1))),
        )
    assert warehouse.read(COUNTS).count() == 1


def test_append_ignores_uncommitted_files_from_killed_job(warehouse):
    task_output_dir = f"{warehouse.path(COUNTS)}/_temporary/0/task_202501140000_0001_m_000000/day=2025-01-01"
    counts(("2025-01-01", "a", 1)).write.parquet(task_output_dir)
    warehouse.insert_new(COUNTS, counts(("2025-01-01", "a", 1)))
    assert warehouse.read(COUNTS).count() == 1


def test_failed_task_attempts_leave_no_partial_output(spark, warehouse):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")

    types_df = spark.range(40_000, numPartitions=4).selectExpr(
        "id AS weather_key", "string(id) AS weather_code"
    )
    assert (
        warehouse.append(
            tables.DIM_WEATHER_TYPE,
            types_df.mapInArrow(fail_first_attempt, types_df.schema),
        )
        == 40_000
    )
    assert values(warehouse.read(tables.DIM_WEATHER_TYPE), "weather_key") == list(
        range(40_000)
    )


def test_local_session_creates_default_shared_dir():
    session = mock_cluster_session({})
    session.sparkContext.master = "local[2]"
    assert Path(get_shared_dir(session)).is_dir()
    assert get_shared_dir(session) == get_shared_dir(session)
