"""Retention for date partitions in the staging and raw layers."""

import logging
from collections.abc import Iterable
from datetime import date, datetime, timedelta

from pyspark.sql.functions import col, concat, count, lit

from tramlake.periods import as_utc
from tramlake.sources.files import Folder
from tramlake.warehouse import tables
from tramlake.warehouse.store import Warehouse
from tramlake.warehouse.table import Table, conform_to_schema

log = logging.getLogger(__name__)


def apply_retention(
    warehouse: Warehouse,
    as_of: datetime,
    expiring: Iterable[Table] = tables.STAGING + tables.RAW,
) -> int:
    """Expire date partitions older than each table's retention period, and return the number expired.

    Expired partitions are excluded from all later reads, even if late data arrives for them. Retained partitions
    are untouched, and tables without a retention period, such as fact tables, never expire. Partition folders are
    deleted only for tables created by this ``warehouse`` instance. Every expired partition is logged with its
    path, and those marked as not removed must be cleaned up by the storage owner.
    """
    today = as_utc(as_of).date()
    ttl_tables = [table for table in expiring if table.retention_days is not None]
    return sum(
        _drop_expired_partitions(
            warehouse, table, today - timedelta(table.retention_days), as_of
        )
        for table in ttl_tables
    )


def _drop_expired_partitions(
    warehouse: Warehouse, table: Table, cutoff: date, as_of: datetime
) -> int:
    expired_count = 0
    if file_times := _unlogged_files(warehouse, table, warehouse.expire(table, cutoff)):
        expired_rows = warehouse.spark.read.schema(table.schema).parquet(*file_times)
        log_entries = expired_rows.groupBy(table.day().alias("expired_day")).agg(
            lit(table.name).alias("table_name"),
            count("*").alias("row_count"),
            lit(max(file_times.values())).alias("written_until_ms"),
            lit(warehouse.made(table)).alias("removed"),
        )
        log_entries = log_entries.withColumn(
            "folder", concat(lit(warehouse.path(table, "")), "expired_day")
        )
        expired_count = warehouse.append(
            tables.EXPIRED_DAYS,
            conform_to_schema(log_entries, tables.EXPIRED_DAYS, as_of),
        )
        log.info("Expired %d days of %s", expired_count, table.name)
    warehouse.drop_expired(table)
    return expired_count


def _unlogged_files(
    warehouse: Warehouse, table: Table, expired_days: set[str]
) -> dict[str, int]:
    """Return modification times by path for expired files, skipping already logged files to avoid rescanning."""
    if not expired_days:
        return {}
    expiry_log = warehouse.read(tables.EXPIRED_DAYS).filter(
        col("table_name") == table.name
    )
    watermarks = dict(
        expiry_log.groupBy(col("expired_day").cast("string"))
        .max("written_until_ms")
        .collect()
    )
    return {
        path: modified_ms
        for day in expired_days
        for path, modified_ms in Folder(warehouse.spark, warehouse.path(table, day))
        .file_times()
        .items()
        if modified_ms > watermarks.get(day, -1)
    }
