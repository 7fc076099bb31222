"""Read and write the warehouse's Parquet tables."""

import secrets
from collections.abc import Callable, Collection, Sequence
from datetime import date, datetime
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, count, lit

from tramlake.functions.times import (
    HOUR_SECONDS,
    in_date_range,
    in_hours,
    in_time_range,
    key_hour,
)
from tramlake.operators import merge
from tramlake.operators.frames import literal_rows
from tramlake.periods import ALL_DAYS, DateRange
from tramlake.session import cached, make_scratch_path
from tramlake.sources.files import Folder
from tramlake.warehouse.partitions import (
    partition_column,
    partition_name,
    partition_sizes,
    partition_value,
    get_partitions_for_days,
    get_partitions_for_hours,
)
from tramlake.warehouse.table import Table, conform_to_schema

# Dynamic overwrite replaces only partitions that receive rows. A partition is therefore emptied by overwriting it
# with one row carrying this flag and then deleting the folder. Reads skip the row in case a job fails in between.
_PLACEHOLDER = "_placeholder"

# An empty marker file in a table's folder, named with this prefix and a date, hides earlier days from reads.
_EXPIRY_MARK = "_expired_before_"

# Writes known to span at most this many partitions skip the rebalance shuffle.
_FEW_PARTITIONS = 4


def _conform_with_partition_column(table: Table, df: DataFrame) -> DataFrame:
    """Conform ``df`` to the table's schema and add the partition column."""
    return conform_to_schema(df, table).withColumn(
        partition_column(table), partition_value(table)
    )


def _date_range_predicate(table: Table, days: DateRange) -> Column:
    return lit(True) if days == ALL_DAYS else in_date_range(table.day(), days)


def _hours_predicate(table: Table, hours: Collection[int]) -> Column:
    if "time_key" in table.columns or not hours:
        return in_hours(hours)
    # The range bounds are pushed down to the Parquet scan; a filter on the computed key would not be.
    start = key_hour(lit(min(hours)).cast("bigint"))
    end = key_hour(lit(max(hours) + 1).cast("bigint"))
    time_key_expr = f"floor(unix_seconds({table.dated_by}) / {HOUR_SECONDS})"
    return (
        (table.instant() >= start)
        & (table.instant() < end)
        & in_hours(hours, time_key_expr)
    )


class Warehouse:
    """Parquet tables at ``<root>/<layer>/<table>``, partitioned by UTC date. An unwritten table reads as empty.

    Writes use Spark's commit protocol, so an executor failure leaves no partial output. They touch only the
    affected partitions, and any count they return is the number of incoming rows written. Each table supports
    only one writer at a time.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._created: set[Table] = set()

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared scratch folder."""
        return cls(spark, make_scratch_path(spark, "warehouse"))

    def create(self, table: Table) -> None:
        """Create the table's folder and write its schema to a DDL file for external readers."""
        self._claim_if_new(table)
        Folder(self.spark, self.path(table)).write_text("_schema.ddl", table.schema)

    def path(self, table: Table, partition: str | None = None) -> str:
        folder = f"{self.root}/{table.name.replace('.', '/')}"
        return (
            folder
            if partition is None
            else f"{folder}/{partition_column(table)}={partition}"
        )

    def partitions(self, table: Table) -> set[str]:
        """Return the names of unexpired partitions. For a date-partitioned table these are ISO dates."""
        all_partitions, expired_partitions = self._listing(table)
        return all_partitions - expired_partitions

    def read(self, table: Table, days: DateRange = ALL_DAYS) -> DataFrame:
        """Read the table, optionally limited to a date range. Files in other partitions are not listed."""
        return self._read(table, self._partitions_around(table, days)).filter(
            _date_range_predicate(table, days)
        )

    def read_hours(self, table: Table, hours: Collection[int]) -> DataFrame:
        """Read the rows with the given time keys, scanning only their partitions."""
        return self._read_existing(
            table, get_partitions_for_hours(table, hours)
        ).filter(_hours_predicate(table, hours))

    def scan(self, table: Table, start: datetime, end: datetime) -> DataFrame:
        """Read the rows from ``start`` (inclusive) to ``end`` (exclusive)."""
        return self.read(table, DateRange.covering(start, end)).filter(
            in_time_range(table.instant(), start, end)
        )

    def append(self, table: Table, df: DataFrame, hours: Collection[int] = ()) -> int:
        """Append rows without deduplicating. Passing their ``hours`` avoids a shuffle if they span few partitions."""
        return self._write(
            table, _conform_with_partition_column(table, df), "append", hours
        )

    def insert_new(
        self, table: Table, df: DataFrame, hours: Collection[int] = ()
    ) -> int:
        """Insert rows whose key is not yet in the table, including expired partitions. Keys in ``df`` must be unique.

        Passing all the ``hours`` that ``df`` covers saves a pass over it and limits the table read to those hours.
        """
        partitions, _ = self._listing(table)
        if hours:
            partitions &= get_partitions_for_hours(table, hours)
        if not partitions:
            return self.append(table, df, hours)
        if hours:
            target_df = self._read(table, partitions).filter(
                _hours_predicate(table, hours)
            )
            return self.append(
                table,
                merge.filter_new_rows(
                    target_df, conform_to_schema(df, table), table.key
                ),
                hours,
            )
        with cached(conform_to_schema(df, table)) as source_df:
            row_counts = partition_sizes(table, source_df)
            new_df = merge.filter_new_rows(
                self._read(table, partitions.intersection(row_counts)),
                source_df,
                table.key,
            )
            return self.append(table, new_df) if row_counts else 0

    def upsert(
        self, table: Table, df: DataFrame, update_cols: Sequence[str] | None = None
    ) -> int:
        """Insert rows with new keys and update existing ones. Keys in ``df`` must be unique."""
        return self.rewrite(
            table,
            df,
            lambda target, source: merge.upsert(target, source, table.key, update_cols),
        )

    def rewrite(
        self,
        table: Table,
        df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> int:
        """Overwrite the partitions that ``df`` touches with ``merge_fn(existing_rows, df)``."""
        if not self.partitions(table):
            return self.append(table, df)
        with cached(conform_to_schema(df, table)) as source_df:
            row_counts = partition_sizes(table, source_df)
            if row_counts:
                merged_df = merge_fn(self._read_existing(table, row_counts), source_df)
                self._write(
                    table, _conform_with_partition_column(table, merged_df), "overwrite"
                )
        return sum(row_counts.values())

    def replace(
        self,
        table: Table,
        df: DataFrame,
        days: DateRange = ALL_DAYS,
        where: Column | None = None,
    ) -> None:
        """Within ``days``, replace the existing rows that match ``where`` (all by default) with ``df``."""
        in_range = _date_range_predicate(table, days)
        source_df = conform_to_schema(df, table).filter(in_range)
        if not self.partitions(table):
            self.append(table, source_df)
            return

        partitions = self._partitions_around(table, days)
        merged_df = merge.replace_where(
            self._read(table, partitions),
            source_df,
            in_range if where is None else in_range & where,
        )
        self.replace_partitions(table, merged_df, partitions)

    def replace_partitions(
        self, table: Table, df: DataFrame, partitions: Collection[str]
    ) -> None:
        """Overwrite the partitions present in ``df``, and delete any of ``partitions`` that receive no rows."""
        written = self._write(
            table,
            _conform_with_partition_column(table, df),
            "overwrite",
            summary=collect_set(partition_name(table)),
        )
        if (
            to_delete := self.partitions(table)
            .intersection(partitions)
            .difference(written)
        ):
            placeholders = literal_rows(
                self.spark,
                [
                    {partition_column(table): name, _PLACEHOLDER: True}
                    for name in to_delete
                ],
            )
            self._write(
                table,
                self._read(table, ()).unionByName(
                    placeholders, allowMissingColumns=True
                ),
                "overwrite",
            )
            for name in to_delete:
                Folder(self.spark, self.path(table, name)).remove()

    def revise_hours(self, table: Table, df: DataFrame, hours: Collection[int]) -> None:
        """Upsert whole hours without a join. ``df`` must contain every existing key for those hours."""
        if hours:
            target_df = self._read_existing(
                table, get_partitions_for_hours(table, hours)
            )
            source_df = conform_to_schema(df, table).filter(in_hours(hours))
            merged_df = merge.replace_where(target_df, source_df, in_hours(hours))
            self._write(
                table,
                _conform_with_partition_column(table, merged_df),
                "overwrite",
                hours,
            )

    def expire(self, table: Table, before: date) -> set[str]:
        """Hide days earlier than ``before`` from future reads, and return the expired partitions still in storage."""
        folder = Folder(self.spark, self.path(table))
        if folder.exists():
            folder.write_text(f"{_EXPIRY_MARK}{before}", "")
        return self._listing(table)[1]

    def made(self, table: Table) -> bool:
        """Return whether this instance created the table. ``drop_expired`` never deletes from pre-existing tables."""
        return table in self._created

    def drop_expired(self, table: Table) -> None:
        """Delete expired partitions from storage, but only if this instance created the table."""
        for partition in self._listing(table)[1] if self.made(table) else ():
            Folder(self.spark, self.path(table, partition)).remove()

    def _listing(self, table: Table) -> tuple[set[str], set[str]]:
        """Return all partitions in storage and the subset that has expired."""
        entries = Folder(self.spark, self.path(table)).entries()

        def extract_suffixes(prefix: str) -> set[str]:
            return {
                unquote(entry.removeprefix(prefix))
                for entry in entries
                if entry.startswith(prefix)
            }

        partitions = extract_suffixes(f"{partition_column(table)}=")
        if cutoffs := extract_suffixes(_EXPIRY_MARK):
            return partitions, get_partitions_for_days(
                table, partitions, DateRange.before(date.fromisoformat(max(cutoffs)))
            )
        return partitions, set()

    def _partitions_around(self, table: Table, days: DateRange) -> set[str]:
        """Return the unexpired partitions that overlap the date range."""
        partitions = self.partitions(table)
        return (
            partitions
            if days == ALL_DAYS
            else get_partitions_for_days(table, partitions, days)
        )

    def _read_existing(self, table: Table, partitions: Collection[str]) -> DataFrame:
        return self._read(table, self.partitions(table).intersection(partitions))

    def _read(self, table: Table, partitions: Collection[str]) -> DataFrame:
        if not partitions:
            return self.spark.range(0).selectExpr(
                *[f"cast(null as {t}) {n}" for n, t in table.columns.items()]
            )
        reader = self.spark.read.schema(f"{table.schema}, {_PLACEHOLDER} boolean")
        df = reader.parquet(
            *[self.path(table, partition) for partition in sorted(partitions)]
        )
        return df.filter(col(_PLACEHOLDER).isNull()).drop(_PLACEHOLDER)

    def _claim_if_new(self, table: Table) -> None:
        if not Folder(self.spark, self.path(table)).exists():
            self._created.add(table)

    def _write(
        self,
        table: Table,
        df: DataFrame,
        mode: str,
        hours: Collection[int] = (),
        summary: Column | None = None,
    ) -> Any:
        """Write ``df`` and return the ``summary`` aggregate, which defaults to the row count.

        ``df`` must already include the partition column.
        """
        self._claim_if_new(table)
        partition_col = partition_column(table)
        write_metrics = Observation()
        # Rebalancing writes a small partition as one file and splits a large one across many tasks.
        needs_rebalance = (
            not hours or len(get_partitions_for_hours(table, hours)) > _FEW_PARTITIONS
        )
        output_df = (
            df.hint("rebalance", partition_col)
            if table.dated_by and needs_rebalance
            else df
        )
        (
            output_df.observe(
                write_metrics,
                (count("*") if summary is None else summary).alias("summary"),
            )
            .sortWithinPartitions(partition_col, *table.sorted_by)
            .write.mode(mode)
            .option("partitionOverwriteMode", "dynamic")
            # With Hadoop's fixed default attempt ID, this job would also commit files left behind by a killed job.
            .option("mapreduce.job.application.attempt.id", secrets.randbits(31))
            .partitionBy(partition_col)
            .parquet(self.path(table))
        )
        return write_metrics.get["summary"]
