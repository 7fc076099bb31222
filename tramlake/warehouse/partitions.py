"""Map table rows to partition folders, which are named after their start date."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, trunc

from tramlake.periods import DateRange, date_of_hour
from tramlake.warehouse.table import Table

# A table without a date column uses a single partition, so that its overwrites are also staged and then swapped
# in when the job commits. Rows with a null timestamp go to Spark's default null partition.
_UNDATED_PARTITION = "current"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def partition_column(table: Table) -> str:
    return table.partitioned_by if table.dated_by else "snapshot"


def partition_value(table: Table) -> Column:
    if not table.dated_by:
        return lit(_UNDATED_PARTITION)
    return (
        trunc(table.day(), "month") if table.partitioned_by == "month" else table.day()
    )


def partition_name(table: Table) -> Column:
    return coalesce(partition_value(table).cast("string"), lit(_NULL_PARTITION))


def partition_sizes(table: Table, rows: DataFrame) -> dict[str, int]:
    """Return the row count for each partition. The collected result has at most one entry per day."""
    return dict(rows.groupBy(partition_name(table)).count().collect())


def _partition_start_date(table: Table, day: date) -> date:
    return day.replace(day=1) if table.partitioned_by == "month" else day


def get_partitions_for_hours(table: Table, hours: Collection[int]) -> set[str]:
    return {
        (
            _partition_start_date(table, date_of_hour(hour)).isoformat()
            if table.dated_by
            else _UNDATED_PARTITION
        )
        for hour in hours
    }


def get_partitions_for_days(
    table: Table, partitions: Collection[str], days: DateRange
) -> set[str]:
    """Return the subset of ``partitions`` that overlaps the given date range."""
    partition_range = DateRange(
        days.first and _partition_start_date(table, days.first), days.last
    )
    return {
        name
        for name in partitions
        if name != _NULL_PARTITION and partition_range.holds(name)
    }
