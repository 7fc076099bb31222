"""Warehouse table metadata and schema enforcement."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tramlake.functions.times import day_start, key_hour, utc_date
from tramlake.operators.frames import require_columns
from tramlake.periods import as_utc

_TIMESTAMP_CONVERTERS = {"timestamp": col, "date": day_start, "bigint": key_hour}


@dataclass(frozen=True, eq=False)
class Table:
    """A table's location, schema and constraints.

    Attributes:
        name: ``<layer>.<table>``.
        schema: a DDL string. Commas between columns must be followed by a space; other commas must not.
        key: the primary key columns. Rows with equal keys must fall on the same day.
        dated_by: the timestamp, date or time key column whose UTC date partitions the table.
        partitioned_by: 'day', or 'month' for summary tables where daily partitions would produce small files.
        required: the columns that must not be null.
        defaults: default values for columns missing from the input.
        stamped: the audit column that defaults to the run timestamp.
        foreign_keys: a mapping from each column to the dimension table with a column of the same name.
        sorted_by: the sort order within files, which enables data skipping with Parquet statistics.
        retention_days: the number of daily partitions to retain, or None to retain them indefinitely.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    dated_by: str | None = None
    partitioned_by: Literal["day", "month"] = "day"
    required: tuple[str, ...] = ()
    defaults: Mapping[str, object] = field(default_factory=dict)
    stamped: str | None = None
    foreign_keys: Mapping[str, "Table"] = field(default_factory=dict)
    sorted_by: tuple[str, ...] = ()
    retention_days: int | None = None

    @property
    def columns(self) -> dict[str, str]:
        """Mapping of column names to data types."""
        return dict(column.split() for column in self.schema.split(", "))

    def instant(self) -> Column:
        """Return the ``dated_by`` column as a timestamp. Dates map to the start of the day."""
        return _TIMESTAMP_CONVERTERS[self.columns[self.dated_by]](self.dated_by)

    def day(self) -> Column:
        return utc_date(self.instant())


def conform_to_schema(
    df: DataFrame, table: Table, as_of: datetime | None = None
) -> DataFrame:
    """Select and cast the table's columns. A missing column takes its default, or null if it is nullable."""
    defaults = dict(table.defaults)
    if table.stamped and as_of:
        defaults[table.stamped] = as_utc(as_of)
    require_columns(df, [name for name in table.required if name not in defaults])
    if missing_cols := table.columns.keys() - set(df.columns):
        df = df.withColumns(
            {name: lit(defaults.get(name)) for name in sorted(missing_cols)}
        )
    return df.selectExpr(
        *[
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in table.columns.items()
        ]
    )
