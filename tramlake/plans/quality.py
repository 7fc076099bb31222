"""Jobs that run data quality checks and log the results. Invalid rows are counted but never fail a job."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from tramlake.operators import quality
from tramlake.operators.frames import union_with_labels
from tramlake.operators.lookups import join_dimension
from tramlake.operators.usage import REPORT_ID_COLUMNS
from tramlake.periods import ALL_DAYS, DateRange
from tramlake.warehouse import tables
from tramlake.warehouse.store import Warehouse
from tramlake.warehouse.table import Table, conform_to_schema


def _log_reports(
    warehouse: Warehouse, reports: dict[str, DataFrame], as_of: datetime
) -> int:
    results = conform_to_schema(
        union_with_labels(reports, "table_name"), tables.QUALITY_RESULTS, as_of
    )
    return warehouse.insert_new(tables.QUALITY_RESULTS, results)


def report_feed_quality(
    warehouse: Warehouse, positions: DataFrame, observations: DataFrame, as_of: datetime
) -> int:
    """Run quality checks on vehicle positions and weather observations, and log the results."""
    id_cols = [name for name in REPORT_ID_COLUMNS if name in positions.columns]
    reports = {
        "vehicle_positions": quality.quality_report(
            positions, quality.position_rules(), id_cols
        ),
        "weather_observations": quality.quality_report(
            observations, quality.weather_rules(), ["observation_id"]
        ),
    }
    return _log_reports(warehouse, reports, as_of)


def report_stored_quality(
    warehouse: Warehouse, as_of: datetime, days: DateRange = ALL_DAYS
) -> int:
    """Log feed quality results for ``days`` of the raw layer, which contains both backfilled and live data."""
    raw_dfs = (
        warehouse.read(table, days)
        for table in (tables.VEHICLE_POSITIONS, tables.WEATHER_OBSERVATIONS)
    )
    return report_feed_quality(warehouse, *raw_dfs, as_of)


def audit_tables(
    warehouse: Warehouse,
    as_of: datetime,
    target_tables: Iterable[Table] = tables.STAR_SCHEMA,
) -> int:
    """Check tables against their not-null, range, unique key and foreign key constraints, and log the results."""
    return _log_reports(
        warehouse,
        {table.name: _audit_table(warehouse, table) for table in target_tables},
        as_of,
    )


def _audit_table(warehouse: Warehouse, table: Table) -> DataFrame:
    range_cols = [name for name in table.columns if name in quality.CALENDAR_RANGES]
    rules = quality.not_null_rules(table.required) | {
        f"{n}_range": quality.out_of_range(n) for n in range_cols
    }

    df = warehouse.read(table)
    key = struct(*table.key)
    duplicate_keys = (
        df.groupBy(key.alias("repeated_key"))
        .count()
        .filter(col("count") > 1)
        .drop("count")
    )
    joined = df.join(duplicate_keys, key == col("repeated_key"), "left")
    rules["unique_key"] = col("repeated_key").isNotNull()

    for name, dimension in table.foreign_keys.items():
        dimension_keys = (
            warehouse.read(dimension)
            .select(name, lit(True).alias(f"{name}_known"))
            .distinct()
        )
        joined = join_dimension(joined, dimension_keys, name, spread_by=table.key)
        rules[f"{name}_known"] = col(name).isNotNull() & col(f"{name}_known").isNull()
    return quality.quality_report(joined, rules, table.key)
