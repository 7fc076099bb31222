"""Generic DataFrame reshaping and filtering helpers."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_distinct, inline, lit, struct

from tramlake.functions.columns import first_true_name
from tramlake.periods import as_utc


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``ValueError`` listing any required columns that are missing from ``df``."""
    if missing := [name for name in names if name not in df.columns]:
        raise ValueError(f"Missing columns: {', '.join(missing)}")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_labels(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames, adding each one's label as the first column."""
    return union_all(
        df.select(lit(label).alias(label_col), "*") for label, df in dfs.items()
    )


def literal_rows(
    spark: SparkSession, rows: Sequence[Mapping[str, object]]
) -> DataFrame:
    """Build a small DataFrame of parameter or log rows from literals, so reading it needs no Python worker."""
    structs = [
        struct(*[lit(value).alias(name) for name, value in row.items()]) for row in rows
    ]
    return spark.range(1, numPartitions=1).select(inline(array(*structs)))


def metrics_to_long(
    df: DataFrame,
    id_cols: Sequence[str],
    metric_cols: Iterable[str],
    name_col: str = "metric_name",
    value_col: str = "metric_value",
) -> DataFrame:
    """Unpivot to one row per id and metric, dropping null values."""
    return df.unpivot(list(id_cols), list(metric_cols), name_col, value_col).filter(
        col(value_col).isNotNull()
    )


def filter_recent(
    df: DataFrame, time_col: str, as_of: datetime, days: int = 2
) -> DataFrame:
    """Return rows strictly newer than ``as_of`` minus ``days``. There is no upper bound."""
    return df.filter(col(time_col) > as_utc(as_of) - timedelta(days))


def flag_malformed(
    df: DataFrame, failure_conditions: Mapping[str, Column]
) -> DataFrame:
    """Add ``reason``: the name of the first failure condition the row matches, or null if it is valid."""
    return df.withColumn("reason", first_true_name(failure_conditions))


def split_malformed(flagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split flagged rows into ``(valid, malformed)``. Malformed rows have a non-null ``reason``."""
    is_valid = col("reason").isNull()
    return flagged.filter(is_valid).drop("reason"), flagged.filter(~is_valid)


def coverage_counts(df: DataFrame, distinct_cols: Mapping[str, str]) -> DataFrame:
    """Return one row with ``row_count`` and a distinct count for each ``{alias: column}`` in ``distinct_cols``."""
    distinct_counts = [
        count_distinct(column).alias(name) for name, column in distinct_cols.items()
    ]
    return df.agg(count("*").alias("row_count"), *distinct_counts)
