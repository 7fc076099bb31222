"""Row deduplication, ranking and numbering that avoid processing a large group in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    shiftleft,
    spark_partition_id,
)

from tramlake.functions.columns import ColumnOrName
from tramlake.functions.times import time_key
from tramlake.session import checkpoint


def first_per_key(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    order: Sequence[ColumnOrName],
    per_hour_of: str | None = None,
    in_key_order: bool = False,
) -> DataFrame:
    """Return the first row by ``order`` for each key, or for each key and hour of the ``per_hour_of`` column.

    Spark also applies the window group limit before the shuffle, so even a heavily skewed key shuffles
    only one row per input partition. The hash prefix lets both sorts compare a single number, and with
    the hour in its upper 32 bits, time-ordered input is already nearly sorted.
    ``in_key_order`` sorts by the keys instead, so a downstream window over them can reuse the sort.
    """
    sort_prefix = (
        F.hash(*keys)
        if per_hour_of is None
        else shiftleft(time_key(per_hour_of), 32) + F.hash(*keys)
    )
    window = (
        Window.partitionBy(*keys)
        if in_key_order
        else Window.partitionBy(sort_prefix, *keys)
    )
    row_number = F.row_number().over(window.orderBy(*order))
    return df.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")


def top_k(
    df: DataFrame, order: Sequence[ColumnOrName], k: int, rank_col: str
) -> DataFrame:
    """Return the top ``k`` rows, ranked from 1. Each task emits at most ``k`` rows."""
    return (
        df.orderBy(*order)
        .limit(k)
        .withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    )


def number_rows(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    output_col: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Assign row numbers starting at 1 within each non-null group of ``group_cols``.

    A window would sort each group in a single task. Instead, the sort is range-partitioned, and each
    partition offsets its local row numbers by the row counts of the preceding partitions.
    """
    sorted_df = checkpoint(
        df.orderBy(*group_cols, *order).withColumns(
            {"_range": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    cumulative_count = F.sum("_rows").over(
        Window.partitionBy(*group_cols).orderBy("_range")
    )
    offsets = (
        sorted_df.groupBy(*group_cols, "_range")
        .agg(count("*").alias("_rows"), F.max("_place").alias("_last"))
        .select(
            *group_cols, "_range", (cumulative_count - col("_last")).alias("_shift")
        )
    )
    row_number = col("_place") + col("_shift")
    return sorted_df.join(offsets, [*group_cols, "_range"]).select(
        *df.columns, row_number.alias(output_col)
    )
