"""Sessionization of vehicle reports into periods of continuous service."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    lit,
    unix_micros,
    when,
)

from tramlake.functions.times import periods_since_epoch, utc_date

# Maximum inactivity gap within a session.
SESSION_GAP = timedelta(minutes=30)


def build_partial_sessions(
    positions: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Aggregate each vehicle's reports into partial sessions using tumbling windows of length ``gap``.

    Reports in the same window are never more than ``gap`` apart, so a plain aggregation is enough. It reduces
    a high-volume vehicle to at most one row per window before the shuffle.
    """
    valid = positions.filter((col("vehicle_id") != "") & col("recorded_at").isNotNull())
    periods = valid.groupBy(
        "vehicle_id",
        periods_since_epoch("recorded_at", int(gap.total_seconds())).alias("period"),
    )
    return periods.agg(
        F.min("recorded_at").alias("session_start"),
        F.max("recorded_at").alias("session_end"),
        count("*").alias("reports"),
    ).drop("period")


def merge_sessions(
    stored: DataFrame, partials: DataFrame, batch_id: int, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Merge one batch of partial sessions into the stored sessions.

    ``former_ends`` lists the end dates of the stored sessions merged into each result. ``last_batch`` records the
    latest batch that contributed to a session. If it equals ``batch_id``, the batch's reports are not counted
    again, which makes the merge idempotent.
    """
    window = Window.partitionBy("vehicle_id").orderBy("session_start", "session_end")
    max_prev_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    exceeds_gap = unix_micros("session_start") - unix_micros(
        max_prev_end
    ) > gap // timedelta(microseconds=1)
    sessionized = (
        stored.unionByName(partials, allowMissingColumns=True)
        .withColumn("opens", exceeds_gap)
        .withColumn("session", count_if("opens").over(window))
    )
    is_stored = col("last_batch").isNotNull()
    already_merged = F.max("last_batch") == batch_id
    report_count = when(
        already_merged, F.sum(when(is_stored, col("reports")))
    ).otherwise(F.sum("reports"))
    sessions = sessionized.groupBy("vehicle_id", "session").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        report_count.alias("reports"),
        F.max(coalesce("last_batch", lit(batch_id))).alias("last_batch"),
        collect_set(when(is_stored, utc_date("session_end"))).alias("former_ends"),
    )
    return sessions.drop("session")
