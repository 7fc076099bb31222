"""Fleet utilization per route: vehicle-hours, vehicle-kilometres and peak concurrent vehicles."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_last,
    col,
    count_distinct,
    explode,
    inline,
    lag,
    lead,
    pmod,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tramlake.functions.geo import great_circle_km, in_bounding_box
from tramlake.functions.times import HOUR_SECONDS, utc_date
from tramlake.operators.nearest import with_microdegrees
from tramlake.operators.ranking import first_per_key
from tramlake.operators.sessions import SESSION_GAP
from tramlake.settings import SERVICE_AREA, BoundingBox

_MICROS_PER_SECOND = 1_000_000
_GAPS_PER_SLICE = 8
_PEAK_SLICE_MICROS = 600 * _MICROS_PER_SECOND
_ROUTE_DAY_KEYS = ("service_date", "route_id")
_VEHICLE_SLICE_KEYS = ("vehicle_id", "slice")


def vehicle_legs(
    reports: DataFrame, gap: timedelta = SESSION_GAP, box: BoundingBox = SERVICE_AREA
) -> DataFrame:
    """Build one leg for each pair of consecutive reports from a vehicle that are at most ``gap`` apart.

    Reports are filtered to the service area and deduplicated by vehicle and timestamp, keeping the lowest id. A leg
    takes the date and route of its first report; ``start`` and ``end`` are in epoch microseconds. Each vehicle's
    history is partitioned into slices of a few hours, each overlapping the next by ``gap``. When two contiguous legs
    share a slice, date and route, the first is flagged ``is_continued`` and the second ``continues``.
    """
    gap_micros = gap // timedelta(microseconds=1)
    usable = reports.filter(
        (col("vehicle_id") != "")
        & col("recorded_at").isNotNull()
        & in_bounding_box(box)
    )
    start = unix_micros("recorded_at")
    slice_micros = gap_micros * _GAPS_PER_SLICE
    primary, overlap = (
        (start - offset) - pmod(start - offset, slice_micros)
        for offset in (0, gap_micros)
    )
    sliced = usable.withColumns(
        {"start": start, "slice": explode(array_distinct(array(primary, overlap)))}
    )

    # Reports with the same timestamp fall in the same slices, so all windows below share one shuffle and one sort.
    id_order = [asc_nulls_last("position_id"), "poll_id", "list_index"]
    deduplicated = first_per_key(
        sliced.repartition(*_VEHICLE_SLICE_KEYS),
        [*_VEHICLE_SLICE_KEYS, "start"],
        id_order,
        in_key_order=True,
    )
    window = Window.partitionBy(*_VEHICLE_SLICE_KEYS).orderBy("start")
    lead_cols = {
        f"next_{name}": lead(name).over(window) for name in ("start", "lat", "lon")
    }
    legs = (
        with_microdegrees(deduplicated)
        .withColumns(lead_cols)
        .filter(
            (col("start") - col("slice") < slice_micros)
            & (col("next_start") - col("start") <= gap_micros)
        )
        .select(
            utc_date(timestamp_micros("start")).alias("service_date"),
            "route_id",
            *_VEHICLE_SLICE_KEYS,
            "start",
            col("next_start").alias("end"),
            great_circle_km("lat", "lon", "next_lat", "next_lon").alias("km"),
        )
    )
    start_key, end_key = (
        struct(*_ROUTE_DAY_KEYS, col(time_col).alias("at"))
        for time_col in ("start", "end")
    )
    continuation_flags = {
        "continues": lag(end_key).over(window).eqNullSafe(start_key),
        "is_continued": lead(start_key).over(window).eqNullSafe(end_key),
    }
    return legs.withColumns(continuation_flags).drop("slice")


def _compute_peak_concurrency(legs: DataFrame) -> DataFrame:
    """Compute the peak number of concurrent legs per date and route, and when it is first reached.

    The running count is summed in ten-minute slices. A peak can only begin when the count increases, so timestamps
    with no net change are dropped. Most are boundaries between contiguous legs, which are filtered before any shuffle.
    """
    events = [
        struct(
            col(time_col).alias("at"),
            when(col(flag_col), 0).otherwise(delta).alias("step"),
        )
        for time_col, flag_col, delta in (
            ("start", "continues", 1),
            ("end", "is_continued", -1),
        )
    ]
    is_nonzero = col("step") != 0
    deltas = (
        legs.select(*_ROUTE_DAY_KEYS, inline(array(*events)))
        .filter(is_nonzero)
        .groupBy(*_ROUTE_DAY_KEYS, "at")
        .agg(F.sum("step").alias("step"))
        .filter(is_nonzero)
        .withColumn("slice", col("at") - pmod("at", _PEAK_SLICE_MICROS))
    )

    running_sum = F.sum("step").over(
        Window.partitionBy(*_ROUTE_DAY_KEYS, "slice").orderBy("at")
    )
    slices = (
        deltas.withColumn("rise", running_sum)
        .groupBy(*_ROUTE_DAY_KEYS, "slice")
        .agg(
            F.sum("step").alias("step"),
            F.max(struct("rise", (-col("at")).alias("earliness"))).alias("top"),
        )
    )
    slice_start_count = F.sum("step").over(
        Window.partitionBy(*_ROUTE_DAY_KEYS).orderBy("slice")
    ) - col("step")
    peak = F.max(struct("level", "top.earliness"))
    return (
        slices.withColumn("level", slice_start_count + col("top.rise"))
        .groupBy(*_ROUTE_DAY_KEYS)
        .agg(
            peak.level.alias("peak_vehicles"),
            timestamp_micros(-peak.earliness).alias("peak_at"),
        )
    )


def route_utilization(legs: DataFrame) -> DataFrame:
    """Compute vehicle count, hours, kilometres and peak concurrency per date and route. Scans ``legs`` twice."""
    totals = legs.groupBy(*_ROUTE_DAY_KEYS).agg(
        count_distinct("vehicle_id").alias("vehicles"),
        (
            F.sum((col("end") - col("start")).cast("double"))
            / (HOUR_SECONDS * _MICROS_PER_SECOND)
        ).alias("vehicle_hours"),
        F.sum("km").alias("vehicle_km"),
    )
    return totals.join(_compute_peak_concurrency(legs), list(_ROUTE_DAY_KEYS))
