"""Tracking of processed batches and responses for incremental loads."""

import logging
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tramlake.functions.times import in_time_range
from tramlake.operators.frames import literal_rows
from tramlake.operators.hours import attach_time_key, checkpoint_with_hours
from tramlake.periods import DateRange, date_of_hour
from tramlake.warehouse import tables
from tramlake.warehouse.store import Warehouse

log = logging.getLogger(__name__)


def consume_once(warehouse: Warehouse, batch_id: str, load: Callable[[], int]) -> int:
    """Load a batch unless it was already consumed. It is marked as consumed only after the load succeeds."""
    if (
        not warehouse.read(tables.CONSUMED_BATCHES)
        .filter(col("batch_id") == batch_id)
        .isEmpty()
    ):
        log.info("Batch %s was consumed before", batch_id)
        return 0
    rows_loaded = load()
    batch_record = {"batch_id": batch_id, "consumed_at": datetime.now(UTC)}
    warehouse.append(
        tables.CONSUMED_BATCHES, literal_rows(warehouse.spark, [batch_record])
    )
    return rows_loaded


def load_new_responses(
    warehouse: Warehouse,
    feed: str,
    polls: DataFrame,
    load: Callable[[DataFrame], object],
) -> int:
    """Load a feed's unprocessed responses, including late arrivals, and return their count."""
    tracking_table = tables.LOADED_RESPONSES[feed]
    poll_dates = DateRange(
        *polls.agg(F.min(tracking_table.day()), F.max(tracking_table.day())).first()
    )
    arrivals = polls.groupBy("poll_id").agg(F.min("received_at").alias("received_at"))
    unprocessed = arrivals.join(
        warehouse.read(tracking_table, poll_dates), "poll_id", "left_anti"
    )
    new_polls, hours = checkpoint_with_hours(
        attach_time_key(unprocessed, "received_at")
    )
    if not hours:
        return 0
    days = DateRange(date_of_hour(min(hours)), date_of_hour(max(hours)))
    load(
        polls.filter(in_time_range("received_at", days.start, days.end)).join(
            new_polls, "poll_id", "left_semi"
        )
    )
    return warehouse.append(tracking_table, new_polls, hours)
