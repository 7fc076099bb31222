"""Quarantine for rejected records, so that bad data neither fails a job nor is silently dropped."""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, to_json

from tramlake.operators.polls import WHOLE_RESPONSE_INDEX
from tramlake.warehouse import tables
from tramlake.warehouse.store import Warehouse

log = logging.getLogger(__name__)


def quarantine(
    warehouse: Warehouse,
    feed: str,
    rejected: DataFrame,
    id_col: str,
    time_col: str,
    hours: Collection[int] = (),
) -> int:
    """Store rejected rows idempotently with their ``reason`` and ``raw_data``, which defaults to the row as JSON."""
    row_json = to_json(struct(*rejected.drop("reason").columns))
    records = rejected.select(
        col(id_col).alias("source_id"),
        (
            "list_index"
            if "list_index" in rejected.columns
            else lit(WHOLE_RESPONSE_INDEX).alias("list_index")
        ),
        col(time_col).alias("received_at"),
        "reason",
        "raw_data" if "raw_data" in rejected.columns else row_json.alias("raw_data"),
    )
    if rows_inserted := warehouse.insert_new(tables.QUARANTINES[feed], records, hours):
        log.info("Quarantined %d %s records", rows_inserted, feed)
    return rows_inserted
