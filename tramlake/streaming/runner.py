"""Configure and start streaming queries.

None of the queries uses Spark state or a watermark. State lives in the warehouse tables, and each batch reads
only the days it touches, so rows are processed regardless of how late or early they arrive.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tramlake.sources.landing import BATCH_BYTES
from tramlake.warehouse.store import Warehouse


class TriggerConfig(NamedTuple):
    """Trigger settings for a streaming query.

    Attributes:
        every: the processing-time interval, or None to process all available data and stop.
        batch_bytes: the approximate maximum input size of a micro-batch.
    """

    every: str | None
    batch_bytes: int | None = BATCH_BYTES


TEN_MINUTES = TriggerConfig("10 minutes")
HOURLY = TriggerConfig("1 hour")
AVAILABLE_NOW = TriggerConfig(None)


def start_stream(
    warehouse: Warehouse,
    name: str,
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    trigger: TriggerConfig,
) -> StreamingQuery:
    """Start or resume a streaming query, storing its checkpoint under the warehouse root with the tables.

    On restart, Spark replays any unfinished batch with the same batch ID, so ``process_batch`` must be
    idempotent.
    """
    trigger_options = (
        {"processingTime": trigger.every} if trigger.every else {"availableNow": True}
    )
    return (
        df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{warehouse.root}/checkpoints/{name}")
        .trigger(**trigger_options)
        .start()
    )
