"""Batch and streaming readers for landing folders.

Each feed's fetcher writes one JSON line per response: ``poll_id``, ``received_at``, ``source_system`` and
``payload``, plus ``location_code`` for weather. The payload may be nested JSON or a JSON string.
"""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import coalesce, lit, sha2, struct, to_json
from pyspark.sql.streaming import DataStreamReader

from tramlake.sources import inputs

VEHICLE_SOURCE = "VEHICLE_FEED"
WEATHER_SOURCE = "WEATHER_FEED"

# The JSON parser's default limit would reject payloads over 20 MB.
_MAX_PAYLOAD_LENGTH = 2**31 - 1

# Input size limit per micro-batch. A larger backlog is spread over later batches, oldest file first.
BATCH_BYTES = 4 << 30


def _build_reader(
    spark: SparkSession, stream: bool, batch_bytes: int | None
) -> DataFrameReader | DataStreamReader:
    rate_limit = {"maxBytesPerTrigger": batch_bytes} if stream and batch_bytes else {}
    return (spark.readStream if stream else spark.read).options(
        recursiveFileLookup=True, **rate_limit
    )


def _read_responses(
    reader: DataFrameReader | DataStreamReader, folder: str, schema: str
) -> DataFrame:
    """Read response envelopes and fill in missing fields. Each corrupt line is kept as a row to be quarantined."""
    raw_df = (
        reader.schema(f"{schema}, damaged_line string")
        .options(
            columnNameOfCorruptRecord="damaged_line",
            timeZone="UTC",
            maxStringLen=_MAX_PAYLOAD_LENGTH,
        )
        .json(folder)
    )
    content_hash = sha2(to_json(struct(*raw_df.columns), {"timeZone": "UTC"}), 256)
    return raw_df.withColumns(
        {
            "poll_id": coalesce("poll_id", content_hash),
            "received_at": coalesce("received_at", "_metadata.file_modification_time"),
            "payload": coalesce("payload", "damaged_line", lit("")),
        }
    ).drop("damaged_line")


def read_vehicle_feed(
    spark: SparkSession,
    folder: str,
    stream: bool = False,
    batch_bytes: int | None = BATCH_BYTES,
) -> DataFrame:
    """Read the vehicle feed from a landing folder, one row per response."""
    responses = _read_responses(
        _build_reader(spark, stream, batch_bytes), folder, inputs.VEHICLE_POLLS
    )
    return responses.fillna({"source_system": VEHICLE_SOURCE})


def read_weather_feed(
    spark: SparkSession,
    folder: str,
    stream: bool = False,
    batch_bytes: int | None = BATCH_BYTES,
    default_location: str = "DEFAULT",
) -> DataFrame:
    """Read the weather feed from a landing folder, one row per response."""
    responses = _read_responses(
        _build_reader(spark, stream, batch_bytes), folder, inputs.WEATHER_POLLS
    )
    return responses.fillna(
        {"source_system": WEATHER_SOURCE, "location_code": default_location}
    )


def read_position_stream(
    spark: SparkSession, folder: str, batch_bytes: int | None = BATCH_BYTES
) -> DataFrame:
    """Stream typed vehicle positions from Parquet files in a landing folder."""
    return (
        _build_reader(spark, True, batch_bytes)
        .schema(inputs.VEHICLE_POSITIONS)
        .parquet(folder)
    )


def read_observation_stream(
    spark: SparkSession, folder: str, batch_bytes: int | None = BATCH_BYTES
) -> DataFrame:
    """Stream typed weather observations from Parquet files in a landing folder."""
    return (
        _build_reader(spark, True, batch_bytes)
        .schema(inputs.WEATHER_OBSERVATIONS)
        .parquet(folder)
    )
