"""Response deduplication and JSON parsing shared by all feeds."""

from pyspark.sql import DataFrame

from tramlake.functions.payloads import parse_wrapped_json, unwrap_json
from tramlake.operators.ranking import first_per_key

# Sentinel list index for a row that represents a whole response rather than one of its records.
WHOLE_RESPONSE_INDEX = -1


def deduplicate_polls(polls: DataFrame) -> DataFrame:
    """Deduplicate responses by ``poll_id``, keeping the earliest received."""
    return first_per_key(polls, ["poll_id"], ["received_at"])


def parse_json_payload(df: DataFrame) -> DataFrame:
    """Add ``document``: the ``payload`` parsed as a variant, or null if it is not exactly one JSON value.

    For duplicate keys, the last value is kept. Spark supports this only through a session config that is read
    at execution time, so this function enables it on the DataFrame's session and leaves it enabled.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    wrapped = df.withColumn("document", parse_wrapped_json("payload"))
    return wrapped.withColumn("document", unwrap_json("document", "payload"))
