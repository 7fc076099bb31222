"""Dimension lookups for large DataFrames with potentially skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, explode, lit, pmod, sequence, xxhash64

NUM_SALT_BUCKETS = 32


def salt(*columns: str) -> Column:
    """Hash ``columns`` into one of ``NUM_SALT_BUCKETS`` buckets. The result is deterministic across task retries."""
    return pmod(xxhash64(*columns), NUM_SALT_BUCKETS).cast("int")


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df`` without scanning any rows."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the session's broadcast join threshold."""
    return (
        estimate_size_bytes(df)
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def join_dimension(
    df: DataFrame, dimension: DataFrame, join_key: str, spread_by: Sequence[str]
) -> DataFrame:
    """Left join to a dimension that is unique on ``join_key``.

    Dimensions grow with the transport network, so their size is checked before broadcasting. One that is too
    large uses a salted join: it is replicated per salt bucket, and ``df`` is salted on its ``spread_by`` columns.
    Adaptive query execution splits any remaining skewed partitions.
    """
    if fits_broadcast(dimension):
        return df.join(broadcast(dimension), join_key, "left")
    salted = df.withColumn("_salt", salt(*spread_by))
    replicated = dimension.withColumn(
        "_salt", explode(sequence(lit(0), lit(NUM_SALT_BUCKETS - 1)))
    )
    return salted.join(replicated, [join_key, "_salt"], "left").drop("_salt")
