"""Intermediate tables materialized to shared storage, to truncate lineage and survive executor loss."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tramlake.session import make_scratch_path, with_settings
from tramlake.sources.files import Folder, temporary_folder

Store = Callable[[DataFrame], DataFrame]

# Marks a table as complete. Hadoop's _SUCCESS marker is unreliable here because a cluster may disable it.
_FINISHED = "_FINISHED"

_WRITE_SETTINGS = {
    # Upstream shuffle files are never read again once a table is written, so Spark can delete them immediately.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Where one key may account for a third of the rows, operators aggregate, materialize the result and join it back.
    # Both sides of that join are then plain shuffles, so AQE can split the skewed key across many tasks.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def _write(df: DataFrame, path: str) -> DataFrame:
    with with_settings(df.sparkSession, _WRITE_SETTINGS):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keep(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` to a scratch table, which is retained because the caller's result reads from it."""
    return _write(df, make_scratch_path(df.sparkSession, label))


def read_or_compute(
    spark: SparkSession, table_dir: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Read the completed table in ``table_dir`` if there is one; otherwise write ``compute()`` there and read it back.

    Each attempt uses a new subdirectory, so partial output is never read or overwritten.
    """
    for attempt in sorted(Folder(spark, table_dir).entries()):
        if _FINISHED in Folder(spark, f"{table_dir}/{attempt}").entries():
            return spark.read.parquet(f"{table_dir}/{attempt}")
    path = f"{table_dir}/attempt-{uuid.uuid4().hex}"
    materialized_df = _write(compute(), path)
    Folder(spark, path).write_text(_FINISHED, "")
    return materialized_df


@contextmanager
def workspace(spark: SparkSession, label: str) -> Iterator[Store]:
    """Yield a function that writes a DataFrame and reads it back. Its tables are deleted when the context exits."""
    with temporary_folder(spark, label) as temp_dir:
        yield lambda df: _write(df, f"{temp_dir}/{uuid.uuid4().hex}")
