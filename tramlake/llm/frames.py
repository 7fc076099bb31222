"""Helpers for adding computed columns to DataFrames with arbitrary schemas."""

import pickle
from collections.abc import Callable, Collection, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tramlake.functions.columns import ColumnOrName

SLICE_SIZE = 1 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_SIZE = "8m"

# Maps Arrow arrays to result columns of the same length.
BatchFunction = Callable[..., Iterable]


def valid_utf8_text() -> Column:
    """Return the ``text`` column with invalid UTF-8 sequences replaced."""
    return make_valid_utf8(col("text").cast("string"))


def text_or_empty() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return coalesce(valid_utf8_text(), lit(""))


def row_key() -> Column:
    """Return a join key that distinguishes documents even when ids are null or duplicated."""
    return struct(col("doc_id"), xxhash64("text").alias("text_hash"))


def split_batch(
    batch: pa.RecordBatch, column: str, size: int = SLICE_SIZE
) -> Iterator[pa.RecordBatch]:
    """Split a batch at row boundaries into slices of about ``size`` bytes or list elements in ``column``."""
    values = batch.column(column)
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    slice_ids = np.cumsum(lengths.fill_null(0).to_numpy(), dtype=np.int64) // size
    _, offsets, counts = np.unique(slice_ids, return_index=True, return_counts=True)
    return map(batch.slice, offsets, counts)


def use_small_batches(spark: SparkSession) -> None:
    """Lower the Arrow batch size from Spark's 64 MB default, unless the session already sets it.

    Each task holds several copies of a batch outside the JVM heap. The setting is not restored because Spark
    reads it at query execution time.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_SIZE)


def add_columns(
    df: DataFrame,
    input_col: Column,
    batch_func: BatchFunction,
    schema: str,
    *extra_cols: Column,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``batch_func`` to bounded slices of ``input_col``.

    Any ``extra_cols`` are passed as additional arguments after ``input_col``.
    """
    use_small_batches(df.sparkSession)
    result_schema = StructType.fromDDL(schema)
    arrow_types = to_arrow_schema(result_schema).types
    name_by_alias = {f"column_{i}": name for i, name in enumerate(df.columns)}
    passthrough = [
        alias
        for alias, name in name_by_alias.items()
        if name.lower() not in result_schema.names
    ]
    arg_names = [f"argument_{i}" for i in range(1 + len(extra_cols))]

    def append_results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in split_batch(batch, arg_names[0]):
                results = zip(
                    batch_func(*chunk.columns[len(passthrough) :]),
                    arrow_types,
                    strict=True,
                )
                columns = chunk.columns[: len(passthrough)] + [
                    pa.array(column, dtype) for column, dtype in results
                ]
                yield pa.record_batch(columns, names=passthrough + result_schema.names)
        # Python workers are reused across tasks and would otherwise retain their peak memory while idle.
        pa.default_memory_pool().release_unused()

    input_df = (
        df.select("*", input_col, *extra_cols)
        .toDF(*name_by_alias, *arg_names)
        .select(*passthrough, *arg_names)
    )
    output_df = input_df.mapInArrow(
        append_results,
        StructType(input_df.schema.fields[: len(passthrough)] + result_schema.fields),
    )
    return output_df.toDF(
        *[name_by_alias[alias] for alias in passthrough], *result_schema.names
    )


def map_rows(row_func: Callable[..., tuple]) -> BatchFunction:
    """Wrap a per-row function as a batch function for ``add_columns``."""
    return lambda *columns: zip(
        *map(row_func, *[column.to_pylist() for column in columns])
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def left_join_results(
    df: DataFrame, key: ColumnOrName, results: DataFrame
) -> DataFrame:
    """Left join ``results`` on ``key``. Its first column must be a unique join key; the rest are added to ``df``."""
    result_cols = results.columns[1:]
    if isinstance(key, str):
        return df.drop(*result_cols).join(results.toDF(key, *result_cols), key, "left")
    key_col = unique_column_name(df, "_key")
    return left_join_results(df.withColumn(key_col, key), key_col, results).drop(
        key_col
    )


def apply_preserving_columns(
    df: DataFrame,
    visible_cols: Collection[str],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``transform``, letting it read or replace only ``visible_cols``, and return just the columns of ``df``."""
    aliases = [
        name if name in visible_cols else f"hidden_{i}"
        for i, name in enumerate(df.columns)
    ]
    return transform(df.toDF(*aliases)).select(*aliases).toDF(*df.columns)


def sample_per_group(
    df: DataFrame, group_col: str, value_col: str, size: int
) -> DataFrame:
    """Sample up to ``size`` distinct values per group, deterministically by hash.

    Values are hashed into ``size`` buckets, so each task shuffles one row per bucket regardless of group size.
    """
    ranked = struct(xxhash64(value_col).alias("rank"), value_col)
    sampled = df.groupBy(group_col, pmod(xxhash64(value_col), size)).agg(
        F.min(ranked).alias("winner")
    )
    return sampled.select(group_col, f"winner.{value_col}", "winner.rank")


class _Pickled:
    def __init__(self, value: object):
        self.packed = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.packed,)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a model together with its code. Each Python worker deserialises it once for all its tasks."""
    return spark.sparkContext.broadcast(_Pickled(value))
