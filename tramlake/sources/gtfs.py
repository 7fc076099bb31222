"""Readers for static GTFS feeds, zipped or extracted.

Both readers return one row per record: ``archive_id``, ``loaded_at``, ``member``, ``record_no`` and a
``cells`` map keyed by column name. An unreadable archive produces a single row with an ``error`` instead.
"""

import csv
import io
import lzma
import sys
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime
from itertools import islice, zip_longest

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    regexp_extract,
    timestamp_micros,
    unix_micros,
    xxhash64,
)

from tramlake.operators.frames import union_all
from tramlake.operators.ranking import number_rows
from tramlake.periods import as_utc
from tramlake.sources.exports import CSV_DIALECT
from tramlake.sources.files import Folder

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROUTES_MEMBER = "routes.txt"
STOPS_MEMBER = "stops.txt"

_RECORD_SCHEMA = (
    "archive_id bigint, loaded_at bigint, member string, record_no bigint, "
    "cells map<string,string>, error string"
)
_RECORD_TYPES = (
    pa.int64(),
    pa.int64(),
    pa.utf8(),
    pa.int64(),
    pa.map_(pa.utf8(), pa.utf8()),
    pa.utf8(),
)
_RECORDS_PER_BATCH = 10_000

# Exceptions raised by zipfile and its codecs for corrupt, encrypted or incorrectly encoded content.
_ARCHIVE_READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)

# An archive may be named <archive id>_<fetch time in epoch microseconds>.zip.
_ARCHIVE_NAME_PATTERN = r"/(-?\d+)_(-?\d+)\.zip$"


def read_gtfs_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the route and stop records from every zip file under ``input_dir``.

    If a file name has no archive id and fetch time, they are derived from the path and modification time.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.zip", recursiveFileLookup=True
    )
    parsed_id, parsed_fetch_time = (
        regexp_extract("path", _ARCHIVE_NAME_PATTERN, group).try_cast("bigint")
        for group in (1, 2)
    )
    archives = reader.load(input_dir).select(
        coalesce(parsed_id, xxhash64("path", "modificationTime")).alias("archive_id"),
        coalesce(parsed_fetch_time, unix_micros("modificationTime")).alias(
            "fetched_at"
        ),
        "content",
    )
    return archives.mapInArrow(_unpack_archives, _RECORD_SCHEMA).withColumn(
        "loaded_at", timestamp_micros("loaded_at")
    )


def read_gtfs_folder(
    spark: SparkSession, input_dir: str, loaded_at: datetime
) -> DataFrame:
    """Read the route and stop records from an extracted GTFS feed. At least one of the two files must exist."""
    members = sorted(
        {ROUTES_MEMBER, STOPS_MEMBER}.intersection(Folder(spark, input_dir).entries())
    )
    if not members:
        raise FileNotFoundError(
            f"{input_dir} holds neither {ROUTES_MEMBER} nor {STOPS_MEMBER}"
        )
    return union_all(
        read_gtfs_table(spark, input_dir, member) for member in members
    ).withColumns(
        {
            "archive_id": xxhash64(lit(input_dir), lit(as_utc(loaded_at))),
            "loaded_at": lit(as_utc(loaded_at)),
            "error": lit(None).cast("string"),
        }
    )


def read_gtfs_table(spark: SparkSession, input_dir: str, member: str) -> DataFrame:
    """Read a CSV file or its part files as ``member``, ``record_no`` and ``cells``. Empty fields become ''."""
    df = spark.read.options(**CSV_DIALECT).csv(f"{input_dir}/{member}").fillna("")
    cells = map_from_arrays(
        lit(df.columns), array(*[f"`{name}`" for name in df.columns])
    )
    # Files are not split in multiLine mode, so the generated ids preserve row order within each file.
    records = df.select(
        "_metadata.file_path",
        monotonically_increasing_id().alias("line"),
        cells.alias("cells"),
    )
    numbered = number_rows(records, ["file_path", "line"], "record_no")
    return numbered.select(lit(member).alias("member"), "record_no", "cells")


def _unpack_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        (archive_id.as_py(), fetched_at.as_py(), *record)
        for batch in batches
        for archive_id, fetched_at, content in zip(*batch.columns)
        for record in _iter_archive_records(content.as_py())
    )
    while chunk := list(islice(rows, _RECORDS_PER_BATCH)):
        arrays = [
            pa.array(values, dtype) for values, dtype in zip(zip(*chunk), _RECORD_TYPES)
        ]
        yield pa.record_batch(
            arrays, [field.split()[0] for field in _RECORD_SCHEMA.split(", ")]
        )


def _open_text(archive: zipfile.ZipFile, member: str) -> io.TextIOWrapper:
    return io.TextIOWrapper(archive.open(member), encoding="utf-8-sig", newline="")


def _iter_archive_records(content: bytes) -> Iterator[tuple]:
    """Yield ``(member, record_no, cells, error)`` without loading a whole decompressed member into memory."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        members = [
            name for name in (ROUTES_MEMBER, STOPS_MEMBER) if name in archive.namelist()
        ]
        # The CRC is only verified at the end of a member, so read each one fully before yielding any records.
        for member in members:
            with _open_text(archive, member) as file:
                while file.read(1 << 20):
                    pass
    except _ARCHIVE_READ_ERRORS as error:
        yield None, None, None, f"{type(error).__name__}: {error}"
        return

    csv.field_size_limit(sys.maxsize)
    for member in members:
        with _open_text(archive, member) as file:
            rows = filter(None, csv.reader(file))
            header = next(rows, [])
            for record_no, cells in enumerate(rows, 1):
                yield member, record_no, dict(
                    zip_longest(header, cells[: len(header)])
                ), None
