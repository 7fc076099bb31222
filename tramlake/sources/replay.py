"""Replay historical data into landing folders, so that backfills use the same ingestion path as live data."""

import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    format_string,
    lit,
    percentile_approx,
    size,
    unix_micros,
)

from tramlake.functions.times import ISO_MICROSECONDS
from tramlake.session import make_scratch_path
from tramlake.sources.files import Folder

_FORMAT_OPTIONS = {
    "json": {"timestampFormat": ISO_MICROSECONDS, "timeZone": "UTC"},
    # A batch may contain only a few files. Small row groups let many tasks read each file in parallel.
    "parquet": {"parquet.block.size": 8 << 20},
}


def _build_writer(df: DataFrame, file_format: str) -> DataFrameWriter:
    return df.write.format(file_format).options(**_FORMAT_OPTIONS[file_format])


def write_to_landing(df: DataFrame, folder: str, file_format: str) -> None:
    """Append rows to a landing folder as 'json' lines or 'parquet' files."""
    _build_writer(df, file_format).mode("append").save(folder)


def land_in_batches(
    df: DataFrame, folder: str, file_format: str, arrival_col: str, num_batches: int = 3
) -> Iterator[int]:
    """Write all rows to a landing folder in batches of roughly equal size, one batch per iteration.

    Batches are ordered by the timestamp or numeric column ``arrival_col``. Rows with equal values share a batch,
    and nulls go in the first batch. All files are staged in one pass and then moved to the landing folder.
    """
    spark = df.sparkSession
    sort_key = col(arrival_col).cast("double")
    quantiles = [i / num_batches for i in range(1, num_batches)]
    boundaries = (
        df.agg(percentile_approx(sort_key, quantiles, 30 * num_batches)).first()[0]
        or []
    )
    batch_id_col = size(
        F.filter(
            lit(boundaries).cast("array<double>"), lambda boundary: sort_key > boundary
        )
    )
    staging_path = make_scratch_path(spark, "deliveries")
    _build_writer(df.withColumn("delivery", batch_id_col), file_format).partitionBy(
        "delivery"
    ).save(staging_path)

    Folder(spark, folder).create()
    for batch_id in range(num_batches):
        if (
            batch_folder := Folder(spark, f"{staging_path}/delivery={batch_id}")
        ).exists():
            batch_folder.move_to(Folder(spark, f"{folder}/{uuid.uuid4().hex}"))
        yield batch_id


def land_archives(archives: DataFrame, folder: str) -> None:
    """Write each archive to a landing folder as a zip file. Task retries are idempotent."""
    target_uri = (
        Folder(archives.sparkSession, folder).uri().replace("s3a://", "s3://", 1)
    )

    def write_zip_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = pyarrow.fs.FileSystem.from_uri(target_uri)
        filesystem.create_dir(path)
        for batch in batches:
            for file_name, content in zip(
                batch["name"].to_pylist(), batch["zip_bytes"]
            ):
                with filesystem.open_output_stream(f"{path}/{file_name}") as file:
                    file.write(content.as_buffer())
            yield batch.select(["name"])

    file_name_col = format_string("%d_%d.zip", "archive_id", unix_micros("fetched_at"))
    manifest_df = archives.select(file_name_col.alias("name"), "zip_bytes").mapInArrow(
        write_zip_files, "name string"
    )
    manifest_df.write.mode("append").text(f"{folder}/_manifest")
