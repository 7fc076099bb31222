"""Read and write training sets as CSV files with a header."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, translate
from pyspark.sql.types import StringType, StructField, StructType

from tramlake.functions.times import ISO_MICROSECONDS
from tramlake.operators.frames import require_columns
from tramlake.operators.ranking import number_rows

# RFC 4180: quotes are escaped by doubling, quoted fields may span lines, and whitespace is preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, output_dir: str) -> None:
    """Write CSV to a directory that must not exist yet. Line breaks become spaces to keep the files splittable."""
    sanitized = {
        name: translate(name, "\r\n", "  ")
        for name, dtype in df.dtypes
        if dtype == "string"
    }
    df.withColumns(sanitized).write.options(
        **CSV_DIALECT, timestampFormat=ISO_MICROSECONDS, timeZone="UTC"
    ).csv(output_dir)


def read_training_csv(
    spark: SparkSession, path: str, columns: Sequence[str], multi_line: bool = False
) -> DataFrame:
    """Read ``columns`` as strings, plus ``line_no``, from a CSV export with any column order.

    All files must have the same header. Enabling ``multi_line`` makes files unsplittable, so each is read by one task.
    If ``line_no`` is missing, rows are numbered by sorting on ``columns``, independently of the file layout.
    """
    csv_options = CSV_DIALECT | {"multiLine": multi_line}
    header_df = spark.read.options(**csv_options).csv(path)
    require_columns(header_df, columns)
    schema = StructType([StructField(name, StringType()) for name in header_df.columns])
    df = spark.read.schema(schema).options(**csv_options, enforceSchema=False).csv(path)
    if "line_no" not in header_df.columns:
        df = number_rows(df.select(*columns), columns, "place").withColumn(
            "line_no", col("place") - 1
        )
    return df.select(col("line_no").cast("bigint"), *columns)
