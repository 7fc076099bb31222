"""Split a micro-batch of unioned file streams into one DataFrame per source.

Spark passes each micro-batch as an already planned RDD, so filtering it would still scan every source's files.
Caching the batch instead costs more than the scans it saves.
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def split_by_label(
    batch_df: DataFrame, label_col: str, labels: Sequence[str]
) -> dict[str, DataFrame]:
    """Return one DataFrame per source, each scanning only its own files. ``labels`` must be in union order."""
    scans = _get_file_scans(batch_df)
    if len(scans) == len(labels):
        scans_by_label = dict(zip(labels, scans))
    else:
        # A source without new files has no scan, so identify each remaining scan by the label in its first row.
        scans_by_label = {
            row[label_col]: scan
            for scan in scans
            for row in scan.select(label_col).take(1)
        }
    fallback_df = batch_df.limit(0) if scans else batch_df
    return {
        label: scans_by_label.get(label, fallback_df).filter(col(label_col) == label)
        for label in labels
    }


def _get_file_scans(batch_df: DataFrame) -> list[DataFrame]:
    """Return one DataFrame per file scan, or an empty list if the batch is not a file scan or a union of them."""
    indexes_by_branch = defaultdict(list)
    for index, partition in enumerate(
        batch_df._jdf.queryExecution().toRdd().partitions()
    ):
        branch = 0
        if partition.getClass().getSimpleName() == "UnionPartition":
            branch = partition.parentRddIndex()
            partition = partition.parentPartition()
        if partition.getClass().getSimpleName() != "FilePartition":
            return []
        indexes_by_branch[branch].append(index)
    return [
        _select_partitions(batch_df, indexes) for indexes in indexes_by_branch.values()
    ]


def _select_partitions(df: DataFrame, indexes: list[int]) -> DataFrame:
    spark = df.sparkSession
    index_set = spark._jvm.PythonUtils.toSeq(indexes).toSet()
    pruned_rdd = spark._jvm.org.apache.spark.rdd.PartitionPruningRDD.create(
        df._jdf.queryExecution().toRdd(), index_set
    )
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(
            pruned_rdd, df._jdf.schema(), False
        ),
        spark,
    )
