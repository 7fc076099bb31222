"""Train/test splitting and evaluation metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    pmod,
    sqrt,
    try_divide,
    var_pop,
    when,
    xxhash64,
)

from tramlake.functions.columns import ColumnOrName, as_column

_HASH_BUCKETS = 1_000_000


def split_train_test(
    df: DataFrame, keys: Sequence[str], test_fraction: float = 0.25, seed: int = 42
) -> DataFrame:
    """Add ``is_test`` by hashing the keys, so the split is independent of row order, file layout and retries."""
    bucket = pmod(xxhash64(lit(seed), *keys), _HASH_BUCKETS)
    return df.withColumn("is_test", bucket < test_fraction * _HASH_BUCKETS)


def rmse(error: ColumnOrName) -> Column:
    """Return an aggregate expression for the root mean squared error."""
    return sqrt(avg(as_column(error) ** 2))


def error_metrics(error: ColumnOrName) -> list[Column]:
    """Return aggregate expressions for ``mae`` and ``rmse``."""
    return [avg(F.abs(error)).alias("mae"), rmse(error).alias("rmse")]


def evaluate_r2(
    scored_df: DataFrame, label_col: str, prediction_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the residual and total sums of squares and R-squared, which is null if the label is constant."""
    sst = when(
        F.min(label_col) < F.max(label_col), var_pop(label_col) * count(label_col)
    ).otherwise(0.0)
    return (
        scored_df.groupBy(*by)
        .agg(
            count("*").alias("pairs"),
            F.sum((col(prediction_col) - col(label_col)) ** 2).alias("sse"),
            sst.alias("sst"),
        )
        .withColumn("r2", 1 - try_divide("sse", "sst"))
    )
