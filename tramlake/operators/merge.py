"""Merge incoming rows into a target table. Keys must be unique on each side."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, lit, raise_error, when, xxhash64

from tramlake.functions.columns import ColumnOrName, as_column


def _null_safe_join_condition(keys: Sequence[str]) -> list[Column]:
    return [col(f"incoming.{key}").eqNullSafe(col(f"target.{key}")) for key in keys]


def filter_new_rows(
    target: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the incoming rows whose key is not in the target, using null-safe equality."""
    return incoming.alias("incoming").join(
        target.alias("target"), _null_safe_join_condition(keys), "left_anti"
    )


def insert_if_absent(
    target: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Append incoming rows with new keys to the target, leaving existing rows unchanged."""
    return target.unionByName(filter_new_rows(target, incoming, keys))


def upsert(
    target: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    update_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Insert rows with new keys and overwrite ``update_cols`` (all by default) on matched rows, even with nulls."""
    if update_cols is None:
        return insert_if_absent(incoming.select(*target.columns), target, keys)

    old = target.withColumn("_present", lit(True)).alias("target")
    new = incoming.withColumn("_present", lit(True)).alias("incoming")

    def merge_column(column: str) -> Column:
        preferred, fallback = (
            ("incoming", "target") if column in update_cols else ("target", "incoming")
        )
        value = when(col(f"{preferred}._present"), col(f"{preferred}.{column}"))
        return value.otherwise(col(f"{fallback}.{column}")).alias(column)

    return old.join(new, _null_safe_join_condition(keys), "full").select(
        *map(merge_column, target.columns)
    )


def replace_where(
    target: DataFrame, incoming: DataFrame, predicate: Column
) -> DataFrame:
    """Replace the target rows for which ``predicate`` is true with the incoming rows."""
    return target.filter(~predicate.eqNullSafe(True)).unionByName(incoming)


def surrogate_key(natural_key: ColumnOrName) -> Column:
    """Hash the natural key into a deterministic surrogate key, so loads need no sequence or lookup."""
    return when(as_column(natural_key).isNotNull(), xxhash64(natural_key))


def assign_surrogate_keys(
    df: DataFrame, natural_key: str, key_col: str, target: DataFrame | None = None
) -> DataFrame:
    """Add surrogate keys. Evaluation fails on a hash collision within ``df`` or with a key in ``target``."""
    keyed = df.withColumns(
        {key_col: surrogate_key(natural_key), "_incoming": lit(True)}
    )
    if target is not None:
        keyed = keyed.unionByName(
            target.select(natural_key, key_col), allowMissingColumns=True
        )

    key_window = Window.partitionBy(key_col)
    min_id = F.min(natural_key).over(key_window)
    max_id = F.max(natural_key).over(key_window)
    collision_error = raise_error(
        format_string(f"'%s' and '%s' would share one {key_col}", min_id, max_id)
    )
    checked = keyed.withColumn(
        "_checked", when(min_id != max_id, collision_error).otherwise(col(key_col))
    )
    return checked.filter("_incoming").select(
        col("_checked").alias(key_col), *df.columns
    )
