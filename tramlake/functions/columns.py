"""Shared helpers for building column expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, array_remove, coalesce, col, grouping, when

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def first_true_name(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null if none is true."""
    return coalesce(*[when(condition, name) for name, condition in conditions.items()])


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names of all true conditions."""
    names = array(
        *[when(condition, name).otherwise("") for name, condition in conditions.items()]
    )
    return array_remove(names, "")


def label_subtotal(column: str, label: str) -> Column:
    """In a rollup or cube, return ``label`` on rows that aggregate over ``column``, and its value otherwise."""
    return when(grouping(column) == 1, label).otherwise(col(column))
