"""Parsing, rounding and averaging of numbers."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, lit, replace, rint, try_divide, when

from tramlake.functions.columns import ColumnOrName, as_column

# Spark's cast to double also accepts 'NaN', 'Infinity' and Java suffixes such as '1d', which are invalid in feeds.
_NUMBER_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d{1,4})?\s*$"

_KMH_PER_MS = Decimal("3.6")


def parse_decimal(text: ColumnOrName, decimal_type: str) -> Column:
    """Parse a string as a decimal, rounding half away from zero. Return null on invalid input or overflow."""
    text = as_column(text)
    # The cast already rejects invalid input, but a huge exponent would make it run for hours.
    has_exponent = text.contains("e") | text.contains("E")
    return when(
        ~has_exponent | text.rlike(_NUMBER_PATTERN), text.try_cast(decimal_type)
    )


def parse_number(text: ColumnOrName) -> Column:
    """Parse a string as a double. Return null unless it is a finite number."""
    text = as_column(text)
    number = text.try_cast("double")
    return when(text.rlike(_NUMBER_PATTERN) & (F.abs(number) < float("inf")), number)


def parse_grouped_number(text: ColumnOrName) -> Column:
    """Like :func:`parse_number`, but allow commas as thousands separators: '1,234' becomes 1234."""
    return parse_number(replace(text, lit(",")))


def round_to_int(number: ColumnOrName, mode: str = "half_up") -> Column:
    """Round to an integer, with ties going away from zero ('half_up') or to even ('half_even')."""
    if mode == "half_up":
        return F.round(number).cast("int")
    if mode == "half_even":
        return bround(number).cast("int")
    raise ValueError(f"The rounding mode is 'half_up' or 'half_even', not {mode!r}")


def convert_speed(speed: ColumnOrName, from_unit: str, to_unit: str) -> Column:
    """Convert between 'm/s' and 'km/h'. Decimal inputs produce decimal results."""
    if not {from_unit, to_unit} <= {"m/s", "km/h"}:
        raise ValueError(
            f"Cannot convert {from_unit!r} to {to_unit!r}; the units are 'm/s' and 'km/h'"
        )
    speed = as_column(speed)
    if from_unit == to_unit:
        return speed
    return speed * lit(_KMH_PER_MS) if to_unit == "km/h" else speed / lit(_KMH_PER_MS)


def rounded_mean(integers: ColumnOrName) -> Column:
    """Aggregate an integer column to its exact mean, rounded half away from zero."""
    return round_to_int(
        try_divide(F.sum(integers).cast("decimal(20,0)"), F.count(integers))
    )


def scale_to_integer(number: ColumnOrName, factor: int) -> Column:
    """Scale a decimal to a bigint by a power of ten. Uses doubles, which are much faster and exact to 15 digits."""
    return rint(as_column(number).cast("double") * factor).cast("bigint")


def to_hundredths(measure: ColumnOrName) -> Column:
    """Convert a two-decimal measure to integer hundredths, so sums are exact and order-independent."""
    return scale_to_integer(measure, 100)


def mean_of_hundredths(total: Column, count: Column) -> Column:
    """Convert a sum of :func:`to_hundredths` values to a mean in the original unit, or null if ``count`` is 0."""
    return try_divide(total, count * 100)


def measure_mean(measure: ColumnOrName) -> Column:
    """Aggregate a two-decimal measure to its mean, as the nearest double.

    ``avg`` would limit a decimal mean to six decimal places, and a sum of doubles depends on row order.
    """
    return mean_of_hundredths(F.sum(to_hundredths(measure)), F.count(measure))
