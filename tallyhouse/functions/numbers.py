"""Numeric conversions and guards."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import isnan, lit, pmod, when

from tallyhouse.functions.columns import ColumnOrName, as_column


def to_int(column: ColumnOrName) -> Column:
    """Cast a string to an integer, ignoring leading zeros and surrounding spaces."""
    return as_column(column).try_cast("int")


def not_nan(column: ColumnOrName) -> Column:
    """Replace NaN with null."""
    value = as_column(column)
    return when(~isnan(value), value)


def finite(column: ColumnOrName) -> Column:
    """Replace infinite values and NaN (which Spark orders above infinity) with null."""
    value = as_column(column)
    return when(F.abs(value) < float("inf"), value)


def floor_to(column: ColumnOrName, step: int) -> Column:
    """Round an integer down to a multiple of ``step``. Exact for 64-bit values."""
    value = as_column(column)
    return value - pmod(value, lit(step))
