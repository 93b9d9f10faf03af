"""Strict typing of text cells. Unlike a cast, it trims nothing and takes no other spellings."""

from pyspark.sql import Column
from pyspark.sql.functions import when
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

INTEGER_PATTERN = r"\A[+-]?\d+\z"
DECIMAL_PATTERN = r"\A[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"
BOOLEAN_PATTERN = r"(?i)\A(true|false)\z"
ISO_DATE_OR_TIME_PATTERN = r"\A\d[\d:.+ T-]*[\dZ]\z"


def try_cast_cell(cell: Column, data_type: DataType) -> Column:
    """The cell as ``data_type``, or null if it is not written as one or is out of range."""
    match data_type:
        case StringType():
            return cell
        case IntegralType():
            layout = INTEGER_PATTERN
        case FractionalType():
            layout = DECIMAL_PATTERN
        case BooleanType():
            layout = BOOLEAN_PATTERN
        case DateType() | TimestampType() | TimestampNTZType():
            layout = ISO_DATE_OR_TIME_PATTERN
        case _:
            raise TypeError(f"No rule for cells of type {data_type.simpleString()}")
    return when(cell.rlike(layout), cell.try_cast(data_type))
