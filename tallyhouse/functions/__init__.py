"""Column expressions. Unparseable input yields null regardless of the session's ANSI setting.

Spark's built-in date part and substring functions are re-exported so that one import is enough.
"""

from pyspark.sql.functions import month, substring, weekofyear, year

from tallyhouse.functions.dates import (
    parse_date,
    parse_twelve_hour_time,
    parse_wall_clock,
    parse_yearless_date,
    parse_yearless_time,
)
from tallyhouse.functions.labels import (
    OPEN_END,
    classify,
    is_open_ended,
    validity_status,
)
from tallyhouse.functions.numbers import finite, floor_to, not_nan, to_int

__all__ = [
    "OPEN_END",
    "classify",
    "finite",
    "floor_to",
    "is_open_ended",
    "month",
    "not_nan",
    "parse_date",
    "parse_twelve_hour_time",
    "parse_wall_clock",
    "parse_yearless_date",
    "parse_yearless_time",
    "substring",
    "to_int",
    "validity_status",
    "weekofyear",
    "year",
]
