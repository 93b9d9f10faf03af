"""Strict parsers for date and timestamp strings.

Each parser requires the entire string to match its format, with no surrounding characters, and
returns null for invalid dates and times. Timestamps have no time zone (``timestamp_ntz``), so a
time that falls in a daylight saving gap in the session time zone is still parsed as written.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    lit,
    replace,
    substring_index,
    typeof,
    when,
)

from tallyhouse.functions.columns import ColumnOrName, as_column

# Regex for each supported date format field. Year 0000 is invalid.
_DATE_FIELD_PATTERNS = {"yyyy": r"(?!0000)\d{4}", "MM": r"\d\d", "dd": r"\d\d"}
_TIMESTAMP_24H_PATTERN = r"\A\d\d?/\d\d?/(?!0000)\d{4} \d\d?:\d\d\z"
_TIMESTAMP_12H_PATTERN = (
    r"\A\d\d/\d\d/(?!0000)\d{4} (0[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AP]M\z"
)


def parse_date(column: ColumnOrName, fmt: str = "MM/dd/yyyy") -> Column:
    """Parse a zero-padded date. ``fmt`` combines ``yyyy``, ``MM`` and ``dd`` with any separators.

    Date and timestamp columns are cast directly to date.
    """
    if sorted(re.findall(r"y+|M+|d+|[A-Za-z]", fmt)) != sorted(_DATE_FIELD_PATTERNS):
        raise ValueError(
            f"A date format needs yyyy, MM and dd once each, and no more: {fmt!r}"
        )
    text = as_column(column).cast("string")
    pattern = re.sub(
        "|".join(_DATE_FIELD_PATTERNS),
        lambda match: _DATE_FIELD_PATTERNS[match[0]],
        re.escape(fmt),
    )
    parts = [
        text.substr(fmt.index(field) + 1, len(field)) for field in _DATE_FIELD_PATTERNS
    ]
    iso_text = when(text.rlike(rf"\A{pattern}\z"), concat_ws("-", *parts))
    return _cast_or_parse(as_column(column), iso_text, "date")


def parse_twelve_hour_time(column: ColumnOrName) -> Column:
    """Parse zero-padded ``MM/dd/yyyy hh:mm:ss AM`` strings, or cast a date or timestamp column."""
    text = as_column(column).cast("string")
    hour = text.substr(12, 2).try_cast("int") % 12 + when(
        text.endswith("PM"), 12
    ).otherwise(0)
    date = concat_ws("-", text.substr(7, 4), text.substr(1, 2), text.substr(4, 2))
    time = concat(hour.cast("string"), text.substr(14, 6))
    iso_text = when(text.rlike(_TIMESTAMP_12H_PATTERN), concat_ws(" ", date, time))
    return _cast_or_parse(as_column(column), iso_text, "timestamp_ntz")


def parse_wall_clock(column: ColumnOrName) -> Column:
    """Parse an ``M/d/yyyy H:mm`` timestamp. Month, day and hour may have one or two digits."""
    text = as_column(column)
    month_and_day = replace(substring_index(text, "/", 2), lit("/"), lit("-"))
    year = substring_index(text, "/", -1).substr(1, 4)
    time = substring_index(text, " ", -1)
    iso_text = concat(year, lit("-"), month_and_day, lit(" "), time)
    return when(text.rlike(_TIMESTAMP_24H_PATTERN), iso_text.try_cast("timestamp_ntz"))


def parse_yearless_time(column: ColumnOrName, year: int = 1970) -> Column:
    """Parse ``MMddHHmm`` as a timestamp in ``year``. 29 February requires a leap year."""
    text = as_column(column)
    month, day, hour, minute = (text.substr(start, 2) for start in (1, 3, 5, 7))
    iso_text = concat(
        lit(f"{year:04d}-"), month, lit("-"), day, lit(" "), hour, lit(":"), minute
    )
    return when(text.rlike(r"\A\d{8}\z"), iso_text.try_cast("timestamp_ntz"))


def parse_yearless_date(column: ColumnOrName, year: int = 1970) -> Column:
    """Return the date part of :func:`parse_yearless_time`."""
    return parse_yearless_time(column, year).cast("date")


def _cast_or_parse(value: Column, iso_text: Column, target_type: str) -> Column:
    """Cast ``value`` if it is already a date or timestamp, otherwise cast ``iso_text``.

    The type check is constant-folded, so the optimizer keeps only the applicable branch.
    """
    is_temporal = typeof(value).isin("date", "timestamp", "timestamp_ntz")
    return when(is_temporal, value.try_cast(target_type)).otherwise(
        iso_text.try_cast(target_type)
    )
