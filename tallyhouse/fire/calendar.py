"""Call date helpers. ``call_date`` is either a date or a string parsed strictly as MM/dd/yyyy."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StringType

from tallyhouse.functions import parse_date
from tallyhouse.operators.aggregates import count_by

REPORT_YEAR = 2018


def call_day() -> Column:
    """Return the call's date, or null if it cannot be parsed."""
    return parse_date("call_date")


def call_year() -> Column:
    """Return the call's calendar year, or null if its date cannot be parsed."""
    return F.year(call_day())


def filter_by_year(calls: DataFrame, year: int) -> DataFrame:
    """Filter calls to one calendar year, with partition pruning when reading an archive.

    Matching strings against a list of the year's dates avoids parsing and allows Parquet
    predicate pushdown.
    """
    if "call_year" in calls.columns:
        calls = calls.filter(col("call_year") == year)
    start_date = date(year, 1, 1)
    end_date = date(year, 12, 31)
    if not isinstance(calls.select("call_date").schema[0].dataType, StringType):
        return calls.filter(call_day().between(start_date, end_date))
    days = range(start_date.toordinal(), end_date.toordinal() + 1)
    date_literals = ", ".join(
        f"'{date.fromordinal(day):%m/%d}/{year:04d}'" for day in days
    )
    return calls.filter(f"call_date IN ({date_literals})")


def count_calls_per_day(calls: DataFrame, *keys: str) -> DataFrame:
    """Count calls by ``keys`` and ``call_day``, with a null day per distinct unparseable date.

    Each date has only one valid string representation, so rows are grouped by the raw string and
    the date is parsed once per group.
    """
    counts = count_by(calls, *keys, "call_date", name="calls")
    return counts.select(*keys, call_day().alias("call_day"), "calls")
