"""Write calls to a table with typed dates and timestamps, and build the yearly reports from it."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import month, weekofyear

from tallyhouse.fire.calendar import REPORT_YEAR
from tallyhouse.fire.job import build_yearly_reports
from tallyhouse.fire.volumes import REPORT_CITY
from tallyhouse.functions import parse_date, parse_twelve_hour_time
from tallyhouse.sources import catalog

_PARSERS = {
    "call_date": parse_date,
    "watch_date": parse_date,
    "available_dt_tm": parse_twelve_hour_time,
}


@dataclass(frozen=True)
class TypedCalls:
    """The persisted table of typed calls and the reports for one year."""

    table: DataFrame
    answers: dict[str, DataFrame]

    def calendar(self) -> DataFrame:
        """Return each row's dates and timestamp, plus its call year, month and ISO week."""
        extractors = {"call_year": F.year, "call_month": month, "call_week": weekofyear}
        date_parts = (
            extract("call_date").alias(name) for name, extract in extractors.items()
        )
        return self.table.select("row_id", *_PARSERS, *date_parts)


def parse_temporal_columns(calls: DataFrame) -> DataFrame:
    """Parse the date and timestamp columns. Invalid strings become null; typed values are kept."""
    return calls.withColumns({name: parse(name) for name, parse in _PARSERS.items()})


def run(
    calls: DataFrame,
    *,
    table: str = "typed_calls",
    year: int = REPORT_YEAR,
    city: str = REPORT_CITY,
) -> TypedCalls:
    """Overwrite ``table`` with the typed calls. ``calls`` may be read from that same table."""
    typed_calls = catalog.recreate_table(parse_temporal_columns(calls), table)
    return TypedCalls(typed_calls, build_yearly_reports(typed_calls, year, city))
