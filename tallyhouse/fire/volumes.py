"""Call volumes by type, time and location. Counts are per row, so each dispatched unit counts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_date, weekofyear, zeroifnull

from tallyhouse.fire.calendar import REPORT_YEAR, count_calls_per_day, filter_by_year
from tallyhouse.operators.aggregates import count_by, select_distinct, sum_by
from tallyhouse.operators.ordering import sort
from tallyhouse.operators.sketches import frequent_values
from tallyhouse.operators.statistics import compute_association
from tallyhouse.sources import catalog

REPORT_CITY = "San Francisco"

_TOP_NEIGHBORHOODS_SQL = """
SELECT neighborhood, count(*) AS number_of_calls
FROM IDENTIFIER(:table)
GROUP BY neighborhood
ORDER BY number_of_calls DESC, neighborhood NULLS LAST
LIMIT :k
"""


def get_distinct_call_types(calls: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Return the distinct call types in ``year``."""
    return select_distinct(filter_by_year(calls, year), "call_type")


def count_by_type(calls: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Count calls per type in ``year``, sorted by descending count."""
    return _sort_by_count_desc(
        count_by(filter_by_year(calls, year), "call_type", name="calls")
    )


def count_by_month(calls: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Count calls per month in ``year``, sorted by descending count."""
    month = F.month("call_day").alias("call_month")
    return _sort_by_count_desc(
        sum_by(
            count_calls_per_day(filter_by_year(calls, year)), [month], "calls", "calls"
        )
    )


def count_by_week(calls: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Count calls per ISO week in a calendar year, sorted by descending count.

    The last days of the year may fall in week 1.
    """
    week = weekofyear("call_day").alias("call_week")
    return _sort_by_count_desc(
        sum_by(
            count_calls_per_day(filter_by_year(calls, year)), [week], "calls", "calls"
        )
    )


def count_by_neighborhood(
    calls: DataFrame, year: int = REPORT_YEAR, city: str = REPORT_CITY
) -> DataFrame:
    """Count calls per neighborhood in ``year`` and ``city`` (exact match), highest count first."""
    city_calls = filter_by_year(calls, year).filter(col("city") == city)
    return _sort_by_count_desc(count_by(city_calls, "neighborhood", name="calls"))


def count_by_neighborhood_zip(calls: DataFrame) -> DataFrame:
    """Count calls per neighborhood and zip code across all years, sorted by descending count."""
    return _sort_by_count_desc(count_by(calls, "neighborhood", "zipcode", name="calls"))


def get_top_neighborhoods(calls: DataFrame, table: str, k: int = 10) -> DataFrame:
    """Recreate a managed table from ``calls`` and query the top ``k`` neighborhoods with SQL."""
    catalog.recreate_table(calls, table)
    return catalog.sql(
        calls.sparkSession,
        _TOP_NEIGHBORHOODS_SQL,
        table=catalog.quote_identifier(table),
        k=k,
    )


def compute_neighborhood_zip_association(calls: DataFrame) -> DataFrame:
    """Compute chi-square and Cramér's V between neighborhood and zip code."""
    renames = {
        "rows": "calls",
        "first_values": "neighborhoods",
        "second_values": "zipcodes",
    }
    return compute_association(calls, "neighborhood", "zipcode").withColumnsRenamed(
        renames
    )


def compute_daily_trend(calls: DataFrame) -> DataFrame:
    """Count daily calls per neighborhood, with a rolling 7-day sum and the count a week earlier."""
    day_window = Window.partitionBy("neighborhood").orderBy(unix_date("call_day"))
    # Referencing the count prevents pushdown of this filter, and its date parsing,
    # below the aggregation.
    daily_counts = count_calls_per_day(calls, "neighborhood").dropna(
        subset=["call_day", "calls"]
    )
    return daily_counts.withColumns(
        {
            "calls_7d": F.sum("calls").over(day_window.rangeBetween(-6, 0)),
            "calls_week_before": zeroifnull(
                F.sum("calls").over(day_window.rangeBetween(-7, -7))
            ),
        }
    )


def find_frequent_addresses(calls: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return estimated counts for addresses with roughly ``min_share`` or more of all dispatches."""
    return frequent_values(
        calls.filter(col("address") != ""), "address", min_share, "calls"
    )


def _sort_by_count_desc(counts: DataFrame) -> DataFrame:
    """Sort by descending count, breaking ties on the grouping keys for a deterministic order."""
    return sort(counts, "-calls", *counts.columns[:-1])
