"""One named query per function, each with the DuckDB reference query it must match."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse import functions
from tallyhouse.sources.files import load_table

CALL_DAY_SQL = r"""
CASE WHEN regexp_full_match(call_date, '\d\d/\d\d/\d{4}')
     THEN try_strptime(call_date, '%m/%d/%Y')::DATE END
"""
DATED_CALLS_SQL = f"SELECT *, {CALL_DAY_SQL} AS call_day FROM fire_calls"

FLIGHT_DAY_SQL = r"""
CASE WHEN regexp_full_match(flight_date, '\d{{8}}')
     THEN try_strptime('{year}' || flight_date, '%Y%m%d%H%M')::DATE END
"""


def _select_call_date_with_columns(
    spark: SparkSession, data_dir: str, **computed: Column
) -> DataFrame:
    calls = load_table(spark, data_dir, "fire_calls")
    return calls.select("row_id", "call_date").withColumns(computed)


CALL_DAYS_SQL = f"SELECT row_id, call_date, call_day FROM ({DATED_CALLS_SQL})"


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the date of each fire call, returning null for invalid dates."""
    return _select_call_date_with_columns(
        spark, data_dir, call_day=functions.parse_date("call_date")
    )


CALL_YEARS_SQL = f"""
SELECT row_id, call_date, year(call_day)::INT AS call_year FROM ({DATED_CALLS_SQL})
"""


def date_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the calendar year of each fire call."""
    call_day = functions.parse_date("call_date")
    return _select_call_date_with_columns(
        spark, data_dir, call_year=functions.year(call_day)
    )


CALL_MONTHS_SQL = f"""
SELECT row_id, call_date, month(call_day)::INT AS call_month FROM ({DATED_CALLS_SQL})
"""


def date_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the month of each fire call."""
    call_day = functions.parse_date("call_date")
    return _select_call_date_with_columns(
        spark, data_dir, call_month=functions.month(call_day)
    )


CALL_WEEKS_SQL = f"""
SELECT row_id, call_date, week(call_day)::INT AS call_week FROM ({DATED_CALLS_SQL})
"""


def date_iso_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the ISO week of each fire call."""
    call_day = functions.parse_date("call_date")
    return _select_call_date_with_columns(
        spark, data_dir, call_week=functions.weekofyear(call_day)
    )


FLIGHT_DAYS_SQL = f"""
SELECT flight_date, {FLIGHT_DAY_SQL.format(year=1970)} AS flight_day FROM flights
"""


def parse_yearless_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the date of each flight, using 1970 as the year."""
    flight_day = functions.parse_yearless_date("flight_date").alias("flight_day")
    return load_table(spark, data_dir, "flights").select("flight_date", flight_day)


FLIGHT_DATE_PARTS_SQL = """
SELECT flight_date, flight_date[1:4] AS month_day, flight_date[5:8] AS time_of_day FROM flights
"""


def string_substring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each flight's scheduled time into ``month_day`` and ``time_of_day``."""
    return load_table(spark, data_dir, "flights").select(
        "flight_date",
        functions.substring("flight_date", 1, 4).alias("month_day"),
        functions.substring("flight_date", 5, 4).alias("time_of_day"),
    )


AREA_NUMBERS_SQL = """
SELECT box, try_cast(box AS INT) AS box_number,
       supervisor_district, try_cast(supervisor_district AS INT) AS district_number
FROM fire_calls
"""


def cast_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each fire call's box and district codes to integers.

    Leading zeros are dropped and non-numeric values become null.
    """
    return load_table(spark, data_dir, "fire_calls").select(
        "box",
        functions.to_int("box").alias("box_number"),
        "supervisor_district",
        functions.to_int("supervisor_district").alias("district_number"),
    )


FLIGHT_HAULS_SQL = """
SELECT distance,
       CASE WHEN distance > 1500 THEN 'long' WHEN distance >= 700 THEN 'medium'
            WHEN distance > 0 THEN 'short' ELSE 'unknown' END AS haul
FROM flights
"""


def case_when(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each flight's distance using the first matching rule."""
    miles = col("distance")
    rules = [(miles > 1500, "long"), (miles >= 700, "medium"), (miles > 0, "short")]
    haul = functions.classify(rules, "unknown").alias("haul")
    return load_table(spark, data_dir, "flights").select(miles, haul)


TITLE_PERIOD_STATUS_SQL = (
    "SELECT *, if(to_date = '9999-01-01', 'current', 'left') AS status FROM titles"
)


def sentinel_date_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each job title period by whether its end date is the open-ended sentinel."""
    titles = load_table(spark, data_dir, "titles")
    return titles.withColumn("status", functions.validity_status("to_date"))
