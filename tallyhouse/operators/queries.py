"""One named query per basic operator, each with the reference DuckDB SQL it must match."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.operators import aggregates, ordering, relational
from tallyhouse.sources.files import load_table

RIDER_DESTINATIONS_SQL = "SELECT gender, to_station_name FROM bike_trips"


def project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the rider's gender and the destination of every trip."""
    trips = load_table(spark, data_dir, "bike_trips")
    return relational.project(trips, "gender", "to_station_name")


METRIC_FLIGHTS_SQL = """
SELECT * REPLACE (distance * 1.609344::DOUBLE AS distance), origin || '-' || destination AS route
FROM flights
"""


def derive_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each flight's distance to kilometres and add a route column."""
    return relational.derive_columns(
        load_table(spark, data_dir, "flights"),
        distance=col("distance") * 1.609344,
        route="origin || '-' || destination",
    )


HUB_DEPARTURES_SQL = "SELECT * FROM flights WHERE origin = 'ORD'"


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flights departing from ORD."""
    return relational.filter_rows(
        load_table(spark, data_dir, "flights"), col("origin") == "ORD"
    )


LONG_DELAYS_SQL = "SELECT * FROM flights WHERE delay > 120"


def filter_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flights that departed more than two hours late."""
    return relational.filter_rows(
        load_table(spark, data_dir, "flights"), col("delay") > 120
    )


HIGH_TEMP_LOW_BATTERY_SQL = (
    "SELECT * FROM iot_devices WHERE battery_level < 3 AND temp > 25"
)


def filter_conjunction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings with a low battery level and a high temperature."""
    readings = load_table(spark, data_dir, "iot_devices")
    return relational.filter_rows(readings, col("battery_level") < 3, col("temp") > 25)


MEDIUM_HAULS_SQL = "SELECT * FROM flights WHERE distance BETWEEN 700 AND 1500"


def filter_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flights of 700 to 1,500 miles, inclusive."""
    flights = load_table(spark, data_dir, "flights")
    return relational.filter_rows(flights, col("distance").between(700, 1500))


CURRENT_HIGH_SALARIES_SQL = (
    "SELECT * FROM salaries WHERE to_date = '9999-01-01' AND salary > 60000"
)


def filter_sql_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current salaries above 60,000, using a SQL string predicate."""
    salaries = load_table(spark, data_dir, "salaries")
    return relational.filter_rows(
        salaries, "to_date = DATE '9999-01-01' AND salary > 60000"
    )


TRIP_COUNT_SQL = "SELECT count(*) AS count FROM bike_trips"


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all trips."""
    return aggregates.count_rows(load_table(spark, data_dir, "bike_trips"))


DISPATCHES_PER_BATTALION_SQL = """
SELECT battalion, unit_type, count(*) AS count FROM fire_calls GROUP BY ALL
"""


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dispatches by battalion and unit type."""
    return aggregates.count_by(
        load_table(spark, data_dir, "fire_calls"), "battalion", "unit_type"
    )


PIECES_PER_COLOR_SQL = """
SELECT color, sum(candy_count)::BIGINT AS total FROM candy_counts GROUP BY ALL
"""


def group_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum candy counts by color."""
    return aggregates.sum_by(
        load_table(spark, data_dir, "candy_counts"), ["color"], "candy_count"
    )


AIRPORT_MEANS_SQL = """
SELECT origin, avg(delay) AS avg_delay, avg(distance) AS avg_distance FROM flights GROUP BY ALL
"""


def group_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average delay and distance by origin."""
    flights = load_table(spark, data_dir, "flights")
    return aggregates.avg_by(flights, ["origin"], "delay", "distance")


FLIGHT_MIN_MAX_SQL = """
SELECT min(delay) AS min_delay, max(delay) AS max_delay,
       min(distance) AS min_distance, max(distance) AS max_distance
FROM flights
"""


def global_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum and maximum delay and distance across all flights."""
    return aggregates.compute_min_max(
        load_table(spark, data_dir, "flights"), "delay", "distance"
    )


FLOWN_ROUTES_SQL = "SELECT DISTINCT origin, destination FROM flights"


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct origin and destination pairs."""
    flights = load_table(spark, data_dir, "flights")
    return aggregates.select_distinct(flights, "origin", "destination")


SALARIES_HIGHEST_FIRST_SQL = "SELECT * FROM salaries ORDER BY salary DESC"


def sort_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all salaries in descending order."""
    return ordering.sort_skewed(load_table(spark, data_dir, "salaries"), "-salary")


TITLES_NEWEST_FIRST_SQL = "SELECT * FROM titles ORDER BY title, from_date DESC, emp_no"


def sort_multi_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort title records by title, then by start date descending."""
    return ordering.sort(
        load_table(spark, data_dir, "titles"), "title", "-from_date", "emp_no"
    )


HUNDRED_HIGHEST_SALARIES_SQL = """
SELECT * FROM salaries ORDER BY salary DESC, emp_no, from_date LIMIT 100
"""


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 highest salaries."""
    salaries = load_table(spark, data_dir, "salaries")
    return ordering.top_k(salaries, "salary", 100, tiebreak=["emp_no", "from_date"])


TEN_FIRST_HIRES_SQL = "SELECT * FROM employees ORDER BY hire_date, emp_no LIMIT 10"


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 employees with the earliest hire dates."""
    employees = load_table(spark, data_dir, "employees")
    return ordering.head(employees, 10, order_by=["hire_date", "emp_no"])
