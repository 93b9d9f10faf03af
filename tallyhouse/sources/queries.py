"""Named export and table queries, each paired with the DuckDB reference SQL it must match.

Each export writes to a new path in the shared folder and returns the data read back from it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tallyhouse.functions import is_open_ended
from tallyhouse.operators.relational import union_with_label
from tallyhouse.sources import catalog, folders
from tallyhouse.sources.files import (
    load_table,
    read_parquet,
    write_csv,
    write_json,
    write_parquet,
)
from tallyhouse.workspace import create_database, make_temp_path, make_unique_name

ALL_CANDY_COUNTS_SQL = "SELECT * FROM candy_counts"
ALL_EMPLOYEES_SQL = "SELECT * FROM employees"
ALL_FLIGHTS_SQL = "SELECT * FROM flights"
ALL_READINGS_SQL = "SELECT * FROM iot_devices"
ALL_TITLES_SQL = "SELECT * FROM titles"
ALL_TRIPS_SQL = "SELECT * FROM bike_trips"
OPEN_TITLES_SQL = "SELECT * FROM titles WHERE to_date = '9999-01-01'"


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all flights using the schema in the Parquet footers."""
    return read_parquet(spark, f"{data_dir}/flights.parquet")


def parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all trips as Parquet."""
    return write_parquet(
        load_table(spark, data_dir, "bike_trips"), make_temp_path(spark, "trips")
    )


def json_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all flights as JSON Lines."""
    return write_json(
        load_table(spark, data_dir, "flights"), make_temp_path(spark, "flights")
    )


def json_sink_lz4(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all device readings as LZ4-compressed JSON Lines."""
    readings = load_table(spark, data_dir, "iot_devices")
    return write_json(readings, make_temp_path(spark, "readings"), compression="lz4")


CSV_TRIPS_SQL = """
SELECT * REPLACE (
    nullif(starttime, '') AS starttime, nullif(stoptime, '') AS stoptime,
    nullif(from_station_name, '') AS from_station_name,
    nullif(to_station_name, '') AS to_station_name,
    nullif(usertype, '') AS usertype, nullif(gender, '') AS gender
)
FROM bike_trips
"""


def csv_sink_snappy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all trips as Snappy-compressed CSV with a header row."""
    trips = load_table(spark, data_dir, "bike_trips")
    return write_csv(trips, make_temp_path(spark, "trips"), compression="snappy")


FLIGHTS_AFTER_OVERWRITE_SQL = """
SELECT origin, count(*) AS flights, sum(delay)::BIGINT AS total_delay, 0::BIGINT AS stale_files
FROM flights
GROUP BY origin
"""


def file_sink_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a path in three formats, then aggregate flights by origin and count stale files."""
    flights = load_table(spark, data_dir, "flights")
    output_path = make_temp_path(spark, "flights")
    previous_files = set()
    for compression in (None, "lz4"):
        write_json(flights, output_path, compression=compression)
        previous_files.update(folders.list_data_files(spark, output_path))
    parquet_df = write_parquet(flights, output_path)
    stale_files = previous_files.intersection(
        folders.list_data_files(spark, output_path)
    )
    return parquet_df.groupBy("origin").agg(
        count("*").alias("flights"),
        F.sum("delay").alias("total_delay"),
        lit(len(stale_files)).cast("bigint").alias("stale_files"),
    )


PROTECTED_EMPLOYEES_SQL = "SELECT *, true AS refused FROM employees"


PROTECTED_OPEN_TITLES_SQL = f"SELECT *, true AS refused FROM ({OPEN_TITLES_SQL})"


def catalog_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the employee files as a catalog table and read it by name."""
    table = f"{create_database(spark, 'staff')}.employees"
    catalog.register_table(spark, table, f"{data_dir}/employees.parquet")
    return catalog.read_table(spark, table)


def managed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save all candy counts as a managed table."""
    table = f"{create_database(spark, 'candy')}.counts"
    return catalog.save_table(load_table(spark, data_dir, "candy_counts"), table)


def drop_and_recreate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load candy counts into a managed table twice, recreating it to avoid duplicating rows."""
    counts = load_table(spark, data_dir, "candy_counts")
    table = f"{create_database(spark, 'candy')}.counts"
    catalog.recreate_table(counts, table)
    return catalog.recreate_table(counts, table)


def external_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save all titles as an external table."""
    titles = load_table(spark, data_dir, "titles")
    table = f"{create_database(spark, 'staff')}.titles"
    return catalog.save_table(
        titles, table, path=make_temp_path(spark, "titles"), mode="overwrite"
    )


CLOSED_SALARIES_SQL = "SELECT * FROM salaries WHERE to_date <> '9999-01-01'"


def external_table_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save, overwrite, drop and re-register an external table, then read its closed salaries."""
    salaries = load_table(spark, data_dir, "salaries")
    table = f"{create_database(spark, 'staff')}.salaries"
    path = make_temp_path(spark, "salaries")
    closed_salaries = salaries.filter(~is_open_ended("to_date"))
    catalog.save_table(salaries, table, path=path, mode="overwrite")
    catalog.save_table(closed_salaries, table, path=path, mode="overwrite")
    catalog.drop_table(spark, table)
    catalog.register_table(spark, table, path)
    return catalog.read_table(spark, table)


TRIPS_PER_USERTYPE_SQL = (
    "SELECT usertype, count(*) AS trips FROM bike_trips GROUP BY usertype"
)


def temp_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per user type with a SQL query on a temporary view."""
    view = make_unique_name("trips")
    catalog.register_view(load_table(spark, data_dir, "bike_trips"), view)
    query = (
        "SELECT usertype, count(*) AS trips FROM IDENTIFIER(:view) GROUP BY usertype"
    )
    return catalog.sql(spark, query, view=view)


DAY_PASS_TRIPS_SQL = "SELECT * FROM bike_trips WHERE usertype = 'Day Pass'"


def temp_view_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return day-pass trips from a view defined in SQL."""
    table = f"{create_database(spark, 'bikes')}.trips"
    view = make_unique_name("day_pass_trips")
    catalog.register_table(spark, table, f"{data_dir}/bike_trips.parquet")
    query = "SELECT * FROM IDENTIFIER({table}) WHERE usertype = {usertype}"
    return catalog.create_view(spark, view, query, table=table, usertype="Day Pass")


TABLE_COLUMNS_SQL = """
SELECT table_name AS source, ordinal_position::INT AS ordinal, column_name,
       CASE data_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
            ELSE lower(data_type) END AS data_type
FROM information_schema.columns
WHERE table_name IN ('flights', 'bike_trips', 'fire_calls', 'iot_devices', 'employees')
"""


def table_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe the columns of a saved flights table and four Parquet datasets."""
    table = f"{create_database(spark, 'flights')}.flights"
    catalog.recreate_table(load_table(spark, data_dir, "flights"), table)
    columns_by_source = {"flights": catalog.describe_columns(spark, table)}
    for name in ("bike_trips", "fire_calls", "iot_devices", "employees"):
        df = read_parquet(spark, f"{data_dir}/{name}.parquet")
        columns_by_source[name] = catalog.describe_columns(spark, df)
    return union_with_label("source", columns_by_source)


TOP_CALL_TYPES_BY_URGENCY_SQL = """
SELECT call_type, if(final_priority = 3, 'urgent', 'routine') AS urgency, count(*) AS calls
FROM fire_calls
WHERE city = 'San Francisco'
GROUP BY ALL
ORDER BY calls DESC, call_type NULLS LAST, urgency
LIMIT 10
"""


def sql_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return San Francisco's top ten (call type, urgency) pairs using parameterized SQL."""
    view = make_unique_name("calls")
    catalog.register_view(load_table(spark, data_dir, "fire_calls"), view)
    query = """
        SELECT call_type,
               CASE WHEN final_priority = :urgent THEN 'urgent' ELSE 'routine' END AS urgency,
               count(*) AS calls
        FROM IDENTIFIER(:view)
        WHERE city = :city
        GROUP BY call_type, urgency
        ORDER BY calls DESC, call_type NULLS LAST, urgency
        LIMIT :k
    """
    return catalog.sql(spark, query, view=view, city="San Francisco", urgent=3, k=10)
