"""Named queries over ``flights``, each with the DuckDB reference query it must match."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.flights import delays, models, reports, storage
from tallyhouse.functions.queries import FLIGHT_DAY_SQL
from tallyhouse.operators.relational import union_with_label
from tallyhouse.sources import catalog
from tallyhouse.sources.files import load_table, write_parquet
from tallyhouse.workspace import create_database, make_temp_path, make_unique_name

DATED_FLIGHTS_SQL = f"""
SELECT * REPLACE ({FLIGHT_DAY_SQL.format(year=1970)} AS flight_date) FROM flights
"""


def _load_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "flights")


FLIGHT_ROUTE_DELAYS_SQL = """
SELECT * EXCLUDE (distance) FROM flights
WHERE origin = 'SFO' AND destination = 'ORD' AND delay > 120
"""


def flight_route_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SFO to ORD flights delayed by more than two hours, longest delay first."""
    return delays.route_delays(_load_flights(spark, data_dir))


def flight_route_delays_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the SQL equivalent of :func:`flight_route_delays`."""
    return delays.route_delays_in_sql(_load_flights(spark, data_dir))


FLIGHT_DELAY_CLASSES_SQL = """
SELECT delay, origin, destination,
       CASE WHEN delay IS NULL OR delay < 0 OR delay IN (60, 120, 360) THEN 'Early'
            WHEN delay = 0 THEN 'No Delays'
            WHEN delay < 60 THEN 'Tolerable Delays'
            WHEN delay < 120 THEN 'Short Delays'
            WHEN delay < 360 THEN 'Long Delays'
            ELSE 'Very Long Delays' END AS flight_delays
FROM flights
"""


def flight_delay_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each flight with its delay class, sorted by origin and descending delay."""
    return delays.delay_classes(_load_flights(spark, data_dir))


def flight_delay_classes_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the SQL equivalent of :func:`flight_delay_classes`."""
    return delays.delay_classes_in_sql(_load_flights(spark, data_dir))


FLIGHT_DATE_WINDOW_VIEW_SQL = r"""
SELECT * FROM flights
WHERE origin = 'ORD'
  AND regexp_full_match(flight_date[:4], ' *\+?\d+ *')
  AND try_cast(flight_date[:4] AS INT) BETWEEN 301 AND 315
"""


def flight_date_window_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ORD departures from 1 to 15 March using a view over a managed table."""
    table = f"{create_database(spark, 'flights')}.flights"
    catalog.recreate_table(_load_flights(spark, data_dir), table)
    return storage.create_departures_view(
        spark, table, make_unique_name("march_departures")
    )


FLIGHT_FORMAT_CONVERSION_SQL = f"""
SELECT unnest(['json', 'json_lz4', 'parquet']) AS file_format, * FROM ({DATED_FLIGHTS_SQL})
"""


def flight_format_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip flights with parsed dates through JSON, LZ4-compressed JSON and Parquet."""
    dfs_by_format = storage.convert_formats(
        _load_flights(spark, data_dir), make_temp_path(spark, "flight_formats")
    )
    return union_with_label("file_format", dfs_by_format)


FLIGHT_ORIGIN_EXTRACT_SQL = f"{DATED_FLIGHTS_SQL} WHERE origin = 'ORD'"


def flight_origin_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract ORD departures from the converted Parquet data into a separate directory."""
    output = make_temp_path(spark, "flight_extract")
    write_parquet(
        storage.with_parsed_dates(_load_flights(spark, data_dir)), f"{output}/parquet"
    )
    return storage.extract_origin(spark, f"{output}/parquet", f"{output}/extract")


FLIGHT_DELAY_CLASS_MATRIX_SQL = f"""
SELECT origin, month({FLIGHT_DAY_SQL.format(year=2000)})::INT AS flight_month,
       count(*) FILTER (delay < 0) AS early,
       count(*) FILTER (delay = 0) AS no_delay,
       count(*) FILTER (delay BETWEEN 1 AND 60) AS tolerable,
       count(*) FILTER (delay BETWEEN 61 AND 120) AS short_delay,
       count(*) FILTER (delay BETWEEN 121 AND 360) AS long_delay,
       count(*) FILTER (delay > 360) AS very_long_delay,
       count(*) FILTER (delay IS NULL) AS unknown_delay
FROM flights
GROUP BY ALL
"""


def flight_delay_class_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights per origin and month, with one column per contiguous delay class."""
    return reports.build_delay_class_matrix(_load_flights(spark, data_dir))


FLIGHT_ROUTE_SCORECARD_SQL = """
WITH used AS (
    SELECT *, avg(delay) OVER (PARTITION BY origin) AS origin_mean
    FROM flights
    WHERE origin IS NOT NULL AND destination IS NOT NULL AND delay IS NOT NULL
)
SELECT origin, destination, count(*) AS flights, avg(delay) AS mean_delay, max(delay) AS max_delay,
       avg((delay > 120)::INT) AS long_share,
       first(flight_date ORDER BY delay DESC, flight_date NULLS LAST) AS worst_flight_date,
       any_value(origin_mean) AS origin_mean_delay
FROM used
GROUP BY origin, destination
"""


def flight_route_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delay metrics per route, along with the mean delay of its origin."""
    return reports.build_route_scorecard(_load_flights(spark, data_dir))


FLIGHT_DELAY_RANKING_SQL = """
SELECT row_number() OVER (
           ORDER BY origin NULLS FIRST, delay DESC NULLS LAST,
                    flight_date NULLS FIRST, destination NULLS FIRST, distance NULLS FIRST
       ) AS listing_no,
       rank() OVER (PARTITION BY origin ORDER BY delay DESC NULLS LAST) AS origin_rank,
       *
FROM flights
"""


def flight_delay_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all flights, numbered by origin and descending delay, and read them back."""
    return storage.write_ranking(
        _load_flights(spark, data_dir), make_temp_path(spark, "flight_ranking")
    )


FLIGHT_SHORTEST_ROUTES_SQL = """
WITH RECURSIVE best(airport, miles, legs) USING KEY (airport) AS (
    SELECT 'SFO', 0::BIGINT, 0
    UNION ALL
    (SELECT DISTINCT ON (destination) destination, best.miles + distance, best.legs + 1
     FROM best
     JOIN flights ON origin = best.airport AND destination IS NOT NULL AND distance > 0
     LEFT JOIN recurring.best known ON known.airport = destination
     WHERE known.airport IS NULL
        OR (best.miles + distance, best.legs + 1) < (known.miles, known.legs)
     ORDER BY 1, 2, 3)
)
SELECT * FROM best
"""


def flight_shortest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shortest path from SFO to every reachable airport."""
    return reports.find_shortest_routes(_load_flights(spark, data_dir))


DELAY_QUANTILES_SQL = """
SELECT origin, count(*) AS flights,
       list(delay ORDER BY delay)[(count(*) + 1) // 2] AS p50_delay,
       list(delay ORDER BY delay)[(9 * count(*) + 9) // 10] AS p90_delay,
       list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_delay
FROM flights
WHERE delay IS NOT NULL
GROUP BY origin
"""


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median, 90th and 99th percentile delay per origin."""
    return reports.compute_delay_quantiles(_load_flights(spark, data_dir))


def flight_late_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each fourth-quarter flight departs over an hour late."""
    return models.score_late_flights(_load_flights(spark, data_dir))
