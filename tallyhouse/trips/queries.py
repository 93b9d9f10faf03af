"""Named queries over ``bike_trips``, each paired with the DuckDB reference SQL it must match."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.files import load_table
from tallyhouse.trips import fleet, network, reports

TIMED_TRIPS_SQL = r"""
SELECT *,
       CASE WHEN regexp_full_match(starttime, '\d\d?/\d\d?/\d{4} \d\d?:\d\d')
            THEN try_strptime(starttime, '%m/%d/%Y %H:%M') END AS started,
       CASE WHEN regexp_full_match(stoptime, '\d\d?/\d\d?/\d{4} \d\d?:\d\d')
            THEN try_strptime(stoptime, '%m/%d/%Y %H:%M') END AS stopped
FROM bike_trips
"""

TRIPS_BY_DESTINATION_SQL = """
SELECT to_station_name, count(*) AS trips FROM bike_trips WHERE gender = 'Female' GROUP BY ALL
"""


def trips_by_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by female riders per destination station."""
    return reports.arrivals(load_table(spark, data_dir, "bike_trips"))


TRIP_TOP_ROUTES_SQL = """
WITH routes AS (
    SELECT usertype, gender, from_station_id, to_station_id, count(*) AS trips,
           avg(tripduration) FILTER (tripduration > 0) AS mean_duration
    FROM bike_trips
    WHERE from_station_id IS NOT NULL AND to_station_id IS NOT NULL
    GROUP BY ALL
)
SELECT usertype, gender,
       (row_number() OVER (PARTITION BY usertype, gender
                           ORDER BY trips DESC, from_station_id, to_station_id))::INT AS route_rank,
       from_station_id, to_station_id, trips, mean_duration
FROM routes
QUALIFY route_rank <= 10
"""


def trip_top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten routes by trip count for each user type and gender."""
    return reports.get_top_routes(load_table(spark, data_dir, "bike_trips"))


TRIP_STATION_BALANCE_SQL = f"""
WITH timed AS ({TIMED_TRIPS_SQL}),
ends AS (
    SELECT from_station_id AS station_id, started::DATE AS trip_day, -1 AS change FROM timed
    UNION ALL
    SELECT to_station_id, stopped::DATE, 1 FROM timed
)
SELECT station_id, trip_day,
       count(*) FILTER (change < 0) AS departures,
       count(*) FILTER (change > 0) AS arrivals,
       (sum(sum(change)) OVER (PARTITION BY station_id ORDER BY trip_day))::BIGINT AS surplus
FROM ends
WHERE station_id IS NOT NULL AND trip_day IS NOT NULL
GROUP BY station_id, trip_day
"""


def trip_station_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily departures, arrivals and the cumulative bike surplus per station."""
    return reports.compute_station_balance(load_table(spark, data_dir, "bike_trips"))


TRIP_BIKE_RELOCATIONS_SQL = f"""
WITH rides AS (
    SELECT DISTINCT bikeid, started, trip_id, from_station_id, to_station_id
    FROM ({TIMED_TRIPS_SQL})
),
chained AS (
    SELECT bikeid, from_station_id AS found_at,
           lag(to_station_id) OVER (
               PARTITION BY bikeid ORDER BY started, trip_id, from_station_id, to_station_id
           ) AS left_at
    FROM rides
    WHERE COLUMNS(*) IS NOT NULL
)
SELECT left_at, found_at, count(*) AS relocations, count(DISTINCT bikeid) AS bikes
FROM chained
WHERE left_at <> found_at
GROUP BY ALL
"""


def trip_bike_relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bike relocations between rides for each station pair."""
    return fleet.count_relocations(load_table(spark, data_dir, "bike_trips"))


TRIP_OVERLAPPING_RIDES_SQL = f"""
WITH rides AS (SELECT DISTINCT bikeid, started, trip_id, stopped FROM ({TIMED_TRIPS_SQL}))
SELECT bikeid, trip_id,
       date_diff('minute', started, max(stopped) OVER earlier) AS overlap_minutes
FROM rides
WHERE COLUMNS(*) IS NOT NULL
WINDOW earlier AS (PARTITION BY bikeid ORDER BY started, trip_id, stopped
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY overlap_minutes > 0
"""


def trip_overlapping_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rides that start before an earlier ride on the same bike ends."""
    return fleet.find_overlapping_rides(load_table(spark, data_dir, "bike_trips"))


TRIP_PEAK_USAGE_SQL = f"""
WITH rides AS (SELECT started, stopped FROM ({TIMED_TRIPS_SQL}) WHERE stopped > started),
moments AS (
    SELECT started AS moment FROM rides
    UNION
    SELECT unnest(generate_series(started::DATE, stopped::DATE, INTERVAL 1 DAY)) FROM rides
),
levels AS (
    SELECT moment, count(*) AS under_way
    FROM moments JOIN rides ON started <= moment AND moment < stopped
    GROUP BY moment
)
SELECT moment::DATE AS trip_day, max(under_way) AS peak_rides,
       first(hour(moment) * 60 + minute(moment) ORDER BY under_way DESC, moment)::INT AS peak_minute
FROM levels
GROUP BY ALL
"""


def trip_peak_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent rides per day, for fleet sizing."""
    return fleet.compute_peak_usage(load_table(spark, data_dir, "bike_trips"))


TRIP_STATION_DIRECTORY_SQL = """
WITH ends AS (
    SELECT from_station_id AS station_id, from_station_name AS name FROM bike_trips
    UNION ALL
    SELECT to_station_id, to_station_name FROM bike_trips
)
SELECT station_id, first(name ORDER BY uses DESC, name) AS station_name,
       count(*) AS spellings, sum(uses)::BIGINT AS mentions
FROM (SELECT *, count(*) AS uses FROM ends GROUP BY ALL)
WHERE station_id IS NOT NULL AND trim(name, ' ') <> ''
GROUP BY station_id
"""


def trip_station_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's most frequent spelling as its canonical name."""
    return reports.build_station_directory(load_table(spark, data_dir, "bike_trips"))


TRIP_STATION_NETWORKS_SQL = """
WITH RECURSIVE links AS (
    SELECT from_station_id AS here, to_station_id AS there FROM bike_trips
    UNION
    SELECT to_station_id, from_station_id FROM bike_trips
),
reached(station_id, via) AS (
    SELECT here, here FROM links WHERE here IS NOT NULL
    UNION
    SELECT there, via FROM reached JOIN links ON here = station_id WHERE via < there
)
SELECT station_id, min(via) AS network_id, count(*) OVER (PARTITION BY min(via)) AS stations
FROM reached
GROUP BY station_id
"""


def trip_station_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the station graph."""
    return network.find_station_networks(load_table(spark, data_dir, "bike_trips"))


def trip_station_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score stations by PageRank, weighted by ride count."""
    return network.rank_stations(load_table(spark, data_dir, "bike_trips"))
