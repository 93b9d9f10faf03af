"""Named queries over ``iot_devices``, each paired with the DuckDB reference SQL it must match."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.devices import battery, reports, sites
from tallyhouse.sources.files import load_table

IOT_LOW_BATTERY_SQL = (
    "SELECT device_name, battery_level FROM iot_devices WHERE battery_level < 3"
)


def iot_low_battery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with a battery level below 3."""
    return battery.filter_low_readings(load_table(spark, data_dir, "iot_devices"))


IOT_CO2_BY_COUNTRY_SQL = """
SELECT cn, sum(c02_level)::BIGINT AS total_c02_level FROM iot_devices GROUP BY cn
"""


def iot_co2_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total CO2 per country, in descending order."""
    return reports.sum_co2_by_country(load_table(spark, data_dir, "iot_devices"))


IOT_SENSOR_RANGES_SQL = """
SELECT min(temp) AS min_temp, max(temp) AS max_temp,
       min(battery_level) AS min_battery_level, max(battery_level) AS max_battery_level,
       min(c02_level) AS min_c02_level, max(c02_level) AS max_c02_level,
       min(humidity) AS min_humidity, max(humidity) AS max_humidity
FROM iot_devices
"""


def iot_sensor_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum and maximum temperature, battery level, CO2 level and humidity."""
    return reports.compute_sensor_ranges(load_table(spark, data_dir, "iot_devices"))


IOT_COUNTRY_AVERAGES_SQL = """
SELECT cn, avg(temp) AS avg_temp, avg(c02_level) AS avg_c02_level, avg(humidity) AS avg_humidity
FROM iot_devices
GROUP BY cn
"""


def iot_country_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean temperature, CO2 and humidity per country, sorted by those means."""
    return reports.compute_country_averages(load_table(spark, data_dir, "iot_devices"))


IOT_LOW_BATTERY_EPISODES_SQL = """
WITH levels AS (
    SELECT device_id, timestamp_ms, min(battery_level) AS level FROM iot_devices GROUP BY ALL
),
numbered AS (
    SELECT *,
           count(*) FILTER (level >= 3) OVER in_time AS episode,
           lead(timestamp_ms) OVER in_time AS next_ms
    FROM levels
    WHERE COLUMNS(*) IS NOT NULL
    WINDOW in_time AS (PARTITION BY device_id ORDER BY timestamp_ms)
)
SELECT device_id, min(timestamp_ms) AS first_ms, max(timestamp_ms) AS last_ms,
       count(*) AS readings, min(level) AS min_battery_level,
       last(next_ms ORDER BY timestamp_ms) AS recovered_ms
FROM numbered
WHERE level < 3
GROUP BY device_id, episode
"""


def iot_low_battery_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive low-battery readings per device, with their recovery timestamps."""
    return battery.find_low_battery_episodes(load_table(spark, data_dir, "iot_devices"))


IOT_SILENT_PERIODS_SQL = """
SELECT device_id, timestamp_ms AS last_heard_ms,
       lead(timestamp_ms) OVER (PARTITION BY device_id ORDER BY timestamp_ms) AS heard_again_ms
FROM iot_devices
WHERE device_id IS NOT NULL AND timestamp_ms >= epoch_ms(TIMESTAMP '1971-01-01')
QUALIFY heard_again_ms - last_heard_ms > 86400000
"""


def iot_silent_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps of more than one day between a device's consecutive readings."""
    return reports.find_reporting_gaps(load_table(spark, data_dir, "iot_devices"))


IOT_CO2_OUTLIERS_SQL = """
SELECT cn, device_id, timestamp_ms, c02_level,
       (c02_level - avg(c02_level) OVER country)
           / nullif(stddev_pop(c02_level) OVER country, 0) AS z_score
FROM iot_devices
WINDOW country AS (PARTITION BY cn)
QUALIFY z_score > 3 + 1e-12
"""


def iot_co2_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with a CO2 level more than three standard deviations above the country mean."""
    return reports.find_co2_outliers(load_table(spark, data_dir, "iot_devices"))


def approx_devices_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct counts of devices and low-battery devices, per country and overall."""
    return reports.estimate_devices_per_country(
        load_table(spark, data_dir, "iot_devices")
    )


def iot_sensor_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings clustered into four site types by temperature, humidity and CO2."""
    return sites.cluster_sensor_readings(load_table(spark, data_dir, "iot_devices"))
