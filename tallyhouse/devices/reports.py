"""Sensor metrics per country, per device and across all readings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lead,
    lit,
    when,
    zeroifnull,
)

from tallyhouse.devices.battery import HOUR_MS, LOW_BATTERY_THRESHOLD, is_low_battery
from tallyhouse.operators.aggregates import avg_by, compute_min_max, sum_by
from tallyhouse.operators.ordering import sort
from tallyhouse.operators.sequences import merge_intervals
from tallyhouse.operators.statistics import find_high_outliers

# 2**14 registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
_MIN_VALID_TIMESTAMP_MS = 365 * 24 * HOUR_MS


def sum_co2_by_country(readings: DataFrame) -> DataFrame:
    """Return total CO2 per country, in descending order."""
    return sort(
        sum_by(readings, ["cn"], "c02_level", "total_c02_level"),
        "-total_c02_level",
        "cn",
    )


def compute_sensor_ranges(readings: DataFrame) -> DataFrame:
    """Return the minimum and maximum of each sensor metric."""
    return compute_min_max(readings, "temp", "battery_level", "c02_level", "humidity")


def compute_country_averages(readings: DataFrame) -> DataFrame:
    """Return mean temperature, CO2 and humidity per country, sorted ascending by those columns."""
    averages_df = avg_by(readings, ["cn"], "temp", "c02_level", "humidity")
    return sort(averages_df, "avg_temp", "avg_c02_level", "avg_humidity", "cn")


def find_co2_outliers(readings: DataFrame, z_threshold: float = 3) -> DataFrame:
    """Find readings whose CO2 z-score within their country exceeds ``z_threshold``."""
    co2_df = readings.select("cn", "device_id", "timestamp_ms", "c02_level")
    return find_high_outliers(co2_df, ["cn"], "c02_level", z_threshold)


def find_reporting_gaps(
    readings: DataFrame, gap_threshold_ms: int = 24 * HOUR_MS
) -> DataFrame:
    """Find gaps longer than ``gap_threshold_ms`` between a device's consecutive readings.

    Timestamps before 1971 are ignored because a device clock restarts from the epoch on reset.
    """
    valid_df = readings.filter(col("timestamp_ms") >= _MIN_VALID_TIMESTAMP_MS)
    intervals_df = valid_df.select("device_id", "timestamp_ms", "timestamp_ms")
    intervals_df = intervals_df.toDF("device_id", "since", "last_heard_ms").dropna()
    sessions_df = merge_intervals(
        intervals_df, ["device_id"], "since", "last_heard_ms", gap_threshold_ms, {}
    )
    next_session_start = lead("since").over(
        Window.partitionBy("device_id").orderBy("since")
    )
    return sessions_df.select(
        "device_id", "last_heard_ms", next_session_start.alias("heard_again_ms")
    ).dropna()


def estimate_devices_per_country(
    readings: DataFrame, threshold: int = LOW_BATTERY_THRESHOLD
) -> DataFrame:
    """Estimate distinct counts of devices and low-battery devices, per country and ``overall``.

    The overall row is the union of the per-country HyperLogLog sketches, so a device seen in
    several countries is counted once and no device IDs are shuffled.
    """
    device_id = col("device_id")
    sketch_inputs = {
        "devices": device_id,
        "failing_devices": when(is_low_battery(threshold), device_id),
    }
    by_country_df = (
        readings.filter(device_id.isNotNull())
        .groupBy("cn")
        .agg(
            count("*").alias("readings"),
            *(
                hll_sketch_agg(ids, _HLL_LG_CONFIG_K).alias(name)
                for name, ids in sketch_inputs.items()
            ),
        )
    )
    overall_df = by_country_df.agg(
        zeroifnull(F.sum("readings")).alias("readings"),
        *(hll_union_agg(name).alias(name) for name in sketch_inputs),
    )
    combined_df = by_country_df.withColumn("overall", lit(False)).unionByName(
        overall_df.withColumn("overall", lit(True)), allowMissingColumns=True
    )
    estimates = (hll_sketch_estimate(name).alias(name) for name in sketch_inputs)
    return combined_df.select("overall", "cn", "readings", *estimates)
