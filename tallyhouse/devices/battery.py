"""Low-battery detection: individual readings, episodes of consecutive readings, and alerts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.operators.sequences import merge_runs, merge_intervals

LOW_BATTERY_THRESHOLD = 3
HOUR_MS = 3_600_000
ALERT_GAP_MS = HOUR_MS // 2

_SPAN_AGGREGATIONS = {
    "first_ms": F.min,
    "last_ms": F.max,
    "readings": F.sum,
    "min_battery_level": F.min,
}


def is_low_battery(threshold: int = LOW_BATTERY_THRESHOLD) -> Column:
    """Return whether the battery level is strictly below ``threshold``, or null for a null level."""
    return col("battery_level") < threshold


def filter_low_readings(
    readings: DataFrame, threshold: int = LOW_BATTERY_THRESHOLD
) -> DataFrame:
    """Return the device name and battery level of each low-battery reading."""
    return readings.filter(is_low_battery(threshold)).select(
        "device_name", "battery_level"
    )


def find_low_battery_episodes(
    readings: DataFrame, threshold: int = LOW_BATTERY_THRESHOLD
) -> DataFrame:
    """Find runs of consecutive low-battery readings per device, with their recovery timestamps.

    Readings are deduplicated by device and timestamp, keeping the minimum battery level.
    """
    dedup_keys = ["device_id", "timestamp_ms"]
    deduplicated_df = (
        readings.dropna(subset=[*dedup_keys, "battery_level"])
        .groupBy(*dedup_keys)
        .agg(F.min("battery_level").alias("battery_level"))
    )
    return merge_runs(
        _readings_to_spans(deduplicated_df),
        ["device_id"],
        "first_ms",
        col("min_battery_level") < threshold,
        _SPAN_AGGREGATIONS,
        slice_width=HOUR_MS,
        ended_at="recovered_ms",
    )


def build_per_reading_alerts(
    readings: DataFrame, threshold: int = LOW_BATTERY_THRESHOLD
) -> DataFrame:
    """Build one alert per low-battery reading."""
    return _readings_to_spans(
        readings.filter(is_low_battery(threshold)).dropna(
            subset=["device_id", "timestamp_ms"]
        )
    )


def merge_alerts(alerts: DataFrame, gap_ms: int = ALERT_GAP_MS) -> DataFrame:
    """Merge alerts for the same device that are at most ``gap_ms`` apart."""
    return merge_intervals(
        alerts, ["device_id"], "first_ms", "last_ms", gap_ms, _SPAN_AGGREGATIONS
    )


def _readings_to_spans(readings: DataFrame) -> DataFrame:
    return readings.select(
        "device_id",
        col("timestamp_ms").alias("first_ms"),
        col("timestamp_ms").alias("last_ms"),
        lit(1).cast("bigint").alias("readings"),
        col("battery_level").alias("min_battery_level"),
    )
