"""Streaming jobs that incrementally update device tables, with no cutoff for late-arriving data."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, coalesce, col, floor, lit, pmod

from tallyhouse.devices import battery
from tallyhouse.functions import floor_to
from tallyhouse.operators.aggregates import last_per_key
from tallyhouse.schemas import IOT_DEVICES
from tallyhouse.streaming.feeds import Feed
from tallyhouse.streaming.sinks import merge_into_table, hash_bucket

_WEEK_MS = 7 * 24 * battery.HOUR_MS
# Weekly buckets wrap around after ten years, so bad timestamps cannot create unbounded partitions.
_WEEK_BUCKETS = 520

_METRIC_COLUMNS = ["battery_level", "c02_level", "temp", "humidity"]


def maintain_hourly_co2(spark: SparkSession, feed: Feed) -> DataFrame:
    """Incrementally update the count, sum and max of CO2 readings per country and event-time hour."""
    readings_df = feed.read(spark, IOT_DEVICES).dropna(
        subset=["timestamp_ms", "c02_level"]
    )
    updates_df = readings_df.select(
        "cn",
        floor_to("timestamp_ms", battery.HOUR_MS).alias("hour_start_ms"),
        lit(1).cast("bigint").alias("readings"),
        col("c02_level").alias("total_c02_level"),
        col("c02_level").alias("max_c02_level"),
    )

    def merge_hourly_stats(df: DataFrame) -> DataFrame:
        return df.groupBy("cn", "hour_start_ms").agg(
            F.sum("readings").alias("readings"),
            F.sum("total_c02_level").alias("total_c02_level"),
            F.max("max_c02_level").alias("max_c02_level"),
        )

    epoch_week = floor(col("hour_start_ms") / _WEEK_MS)
    return merge_into_table(
        updates_df,
        feed,
        merge_hourly_stats,
        pmod(epoch_week, _WEEK_BUCKETS).cast("int"),
    )


def maintain_status(
    spark: SparkSession, feed: Feed, below: int = battery.LOW_BATTERY_THRESHOLD
) -> DataFrame:
    """Upsert the latest reading per device, with a ``failing`` flag for low battery.

    Timestamp ties are broken by the lowest metric values, with nulls last.
    """
    readings_df = feed.read(spark, IOT_DEVICES).dropna(
        subset=["device_id", "timestamp_ms"]
    )
    is_failing = coalesce(battery.is_low_battery(below), lit(False)).alias("failing")
    updates_df = readings_df.select(
        "device_id", "timestamp_ms", *_METRIC_COLUMNS, is_failing
    )
    # Bitwise NOT reverses the sort order of integers without risking overflow.
    sort_keys = ["timestamp_ms", *map(bitwise_not, _METRIC_COLUMNS)]
    keep_latest = partial(last_per_key, keys=["device_id"], order=sort_keys)
    return merge_into_table(
        updates_df, feed, keep_latest, hash_bucket(spark, feed, "device_id")
    )


def maintain_alerts(
    spark: SparkSession,
    feed: Feed,
    below: int = battery.LOW_BATTERY_THRESHOLD,
    gap_ms: int = battery.ALERT_GAP_MS,
) -> DataFrame:
    """Sessionize low-battery readings into alerts per device. A late reading may merge two alerts."""
    updates_df = battery.build_per_reading_alerts(feed.read(spark, IOT_DEVICES), below)
    merge_fn = partial(battery.merge_alerts, gap_ms=gap_ms)
    return merge_into_table(
        updates_df, feed, merge_fn, hash_bucket(spark, feed, "device_id")
    )
