"""Streaming daily call counts that handle late and duplicate dispatch records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, year

from tallyhouse import schemas
from tallyhouse.fire.calendar import call_day
from tallyhouse.operators.aggregates import sum_by
from tallyhouse.streaming.feeds import Feed
from tallyhouse.streaming.sinks import merge_into_table
from tallyhouse.streaming.state import deduplicate_stream

_GROUP_KEYS = ["call_day", "neighborhood"]


def maintain_daily_counts(spark: SparkSession, feed: Feed) -> DataFrame:
    """Maintain an exact count of distinct calls per day and neighborhood."""
    calls = (
        feed.read(spark, schemas.FIRE_CALLS)
        .select(call_day().alias("call_day"), "neighborhood", "call_number")
        .dropna(subset=["call_day", "call_number"])
    )
    increments = deduplicate_stream(calls).select(
        *_GROUP_KEYS, lit(1).cast("bigint").alias("calls")
    )
    return merge_into_table(
        increments,
        feed,
        lambda df: sum_by(df, _GROUP_KEYS, "calls", "calls"),
        year("call_day"),
    )
