"""Streaming ingestion of trip files."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schemas
from tallyhouse.streaming.feeds import Feed
from tallyhouse.streaming.sinks import append_to_table
from tallyhouse.streaming.state import deduplicate_stream


def ingest(spark: SparkSession, feed: Feed) -> DataFrame:
    """Deduplicate records from the landing files and append each to the table exactly once."""
    return append_to_table(
        deduplicate_stream(feed.read(spark, schemas.BIKE_TRIPS)), feed
    )
