"""Idempotent merge and append sinks that tolerate micro-batch replays."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, lit, pmod

from tallyhouse import schemas
from tallyhouse.sources import folders
from tallyhouse.sources.partitioned import PartitionedTable
from tallyhouse.streaming.feeds import Feed
from tallyhouse.workspace import checkpoint, materialize_and_aggregate


def merge_into_table(
    changes: DataFrame,
    feed: Feed,
    combine: Callable[[DataFrame], DataFrame],
    bucket: Column,
) -> DataFrame:
    """Merge each micro-batch into the feed's table and return the table.

    ``changes`` has the table's schema, and ``combine`` reduces any mix of existing rows and changes
    to table rows. The table itself holds the state, so there is no watermark and late data is never
    dropped. ``bucket`` must be a non-null integer that is equal for rows that may be combined. Each
    batch reads and rewrites only the affected buckets.
    """
    table = _get_sink_table(changes, feed, "bucket")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id < (latest_id := int(table.latest_change() or 0)):
            raise ValueError(
                f"Batch {batch_id} comes after {latest_id}; was the checkpoint lost?"
            )
        updates, affected_buckets = materialize_and_aggregate(
            combine(batch_df), collect_set(bucket), checkpoint
        )

        def merge_updates(existing: DataFrame) -> DataFrame:
            return combine(existing.drop("bucket").unionByName(updates)).withColumn(
                "bucket", bucket
            )

        table.rewrite(affected_buckets, merge_updates, change_id=str(batch_id))

    feed.run(changes, write_batch)
    return table.read().drop("bucket")


def hash_bucket(spark: SparkSession, feed: Feed, key: str) -> Column:
    """Return the hash bucket of ``key``, using the bucket count persisted by the first run."""
    bucket_count_path = f"{feed.output}/buckets"
    if not folders.read_text(spark, bucket_count_path):
        folders.write_text(spark, bucket_count_path, str(feed.table_buckets))
    return pmod(F.hash(key), lit(int(folders.read_text(spark, bucket_count_path))))


def append_to_table(stream: DataFrame, feed: Feed) -> DataFrame:
    """Write each micro-batch to its own partition of the feed's table and return the table."""
    table = _get_sink_table(stream, feed, "batch")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.write.parquet(f"{table.path}/batch={batch_id}", mode="overwrite")

    feed.run(stream, write_batch)
    return table.read().drop("batch")


def _get_sink_table(
    stream: DataFrame, feed: Feed, partition_col: str
) -> PartitionedTable:
    fields = {field.name: field.dataType for field in stream.schema} | {
        partition_col: schemas.INT
    }
    schema = schemas.make_schema(**fields)
    return PartitionedTable(stream.sparkSession, feed.table_path, schema, partition_col)
