"""Streaming aggregation of candy counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse import schemas
from tallyhouse.streaming.feeds import Feed
from tallyhouse.streaming.sinks import merge_into_table


def maintain_totals(spark: SparkSession, feed: Feed) -> DataFrame:
    """Incrementally update the row count and candy total per state and colour."""
    updates_df = feed.read(spark, schemas.CANDY_COUNTS).select(
        "state",
        "color",
        lit(1).cast("bigint").alias("row_count"),
        col("candy_count").cast("bigint").alias("total"),
    )

    def merge_totals(df: DataFrame) -> DataFrame:
        sum_exprs = (F.sum(name).alias(name) for name in ("row_count", "total"))
        return df.groupBy("state", "color").agg(*sum_exprs)

    # State and colour have low cardinality, so a single bucket is enough.
    return merge_into_table(updates_df, feed, merge_totals, bucket=lit(0))
