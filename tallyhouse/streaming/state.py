"""Stateful stream operators."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in its first micro-batch, however late its duplicates arrive.

    ``dropDuplicates`` would shuffle every copy of a row to one task, whereas partial aggregation
    collapses duplicates before the shuffle. The aggregation tracks each row's first and last batch
    timestamp, which Spark logs and reuses on replay. A row is new while the two are equal.
    """
    timestamped_df = stream.withColumn("_batch_time", current_timestamp())
    flagged_df = timestamped_df.groupBy(*stream.columns).agg(
        (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    )
    return flagged_df.filter("_is_new").drop("_is_new")
