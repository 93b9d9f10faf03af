"""Parquet archive of device readings, partitioned by day, with small-file compaction."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    col,
    count,
    count_distinct,
    date_from_unix_date,
    lit,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType

from tallyhouse import schemas
from tallyhouse.devices.battery import HOUR_MS
from tallyhouse.operators.joins import join_lookup, join_null_safe
from tallyhouse.sources import folders
from tallyhouse.sources.partitioned import PartitionedTable
from tallyhouse.workspace import checkpoint

TARGET_FILE_BYTES = 128 << 20

_PARTITION_COLUMN = "reading_day"
_SCHEMA = StructType(
    [*schemas.IOT_DEVICES, StructField(_PARTITION_COLUMN, schemas.DATE)]
)
_MAX_TIMESTAMP_MS = 253_402_300_799_999


def reading_day() -> Column:
    """Return a reading's UTC date, or null if its timestamp is null or outside years 1970-9999."""
    timestamp_ms = col("timestamp_ms")
    epoch_days = call_function("div", timestamp_ms, lit(24 * HOUR_MS))
    return when(
        timestamp_ms.between(0, _MAX_TIMESTAMP_MS),
        date_from_unix_date(epoch_days.cast("int")),
    )


def open_archive(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the archive table at ``path``, which is empty until the first load."""
    return PartitionedTable(spark, path, _SCHEMA, _PARTITION_COLUMN)


def load(readings: DataFrame, path: str) -> None:
    """Append readings to the archive, writing at least one new file per affected partition."""
    open_archive(readings.sparkSession, path).append(
        readings.withColumn(_PARTITION_COLUMN, reading_day())
    )


def compact(
    spark: SparkSession, archive_path: str, *, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact each daily partition to ``ceil(bytes / target_bytes)`` files and return daily stats.

    Partitions already at or below that file count are not rewritten. Compaction only moves rows
    between files, so an interrupted run is safe to retry.
    """
    if not folders.exists(spark, archive_path):
        raise FileNotFoundError(f"There is no archive at {archive_path}")
    archive = open_archive(spark, archive_path)
    archive.recover()
    initial_counts_df = checkpoint(archive.file_counts())
    target_files = ceil(col("bytes") / target_bytes).alias("wanted")
    partitions_to_compact = (
        initial_counts_df.filter(col("files") > target_files)
        .select(_PARTITION_COLUMN, target_files)
        .toArrow()
    )
    target_counts = partitions_to_compact["wanted"].to_numpy()

    def repartition_for_compaction(df: DataFrame) -> DataFrame:
        """Repartition to one task per output file.

        Hashing the source file path and row index spreads duplicate rows across tasks and is
        deterministic on retry.
        """
        plan_df = spark.createDataFrame(
            partitions_to_compact.append_column(
                "first", [target_counts.cumsum() - target_counts]
            )
        )
        position_hash = xxhash64("_metadata.file_path", "_metadata.row_index")
        partition_id = (col("first") + pmod("origin", "wanted")).cast("int")
        joined_df = join_lookup(
            df.withColumn("origin", position_hash), plan_df, [_PARTITION_COLUMN]
        )
        return joined_df.repartitionById(int(target_counts.sum()), partition_id)

    archive.rewrite(
        partitions_to_compact[_PARTITION_COLUMN].to_pylist(),
        repartition_for_compaction,
        balance=False,
    )

    daily_stats_df = (
        archive.read()
        .groupBy(_PARTITION_COLUMN)
        .agg(
            count("*").alias("readings"),
            count_distinct("device_id").alias("devices"),
            F.sum("c02_level").alias("total_c02_level"),
        )
    )
    for name, counts_df in {
        "files_before": initial_counts_df,
        "files_after": archive.file_counts(),
    }.items():
        daily_stats_df = join_null_safe(
            daily_stats_df,
            counts_df.select(_PARTITION_COLUMN, col("files").alias(name)),
            [_PARTITION_COLUMN],
        )
    return daily_stats_df
