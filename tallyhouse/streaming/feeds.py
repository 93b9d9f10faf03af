"""Stream files from a landing folder in micro-batches, resuming from the last checkpoint."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.sources.files import read_csv_records

# State never expires, so keep it on executor disks with RocksDB and checkpoint only the changelog.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Feed:
    """A streaming job's landing folder and the output folder for its table and checkpoint.

    Without ``poll_every``, a run processes the available files and returns. With a trigger
    interval such as ``"1 minute"``, it continues until stopped. ``state_partitions`` defaults to
    the session's shuffle partitions. ``table_buckets`` is the number of partitions in a
    hash-partitioned table. Both counts are fixed by the first run.
    """

    landing: str
    output: str
    file_format: str = "parquet"
    files_per_batch: int = 1000
    poll_every: str | None = None
    state_partitions: int | None = None
    table_buckets: int = 8

    @property
    def table_path(self) -> str:
        return f"{self.output}/table"

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Stream the landing files. CSV files have a header and map to the schema by position."""
        # By default, Spark ignores files more than a week older than the newest file it has seen.
        options = {"maxFilesPerTrigger": self.files_per_batch, "maxFileAge": "36500d"}
        if self.file_format == "csv":
            return read_csv_records(
                lambda: spark.readStream.options(**options), self.landing, schema
            )
        return spark.readStream.load(self.landing, self.file_format, schema, **options)

    def run(
        self, stream: DataFrame, write_batch: Callable[[DataFrame, int], None]
    ) -> None:
        """Call ``write_batch`` on each micro-batch. The last one may be replayed after a crash."""
        trigger = (
            {"processingTime": self.poll_every}
            if self.poll_every
            else {"availableNow": True}
        )
        writer = stream.writeStream.outputMode("update").foreachBatch(write_batch)
        settings = dict(_ROCKSDB_STATE_SETTINGS)
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        # A query copies the session config at startup, so the overrides can be reverted afterwards.
        with _override_settings(stream.sparkSession, settings):
            query = writer.trigger(**trigger).start(
                checkpointLocation=f"{self.output}/checkpoint"
            )
        try:
            query.awaitTermination()
        finally:
            query.stop()


@contextmanager
def _override_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
