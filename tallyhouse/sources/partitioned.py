"""A partitioned Parquet table that supports in-place partition rewrites."""

import json
import re
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    format_string,
    isnull,
    lit,
    raise_error,
    when,
)
from pyspark.sql.types import StructType

from tallyhouse.schemas import BIGINT
from tallyhouse.sources import folders
from tallyhouse.sources.files import create_empty_df, read_parquet

Partition = int | date | None
Partitions = Collection[Partition]

# Spark's naming conventions for the null partition and for job staging directories.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
_STAGING_PREFIX = ".spark-staging-"
_UNREAD_PARTITION_MESSAGE = "The change would replace the unread partition "


@dataclass(frozen=True)
class PartitionedTable:
    """A plain Parquet table at ``path``, partitioned by an integer or date ``column``.

    Each modified partition is written once. Spark stages all new partitions in a hidden directory
    and then renames them into place one by one. If the process crashes between renames, the next
    rewrite completes the commit. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: StructType
    column: str

    def create(self, df: DataFrame) -> None:
        """Create or overwrite the entire table."""
        self._write(self.balanced(df), self.path, "static")

    def read(self, partitions: Partitions | None = None) -> DataFrame:
        """Read all or selected partitions. The result is empty before the first write."""
        if not folders.find_any_data_file(self.spark, self.path):
            return create_empty_df(self.spark, self.schema)
        df = read_parquet(self.spark, self.path, self.schema)
        return df if partitions is None else df.filter(self.lies_in(partitions))

    def lies_in(self, partitions: Partitions) -> Column:
        """Return a predicate matching rows in ``partitions``. It never evaluates to null."""
        in_partitions = col(self.column).isin(
            [value for value in partitions if value is not None]
        )
        return coalesce(in_partitions, lit(False)) | (
            isnull(self.column) & (None in partitions)
        )

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Return the distinct partition values in ``df``."""
        return {row[0] for row in df.select(self.column).distinct().collect()}

    def balanced(self, df: DataFrame) -> DataFrame:
        """Rebalance so that small partitions get one file and large ones are split across tasks."""
        return df.to(self.schema).hint("rebalance", self.column)

    def file_counts(self) -> DataFrame:
        """Return the data file count (``files``) and total size (``bytes``) of each partition."""
        partition_field = self.schema[self.column]
        files_df = create_empty_df(
            self.spark, StructType([partition_field]).add("length", BIGINT)
        )
        if folders.find_any_data_file(self.spark, self.path):
            files_df = self.spark.read.load(self.path, "binaryFile")
        return files_df.groupBy(
            col(self.column).cast(partition_field.dataType).alias(self.column)
        ).agg(count("*").alias("files"), F.sum("length").alias("bytes"))

    def append(self, df: DataFrame) -> None:
        """Append rows as new files. Not atomic: a failed run may leave a partial append."""
        # A direct append would also commit orphaned task output that a killed job left in the table.
        with folders.scratch(self.spark, self.path) as staging_dir:
            self._write(self.balanced(df), staging_dir, "static")
            for partition_dir in folders.list_data_files(self.spark, staging_dir):
                self._move_files(
                    f"{staging_dir}/{partition_dir}", f"{self.path}/{partition_dir}"
                )

    def rewrite(
        self,
        partitions: Partitions,
        transform: Callable[[DataFrame], DataFrame],
        change_id: str | None = None,
        *,
        balance: bool = True,
    ) -> None:
        """Apply ``transform`` to ``partitions`` and overwrite them, leaving the rest untouched.

        Retrying with the latest ``change_id`` skips partitions that were already replaced, so a
        change is applied exactly once even after a crash. If ``balance`` is false, ``transform``
        controls how rows are distributed across write tasks.
        """
        self.recover()
        pending = self._not_yet_replaced(partitions, change_id)
        if not pending:
            return
        error_message = concat(
            lit(f"{_UNREAD_PARTITION_MESSAGE}{self.column}="),
            format_string("%s", self.column),
        )
        is_pending = when(self.lies_in(partitions), self.lies_in(pending))
        df = transform(self.read(pending))
        df = df.withColumn(
            "_is_due", is_pending.otherwise(raise_error(error_message))
        ).filter("_is_due")
        try:
            self._write(self.balanced(df) if balance else df, self.path, "dynamic")
        except PySparkException as error:
            if error_match := re.search(rf"{_UNREAD_PARTITION_MESSAGE}\S+", str(error)):
                raise ValueError(error_match[0]) from error
            raise

        # Dynamic partition overwrite skips partitions with no output rows, so truncate them here.
        for partition, old_file in pending.items():
            if old_file and not self._was_replaced(partition, old_file):
                empty_df = create_empty_df(self.spark, self.schema).drop(self.column)
                empty_df.write.parquet(self._folder(partition), mode="overwrite")

    def latest_change(self) -> str | None:
        """Return the most recently recorded ``change_id``, if any."""
        return self._latest_note().get("id")

    def recover(self) -> None:
        """Complete the commit of any job that crashed after staging all of its output.

        No files are deleted. Replaced files are moved to the job's staging directory, and files
        loaded after the crash remain in the table.
        """
        for name in folders.list_entries(self.spark, self.path, prefix=_STAGING_PREFIX):
            if folders.exists(self.spark, f"{self.path}/{name}/_SUCCESS"):
                self._publish(job=name.removeprefix(_STAGING_PREFIX))

    def _publish(self, job: str) -> None:
        staging_dir = f"{self.path}/{_STAGING_PREFIX}{job}"
        staged_at = folders.get_modification_time(self.spark, f"{staging_dir}/_SUCCESS")

        def is_superseded(file_path: str) -> bool:
            """Check if another job wrote the file by ``staged_at``. File names contain the job ID."""
            return (
                job not in file_path
                and folders.get_modification_time(self.spark, file_path) <= staged_at
            )

        for partition_dir in folders.list_data_files(self.spark, staging_dir):
            staged_path = f"{staging_dir}/{partition_dir}"
            target_path = f"{self.path}/{partition_dir}"
            if folders.find_any_data_file(self.spark, staged_path):
                self._move_files(
                    target_path,
                    f"{staging_dir}/_replaced/{partition_dir}",
                    only=is_superseded,
                )
                self._move_files(staged_path, target_path)

    def _not_yet_replaced(
        self, partitions: Partitions, change_id: str | None
    ) -> dict[Partition, str | None]:
        """Map each pending partition to one of its pre-rewrite files, or None if it had none."""
        manifest = self._latest_note() if change_id else {}
        if change_id is None or manifest.get("id") != change_id:
            current_files = {
                str(p): folders.find_any_data_file(self.spark, self._folder(p))
                for p in partitions
            }
            manifest = {"id": change_id, "old_files": current_files}
            if change_id:
                folders.write_text(
                    self.spark, f"{self.path}/_latest_change", json.dumps(manifest)
                )
        old_files = {
            partition: manifest["old_files"][str(partition)] for partition in partitions
        }
        return {
            p: name for p, name in old_files.items() if not self._was_replaced(p, name)
        }

    def _was_replaced(self, partition: Partition, old_file: str | None) -> bool:
        partition_dir = self._folder(partition)
        if old_file is None:
            return folders.find_any_data_file(self.spark, partition_dir) is not None
        if folders.exists(self.spark, f"{partition_dir}/{old_file}"):
            return False
        # Spark deletes the old partition before renaming the new one, so a failed rename loses both.
        if not folders.exists(self.spark, partition_dir):
            raise FileNotFoundError(
                f"{partition_dir} was lost while it was being replaced. Restore it."
            )
        return True

    def _latest_note(self) -> dict:
        return json.loads(
            folders.read_text(self.spark, f"{self.path}/_latest_change") or "{}"
        )

    def _folder(self, partition: Partition) -> str:
        return f"{self.path}/{self.column}={_NULL_PARTITION_VALUE if partition is None else partition}"

    def _move_files(
        self, source: str, target: str, only: Callable[[str], bool] = bool
    ) -> None:
        folders.ensure_folder(self.spark, target)
        for name in folders.list_data_files(self.spark, source):
            if only(f"{source}/{name}"):
                folders.move_file(self.spark, f"{source}/{name}", f"{target}/{name}")

    def _write(self, df: DataFrame, path: str, overwrite_mode: str) -> None:
        committer_options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
        writer = df.to(self.schema).write.options(
            partitionOverwriteMode=overwrite_mode, **committer_options
        )
        writer.parquet(path, mode="overwrite", partitionBy=self.column)
