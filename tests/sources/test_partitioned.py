import shutil
from functools import partial

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from tallyhouse import schemas
from tallyhouse.plans.inspection import summarize_plan
from tallyhouse.sources.partitioned import PartitionedTable
from tests.support import assert_rows_equal

SCHEMA = schemas.make_schema(value=schemas.INT, part=schemas.INT)


def add_one(rows):
    return rows.withColumn("value", col("value") + 1)


@pytest.fixture
def table(spark, frame, tmp_path):
    table = PartitionedTable(spark, str(tmp_path / "table"), SCHEMA, "part")
    assert table.read().isEmpty()
    table.create(frame(SCHEMA, [(10, 1), (20, 2), (30, None)]))
    return table


def test_reads_and_writes_only_selected_partitions(spark, table, tmp_path):
    def get_unselected_partition_mtimes():
        return {
            path: path.stat().st_mtime_ns for path in tmp_path.glob("table/part=2/*")
        }

    mtimes_before = get_unselected_partition_mtimes()
    table.rewrite([1, None], add_one)

    assert_rows_equal(spark.read.parquet(table.path), [(11, 1), (20, 2), (31, None)])
    assert get_unselected_partition_mtimes() == mtimes_before
    assert "part" in summarize_plan(table.read([1, None])).scans[0].partition_filters


def test_rewrite_can_empty_partitions(table):
    table.rewrite([1, 2, None], lambda rows: rows.filter("part = 2"))
    assert_rows_equal(table.read(), [(20, 2)])


def test_rewrite_rejects_rows_outside_selected_partitions(table):
    with pytest.raises(ValueError, match="part=2"):
        table.rewrite([1], lambda rows: rows.withColumn("part", lit(2)))
    table.recover()
    assert_rows_equal(table.read(), [(10, 1), (20, 2), (30, None)])


def test_rewrite_is_idempotent_per_change_id(table):
    for change_id in ("first", "first", "second"):
        table.rewrite([1], add_one, change_id)
    assert_rows_equal(table.read([1]), [(12, 1)])


def test_rewrite_leaves_no_orphaned_files(table, tmp_path):
    table.rewrite([1, 2, None], add_one, "change")
    table.append(table.read([1]))
    assert len(list(tmp_path.rglob("*.parquet"))) == len(table.read().inputFiles()) == 4
    assert_rows_equal(table.file_counts().drop("bytes"), [(1, 2), (2, 1), (None, 1)])


def test_create_writes_one_file_per_partition_regardless_of_task_count(spark, table):
    df = spark.range(900, numPartitions=16).selectExpr(
        "int(id) value", "int(id % 9) part"
    )
    table.create(df)
    assert len(table.read().inputFiles()) == 9


def test_rewrite_can_be_retried_after_staging_failure(table):
    def fail_on_last_row(rows):
        return add_one(rows).filter("if(value < 31, true, raise_error('cut'))")

    with pytest.raises(PySparkException, match="cut"):
        table.rewrite([1, None], fail_on_last_row, "change")
    assert_rows_equal(table.read(), [(10, 1), (20, 2), (30, None)])
    table.rewrite([1, None], add_one, "change")
    assert_rows_equal(table.read(), [(11, 1), (20, 2), (31, None)])


def test_retry_does_not_treat_missing_partition_as_committed(
    table, monkeypatch, tmp_path
):
    partition_dir = tmp_path / "table" / "part=1"
    backup_dir = tmp_path / "backup"

    def move_partition_and_fail(self, rows, path, scope):
        partition_dir.rename(backup_dir)
        raise OSError("rename failed")

    with monkeypatch.context() as patched, pytest.raises(
        OSError, match="rename failed"
    ):
        patched.setattr(PartitionedTable, "_write", move_partition_and_fail)
        table.rewrite([1, 2], add_one, "change")
    with pytest.raises(FileNotFoundError, match="part=1 was lost"):
        table.rewrite([1, 2], add_one, "change")

    backup_dir.rename(partition_dir)
    table.rewrite([1, 2], add_one, "change")
    assert_rows_equal(table.read(), [(11, 1), (21, 2), (30, None)])


@pytest.mark.parametrize("steps_done", range(8))
def test_rewrite_can_be_retried_after_crash_during_commit(
    spark, frame, table, monkeypatch, tmp_path, steps_done
):
    """Simulate Spark's commit one file at a time, as on a store without atomic renames."""
    original_write = PartitionedTable._write
    table_dir = tmp_path / "table"

    def crash_during_commit(self, rows, path, scope):
        original_write(self, rows, str(tmp_path / "staged"), "static")
        job_id = next((tmp_path / "staged").rglob("*.parquet")).name[
            len("part-00000-") :
        ][:36]
        staging_dir = (tmp_path / "staged").rename(
            table_dir / f".spark-staging-{job_id}"
        )
        commit_steps = []
        for partition in ("part=1", "part=2"):
            commit_steps += [
                old_file.unlink
                for old_file in (table_dir / partition).glob("*.parquet")
            ]
            staged_files = (staging_dir / partition).glob("*.parquet")
            commit_steps += [
                partial(file.rename, table_dir / partition / file.name)
                for file in staged_files
            ]
        for step in [*commit_steps, partial(shutil.rmtree, staging_dir)][:steps_done]:
            step()
        raise OSError("power cut")

    table.append(table.read([1, 2]))
    with monkeypatch.context() as patched, pytest.raises(OSError, match="power cut"):
        patched.setattr(PartitionedTable, "_write", crash_during_commit)
        table.rewrite([1, 2], add_one, "change")
    table.append(frame(SCHEMA, [(99, 2)]))
    table.rewrite([1, 2], add_one, "change")
    assert_rows_equal(
        spark.read.parquet(table.path), [(11, 1), (21, 2)] * 2 + [(99, 2), (30, None)]
    )

    table.rewrite([1], add_one, "next change")
    table.recover()
    assert_rows_equal(table.read([1]), [(12, 1)] * 2)
