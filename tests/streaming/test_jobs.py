"""Tests for streaming jobs with late data, restarts and crashes. All input is synthetic."""

import os
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import date
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse import schemas
from tallyhouse.candy.streams import maintain_totals
from tallyhouse.devices.streams import (
    maintain_alerts,
    maintain_hourly_co2,
    maintain_status,
)
from tallyhouse.fire.streams import maintain_daily_counts
from tallyhouse.streaming.feeds import Feed
from tallyhouse.trips.streams import ingest
from tests.support import make_arrow_table, assert_rows_equal, write_lines

HOUR_MS = 3_600_000


@pytest.fixture
def feed(tmp_path):
    (tmp_path / "landing").mkdir()
    return Feed(
        f"{tmp_path}/landing", f"{tmp_path}/out", files_per_batch=1, state_partitions=2
    )


@pytest.fixture
def land(tmp_path):
    """Write one Parquet file to the landing directory, with nulls for unspecified columns."""
    file_ids = count()

    def write_file(schema, columns, *rows):
        table = make_arrow_table(
            schema, [dict(zip(columns.split(), row)) for row in rows]
        )
        pq.write_table(table, tmp_path / "arriving")
        (tmp_path / "arriving").rename(
            tmp_path / "landing" / f"{next(file_ids)}.parquet"
        )

    return write_file


@pytest.fixture
def crash(spark, monkeypatch):
    """Run a job that fails after writing a batch but before Spark commits it to the checkpoint."""
    original_run = Feed.run

    def run_with_failure(self, stream, store_batch):
        def store_and_fail(batch_df, batch_id):
            store_batch(batch_df, batch_id)
            raise OSError("power cut")

        original_run(self, stream, store_and_fail)

    def run_job(job, feed):
        with monkeypatch.context() as patched:
            patched.setattr(Feed, "run", run_with_failure)
            with pytest.raises(StreamingQueryException, match="power cut"):
                job(spark, feed)

    return run_job


def test_candy_totals_are_idempotent_on_batch_replay(spark, feed, land, crash):
    input_spec = (schemas.CANDY_COUNTS, "state color candy_count")
    land(*input_spec, ("CA", "Red", 2**31 - 1), (None, "Red", None))
    assert_rows_equal(
        maintain_totals(spark, feed),
        [("CA", "Red", 1, 2**31 - 1), (None, "Red", 1, None)],
    )

    land(*input_spec, ("CA", "Red", 2), ("CA", "Red", None), (None, "Red", None))
    crash(maintain_totals, feed)
    for _ in range(2):
        totals_df = maintain_totals(spark, feed)
        assert_rows_equal(
            totals_df, [("CA", "Red", 3, 2**31 + 1), (None, "Red", 2, None)]
        )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_processes_new_file_with_old_modification_time(spark, feed, land, tmp_path):
    land(schemas.CANDY_COUNTS, "candy_count", (1,))
    maintain_totals(spark, feed)
    land(schemas.CANDY_COUNTS, "candy_count", (2,))
    os.utime(tmp_path / "landing" / "1.parquet", (0, 0))
    assert_rows_equal(maintain_totals(spark, feed), [(None, None, 2, 3)])


def test_polling_job_processes_new_files_until_stopped(spark, feed, land):
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            maintain_totals, spark, replace(feed, poll_every="100 milliseconds")
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            for candy_count in (1, 2):
                land(schemas.CANDY_COUNTS, "candy_count", (candy_count,))
                query.processAllAvailable()
        finally:
            query.stop()
    assert_rows_equal(future.result(), [(None, None, 2, 3)])


def test_late_reading_updates_hourly_aggregate_without_rewriting_other_weeks(
    spark, feed, land
):
    input_spec = (schemas.IOT_DEVICES, "cn timestamp_ms c02_level")
    land(
        *input_spec,
        ("a", 5, 10),
        ("a", 1000 * HOUR_MS, 1),
        ("a", -1, 7),
        ("a", None, 9),
    )
    files_before = set(maintain_hourly_co2(spark, feed).inputFiles())

    land(*input_spec, ("a", HOUR_MS - 1, 30), ("a", 6, None))
    hourly_df = maintain_hourly_co2(spark, feed)

    assert_rows_equal(
        hourly_df,
        [("a", -HOUR_MS, 1, 7, 7), ("a", 0, 2, 40, 30), ("a", 1000 * HOUR_MS, 1, 1, 1)],
    )
    assert len(files_before - set(hourly_df.inputFiles())) == 1


def test_status_keeps_latest_reading_per_device(spark, feed, land):
    input_spec = (schemas.IOT_DEVICES, "device_id timestamp_ms battery_level temp")
    land(
        *input_spec,
        (1, 100, 9, 20),
        (2, 100, None, 1),
        (3, 100, 0, 5),
        (None, 100, 0, 0),
    )
    land(
        *input_spec,
        (1, 50, 0, 0),
        (2, 100, 2, None),
        (2, 100, 2, 30),
        (3, 101, None, None),
    )
    status_df = maintain_status(spark, feed).drop("c02_level", "humidity")
    expected = [
        (1, 100, 9, 20, False),
        (2, 100, 2, 30, True),
        (3, 101, None, None, False),
    ]
    assert_rows_equal(status_df, expected)


def test_status_is_readable_as_parquet_after_each_batch_and_crash(
    spark, feed, land, crash
):
    def read_status():
        return spark.read.parquet(feed.table_path)

    input_spec = (schemas.IOT_DEVICES, "device_id timestamp_ms")
    land(*input_spec, *((device_id, 1) for device_id in range(100)))
    files_before = set(maintain_status(spark, feed).inputFiles())
    assert read_status().count() == 100

    land(*input_spec, (7, 2))
    crash(maintain_status, replace(feed, table_buckets=3))
    for _ in range(2):
        expected = [(device_id, 1 + (device_id == 7)) for device_id in range(100)]
        assert_rows_equal(read_status().select("device_id", "timestamp_ms"), expected)
        maintain_status(spark, feed)
    assert (len(files_before), len(files_before - set(read_status().inputFiles()))) == (
        feed.table_buckets,
        1,
    )


def test_restart_fails_when_checkpoint_is_missing(spark, feed, land, tmp_path):
    for candy_count in (1, 2):
        land(schemas.CANDY_COUNTS, "candy_count", (candy_count,))
    maintain_totals(spark, feed)
    shutil.copytree(feed.table_path, tmp_path / "restored" / "table")
    with pytest.raises(StreamingQueryException, match="checkpoint lost"):
        maintain_totals(spark, replace(feed, output=f"{tmp_path}/restored"))


def test_late_reading_merges_adjacent_alerts(spark, feed, land, crash):
    input_spec = (schemas.IOT_DEVICES, "device_id timestamp_ms battery_level")
    after_gap_ms = HOUR_MS + HOUR_MS // 2 + 1
    land(
        *input_spec,
        (1, 0, 2),
        (1, 0, 2),
        (1, HOUR_MS, 1),
        (1, after_gap_ms, 0),
        (1, HOUR_MS + 5, 3),
    )
    assert maintain_alerts(spark, feed).count() == 3

    land(*input_spec, (1, HOUR_MS // 2, 2))
    crash(maintain_alerts, feed)
    for alerts_df in (
        maintain_alerts(spark, feed),
        spark.read.parquet(feed.table_path),
    ):
        assert_rows_equal(
            alerts_df.drop("bucket"),
            [(1, 0, HOUR_MS, 4, 1), (1, after_gap_ms, after_gap_ms, 1, 0)],
        )


def test_daily_counts_deduplicate_calls_across_batches(spark, feed, land, crash):
    input_spec = (schemas.FIRE_CALLS, "call_number call_date neighborhood")
    land(
        *input_spec,
        (1, "01/02/2012", None),
        (1, "01/02/2012", None),
        (2, "06/30/2019", "Hill"),
    )
    maintain_daily_counts(spark, feed)
    land(
        *input_spec,
        (1, "01/02/2012", None),
        (3, "01/02/2012", None),
        (4, "1/2/2012", None),
    )
    crash(maintain_daily_counts, feed)
    land(*input_spec, (3, "01/02/2012", None), (None, "01/02/2012", None))

    counts_df = maintain_daily_counts(spark, feed)

    assert_rows_equal(
        counts_df, [(date(2012, 1, 2), None, 2), (date(2019, 6, 30), "Hill", 1)]
    )


def test_ingest_deduplicates_trips(spark, feed, crash, tmp_path):
    feed = replace(feed, file_format="csv")
    write_lines(
        tmp_path / "landing" / "a.csv", ["header", "1,early", "1,early", "", "n/a"]
    )
    ingest(spark, feed)
    write_lines(
        tmp_path / "landing" / "b.csv", ["header", '+1,"early"', "1,late", ",,,"]
    )
    crash(ingest, feed)
    write_lines(tmp_path / "landing" / "c.csv", ["header", "1,late"])

    stored_df = ingest(spark, feed)

    assert stored_df.columns == schemas.BIKE_TRIPS.names
    assert_rows_equal(
        stored_df.select("trip_id", "starttime"),
        [(1, "early"), (1, "late"), (None, None)],
    )
