import json
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from tallyhouse import schemas
from tallyhouse.devices import archive, battery, job, reports, sites
from tallyhouse.sources.files import load_table
from tallyhouse.sources.records import MissingFieldsError
from tests.support import assert_rows_equal, collect_rows, write_lines

DAY_MS = 86_400_000


def test_job_sorts_reports_and_supports_custom_time_field(spark, tmp_path):
    null_record = dict.fromkeys([*schemas.IOT_DEVICES.names[:-1], "timestamp"])
    readings = [
        {
            "cn": "a",
            "c02_level": 5,
            "temp": 30,
            "battery_level": 2,
            "device_name": "probe",
        },
        {"cn": "b", "c02_level": 9, "temp": 40, "battery_level": 3},
        {"cn": "c"},
    ]
    path = write_lines(
        tmp_path / "in.json", [json.dumps(null_record | fields) for fields in readings]
    )
    with pytest.raises(MissingFieldsError, match="timestamp_ms"):
        job.run(spark, path)

    result = job.run(spark, path, time_field="timestamp")

    assert collect_rows(result.low_battery) == [("probe", 2)]
    assert collect_rows(result.co2) == [("b", 9), ("a", 5), ("c", None)]
    assert [row.cn for row in result.averages.collect()] == ["c", "a", "b"]


def test_low_battery_episode_spans_gaps_until_healthy_reading(frame):
    readings = [
        (0, 2),
        (0, 9),
        (DAY_MS, 1),
        (DAY_MS + 1, None),
        (9 * DAY_MS, 3),
        (9 * DAY_MS + 1, 0),
    ]
    schema = "timestamp_ms bigint, battery_level bigint"
    episodes_df = battery.find_low_battery_episodes(
        frame(schema, readings).withColumn("device_id", lit(1))
    )
    assert_rows_equal(
        episodes_df,
        [
            (1, 0, DAY_MS, 2, 1, 9 * DAY_MS),
            (1, 9 * DAY_MS + 1, 9 * DAY_MS + 1, 1, 0, None),
        ],
    )


def test_device_estimates_are_within_tolerance_and_deduplicate_across_countries(spark):
    device_id = col("id") % 200_000
    readings_df = spark.range(300_000).select(
        when(col("id") < 200_000, "a").when(col("id") < 299_990, "b").alias("cn"),
        device_id.alias("device_id"),
        when(device_id < 50_000, 0).otherwise(9).alias("battery_level"),
    )
    estimates = {
        row[:2]: row[2:]
        for row in collect_rows(reports.estimate_devices_per_country(readings_df))
    }
    assert estimates == {
        (True, None): pytest.approx((300_000, 200_000, 50_000), rel=0.03),
        (False, "a"): pytest.approx((200_000, 200_000, 50_000), rel=0.03),
        (False, "b"): pytest.approx((99_990, 99_990, 50_000), rel=0.03),
        (False, None): (10, 10, 0),
    }


def test_clustering_converges_with_low_inertia(spark, sample_dir):
    readings_df = load_table(spark, str(sample_dir), "iot_devices")
    clustered = np.array(collect_rows(sites.cluster_sensor_readings(readings_df)))
    points, weights, labels = clustered[:, :3], clustered[:, 3], clustered[:, 4]
    points = points - np.average(points, axis=0, weights=weights)
    points /= np.sqrt(np.average(points**2, axis=0, weights=weights))
    centroids = [
        np.average(points[labels == label], 0, weights[labels == label])
        for label in range(4)
    ]
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)

    assert (
        np.average(squared_distances.argmin(axis=1) == labels, weights=weights) >= 0.999
    )
    assert np.average(squared_distances.min(axis=1), weights=weights) < 0.2 * len(
        sites.CLIMATE_COLUMNS
    )


@pytest.mark.parametrize(
    "levels", [[5], [1, 2], [1, 2, 3, 1_000_000], [1, 2, 3, 4, 5, 1_000_000]]
)
def test_clusters_are_non_empty_even_with_extreme_outlier(frame, levels):
    readings_df = frame(
        "temp int, humidity int, c02_level int", [(20, 50, level) for level in levels]
    )
    labels = {
        row.cluster for row in sites.cluster_sensor_readings(readings_df).collect()
    }
    assert labels == set(range(min(4, len(levels))))


def test_reporting_gaps_exceed_one_day_and_ignore_clock_resets(frame):
    start = 17_000 * DAY_MS
    timestamps = [0, 5000, None, start, start, start + DAY_MS, start + 2 * DAY_MS + 1]
    readings = [
        *((1, ts) for ts in timestamps),
        (2, 0),
        (2, start),
        (None, start + 9 * DAY_MS),
    ]
    gaps_df = reports.find_reporting_gaps(
        frame("device_id bigint, timestamp_ms bigint", readings)
    )
    assert_rows_equal(gaps_df, [(1, start + DAY_MS, start + 2 * DAY_MS + 1)])


def test_compaction_rewrites_only_fragmented_partitions(spark, frame, tmp_path):
    path = str(tmp_path)
    batches = [[0, DAY_MS, -1], [DAY_MS - 1, None], [0, 2**62]]
    for timestamps in batches:
        rows = [
            {"timestamp_ms": ts, "device_id": 7, "c02_level": 2} for ts in timestamps
        ]
        archive.load(frame(schemas.IOT_DEVICES, rows), path)
    compact_partition_files = set(tmp_path.glob("reading_day=1970-01-02/*"))
    rows_before = collect_rows(spark.read.parquet(path))

    for files_before in (3, 1):
        fragmented_stats = [
            (day, 3, 1, 6, files_before, 1) for day in (date(1970, 1, 1), None)
        ]
        assert_rows_equal(
            archive.compact(spark, path),
            [*fragmented_stats, (date(1970, 1, 2), 1, 1, 2, 1, 1)],
        )
        assert_rows_equal(spark.read.parquet(path), rows_before)
    assert set(tmp_path.glob("reading_day=1970-01-02/*")) == compact_partition_files


def test_compaction_splits_large_partition_of_identical_rows(spark, frame, tmp_path):
    for _ in range(6):
        archive.load(
            frame(schemas.IOT_DEVICES, [{"timestamp_ms": 0}] * 100), str(tmp_path)
        )
    total_bytes = sum(path.stat().st_size for path in tmp_path.rglob("*.parquet"))
    stats_df = archive.compact(spark, str(tmp_path), target_bytes=total_bytes // 3 + 1)
    assert_rows_equal(
        stats_df.select("readings", "files_before", "files_after"), [(600, 6, 3)]
    )
    with pytest.raises(FileNotFoundError):
        archive.compact(spark, str(tmp_path / "absent"))
