"""Compare the sliced operators with plain Python, using slices narrower and wider than the data."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.operators import sequences
from tallyhouse.operators.sequences import (
    merge_runs,
    merge_intervals,
    with_previous_value,
)
from tests.support import assert_rows_equal, get_max_partition_size


@pytest.fixture(scope="module")
def events():
    """Return sorted (key, time, value) rows, unique on (key, time) and skewed toward one key."""
    rng = random.Random(1)
    event_keys = {
        (rng.choice([0, 0, 0, 1, 2]), rng.randrange(-100, 200)) for _ in range(400)
    }
    return [
        (*event_key, rng.choice([None, 1, 2, 3, 8])) for event_key in sorted(event_keys)
    ]


def test_splits_skewed_key_with_identical_timestamps(
    spark, monkeypatch, many_partitions
):
    monkeypatch.setattr(sequences, "_SLICE_BITS", 5)
    df = spark.range(4000).select(lit(1).alias("key"), lit(0).alias("time"), "id")
    result_df = with_previous_value(df, ["key"], ["time", "id"], "id", "before")
    assert result_df.filter("before = id - 1").count() == 3999
    assert get_max_partition_size(result_df.dropna()) < 1000


@pytest.mark.parametrize("slice_bits", [0, 3, 15])
def test_with_previous_value(frame, events, monkeypatch, many_partitions, slice_bits):
    monkeypatch.setattr(sequences, "_SLICE_BITS", slice_bits)
    df = frame("key int, time bigint, value int", events[::-1])
    result_df = with_previous_value(df, ["key"], ["time"], "value", "before")
    pairs = zip([(None, None, None), *events], events)
    assert_rows_equal(
        result_df,
        [(*row, prev[2] if prev[0] == row[0] else None) for prev, row in pairs],
    )


@pytest.mark.parametrize("slice_bits", [0, 3, 15])
def test_with_preceding_max(frame, events, monkeypatch, many_partitions, slice_bits):
    monkeypatch.setattr(sequences, "_SLICE_BITS", slice_bits)
    rows = [(key, time, time + 9 * (value or 0)) for key, time, value in events]
    df = frame("key int, time bigint, value int", rows[::-1])
    result_df = sequences.with_preceding_max(df, ["key"], ["time"], "value", "most")
    preceding = (
        [value for key, _, value in rows[:i] if key == row[0]]
        for i, row in enumerate(rows)
    )
    assert_rows_equal(
        result_df,
        [(*row, max(values, default=None)) for row, values in zip(rows, preceding)],
    )


@pytest.mark.parametrize("width", [1, 7, 10_000])
def test_merge_runs(frame, events, width):
    rows = [row for row in events if row[2] is not None] + [(3, 0, 1), (3, 50, 2)]
    runs = [list(run) for _, run in groupby(rows, lambda row: (row[0], row[2] < 5))]
    expected = [
        (
            run[0][0],
            sum(row[2] for row in run),
            next_run[0][1] if next_run[0][0] == run[0][0] else None,
        )
        for run, next_run in zip(runs, [*runs[1:], [(None, None)]])
        if run[0][2] < 5
    ]
    df = frame("key int, time bigint, value int", rows)
    condition = col("value") < 5
    aggregations = {"value": F.sum}
    result_df = merge_runs(
        df, ["key"], "time", condition, aggregations, slice_width=width, ended_at="end"
    )
    assert_rows_equal(result_df, expected)


@pytest.mark.parametrize("gap", [0, 1, 5])
def test_merge_intervals(frame, events, gap):
    intervals = [
        (key, time * 3, time * 3 + (value or 0), 1) for key, time, value in events
    ]
    expected = []
    for key, start, end, _ in intervals:
        if expected and expected[-1][0] == key and start - expected[-1][2] <= gap:
            expected[-1][2:] = max(expected[-1][2], end), expected[-1][3] + 1
        else:
            expected.append([key, start, end, 1])
    df = frame("key int, start bigint, end bigint, size bigint", intervals)
    assert_rows_equal(
        merge_intervals(df, ["key"], "start", "end", gap, {"size": F.sum}), expected
    )
