"""Tests for the query plan properties that keep queries efficient on large tables."""

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, row_number

from tallyhouse.plans.inspection import summarize_plan
from tallyhouse.registry import get_named_queries
from tallyhouse.workspace import checkpoint, materialize


@pytest.fixture
def plan_of(spark, sample_dir):
    return lambda name: summarize_plan(
        get_named_queries()[name](spark, str(sample_dir))
    )


@pytest.mark.parametrize(
    ("name", "columns", "pushed"),
    [
        ("candy_totals_for_state", "state color candy_count", "EqualTo(state,CA)"),
        ("trips_by_destination", "to_station_name gender", "EqualTo(gender,Female)"),
        ("fire_calls_by_month", "call_date", "/2018"),
        ("fire_calls_by_neighborhood", "call_date city neighborhood", "call_date"),
        ("iot_low_battery", "battery_level device_name", "LessThan(battery_level,3)"),
        (
            "flight_route_delays",
            "flight_date delay origin destination",
            "EqualTo(origin,SFO)",
        ),
        (
            "flight_route_delays_sql",
            "flight_date delay origin destination",
            "EqualTo(origin,SFO)",
        ),
    ],
)
def test_scan_uses_column_pruning_and_predicate_pushdown(
    plan_of, name, columns, pushed
):
    (scan,) = plan_of(name).scans
    assert scan.columns == tuple(columns.split())
    assert pushed in scan.pushed_filters


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("iot_low_battery", 0),
        ("iot_co2_outliers", 0),
        ("top_k", 0),
        ("iot_sensor_ranges", 1),
        ("fire_calls_distinct", 1),
        ("salary_raises", 1),
        ("fire_call_summary", 2),
        ("trip_top_routes", 2),
    ],
)
def test_plan_has_expected_shuffle_count(plan_of, name, shuffles):
    assert plan_of(name).shuffles == shuffles


def test_detects_nested_loop_join_and_unpartitioned_window(spark):
    joined_df = spark.range(3).join(
        spark.range(3).toDF("other"), col("id") < col("other")
    )
    numbered_df = joined_df.withColumn("n", row_number().over(Window.orderBy("id")))
    assert summarize_plan(numbered_df).hazards == [
        "BroadcastNestedLoopJoin",
        "Window without partitions",
    ]


def test_detects_hazards_upstream_of_checkpoint_and_materialize(spark, hazards):
    numbered_df = spark.range(3).withColumn(
        "n", row_number().over(Window.orderBy("id"))
    )
    materialized_df = checkpoint(numbered_df).union(materialize(numbered_df))
    assert hazards(materialized_df) == ["Window without partitions"] * 2
