"""Batch job that builds device health reports from JSON readings."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct
from pyspark.sql.types import StructType

from tallyhouse import schemas
from tallyhouse.devices import battery, reports
from tallyhouse.operators.relational import union_with_label
from tallyhouse.sources.records import read_records
from tallyhouse.workspace import materialize

_REPORT_COLUMNS = [
    "device_name",
    "cn",
    "battery_level",
    "c02_level",
    "temp",
    "humidity",
]


@dataclass(frozen=True)
class DeviceHealthReports:
    """The four device health reports and the schema used to parse the input."""

    schema: StructType
    low_battery: DataFrame
    co2: DataFrame
    ranges: DataFrame
    averages: DataFrame

    def summary(self) -> DataFrame:
        """Union all four reports in long format: ``report``, ``label``, ``measure``, ``amount``."""
        device_stats_df = self.low_battery.groupBy("device_name").agg(
            count("*").alias("readings"),
            F.min("battery_level").alias("min_battery_level"),
        )
        report_dfs = {
            "low_battery": device_stats_df,
            "co2": self.co2,
            "ranges": self.ranges.select(lit(None).cast("string").alias("label"), "*"),
            "averages": self.averages,
        }
        return union_with_label(
            "report", {name: _unpivot_metrics(df) for name, df in report_dfs.items()}
        )


def run(
    spark: SparkSession,
    json_path: str,
    *,
    below: int = battery.LOW_BATTERY_THRESHOLD,
    time_field: str = "timestamp_ms",
) -> DeviceHealthReports:
    """Parse the JSON lines once with the device schema and build all four reports.

    ``time_field`` is the name of the timestamp field in the source files.
    """
    column_types = {field.name: field.dataType for field in schemas.IOT_DEVICES}
    column_types[time_field] = column_types.pop("timestamp_ms")
    schema = schemas.make_schema(**column_types)
    readings_df = materialize(
        read_records(spark, json_path, schema).select(_REPORT_COLUMNS)
    )
    return DeviceHealthReports(
        schema=schema,
        low_battery=battery.filter_low_readings(readings_df, below),
        co2=reports.sum_co2_by_country(readings_df),
        ranges=reports.compute_sensor_ranges(readings_df),
        averages=reports.compute_country_averages(readings_df),
    )


def _unpivot_metrics(report: DataFrame) -> DataFrame:
    label_column, *metric_columns = report.columns
    metric_structs = [
        struct(lit(name).alias("measure"), col(name).cast("double").alias("amount"))
        for name in metric_columns
    ]
    return report.select(
        col(label_column).alias("label"), inline(array(*metric_structs))
    )
