"""Load a CSV batch of calls into Parquet and a table, and build the standard reports."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tallyhouse import schemas
from tallyhouse.fire import response, volumes
from tallyhouse.fire.calendar import REPORT_YEAR
from tallyhouse.operators.relational import union_with_label
from tallyhouse.sources.files import read_csv, write_parquet


@dataclass(frozen=True)
class FireReports:
    """The schema read back from Parquet and the reports by name, each in its own sort order."""

    stored_schema: StructType
    answers: dict[str, DataFrame]

    def summary(self) -> DataFrame:
        """Union all reports into one DataFrame, identifying each group by a string ``label``."""
        column_mapping = {"response_time": "mean_delay", "number_of_calls": "calls"}
        reports = {
            name: report.withColumnsRenamed(column_mapping).withColumn(
                "label", col(report.columns[0]).cast("string")
            )
            for name, report in self.answers.items()
        }
        combined = union_with_label("question", reports)
        return combined.select("question", "label", "zipcode", "calls", "mean_delay")


def run(
    spark: SparkSession,
    csv_path: str,
    parquet_path: str,
    *,
    table: str = "fire_calls",
    year: int = REPORT_YEAR,
    city: str = volumes.REPORT_CITY,
    multiline: bool = False,
) -> FireReports:
    """Convert the CSV to Parquet once, then build the reports from it to allow column pruning."""
    raw_calls = read_csv(spark, csv_path, schemas.FIRE_CALLS, multiline=multiline)
    calls = write_parquet(raw_calls, parquet_path)
    reports = {
        **build_yearly_reports(calls, year, city),
        "zips": volumes.count_by_neighborhood_zip(calls),
        "busiest": volumes.get_top_neighborhoods(calls, table),
    }
    return FireReports(calls.schema, reports)


def build_yearly_reports(
    calls: DataFrame, year: int, city: str
) -> dict[str, DataFrame]:
    """Build the call type, month, week, city neighborhood and response time reports for a year."""
    return {
        "types": volumes.count_by_type(calls, year),
        "months": volumes.count_by_month(calls, year),
        "weeks": volumes.count_by_week(calls, year),
        "city": volumes.count_by_neighborhood(calls, year, city),
        "response": response.compute_mean_response_times(calls, year),
    }
