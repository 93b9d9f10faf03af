"""Ingest a flights CSV, build reports, and publish the data as a table, a view and files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallyhouse import schemas
from tallyhouse.flights import delays, storage
from tallyhouse.operators.relational import union_with_label
from tallyhouse.sources import catalog
from tallyhouse.sources.files import read_csv


@dataclass(frozen=True)
class FlightOutputs:
    """The job's reports, table and view. ``files`` holds each output directory, read back."""

    route: DataFrame
    route_in_sql: DataFrame
    classes: DataFrame
    classes_in_sql: DataFrame
    table: DataFrame
    table_columns: DataFrame
    view: DataFrame
    files: dict[str, DataFrame]

    def summary(self) -> DataFrame:
        """Return control totals per output for reconciling a run against its input."""
        totals = [count("*").alias("flights"), F.sum("delay").alias("total_delay")]
        date_count = count("flight_date").alias("dated")
        stage_totals = {
            "route": self.route.agg(*totals),
            "classes": self.classes.groupBy(col("flight_delays").alias("label")).agg(
                *totals
            ),
            "table": self.table.agg(*totals),
            "view": self.view.agg(*totals),
            **{name: df.agg(*totals, date_count) for name, df in self.files.items()},
        }
        return union_with_label("stage", stage_totals).select(
            "stage", "label", "flights", "total_delay", "dated"
        )


def run(
    spark: SparkSession,
    csv_path: str,
    output: str,
    *,
    table: str = "flights",
    view: str = "march_departures",
    year: int = 1970,
    multiline: bool = False,
) -> FlightOutputs:
    """Parse the CSV once into a managed table and derive all other outputs from that table."""
    raw_df = read_csv(spark, csv_path, schemas.FLIGHTS.toDDL(), multiline=multiline)
    flights = catalog.recreate_table(raw_df, table)
    files = storage.convert_formats(flights, output, year)
    files["extract"] = storage.extract_origin(
        spark, f"{output}/parquet", f"{output}/extract"
    )
    return FlightOutputs(
        route=delays.route_delays(flights),
        route_in_sql=delays.route_delays_in_sql(flights),
        classes=delays.delay_classes(flights),
        classes_in_sql=delays.delay_classes_in_sql(flights),
        table=flights,
        table_columns=catalog.describe_columns(spark, table),
        view=storage.create_departures_view(spark, table, view),
        files=files,
    )
