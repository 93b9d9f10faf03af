"""Publish the flights as a view, in several file formats and as extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, length, spark_partition_id

from tallyhouse.flights.reports import rank_delays
from tallyhouse.functions import parse_yearless_date
from tallyhouse.sources import catalog
from tallyhouse.sources.files import read_parquet, write_json, write_parquet
from tallyhouse.workspace import run_concurrently

HUB_AIRPORT = "ORD"

_DEPARTURES_SQL = """
SELECT * FROM IDENTIFIER({table})
WHERE origin = {origin} AND try_cast(left(flight_date, 4) AS INT) BETWEEN {start} AND {end}
"""


def create_departures_view(
    spark: SparkSession,
    table: str,
    view: str,
    origin: str = HUB_AIRPORT,
    start: int = 301,
    end: int = 315,
) -> DataFrame:
    """Create a view of one airport's departures from ``start`` to ``end`` (MMdd, inclusive)."""
    params = {
        "table": catalog.quote_identifier(table),
        "origin": origin,
        "start": start,
        "end": end,
    }
    return catalog.create_view(spark, view, _DEPARTURES_SQL, **params)


def with_parsed_dates(flights: DataFrame, year: int = 1970) -> DataFrame:
    """Parse ``flight_date`` as a date in ``year``. Unparseable rows are kept with a null date."""
    return flights.withColumn("flight_date", parse_yearless_date("flight_date", year))


def convert_formats(
    flights: DataFrame, output_dir: str, year: int = 1970
) -> dict[str, DataFrame]:
    """Write flights with parsed dates to one subdirectory per format, and read each back."""
    parsed_df = with_parsed_dates(flights, year)
    writers = {
        "json": lambda: write_json(parsed_df, f"{output_dir}/json"),
        "json_lz4": lambda: write_json(
            parsed_df, f"{output_dir}/json_lz4", compression="lz4"
        ),
        "parquet": lambda: write_parquet(parsed_df, f"{output_dir}/parquet"),
    }
    return dict(zip(writers, run_concurrently(flights.sparkSession, *writers.values())))


def extract_origin(
    spark: SparkSession, source_path: str, target_path: str, origin: str = HUB_AIRPORT
) -> DataFrame:
    """Copy one airport's departures from one Parquet directory to another."""
    return write_parquet(
        read_parquet(spark, source_path).filter(col("origin") == origin), target_path
    )


def write_ranking(
    flights: DataFrame, path: str, rows_per_folder: int = 10**9
) -> DataFrame:
    """Write the delay ranking so that lexicographic file order matches ``listing_no`` order.

    Each partition directory is named after the zero-padded first row number of its range. Spark
    pads task numbers in file names to only five digits, so longer ones go in separate directories.
    """
    row_number = col("listing_no")
    partition_id_width = length(format_string("%05d", spark_partition_id()))
    partition_value = format_string(
        "%019d_%02d",
        row_number - (row_number - 1) % rows_per_folder,
        partition_id_width,
    )
    ranked_df = rank_delays(flights).withColumn("listing_from", partition_value)
    sorted_df = ranked_df.sortWithinPartitions("listing_from", row_number)
    writer = sorted_df.write.options(
        partitionOverwriteMode="static", maxRecordsPerFile=0
    )
    writer.parquet(path, mode="overwrite", partitionBy="listing_from")
    return read_parquet(flights.sparkSession, path, sorted_df.schema).drop(
        "listing_from"
    )
