"""Parquet archive of calls, partitioned by year and updated at the partition level.

Updates are idempotent and safe to retry after a crash. Calls with an unparseable date are stored
in the null partition.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructField, StructType

from tallyhouse import schemas
from tallyhouse.fire.calendar import REPORT_YEAR, call_year, count_calls_per_day
from tallyhouse.operators.aggregates import last_per_key
from tallyhouse.operators.joins import join_nullable_key
from tallyhouse.sources.files import write_parquet
from tallyhouse.sources.lines import is_blank, is_header, parse_csv_lines
from tallyhouse.sources.partitioned import PartitionedTable
from tallyhouse.workspace import checkpoint, materialize, run_concurrently

_SCHEMA = StructType([*schemas.FIRE_CALLS, StructField("call_year", schemas.INT)])
_ARRIVAL_ORDER_COLUMNS = ["file_name", "line_no"]


def open_archive(spark: SparkSession, path: str) -> PartitionedTable:
    """Open the archive at ``path``. It is empty until the first write."""
    return PartitionedTable(spark, path, _SCHEMA, "call_year")


def create_archive(calls: DataFrame, path: str) -> PartitionedTable:
    """Write the calls to the archive at ``path``, overwriting any existing data."""
    archive = open_archive(calls.sparkSession, path)
    archive.create(calls.withColumn("call_year", call_year()))
    return archive


def deduplicate_year(archive: PartitionedTable, year: int = REPORT_YEAR) -> None:
    """Remove duplicate rows from one year's partition, leaving other partitions untouched."""
    archive.rewrite([year], lambda df: df.distinct())


def summarize_by_year(archive: PartitionedTable) -> DataFrame:
    """Return the row count, first date and last date for each year."""
    daily_counts = count_calls_per_day(archive.read(), "call_year")
    return daily_counts.groupBy("call_year").agg(
        F.sum("calls").alias("calls"),
        F.min("call_day").alias("first_date"),
        F.max("call_day").alias("last_date"),
    )


def upsert_batch(
    archive: PartitionedTable, lines: DataFrame, quarantine_path: str
) -> DataFrame:
    """Parse raw CSV lines, upsert them by ``row_id`` and return each ID's ``outcome``."""
    return upsert_records(archive, get_latest_records(lines, quarantine_path))


def upsert_records(archive: PartitionedTable, incoming: DataFrame) -> DataFrame:
    """Upsert records, replacing all existing rows with the same ID, and return the outcomes.

    Only partitions with matched rows are rewritten, by the same tasks that read them. Insert-only
    partitions have new files appended.
    """
    archive.recover()
    incoming_ids = incoming.select("row_id")
    existing_keys = archive.read().select("row_id", "call_year")
    matched_keys, incoming_years = run_concurrently(
        archive.spark,
        lambda: checkpoint(
            existing_keys.join(incoming_ids, "row_id", "left_semi").distinct()
        ),
        lambda: archive.partitions_of(incoming),
    )
    matched_years = archive.partitions_of(matched_keys)

    def merge_incoming(existing: DataFrame) -> DataFrame:
        unchanged = join_nullable_key(
            existing, matched_keys.select("row_id"), "row_id", "left_anti"
        )
        return unchanged.unionByName(
            archive.balanced(incoming.filter(archive.lies_in(matched_years)))
        )

    archive.rewrite(matched_years, merge_incoming, balance=False)
    if incoming_years - matched_years:
        archive.append(incoming.filter(archive.lies_in(incoming_years - matched_years)))

    updated_ids = matched_keys.select(
        "row_id", lit("updated").alias("outcome")
    ).distinct()
    return incoming_ids.join(updated_ids, "row_id", "left").fillna(
        {"outcome": "inserted"}
    )


def with_merge_outcomes(archive: PartitionedTable, outcomes: DataFrame) -> DataFrame:
    """Return all archived rows with their merge outcome: ``updated``, ``inserted`` or ``kept``."""
    return join_nullable_key(archive.read(), outcomes, "row_id", "left").fillna(
        {"outcome": "kept"}
    )


def get_latest_records(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Materialize and return the latest valid record per row ID, parsing the lines only once.

    Records missing a row ID or call number are written to ``quarantine_path`` with their raw text.
    """
    parsed = parse_csv_lines(
        lines.filter(~is_header() & ~is_blank()), schemas.FIRE_CALLS
    )
    is_valid = col("row_id").isNotNull() & col("call_number").isNotNull()
    records = parsed.select(*lines.columns, "record.*")
    records = materialize(records.withColumn("line", when(~is_valid, col("line"))))
    latest = last_per_key(
        records.filter(is_valid).drop("line"), ["row_id"], _ARRIVAL_ORDER_COLUMNS
    ).drop(*_ARRIVAL_ORDER_COLUMNS)
    materialized, _ = run_concurrently(
        lines.sparkSession,
        lambda: materialize(latest.withColumn("call_year", call_year())),
        lambda: write_parquet(records.filter(~is_valid), quarantine_path),
    )
    return materialized
