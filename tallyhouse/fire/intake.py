"""Validate a raw batch of calls, load the valid records and quarantine the invalid ones."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tallyhouse import schemas
from tallyhouse.functions import classify, parse_date
from tallyhouse.sources import catalog
from tallyhouse.sources.files import write_parquet
from tallyhouse.sources.lines import is_blank, is_header, parse_csv_lines
from tallyhouse.workspace import materialize, run_concurrently

REJECTION_REASONS = ["bad_shape", "bad_value", "bad_date"]


@dataclass(frozen=True)
class IngestionResult:
    """The persisted accepted and quarantined rows, with line counts per file and verdict."""

    accepted: DataFrame
    quarantined: DataFrame
    verdicts: DataFrame


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add the parsed ``record`` and the first matching rule's ``verdict`` to each raw line."""
    rules = [
        (is_header(), "header"),
        (is_blank(), "blank"),
        (col("bad_shape"), "bad_shape"),
        (col("bad_value"), "bad_value"),
        (parse_date("record.call_date").isNull(), "bad_date"),
    ]
    parsed = parse_csv_lines(lines, schemas.FIRE_CALLS)
    return parsed.select(
        *lines.columns, "record", classify(rules, "ok").alias("verdict")
    )


def ingest_batch(lines: DataFrame, table: str, output_dir: str) -> IngestionResult:
    """Overwrite ``table`` with the valid records and the quarantine with the rejected lines.

    Both are written under ``output_dir``. ``verdicts`` holds line counts per file and verdict.
    """
    is_valid = col("verdict") == "ok"
    is_rejected = col("verdict").isin(REJECTION_REASONS)
    validated = materialize(
        validate_lines(lines).withColumn("line", when(is_rejected, col("line")))
    )
    records = validated.filter(is_valid).select("record.*")
    rejected_lines = validated.filter(is_rejected).select(
        "file_name", "line_no", "verdict", "line"
    )
    accepted, quarantined = run_concurrently(
        lines.sparkSession,
        lambda: catalog.save_table(
            records, table, path=f"{output_dir}/accepted", mode="overwrite"
        ),
        lambda: write_parquet(rejected_lines, f"{output_dir}/quarantine"),
    )
    verdict_counts = validated.groupBy("file_name", "verdict").agg(
        count("*").alias("line_count"), F.min("line_no").alias("first_line_no")
    )
    return IngestionResult(accepted, quarantined, verdict_counts)
