"""Compare reads of trip CSV files using one inferred and two explicit schemas.

Invalid values make an inferred column fall back to string, but become null with an explicit schema.
Comparing the three reads reveals schema drift and confirms that no records are dropped.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tallyhouse import schemas
from tallyhouse.operators.aggregates import count_by, compute_total
from tallyhouse.operators.relational import union_with_label
from tallyhouse.sources.files import Schema, infer_csv_schema, read_csv
from tallyhouse.trips.reports import REPORT_GENDER
from tallyhouse.workspace import checkpoint, run_concurrently


@dataclass(frozen=True)
class TripReadResult:
    """The schema, record count and arrival counts from one read of the files."""

    schema: StructType
    records: int
    arrivals: DataFrame


@dataclass(frozen=True)
class TripReadComparison:
    """Results of reading the same files with an inferred schema, a StructType and a DDL string."""

    inferred: TripReadResult
    struct: TripReadResult
    ddl: TripReadResult

    def summary(self) -> DataFrame:
        """Union the arrivals and record count of each read, labeled by schema style."""
        arrivals_by_style = {
            style: result.arrivals.withColumn(
                "total_records", lit(result.records).cast("bigint")
            )
            for style, result in vars(self).items()
        }
        return union_with_label("schema_style", arrivals_by_style)


def run(
    spark: SparkSession, csv_path: str, *, gender: str = REPORT_GENDER
) -> TripReadComparison:
    """Count total records, and trips per destination for ``gender``, using each schema."""

    def count_trips(trips: DataFrame, schema: StructType) -> TripReadResult:
        matches_gender = (col("gender") == gender).alias("chosen")
        # Group by the flag instead of filtering to get the total record count in the same pass.
        counts = checkpoint(
            count_by(trips, matches_gender, "to_station_name", name="trips")
        )
        return TripReadResult(
            schema,
            compute_total(counts, "trips"),
            counts.filter("chosen").drop("chosen"),
        )

    def read_explicit(schema: Schema) -> TripReadResult:
        trips = read_csv(spark, csv_path, schema)
        return count_trips(trips, trips.schema)

    def read_inferred() -> TripReadResult:
        """Read with inferred types, keeping labels as strings so that 007 does not become 7."""
        inferred = infer_csv_schema(spark, csv_path)
        types = {
            name: field.dataType
            for name, field in zip(schemas.BIKE_TRIPS.names, inferred)
        }
        types |= dict.fromkeys(["to_station_name", "gender"], schemas.STRING)
        return count_trips(
            read_csv(spark, csv_path, schemas.make_schema(**types)), inferred
        )

    explicit_readers = (
        partial(read_explicit, s)
        for s in (schemas.BIKE_TRIPS, schemas.BIKE_TRIPS.toDDL())
    )
    return TripReadComparison(
        *run_concurrently(spark, read_inferred, *explicit_readers)
    )
