"""Cluster batch jobs for flight data in an object store.

Raw CSV is curated into Parquet partitioned by month. The curated data is then exported for
downstream systems and aggregated into a monthly report. Nothing is staged on local disk or in
the catalog.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, stddev_pop, zeroifnull

from tallyhouse import schemas
from tallyhouse.flights.reports import LEAP_YEAR
from tallyhouse.functions import parse_yearless_date
from tallyhouse.operators.relational import union_with_label
from tallyhouse.sources.files import read_csv, write_json, write_parquet
from tallyhouse.sources.object_store import Bucket
from tallyhouse.workspace import run_concurrently


@dataclass(frozen=True)
class LakeOutputs:
    """The three output datasets, read back from storage."""

    curated: DataFrame
    export: DataFrame
    monthly: DataFrame

    def summary(self) -> DataFrame:
        """Return control totals per dataset. The totals match if no flights were lost."""
        flight_aggs = [count("*").alias("flights"), F.sum("delay").alias("total_delay")]
        monthly_aggs = [
            zeroifnull(F.sum("flights")).alias("flights"),
            F.sum("total_delay").alias("total_delay"),
        ]
        dataset_totals = {
            "curated": self.curated.agg(*flight_aggs),
            "export": self.export.agg(*flight_aggs),
            "monthly": self.monthly.agg(*monthly_aggs),
        }
        return union_with_label("dataset", dataset_totals)


def run(
    spark: SparkSession,
    csv_path: str,
    output: str,
    *,
    bucket: Bucket | None = None,
    multiline: bool = False,
) -> LakeOutputs:
    """Run the three jobs. Paths are object keys if ``bucket`` is given, otherwise URIs."""
    if bucket is not None:
        bucket.attach(spark)
        csv_path, output = bucket.uri(csv_path), bucket.uri(output)

    raw_df = read_csv(spark, csv_path, schemas.FLIGHTS, multiline=multiline)
    month = F.month(parse_yearless_date("flight_date", LEAP_YEAR))
    curated_df = write_parquet(
        raw_df.withColumn("flight_month", month),
        f"{output}/curated",
        partition_by=["flight_month"],
    )
    monthly_stats = curated_df.groupBy("origin", "flight_month").agg(
        count("*").alias("flights"),
        F.sum("delay").alias("total_delay"),
        avg("delay").alias("mean_delay"),
        stddev_pop("delay").alias("delay_deviation"),
    )
    export_df, monthly_df = run_concurrently(
        spark,
        lambda: write_json(curated_df, f"{output}/export", compression="lz4"),
        lambda: write_parquet(monthly_stats, f"{output}/monthly"),
    )
    return LakeOutputs(curated_df, export_df, monthly_df)
