"""Batch job that aggregates candy counts from CSV, for all states and for a selected state."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.candy.reports import HOME_STATE, aggregate_totals
from tallyhouse.operators.relational import union_with_label
from tallyhouse.schemas import BIGINT, STRING, make_schema
from tallyhouse.sources.files import infer_csv_schema, read_csv
from tallyhouse.workspace import checkpoint

# Override schema inference so that numeric-looking labels such as 06 keep their leading zeros,
# and a single malformed count does not make the whole column a string.
_REQUIRED_TYPES = {"state": STRING, "color": STRING, "candy_count": BIGINT}


@dataclass(frozen=True)
class CandyReports:
    """The all-states and single-state reports, sorted by total descending, with group counts."""

    all_states: DataFrame
    all_groups: int
    one_state: DataFrame
    state_groups: int

    def summary(self) -> DataFrame:
        """Union both reports into one labelled DataFrame."""
        report_dfs = {
            "all": self.all_states.withColumn("group_count", lit(self.all_groups)),
            "state": self.one_state.withColumn("group_count", lit(self.state_groups)),
        }
        return union_with_label("report", report_dfs).withColumn(
            "group_count", col("group_count").cast("bigint")
        )


def run(
    spark: SparkSession,
    csv_path: str,
    *,
    state: str = HOME_STATE,
    multiline: bool = False
) -> CandyReports:
    """Read CSV with schema inference and build both reports from a single aggregation.

    The header must include ``state``, ``color`` and ``candy_count`` or ``count`` (case-insensitive).
    """
    column_types = {}
    for field in infer_csv_schema(spark, csv_path, multiline=multiline):
        name = "candy_count" if field.name.lower() == "count" else field.name.lower()
        column_types[name] = _REQUIRED_TYPES.get(name, field.dataType)
    counts_df = read_csv(
        spark, csv_path, make_schema(**column_types), multiline=multiline
    )

    all_states_df = checkpoint(aggregate_totals(counts_df))
    state_df = all_states_df.filter(col("state") == state)
    return CandyReports(
        all_states_df, all_states_df.count(), state_df, state_df.count()
    )
