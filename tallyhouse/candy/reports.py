"""Candy count totals and shares by state and colour."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, rank, try_divide

from tallyhouse.operators.aggregates import sum_by
from tallyhouse.operators.ordering import sort

HOME_STATE = "CA"


def aggregate_totals(counts: DataFrame, state: str | None = None) -> DataFrame:
    """Sum counts by state and colour, sorted descending and optionally filtered to one state."""
    filtered_df = counts if state is None else counts.filter(col("state") == state)
    return sort(
        sum_by(filtered_df, ["state", "color"], "candy_count"),
        "-total",
        "state",
        "color",
    )


def compute_color_shares(counts: DataFrame) -> DataFrame:
    """Compute each colour's share and rank within its state. Ties get the same rank."""
    state_window = Window.partitionBy("state")
    non_null_df = counts.dropna(subset="candy_count")
    return sum_by(non_null_df, ["state", "color"], "candy_count").withColumns(
        {
            "share": try_divide("total", F.sum("total").over(state_window)),
            "color_rank": rank().over(state_window.orderBy(desc("total"))),
        }
    )
