"""Named queries over ``candy_counts``, each paired with the DuckDB reference SQL it must match."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.candy import reports
from tallyhouse.sources.files import load_table

CANDY_TOTALS_SQL = """
SELECT state, color, sum(candy_count)::BIGINT AS total FROM candy_counts GROUP BY ALL
"""


def candy_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total candy count per state and colour, in descending order."""
    return reports.aggregate_totals(load_table(spark, data_dir, "candy_counts"))


CANDY_TOTALS_FOR_STATE_SQL = f"SELECT * FROM ({CANDY_TOTALS_SQL}) WHERE state = 'CA'"


def candy_totals_for_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total candy count per colour in California, in descending order."""
    return reports.aggregate_totals(
        load_table(spark, data_dir, "candy_counts"), reports.HOME_STATE
    )


CANDY_COLOR_SHARES_SQL = f"""
SELECT *,
       total / nullif(sum(total) OVER (PARTITION BY state), 0) AS share,
       (rank() OVER (PARTITION BY state ORDER BY total DESC))::INT AS color_rank
FROM ({CANDY_TOTALS_SQL})
WHERE total IS NOT NULL
"""


def candy_color_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each colour's share of the state total and its rank within the state."""
    return reports.compute_color_shares(load_table(spark, data_dir, "candy_counts"))
