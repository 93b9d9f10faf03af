"""Approximate aggregations using fixed-size sketches."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    floor,
    inline,
    lit,
    spark_partition_id,
)

from tallyhouse.operators.aggregates import sum_by, compute_total
from tallyhouse.workspace import checkpoint

_SKETCHES_PER_MERGE = 256
# Tracking _TRACKING_FACTOR / min_support items keeps the frequency error below min_support / 4.
_TRACKING_FACTOR = 24


def frequent_values(
    df: DataFrame, column: str, min_support: float, count_col: str
) -> DataFrame:
    """Return values found in at least ``min_support`` of the non-null rows, with ``total_rows``.

    Values with a frequency below ``min_support / 2`` are never returned, and the frequency error
    is less than ``min_support / 4``. Each task emits one frequent-items sketch regardless of
    cardinality. Sketches are merged in groups so that no single task receives all of them.
    """
    max_items_tracked = lit(ceil(_TRACKING_FACTOR / min_support))
    merge_group = floor(spark_partition_id() / _SKETCHES_PER_MERGE)
    sketches_df = checkpoint(
        df.filter(col(column).isNotNull())
        .select(column, merge_group.alias("_group"))
        .groupBy("_group")
        .agg(
            count("*").alias("_rows"),
            call_function(
                "approx_top_k", col(column), max_items_tracked, max_items_tracked
            ).alias("_top"),
        )
    )
    total_rows = compute_total(sketches_df, "_rows")
    candidates_df = sketches_df.select(inline("_top")).toDF(column, count_col)
    return (
        sum_by(candidates_df, [column], count_col, count_col)
        .filter(col(count_col) >= 0.75 * min_support * total_rows)
        .withColumn("total_rows", lit(total_rows).cast("bigint"))
    )
