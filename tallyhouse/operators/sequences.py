"""Skew-tolerant operators that process each key's rows in time order.

A plain window would sort all rows of a hot key in one task. These operators split the rows into
slices of bounded size, do most of the work within (key, slice), and pass at most two rows per
slice to the per-key step that combines the slices.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    desc,
    greatest,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    when,
)

from tallyhouse.functions import floor_to
from tallyhouse.functions.columns import ColumnOrName
from tallyhouse.workspace import checkpoint

# Each range slice holds at most 2**_SLICE_BITS sorted rows.
_SLICE_BITS = 15

# Maps columns to aggregate functions, which must be able to merge partial results (e.g. min, sum).
Aggregations = Mapping[str, Callable[[ColumnOrName], Column]]


def with_previous_value(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add ``value`` from the previous row with the same key, like ``lag``."""
    sliced = _with_range_slices(df, [*keys, *order])
    is_first = col("_opens")
    is_last = col("_closes")
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order)
    lagged = sliced.withColumns(
        {
            name: lag(value).over(slice_window),
            "_opens": row_number().over(slice_window) == 1,
            "_closes": lead(lit(False), default=True).over(slice_window),
        }
    )
    key_window = Window.partitionBy(*keys).orderBy("_slice", is_first.desc())
    first_rows = (
        lagged.filter(is_first | is_last)
        .withColumn(name, lag(value).over(key_window))
        .filter(is_first)
    )
    return lagged.filter(~is_first).unionByName(first_rows).select(*df.columns, name)


def with_preceding_max(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add the maximum ``value`` over all preceding rows of the same key. Keys must not be null."""
    sliced = _with_range_slices(df, [*keys, *order])
    slice_keys = [*keys, "_slice"]
    preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
    prior_slices_max = F.max(F.max(value)).over(
        preceding.partitionBy(*keys).orderBy("_slice")
    )
    prefix_maxima = sliced.groupBy(*slice_keys).agg(prior_slices_max.alias("_carried"))
    local_max = F.max(value).over(preceding.partitionBy(*slice_keys).orderBy(*order))
    joined = sliced.withColumn(name, local_max).join(prefix_maxima, slice_keys)
    return joined.select(*df.columns, greatest(name, "_carried").alias(name))


def merge_runs(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    in_run: Column,
    aggs: Aggregations,
    *,
    slice_width: int,
    ended_at: str,
) -> DataFrame:
    """Aggregate each run of consecutive rows matching ``in_run``. Times must be unique per key.

    A run is identified by ``ended_at``, the time of the row that ends it, or null if still open.
    """
    cumulative = Window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rest_of_slice = cumulative.partitionBy(*keys, "_slice").orderBy(desc(time))
    sliced = df.withColumn("_slice", floor_to(time, slice_width)).withColumn(
        ended_at, F.min(when(~in_run, col(time))).over(rest_of_slice)
    )
    is_open = col(ended_at).isNull()
    slices = sliced.groupBy(*keys, "_slice").agg(
        F.min(ended_at).alias("_first_end"),
        bool_or(is_open).alias("_has_tail"),
        *(
            agg_fn(when(is_open, col(name))).alias(name)
            for name, agg_fn in aggs.items()
        ),
    )
    preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
    later_slices = preceding.partitionBy(*keys).orderBy(desc("_slice"))
    tails = slices.withColumn(ended_at, F.min("_first_end").over(later_slices)).filter(
        "_has_tail"
    )

    columns = [*keys, ended_at, *aggs]
    partial_runs = (
        sliced.filter(in_run & ~is_open).select(columns).union(tails.select(columns))
    )
    return _aggregate_by_keys(partial_runs, [*keys, ended_at], aggs).select(
        *keys, *aggs, ended_at
    )


def merge_intervals(
    df: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    gap: int,
    aggs: Aggregations,
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most ``gap`` apart.

    The result has the input's schema, so it can be merged incrementally with later intervals.
    """
    aggs = {start: F.min, end: F.max, **aggs}
    # Intervals that start in the same slice are never more than the gap apart.
    sliced = _aggregate_by_keys(
        df.withColumn("_slice", floor_to(start, gap + 1)), [*keys, "_slice"], aggs
    )

    key_window = Window.partitionBy(*keys).orderBy(start)
    preceding_max_end = F.max(end).over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = sliced.withColumn("_breaks", col(start) - preceding_max_end > gap)
    numbered = flagged.withColumn("_span", count_if("_breaks").over(key_window))
    return _aggregate_by_keys(numbered, [*keys, "_span"], aggs).drop("_span")


def _with_range_slices(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``_slice`` based on sorted row position, since many rows may share a timestamp."""
    slice_id = shiftright(monotonically_increasing_id(), _SLICE_BITS)
    return checkpoint(df.orderBy(*order).withColumn("_slice", slice_id))


def _aggregate_by_keys(
    df: DataFrame, keys: Sequence[str], aggs: Aggregations
) -> DataFrame:
    return df.groupBy(*keys).agg(
        *(agg_fn(name).alias(name) for name, agg_fn in aggs.items())
    )
