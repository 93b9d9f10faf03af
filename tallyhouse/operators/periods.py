"""Point-in-time lookups against a history whose validity periods may overlap or have gaps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    collect_list,
    explode,
    get,
    lit,
    sequence,
    sort_array,
    struct,
    unix_date,
    when,
)

from tallyhouse.operators.aggregates import count_by
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.workspace import checkpoint

_SHORT_HISTORY_THRESHOLD = 32
# Blocks span 1, 2, 4, ... days. Dates are 32-bit day numbers, so no period needs a higher level.
_MAX_BLOCK_LEVEL = 31


def explode_years(first: Column, last: Column) -> Column:
    """Generate one row per year from ``first`` to ``last``, or no rows if ``last < first``."""
    return explode(when(first <= last, sequence(first, last)))


def join_point_in_time(
    events: DataFrame, periods: DataFrame, key: str, day: str, value: str
) -> DataFrame:
    """Add to each event the ``value`` of the key's period with ``from_date <= day < to_date``.

    If several periods match, use the latest start, then the smallest value. If none do, use null.

    Joining on the key alone would produce a per-key Cartesian product of events and periods.
    Instead, short histories are searched as arrays and long ones are joined on blocks of days.
    """
    start = unix_date("from_date")
    end = unix_date("to_date")
    # The smallest struct takes precedence: latest start first, then smallest value.
    priority = struct((-start).alias("age"), col(value).alias("value"))
    intervals = periods.filter(end > start).select(
        key, priority.alias("_claim"), start.alias("_start"), end.alias("_end")
    )
    join_inputs = events.withColumn("_day", unix_date(day)), intervals

    hot_keys = checkpoint(
        count_by(intervals, key).filter(col("count") > _SHORT_HISTORY_THRESHOLD)
    )
    if hot_keys.isEmpty():
        joined = _lookup_by_arrays(*join_inputs, key)
    else:
        hot_keys = broadcast_if_small(hot_keys)
        short_dfs = [df.join(hot_keys, key, "left_anti") for df in join_inputs]
        long_dfs = [df.join(hot_keys, key, "left_semi") for df in join_inputs]
        joined = _lookup_by_arrays(*short_dfs, key).unionByName(
            _lookup_by_blocks(*long_dfs, key)
        )
    return joined.select(*events.columns, col("_claim.value").alias(value))


def _lookup_by_arrays(events: DataFrame, intervals: DataFrame, key: str) -> DataFrame:
    history = sort_array(collect_list(struct("_claim", "_start", "_end")))
    histories = intervals.groupBy(key).agg(history.alias("_history"))
    day = col("_day")
    active = F.filter(
        "_history", lambda period: (period["_start"] <= day) & (day < period["_end"])
    )
    best_match = get(active, 0)["_claim"].alias("_claim")
    return events.join(histories, key, "left").select(*events.columns, best_match)


def _lookup_by_blocks(events: DataFrame, intervals: DataFrame, key: str) -> DataFrame:
    """Match events by splitting periods into aligned blocks of 2**level days, like a segment tree.

    A period needs at most two blocks per level, and each block keeps only its best match. A day
    falls in one block per level, so both sides grow by a constant factor and can be equi-joined.
    """
    level = col("_level")
    levels = explode(sequence(lit(0), lit(_MAX_BLOCK_LEVEL)))

    def to_block_index(day: Column) -> Column:
        return call_function("shiftright", day, level)

    # Blocks in [low, high) lie within the period. Sibling pairs are covered by the next level.
    low = to_block_index(col("_start") - 1) + 1
    high = to_block_index(col("_end"))
    unpaired = array(when(low % 2 != 0, low), when(high % 2 != 0, high - 1))
    block_keys = [key, "_level", "_block"]
    best_match = F.min("_claim").alias("_claim")
    blocks = (
        intervals.withColumn("_level", levels)
        .filter(low < high)
        .withColumn("_block", explode(unpaired))
        .groupBy(*block_keys)
        .agg(best_match)
    )
    days = events.select(key, "_day").distinct().withColumn("_level", levels)
    matches = days.withColumn("_block", to_block_index(col("_day"))).join(
        blocks, block_keys
    )
    return events.join(
        matches.groupBy(key, "_day").agg(best_match), [key, "_day"], "left"
    )
