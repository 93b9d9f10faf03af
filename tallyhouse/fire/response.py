"""Response time metrics. ``delay`` is in minutes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bool_or,
    col,
    count,
    grouping_id,
    isnotnull,
    isnull,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tallyhouse.fire.calendar import REPORT_YEAR, call_year, filter_by_year
from tallyhouse.functions import finite, not_nan
from tallyhouse.operators.ordering import sort
from tallyhouse.operators.quantiles import exact_quantiles

URGENT_PRIORITY = 3


def compute_mean_response_times(calls: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Return a year's call count and mean delay per neighborhood in any city, slowest first."""
    means = (
        filter_by_year(calls, year)
        .groupBy("neighborhood")
        .agg(count("*").alias("calls"), avg("delay").alias("response_time"))
    )
    return sort(means, "-response_time", "neighborhood")


def compute_delay_percentiles(calls: DataFrame) -> DataFrame:
    """Return the exact median and 90th-percentile delay per neighborhood."""
    delays = calls.select("neighborhood", not_nan("delay").alias("delay"))
    quantiles = {"median_delay": 0.5, "p90_delay": 0.9}
    return exact_quantiles(
        delays, ["neighborhood"], "delay", quantiles, count_as="responses"
    )


def summarize_calls(calls: DataFrame) -> DataFrame:
    """Return each call's row count, unit count, min and max delay, and first unit to arrive.

    Ties on delay are broken by ``unit_id`` in ascending order, nulls last.
    """
    unit_stats = (
        calls.filter(col("call_number").isNotNull())
        .groupBy("call_number", "unit_id")
        .agg(
            count("*").alias("row_count"),
            F.min(not_nan("delay")).alias("first_delay"),
            F.max(not_nan("delay")).alias("last_delay"),
        )
    )
    arrival_order = struct("first_delay", isnull("unit_id"), "unit_id")
    return unit_stats.groupBy("call_number").agg(
        F.sum("row_count").alias("row_count"),
        count("unit_id").alias("units"),
        F.min("first_delay").alias("first_delay"),
        F.max("last_delay").alias("last_delay"),
        F.min(when(col("first_delay").isNotNull(), arrival_order))["unit_id"].alias(
            "first_unit"
        ),
    )


def compute_target_compliance(
    calls: DataFrame, target_minutes: float = 5.0
) -> DataFrame:
    """Return the urgent call count and share of on-time first arrivals per battalion and year.

    Each call counts once, even if its rows conflict or contain nulls. It is urgent if any row has
    urgent priority, and is attributed to the year of its earliest valid date and to the first
    non-null battalion in arrival order. Calls with no call number or no finite, non-negative delay
    are excluded.
    """
    group_keys = ["battalion", "call_year"]
    delay = when(finite("delay") >= 0, col("delay"))
    arrival_order = when(
        isnotnull("battalion"), struct(isnull(delay), delay, "battalion")
    )
    first_arrivals = (
        calls.dropna(subset="call_number")
        .groupBy("call_number")
        .agg(
            bool_or(col("final_priority") == URGENT_PRIORITY).alias("urgent"),
            F.min(delay).alias("first_delay"),
            F.min(call_year()).alias("call_year"),
            F.min(arrival_order)["battalion"].alias("battalion"),
        )
        .filter("urgent AND first_delay IS NOT NULL")
    )
    meets_target = (col("first_delay") <= target_minutes).cast("int")
    return first_arrivals.groupBy(*group_keys).agg(
        count("*").alias("urgent_calls"), avg(meets_target).alias("in_time_share")
    )


def build_call_rollup(calls: DataFrame) -> DataFrame:
    """Roll up call counts and mean finite delay by year, neighborhood and type, with a grand total.

    ``depth`` is the number of grouping columns, which distinguishes subtotals from null keys.
    Subtotals are derived from the finest-grained groups, so the raw calls are aggregated only once.
    """
    levels = ["call_year", "neighborhood", "call_type"]
    preaggregated = (
        calls.withColumn("call_year", call_year())
        .groupBy(*levels)
        .agg(
            count("*").alias("rows"),
            F.sum(finite("delay")).alias("minutes"),
            count(finite("delay")).alias("timed"),
        )
    )
    metrics = [
        zeroifnull(F.sum("rows")).alias("calls"),
        try_divide(F.sum("minutes"), F.sum("timed")).alias("mean_delay"),
    ]
    depth = (len(levels) - bit_count(grouping_id())).alias("depth")
    groups = preaggregated.groupingSets([levels, levels[:2], levels[:1]], *levels).agg(
        depth, *metrics
    )
    # Unlike an empty grouping set, a global aggregate returns a row even for empty input.
    grand_total = preaggregated.agg(lit(0).alias("depth"), *metrics)
    rollup = groups.unionByName(grand_total, allowMissingColumns=True)
    return rollup.select("depth", *levels, "calls", "mean_delay")
