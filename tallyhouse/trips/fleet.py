"""Fleet analytics: peak usage, bike relocations and overlapping rides."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    create_map,
    date_add,
    explode,
    hour,
    lit,
    max_by,
    minute,
    sequence,
    struct,
)

from tallyhouse.functions import parse_wall_clock
from tallyhouse.operators.aggregates import count_by, sum_by
from tallyhouse.operators.sequences import with_preceding_max, with_previous_value
from tallyhouse.trips.reports import ROUTE


def count_relocations(trips: DataFrame) -> DataFrame:
    """Count, per station pair, how often a bike arrived at one and next departed from the other."""
    order_by = ["started", "trip_id", *ROUTE]
    rides = _select_valid_rides(
        trips.withColumn("started", parse_wall_clock("starttime")), order_by
    )
    return (
        with_previous_value(rides, ["bikeid"], order_by, "to_station_id", "left_at")
        .filter(col("left_at") != col("from_station_id"))
        .groupBy("left_at", col("from_station_id").alias("found_at"))
        .agg(count("*").alias("relocations"), count_distinct("bikeid").alias("bikes"))
    )


def find_overlapping_rides(trips: DataFrame) -> DataFrame:
    """Find rides that start before an earlier ride on the same bike ends, indicating bad data.

    ``overlap_minutes`` is measured from the ride's start to the latest end of any earlier ride.
    """
    order_by = ["started", "trip_id", "stopped"]
    rides = _select_valid_rides(_with_timestamps(trips), order_by)
    # Unlike timestamp_diff, subtraction does not depend on the session time zone.
    overlap = (col("free_at") - col("started")).cast("interval minute").cast("bigint")
    windowed_df = with_preceding_max(rides, ["bikeid"], order_by, "stopped", "free_at")
    return windowed_df.filter(overlap > 0).select(
        "bikeid", "trip_id", overlap.alias("overlap_minutes")
    )


def compute_peak_usage(trips: DataFrame) -> DataFrame:
    """Compute each day's peak number of concurrent rides and the first minute it is reached.

    Starts (+1) and ends (-1) are netted per minute, then accumulated in a daily running total.
    Overnight rides get an extra start event at each midnight so days can be summed independently.
    """
    started = col("started")
    stopped = col("stopped")
    rides = _with_timestamps(trips).filter(stopped > started)
    events = rides.select(explode(create_map(started, lit(1), stopped, lit(-1))))

    first_day = started.cast("date").alias("first")
    last_day = stopped.cast("date").alias("last")
    overnight_counts = count_by(rides.filter(last_day > first_day), first_day, last_day)
    carryovers = overnight_counts.select(
        explode(sequence(date_add("first", 1), "last")), "count"
    )

    event_time = col("moment")
    deltas = sum_by(
        events.union(carryovers).toDF("moment", "change"),
        [event_time],
        "change",
        "change",
    )
    running_window = Window.partitionBy("trip_day").orderBy(event_time)
    concurrent_rides = deltas.withColumn(
        "trip_day", event_time.cast("date")
    ).withColumn("rides", F.sum("change").over(running_window))
    minute_of_day = hour(event_time) * 60 + minute(event_time)
    peaks = concurrent_rides.groupBy("trip_day").agg(
        F.max("rides").alias("peak_rides"),
        max_by(minute_of_day, struct("rides", -minute_of_day)).alias("peak_minute"),
    )
    return peaks.filter(col("peak_rides") > 0)


def _with_timestamps(trips: DataFrame) -> DataFrame:
    return trips.withColumns(
        {
            "started": parse_wall_clock("starttime"),
            "stopped": parse_wall_clock("stoptime"),
        }
    )


def _select_valid_rides(trips: DataFrame, columns: list[str]) -> DataFrame:
    """Select ``bikeid`` and ``columns``, drop rows containing nulls, and deduplicate."""
    return trips.select("bikeid", *columns).dropna().distinct()
