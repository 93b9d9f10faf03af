"""Reports on riders, routes and stations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    struct,
    when,
)

from tallyhouse.functions import parse_wall_clock
from tallyhouse.operators.aggregates import count_by
from tallyhouse.operators.ordering import top_k_per_group

REPORT_GENDER = "Female"
ROUTE = ["from_station_id", "to_station_id"]


def arrivals(trips: DataFrame, gender: str = REPORT_GENDER) -> DataFrame:
    """Count trips per destination station, filtered by an exact match on ``gender``."""
    return count_by(
        trips.filter(col("gender") == gender), "to_station_name", name="trips"
    )


def get_top_routes(trips: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` busiest routes per user type and gender; ties go to lower station IDs."""
    group_cols = ["usertype", "gender"]
    duration = col("tripduration")
    routes = (
        trips.dropna(subset=ROUTE)
        .groupBy(*group_cols, *ROUTE)
        .agg(
            count("*").alias("trips"),
            avg(when(duration > 0, duration)).alias("mean_duration"),
        )
    )
    top_routes = top_k_per_group(
        routes, group_cols, [desc("trips"), *ROUTE], k, "route_rank"
    )
    return top_routes.select(
        *group_cols, "route_rank", *ROUTE, "trips", "mean_duration"
    )


def compute_station_balance(trips: DataFrame) -> DataFrame:
    """Compute daily departures, arrivals and the cumulative bike surplus per station.

    A trip's departure and arrival count independently; each needs a station ID and a valid time.
    """

    def make_event(station_col: str, time_col: str, is_arrival: bool) -> Column:
        return struct(
            col(station_col).alias("station_id"),
            parse_wall_clock(time_col).cast("date").alias("trip_day"),
            lit(is_arrival).alias("arrives"),
        )

    events = make_event("from_station_id", "starttime", False), make_event(
        "to_station_id", "stoptime", True
    )
    daily_counts = (
        trips.select(inline(array(*events)))
        .dropna()
        .groupBy("station_id", "trip_day")
        .agg(
            count_if(~col("arrives")).alias("departures"),
            count_if("arrives").alias("arrivals"),
        )
    )
    running_window = Window.partitionBy("station_id").orderBy("trip_day")
    return daily_counts.withColumn(
        "surplus", F.sum(col("arrivals") - col("departures")).over(running_window)
    )


def build_station_directory(trips: DataFrame) -> DataFrame:
    """Return each station's most frequent name, distinct spelling count and total name mentions."""
    endpoints = array(
        *(
            struct(
                col(f"{prefix}_id").alias("station_id"),
                col(f"{prefix}_name").alias("name"),
            )
            for prefix in ("from_station", "to_station")
        )
    )
    station_names = trips.select(inline(endpoints)).filter(
        "station_id IS NOT NULL AND trim(name) <> ''"
    )
    name_counts = count_by(station_names, "station_id", "name", name="uses")
    return name_counts.groupBy("station_id").agg(
        F.min(struct(-col("uses"), "name"))["name"].alias("station_name"),
        count("*").alias("spellings"),
        F.sum("uses").alias("mentions"),
    )
