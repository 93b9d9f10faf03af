"""Flight metrics per airport and route."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, max_by, when

from tallyhouse.flights.delays import CONTIGUOUS_DELAY_CLASSES
from tallyhouse.functions import parse_yearless_date
from tallyhouse.operators.graphs import shortest_paths
from tallyhouse.operators.ordering import (
    INPUT_POSITION,
    number_rows,
    rank_in_group,
    with_input_position,
)
from tallyhouse.operators.quantiles import exact_quantiles

# Placeholder year when only month and time of day matter. Any leap year lets 29 February parse.
LEAP_YEAR = 2000

_CLASS_COLUMNS = {
    "no_delay": "No Delays",
    "tolerable": "Tolerable Delays",
    "short_delay": "Short Delays",
    "long_delay": "Long Delays",
    "very_long_delay": "Very Long Delays",
}


def build_delay_class_matrix(flights: DataFrame) -> DataFrame:
    """Count flights per origin and month, with one column per contiguous delay class."""
    delay = col("delay")
    conditions = {
        "early": delay < 0,
        **{
            name: delay.between(*CONTIGUOUS_DELAY_CLASSES[label])
            for name, label in _CLASS_COLUMNS.items()
        },
        "unknown_delay": delay.isNull(),
    }
    month = F.month(parse_yearless_date("flight_date", LEAP_YEAR)).alias("flight_month")
    counts = (count_if(condition).alias(name) for name, condition in conditions.items())
    return flights.groupBy("origin", month).agg(*counts)


def build_route_scorecard(
    flights: DataFrame, long_delay_threshold: int = 120
) -> DataFrame:
    """Compute delay metrics per route, along with the mean delay of all flights from its origin."""
    # Delays are whole minutes, so pre-aggregating by delay reduces rows before the costlier step.
    delay_counts = (
        flights.dropna(subset=["origin", "destination", "delay"])
        .groupBy("origin", "destination", "delay")
        .agg(F.count("*").alias("flights"), F.min("flight_date").alias("first_date"))
    )
    count, delay = col("flights"), col("delay")
    route_stats = delay_counts.groupBy("origin", "destination").agg(
        F.sum(count).alias("flights"),
        F.sum(count * delay).alias("minutes"),
        F.max(delay).alias("max_delay"),
        F.sum(when(delay > long_delay_threshold, count).otherwise(0)).alias(
            "long_flights"
        ),
        max_by("first_date", delay).alias("worst_flight_date"),
    )
    origin_window = Window.partitionBy("origin")
    return route_stats.select(
        "origin",
        "destination",
        count,
        (col("minutes") / count).alias("mean_delay"),
        "max_delay",
        (col("long_flights") / count).alias("long_share"),
        "worst_flight_date",
        (F.sum("minutes").over(origin_window) / F.sum(count).over(origin_window)).alias(
            "origin_mean_delay"
        ),
    )


def rank_delays(flights: DataFrame) -> DataFrame:
    """Rank all flights in a deterministic order, by origin and then descending delay.

    ``listing_no`` is the 1-based global row number and ``origin_rank`` is the rank within an origin.
    """
    ranked_df = rank_in_group(
        with_input_position(flights), ["origin"], "delay", "origin_rank"
    )
    sort_keys = [
        "origin",
        "-delay",
        "flight_date",
        "destination",
        "distance",
        INPUT_POSITION,
    ]
    numbered_df = number_rows(ranked_df, sort_keys, "listing_no")
    return numbered_df.select("listing_no", "origin_rank", *flights.columns)


def compute_delay_quantiles(flights: DataFrame) -> DataFrame:
    """Compute the median, 90th and 99th percentile delay per origin.

    A histogram of whole minutes is exact, and is smaller and faster than a quantile sketch.
    """
    quantiles = {"p50_delay": 0.5, "p90_delay": 0.9, "p99_delay": 0.99}
    return exact_quantiles(flights, ["origin"], "delay", quantiles, count_as="flights")


def find_shortest_routes(flights: DataFrame, origin: str = "SFO") -> DataFrame:
    """Return the ``miles`` and ``legs`` of the shortest path to every reachable airport."""
    edges = flights.select("origin", "destination", "distance").toDF(
        "source", "target", "length"
    )
    paths = shortest_paths(edges.dropna().filter(col("length") > 0), origin)
    return paths.toDF("airport", "miles", "legs")
