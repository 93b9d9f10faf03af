"""Flight delay queries, each implemented with the DataFrame API and as SQL over a view."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tallyhouse.functions import classify
from tallyhouse.operators.ordering import (
    INPUT_POSITION,
    sort,
    sort_skewed,
    with_input_position,
)
from tallyhouse.operators.relational import filter_rows
from tallyhouse.sources import catalog
from tallyhouse.workspace import make_unique_name

MAX_DELAY = 2**31 - 1

# The established delay classes, as inclusive ranges of whole minutes. Delays of exactly 60,
# 120 and 360 fall in the gaps and get the default label, as do negative and null delays.
DELAY_CLASSES = {
    "No Delays": (0, 0),
    "Tolerable Delays": (1, 59),
    "Short Delays": (61, 119),
    "Long Delays": (121, 359),
    "Very Long Delays": (361, MAX_DELAY),
}
DEFAULT_CLASS = "Early"

# The same classes without those gaps.
CONTIGUOUS_DELAY_CLASSES = {
    "No Delays": (0, 0),
    "Tolerable Delays": (1, 60),
    "Short Delays": (61, 120),
    "Long Delays": (121, 360),
    "Very Long Delays": (361, MAX_DELAY),
}

DelayClasses = Mapping[str, tuple[int, int]]

# In both queries the last sort key spreads ties across partitions, like ``with_input_position``.
_ROUTE_DELAYS_SQL = """
WITH late AS (
    SELECT *, monotonically_increasing_id() AS place
    FROM IDENTIFIER(:flights)
    WHERE origin = :origin AND destination = :destination AND delay > :over
    DISTRIBUTE BY place
)
SELECT flight_date, delay, origin, destination FROM late ORDER BY delay DESC, place
"""
_CLASSIFY_DELAYS_SQL = """
SELECT delay, origin, destination, CASE {branches} ELSE :otherwise END AS flight_delays
FROM IDENTIFIER(:flights)
ORDER BY origin, delay DESC, monotonically_increasing_id()
"""


def route_delays(
    flights: DataFrame, origin: str = "SFO", destination: str = "ORD", over: int = 120
) -> DataFrame:
    """Return a route's flights delayed by more than ``over`` minutes, longest delay first."""
    route_filters = (col("origin") == origin, col("destination") == destination)
    delayed_df = with_input_position(
        filter_rows(flights, *route_filters, col("delay") > over)
    )
    # A global sort samples its input. Repartition first so it samples the shuffled,
    # filtered rows and the source is scanned only once.
    sorted_df = sort(delayed_df.repartition(INPUT_POSITION), "-delay", INPUT_POSITION)
    return sorted_df.select("flight_date", "delay", "origin", "destination")


def route_delays_in_sql(
    flights: DataFrame, origin: str = "SFO", destination: str = "ORD", over: int = 120
) -> DataFrame:
    """Run the SQL equivalent of :func:`route_delays`."""
    return _query_flights(
        flights, _ROUTE_DELAYS_SQL, origin=origin, destination=destination, over=over
    )


def delay_class(classes: DelayClasses = DELAY_CLASSES) -> Column:
    """Build an expression that maps ``delay`` to its class label."""
    rules = [
        (col("delay").between(*bounds), label) for label, bounds in classes.items()
    ]
    return classify(rules, DEFAULT_CLASS)


def delay_classes(
    flights: DataFrame, classes: DelayClasses = DELAY_CLASSES
) -> DataFrame:
    """Label each flight's delay in ``flight_delays``, sorted by origin and descending delay."""
    sorted_df = sort_skewed(
        flights.select("delay", "origin", "destination"), "origin", "-delay"
    )
    return sorted_df.withColumn("flight_delays", delay_class(classes))


def delay_classes_in_sql(
    flights: DataFrame, classes: DelayClasses = DELAY_CLASSES
) -> DataFrame:
    """Run the SQL equivalent of :func:`delay_classes`."""
    label_params = {f"label_{i}": label for i, label in enumerate(classes)}
    branches = " ".join(
        f"WHEN delay BETWEEN {lower:d} AND {upper:d} THEN :{param_name}"
        for param_name, (lower, upper) in zip(label_params, classes.values())
    )
    return _query_flights(
        flights,
        _CLASSIFY_DELAYS_SQL.format(branches=branches),
        otherwise=DEFAULT_CLASS,
        **label_params,
    )


def _query_flights(flights: DataFrame, text: str, **params: str | int) -> DataFrame:
    """Run SQL against a temporary view of the flights, binding its name to ``:flights``."""
    view = make_unique_name("flights")
    catalog.register_view(flights, view)
    return catalog.sql(flights.sparkSession, text, flights=view, **params)
