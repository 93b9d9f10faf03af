"""Graph analytics with stations as vertices and rides as edges."""

from pyspark.sql import DataFrame

from tallyhouse.operators.aggregates import count_by
from tallyhouse.operators.graphs import connected_components, page_rank
from tallyhouse.operators.joins import join_lookup
from tallyhouse.trips.reports import ROUTE


def find_station_networks(trips: DataFrame) -> DataFrame:
    """Return each station with its connected component's ID (the lowest station ID) and size."""
    stations = connected_components(_to_edges(trips)).toDF("station_id", "network_id")
    return join_lookup(
        stations, count_by(stations, "network_id", name="stations"), ["network_id"]
    )


def rank_stations(trips: DataFrame, damping: float = 0.85) -> DataFrame:
    """Score stations by PageRank, weighted by ride count, to show where bikes tend to end up."""
    return page_rank(_to_edges(trips).dropna(), damping).toDF("station_id", "score")


def _to_edges(trips: DataFrame) -> DataFrame:
    return trips.select(ROUTE).toDF("source", "target")
