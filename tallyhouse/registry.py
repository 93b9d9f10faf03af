"""The named queries: functions of a session and a folder of Parquet tables."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.candy import queries as candy
from tallyhouse.devices import queries as devices
from tallyhouse.employees import queries as employees
from tallyhouse.fire import queries as fire
from tallyhouse.flights import queries as flights
from tallyhouse.functions import queries as functions
from tallyhouse.operators import queries as operators
from tallyhouse.sources import queries as sources
from tallyhouse.trips import queries as trips

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    candy,
    trips,
    fire,
    devices,
    flights,
    employees,
    sources,
    operators,
    functions,
)


def get_named_queries() -> dict[str, Query]:
    """Every public function of a ``queries`` module, by its name."""
    return {
        name: query
        for module in _QUERY_MODULES
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
