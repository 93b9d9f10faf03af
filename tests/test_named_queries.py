"""Validate named queries against their DuckDB reference SQL."""

import pytest
from tallyhouse.devices import queries as devices
from tallyhouse.fire import queries as fire
from tallyhouse.flights import queries as flights
from tallyhouse.operators import queries as operators
from tallyhouse.trips import queries as trips
from tests.support import assert_matches_sql

# These queries have no exact SQL equivalent. Each dataset's own tests check their accuracy.
APPROXIMATE_QUERIES = [
    trips.trip_station_rank,
    fire.approx_frequent_addresses,
    fire.fire_call_forecast,
    fire.fire_delay_model,
    devices.approx_devices_per_country,
    devices.iot_sensor_clusters,
    flights.flight_late_model,
]


def test_star_schema_reconstructs_all_calls(spark, data_dir, hazards):
    result = fire.fire_star_schema_job(spark, str(data_dir))
    calls = result.drop("place_key", "unit_key", "kind_key")
    assert_matches_sql(calls, fire.REBUILT_CALLS_SQL, data_dir)
    assert hazards(result) == []


@pytest.mark.parametrize("query", APPROXIMATE_QUERIES)
def test_estimates_are_finite_and_non_null(spark, data_dir, hazards, query):
    result = query(spark, str(data_dir))
    assert all(
        row[-1] is not None and abs(row[-1]) < float("inf") for row in result.collect()
    )
    assert hazards(result) == []
