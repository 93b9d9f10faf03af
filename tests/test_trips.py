from datetime import date

import pytest

from tallyhouse import schemas
from tallyhouse.sources.files import load_table
from tallyhouse.trips import fleet, job, network, reports
from tests.support import assert_rows_equal, exact_page_rank, collect_rows, write_lines


def make_trips(frame, columns, rows):
    """Build a trips DataFrame with the space-separated ``columns`` set and all others null."""
    return frame(schemas.BIKE_TRIPS, [dict(zip(columns.split(), row)) for row in rows])


def test_inferred_struct_and_ddl_schemas_give_same_results(spark, tmp_path):
    # The malformed values are synthetic.
    records = [
        "1,,,B-17,,,,,Pier,,Female,1984.0",
        "2,,,4,,,,,Pier,,Female",
        "3,,,4,,,,,,,Female,,surplus",
    ]
    non_matching_lines = ["4,,,4,,,,,Pier,,female,", "", "5"]
    path = write_lines(
        tmp_path / "t.csv",
        [",".join(schemas.BIKE_TRIPS.names), *records, *non_matching_lines],
    )

    results = job.run(spark, path)

    assert results.inferred.schema["bikeid"].dataType == schemas.STRING
    assert results.struct.schema == results.ddl.schema == schemas.BIKE_TRIPS
    for result in (results.inferred, results.struct, results.ddl):
        assert result.records == 5
        assert_rows_equal(result.arrivals, [("Pier", 2), (None, 1)])


def test_relocations_order_rides_by_parsed_start_time(frame):
    rides = [
        (1, 5, "1/9/2015 9:00", 1, 2),
        (1, 4, "1/9/2015 10:00", 3, 4),
        (1, 4, "01/09/2015 10:00", 3, 4),
        (1, 3, "pending", 8, 9),
        (1, 2, "1/10/2015 0:00", 4, 2),
        (1, 1, "2/1/2015 0:00", 3, 3),
        (2, 6, "1/1/2015 0:00", 7, 7),
    ]
    schema = "bikeid int, trip_id int, starttime string, from_station_id int, to_station_id int"
    assert_rows_equal(fleet.count_relocations(frame(schema, rides)), [(2, 3, 2, 1)])


def test_peak_usage_counts_multi_day_ride_on_each_day(frame):
    rides = [
        ("1/1/2015 23:00", "1/4/2015 0:00"),
        ("1/2/2015 8:00", "1/2/2015 8:30"),
        ("1/2/2015 8:30", "1/2/2015 9:00"),
        ("1/2/2015 8:10", "1/2/2015 8:05"),
    ]
    peaks = fleet.compute_peak_usage(frame("starttime string, stoptime string", rides))
    days = [date(2015, 1, day) for day in (1, 2, 3)]
    assert_rows_equal(peaks, zip(days, [1, 2, 1], [23 * 60, 8 * 60, 0]))


def test_station_scores_match_exact_page_rank_within_tolerance(spark, sample_dir):
    trips = load_table(spark, str(sample_dir), "bike_trips")
    exact_scores = exact_page_rank(collect_rows(trips.select(reports.ROUTE).dropna()))
    assert dict(network.rank_stations(trips).collect()) == pytest.approx(
        exact_scores, rel=1e-3
    )


def test_numeric_station_names_stay_distinct_under_all_schemas(spark, tmp_path):
    records = [f"1,,,4,,,,,{name},,Female," for name in ("007", "7")]
    path = write_lines(
        tmp_path / "t.csv", [",".join(schemas.BIKE_TRIPS.names), *records, "\t"]
    )
    summary_df = job.run(spark, path).summary().drop("schema_style")
    assert_rows_equal(summary_df, [("007", 1, 3), ("7", 1, 3)] * 3)


def test_detects_overlap_for_all_rides_nested_in_longer_ride(frame):
    rides = [
        (1, 1, "1/1/2015 8:00", "1/1/2015 12:00"),
        (1, 2, "1/1/2015 9:00", "1/1/2015 9:10"),
        (1, 3, "1/1/2015 11:30", "1/1/2015 11:40"),
        (1, 3, "1/1/2015 11:30", "1/1/2015 11:40"),
        (1, 4, "1/1/2015 12:00", "1/1/2015 12:10"),
        (1, 5, "1/1/2015 10:00", "pending"),
        (2, 6, "1/1/2015 9:00", "1/1/2015 9:10"),
    ]
    trips = frame("bikeid int, trip_id int, starttime string, stoptime string", rides)
    assert_rows_equal(fleet.find_overlapping_rides(trips), [(1, 2, 180), (1, 3, 30)])


def test_top_routes_break_ties_by_station_and_average_positive_durations(frame):
    rides = [
        ("F", 9, 9, 10),
        ("F", 9, 9, 30),
        ("F", 9, 9, -1),
        ("F", 2, 1, 5),
        ("F", 1, 3, 5),
    ]
    rides += [("F", 1, 2, 0), (None, 1, 2, None), ("F", None, 2, 5)]
    trips = make_trips(
        frame, "gender from_station_id to_station_id tripduration", rides
    )
    assert_rows_equal(
        reports.get_top_routes(trips, k=2).drop("usertype"),
        [("F", 1, 9, 9, 3, 20), ("F", 2, 1, 2, 1, None), (None, 1, 1, 2, 1, None)],
    )


def test_station_balance_counts_departures_and_arrivals_independently(frame):
    rides = [(1, "1/1/2015 23:50", 2, "1/2/2015 0:10")] * 2
    rides += [(None, "1/3/2015 1:00", 1, "1/3/2015 2:00")]
    rides += [(2, "1/2/2015 9:00", 1, "2/30/2015 1:00")]
    trips = make_trips(frame, "from_station_id starttime to_station_id stoptime", rides)
    jan_1, jan_2, jan_3 = (date(2015, 1, day) for day in (1, 2, 3))
    assert_rows_equal(
        reports.compute_station_balance(trips),
        [(1, jan_1, 2, 0, -2), (1, jan_3, 0, 1, -1), (2, jan_2, 1, 2, 1)],
    )


def test_station_directory_picks_most_frequent_name_and_breaks_ties_lexicographically(
    frame,
):
    rides = [
        (1, "pier", 1, "pier"),
        (1, "Pier", 2, "b"),
        (2, "B", 3, " "),
        (None, "x", 3, None),
    ]
    columns = "from_station_id from_station_name to_station_id to_station_name"
    directory = reports.build_station_directory(make_trips(frame, columns, rides))
    assert_rows_equal(directory, [(1, "pier", 2, 3), (2, "B", 2, 2)])
