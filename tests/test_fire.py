import statistics
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse import schemas
from tallyhouse.fire import archive, intake, job, models, response, star, typed, volumes
from tallyhouse.fire.calendar import call_day, call_year
from tallyhouse.operators import joins
from tallyhouse.plans.inspection import summarize_plan
from tallyhouse.sources.files import load_table
from tests.support import assert_rows_equal, collect_rows, write_lines

HEADER = ",".join(schemas.FIRE_CALLS.names)


def make_csv_line(**fields):
    """Build a fire call CSV line. All test records, valid or malformed, are synthetic."""
    return ",".join(str(fields.get(name, "")) for name in schemas.FIRE_CALLS.names)


def make_raw_lines(frame, **files):
    numbered_lines = [
        (file_name, line_number, text)
        for file_name, lines in files.items()
        for line_number, text in enumerate([HEADER, *lines], 1)
    ]
    return frame(schemas.RAW_LINES, numbered_lines)


@pytest.fixture
def sample_calls(spark, sample_dir):
    return load_table(spark, str(sample_dir), "fire_calls")


def test_last_day_of_2018_counts_in_week_one(frame):
    days = [
        "12/31/2018",
        "01/07/2018",
        "01/08/2018",
        "01/01/2019",
        "1/8/2018",
        "02/30/2018",
        None,
    ]
    calls = frame("call_date string", [(day,) for day in days])
    assert collect_rows(volumes.count_by_week(calls)) == [(1, 2), (2, 1)]
    assert collect_rows(volumes.count_by_month(calls, 2019)) == [(1, 1)]


def test_response_times_are_sorted_descending_with_nulls_last(frame):
    rows = [
        ("05/01/2018", area, delay) for area, delay in [("a", 1), ("b", None), ("c", 3)]
    ]
    calls = frame("call_date string, neighborhood string, delay float", rows)
    assert collect_rows(response.compute_mean_response_times(calls)) == [
        ("c", 1, 3),
        ("a", 1, 1),
        ("b", 1, None),
    ]


def test_job_returns_sorted_reports_and_is_idempotent(spark, tmp_path, table_name):
    records = [
        make_csv_line(call_date="05/01/2018", neighborhood="Hill", city="SF", delay=2),
        make_csv_line(
            call_date="05/02/2018",
            neighborhood="Hill",
            city="San Francisco",
            delay="n/a",
        ),
        make_csv_line(call_date="01/02/2018", city="San Francisco", delay=5),
        make_csv_line(call_date="unknown", neighborhood="Dock", zipcode=7),
    ]
    path = write_lines(tmp_path / "calls.csv", [HEADER, *records])
    for _ in range(2):
        result = job.run(spark, path, str(tmp_path / "parquet"), table=table_name)

    assert result.stored_schema == schemas.FIRE_CALLS
    assert spark.table(table_name).count() == 4
    assert collect_rows(result.answers["months"]) == [(5, 2), (1, 1)]
    assert collect_rows(result.answers["city"]) == [(None, 1), ("Hill", 1)]
    assert collect_rows(result.answers["response"]) == [(None, 1, 5), ("Hill", 2, 2)]
    assert collect_rows(result.answers["busiest"]) == [
        ("Hill", 2),
        ("Dock", 1),
        (None, 1),
    ]


def test_ingest_accepts_valid_records_and_quarantines_invalid_lines(
    frame, tmp_path, table_name
):
    invalid_lines = {
        "bad_shape": make_csv_line(zipcode="x") + ",",
        "bad_value": make_csv_line(als_unit="maybe"),
        "bad_date": make_csv_line(call_date="2/3/2018"),
    }
    valid_line = make_csv_line(call_date="02/03/2018", als_unit="TRUE", delay="1e1")
    lines = make_raw_lines(frame, a=[*invalid_lines.values(), " ", valid_line])
    for _ in range(2):
        result = intake.ingest_batch(lines, table_name, str(tmp_path))

    assert result.accepted.schema == schemas.FIRE_CALLS
    assert_rows_equal(result.accepted.select("als_unit", "delay"), [(True, 10)])
    assert_rows_equal(
        result.quarantined,
        [("a", n, *entry) for n, entry in enumerate(invalid_lines.items(), 2)],
    )


def test_deduplicate_year_leaves_other_partitions_unchanged(frame, tmp_path):
    rows = [{"call_date": day} for day in ["01/01/2017", "01/01/2018", "soon"] * 2]
    call_archive = archive.create_archive(
        frame(schemas.FIRE_CALLS, rows), str(tmp_path)
    )
    other_year_files = {
        path
        for path in call_archive.read().inputFiles()
        if "call_year=2018" not in path
    }
    for _ in range(2):
        archive.deduplicate_year(call_archive)

    assert other_year_files < set(call_archive.read().inputFiles())
    expected = [
        (2017, 2, date(2017, 1, 1)),
        (2018, 1, date(2018, 1, 1)),
        (None, 2, None),
    ]
    assert_rows_equal(
        archive.summarize_by_year(call_archive).drop("last_date"), expected
    )


def test_upsert_moves_updated_rows_between_partitions_and_is_idempotent(
    spark, frame, tmp_path
):
    rows = [
        *[
            {
                "row_id": "moved",
                "call_number": 1,
                "call_date": "01/01/2015",
                "city": "SF",
            }
        ]
        * 2,
        *[{"row_id": None, "call_number": 2, "call_date": "01/01/2016"}] * 2,
    ]
    call_archive = archive.create_archive(
        frame(schemas.FIRE_CALLS, rows), str(tmp_path / "archive")
    )
    unaffected_files = {
        path for path in call_archive.read().inputFiles() if "call_year=2016" in path
    }
    lines = make_raw_lines(
        frame,
        B=[
            make_csv_line(row_id="new", call_number=3),
            make_csv_line(row_id="moved", call_number=4),
        ],
        a=[
            make_csv_line(row_id="moved", call_number=5, call_date="01/01/2018"),
            make_csv_line(row_id="moved"),
        ],
    )

    for new_row_outcome in ("inserted", "updated"):
        outcomes = archive.upsert_batch(call_archive, lines, str(tmp_path / "aside"))
        assert_rows_equal(outcomes, [("moved", "updated"), ("new", new_row_outcome)])
        assert_rows_equal(
            call_archive.read().select("row_id", "call_number", "city", "call_year"),
            [
                ("moved", 5, None, 2018),
                ("new", 3, None, None),
                *[(None, 2, None, 2016)] * 2,
            ],
        )
    assert unaffected_files < set(call_archive.read().inputFiles())
    quarantined_df = spark.read.parquet(str(tmp_path / "aside"))
    assert_rows_equal(
        quarantined_df.select(lines.columns), [("a", 3, make_csv_line(row_id="moved"))]
    )


def test_frequent_addresses_match_exact_counts(sample_calls):
    exact_counts = Counter(
        row.address for row in sample_calls.select("address").collect() if row.address
    )
    total = exact_counts.total()
    actual = {
        row.address: row.calls
        for row in volumes.find_frequent_addresses(sample_calls).collect()
    }
    assert {
        address for address, calls in exact_counts.items() if calls >= total / 1000
    } <= actual.keys()
    assert all(
        exact_counts[address] == calls >= total / 2000
        for address, calls in actual.items()
    )


def test_forecast_beats_seasonal_naive_baseline(sample_calls):
    last_year_df = sample_calls.filter(call_year() == 2017).select(
        "neighborhood", F.month(call_day())
    )
    baseline = Counter(collect_rows(last_year_df))
    forecasts = collect_rows(models.forecast_calls(sample_calls))
    error = sum(abs(calls - forecast) for _, _, calls, forecast in forecasts)
    assert error < 0.9 * sum(
        abs(calls - baseline[area, month]) for area, month, calls, _ in forecasts
    )


def test_forecast_does_not_leak_future_data(sample_calls):
    expected_df = models.forecast_calls(sample_calls.filter(call_year() < 2018)).drop(
        "calls"
    )
    assert_rows_equal(
        models.forecast_calls(sample_calls).drop("calls"), collect_rows(expected_df)
    )


def test_delay_model_beats_median_baseline_on_holdout(sample_calls):
    train_df = sample_calls.filter((call_year() < 2018) & (col("delay") >= 0)).select(
        "delay"
    )
    median = statistics.median(row.delay for row in train_df.collect())
    predictions = models.predict_delays(sample_calls).collect()
    error = sum(abs(row.delay - row.predicted_delay) for row in predictions)
    assert error < 0.8 * sum(abs(row.delay - median) for row in predictions)


def test_delay_model_ignores_holdout_labels_and_handles_unseen_categories(frame):
    train_rows = [{"call_date": "01/01/2017", "unit_type": "BOAT", "delay": 4.0}] * 5
    holdout_rows = [
        {"call_date": "01/01/2018", "unit_type": u, "delay": 99.0}
        for u in ("NEW", None)
    ]
    predictions = models.predict_delays(
        frame(schemas.FIRE_CALLS, train_rows + holdout_rows)
    )
    assert_rows_equal(predictions, [(None, 99.0, 4.0)] * 2)


def test_insert_only_upsert_appends_files_to_partition(frame, tmp_path):
    rows = [{"row_id": "old", "call_date": "01/01/2016"}]
    call_archive = archive.create_archive(
        frame(schemas.FIRE_CALLS, rows), str(tmp_path / "archive")
    )
    original_files = set(call_archive.read().inputFiles())
    lines = make_raw_lines(
        frame, a=[make_csv_line(row_id="new", call_number=3, call_date="02/01/2016")]
    )
    archive.upsert_batch(call_archive, lines, str(tmp_path / "aside"))
    assert original_files < set(call_archive.read().inputFiles())
    assert_rows_equal(call_archive.read().select("row_id"), [("old",), ("new",)])


def test_archive_report_prunes_partitions_by_year(frame, tmp_path):
    rows = [{"call_date": day} for day in ("01/01/2017", "05/01/2018")]
    call_archive = archive.create_archive(
        frame(schemas.FIRE_CALLS, rows), str(tmp_path)
    )
    monthly_counts = volumes.count_by_month(call_archive.read())
    assert "= 2018" in summarize_plan(monthly_counts).scans[0].partition_filters
    assert collect_rows(monthly_counts) == [(5, 1)]


def test_typed_job_matches_string_based_reports_and_is_idempotent(
    sample_calls, table_name
):
    expected_reports = job.build_yearly_reports(sample_calls, 2018, volumes.REPORT_CITY)
    first_run = typed.run(sample_calls, table=table_name)
    first_run_rows = collect_rows(first_run.table)

    second_run = typed.run(first_run.table, table=table_name)

    assert_rows_equal(second_run.table, first_run_rows)
    assert second_run.table.columns == schemas.FIRE_CALLS.names
    for report_name, expected_df in expected_reports.items():
        assert_rows_equal(second_run.answers[report_name], collect_rows(expected_df))
    assert (
        "2018-01-01"
        in summarize_plan(second_run.answers["types"]).scans[0].pushed_filters
    )


@pytest.mark.parametrize(
    "limit", [joins.BROADCAST_LIMIT_BYTES, 0], ids=["broadcast", "shuffled"]
)
def test_star_schema_distinguishes_null_from_empty_and_round_trips(
    frame, tmp_path, monkeypatch, limit
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", limit)
    monkeypatch.setattr(joins, "HOT_KEYS", 1)
    places = [
        {},
        {},
        {"address": ""},
        {"city": ""},
        {"address": "a"},
        {"address": "A", "box": "1"},
    ]
    calls = frame(schemas.FIRE_CALLS, places)
    for _ in range(2):
        star_schema = star.build_star_schema(calls, str(tmp_path))

    dimension_counts = {name: df.count() for name, df in star_schema.dimensions.items()}
    assert dimension_counts == {"place": 5, "unit": 1, "kind": 1}
    assert len(star_schema.facts.columns) == 19 + 3
    assert star_schema.facts.select("place_key").distinct().count() == 5
    assert_rows_equal(star_schema.rebuilt().select(calls.columns), collect_rows(calls))


def run_forecast(frame, call_counts):
    """Return one neighborhood's forecast by month, given call counts keyed by (year, month)."""
    days = [
        f"{month:02}/01/{year}"
        for (year, month), n in call_counts.items()
        for _ in range(n)
    ]
    calls = frame(
        "call_date string, neighborhood string", [(day, "Hill") for day in days]
    )
    return dict(
        collect_rows(models.forecast_calls(calls).select("call_month", "forecast"))
    )


def test_forecast_uses_full_history_and_tolerates_outlier_dates(frame):
    flat_counts = {
        (year, month): 50 for year in range(2012, 2018) for month in range(1, 13)
    }
    baseline, with_old_calls, with_outlier = (
        run_forecast(frame, flat_counts | extra)[3]
        for extra in ({}, {(2010, 3): 200}, {(1900, 3): 1})
    )
    assert baseline == pytest.approx(50)
    assert abs(with_old_calls - baseline) > 0.5
    assert with_outlier == pytest.approx(50, rel=0.02)


def test_forecast_shrinks_but_retains_seasonality_with_short_history(frame):
    call_counts = {(2017, month): 200 if month == 7 else 100 for month in range(1, 13)}
    forecast = run_forecast(frame, call_counts)
    assert 1.2 < forecast[7] / forecast[6] < 1.9


def test_compliance_counts_each_call_once_despite_unparseable_dates(frame):
    rows = [
        (1, "B1", "01/01/2018", 3, 9.0),
        (1, "B1", "unknown", 3, 5.0),
        (2, None, "01/01/2018", None, 1.0),
        (2, "B2", "01/01/2018", 3, 8.0),
        (2, "B1", "01/01/2018", 3, 7.0),
        (3, "B1", "01/01/2018", 3, 5.5),
        (3, "B1", "01/01/2018", 3, -1.0),
        (4, None, None, 3, 6.0),
        (5, "B1", "01/01/2018", 2, 1.0),
        (6, "B1", "01/01/2018", 3, float("nan")),
        (None, "B1", "01/01/2018", 3, 1.0),
    ]
    schema = "call_number int, battalion string, call_date string, final_priority int, delay float"
    compliance = response.compute_target_compliance(frame(schema, rows))
    assert_rows_equal(compliance, [("B1", 2018, 3, 2 / 3), (None, None, 1, 0.0)])


def test_call_summary_picks_first_unit_by_delay_then_unit_id(frame):
    rows = [(1, "e1", -2.0), (1, "E2", -2.0), (1, None, -2.0), (1, "A", 4.0)]
    rows += [(1, "A", float("nan")), (2, "B", None), (3, None, 1.0), (3, "C", 2.0)]
    rows += [(None, "D", 1.0)]
    summary = response.summarize_calls(
        frame("call_number int, unit_id string, delay float", rows)
    )
    expected = [
        (1, 5, 3, -2, 4, "E2"),
        (2, 1, 1, None, None, None),
        (3, 2, 1, 1, 2, None),
    ]
    assert_rows_equal(summary, expected)


def test_rollup_depth_distinguishes_subtotals_from_null_keys(frame):
    rows = [("01/01/2018", "Hill", "Fire", 1.0), ("01/01/2018", "Hill", "Fire", 2.0)]
    rows += [("01/01/2018", "Hill", None, 6.0), ("soon", None, None, float("inf"))]
    calls = frame(
        "call_date string, neighborhood string, call_type string, delay float", rows
    )
    assert_rows_equal(
        response.build_call_rollup(calls),
        [
            (3, 2018, "Hill", "Fire", 2, 1.5),
            (3, 2018, "Hill", None, 1, 6),
            (2, 2018, "Hill", None, 3, 3),
            (1, 2018, None, None, 3, 3),
            *((depth, None, None, None, 1, None) for depth in (3, 2, 1)),
            (0, None, None, None, 4, 3),
        ],
    )


def test_daily_trend_window_spans_calendar_days_not_rows(frame):
    days = ["12/31/2017", "12/31/2017", "01/06/2018", "01/07/2018", "1/7/2018"]
    trend = volumes.compute_daily_trend(
        frame("call_date string, neighborhood string", zip(days))
    )
    assert_rows_equal(
        trend.drop("neighborhood"),
        [
            (date(2017, 12, 31), 2, 2, 0),
            (date(2018, 1, 6), 1, 3, 0),
            (date(2018, 1, 7), 1, 2, 2),
        ],
    )
