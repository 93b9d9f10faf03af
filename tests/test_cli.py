import json
from datetime import date

import pytest

from tallyhouse import cli, schemas
from tallyhouse.devices import archive
from tests.support import assert_rows_equal, write_lines


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Run a CLI command with the test SparkSession and return its stdout."""
    monkeypatch.setattr(cli, "build_session", lambda name: spark)

    def run_command(*args):
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_command


@pytest.mark.parametrize(
    "job", ["candy", "trips", "fire", "devices", "flights", "employees"]
)
def test_job_requires_input_argument(run, capsys, job):
    with pytest.raises(SystemExit) as exc_info:
        run(job)
    assert exc_info.value.code != 0
    assert "required" in capsys.readouterr().err


def test_candy_prints_reports_and_group_counts(run, tmp_path):
    path = write_lines(
        tmp_path / "in.csv", ["State,Color,Count", "NV,Red,41", "CA,Red,5"]
    )
    output = run("candy", path, "--state", "NV")
    assert "== candy / all_groups\n2" in output
    assert "41" in output.partition("one_state")[2]


def test_trips_prints_each_schema(run, tmp_path):
    path = write_lines(tmp_path / "in.csv", [",".join(schemas.BIKE_TRIPS.names), "1"])
    assert run("trips", path).count("|-- trip_id") == 3


def test_fire_commands_validate_and_merge_input_files(run, spark, tmp_path, table_name):
    path = write_lines(
        tmp_path / "in.csv", ["header", "1,,,,01/01/2018" + "," * 22 + "id,", "2"]
    )
    assert "bad_shape" in run(
        "fire-intake", path, tmp_path / "intake", "--table", table_name
    )
    assert "inserted" in run(
        "fire-merge", path, tmp_path / "archive", tmp_path / "merge"
    )
    stored_df = spark.read.parquet(str(tmp_path / "archive"))
    assert_rows_equal(stored_df.select("row_id", "call_year"), [("id", 2018)])


def test_fire_commands_archive_calls_and_reload_one_year(run, spark, tmp_path):
    path = write_lines(
        tmp_path / "in.csv", ["header", *["1,,,,01/01/2017", "2,,,,01/01/2018"] * 2]
    )
    run("fire-archive", path, tmp_path / "archive")
    run("fire-reload", tmp_path / "archive", "--year", 2017)
    stored_df = spark.read.parquet(str(tmp_path / "archive"))
    assert_rows_equal(stored_df.select("call_year"), [(2017,), (2018,), (2018,)])


@pytest.mark.parametrize(
    ("job", "options", "shown"),
    [
        ("fire", ["--year", 2017, "--city", "SF", "--multiline"], "answers / busiest"),
        ("flights", ["--year", 2016], "files / extract"),
        ("lake", [], "curated"),
        ("fire-star", [], "dimensions / place"),
    ],
)
def test_jobs_with_output_path_accept_options(run, tmp_path, job, options, shown):
    path = write_lines(tmp_path / "in.csv", ["header", "02290900,5,10,ORD,01/01/2017"])
    assert shown in run(job, path, tmp_path / "out", *options)


def test_fire_typed_parses_call_dates(run, tmp_path, table_name):
    path = write_lines(tmp_path / "in.csv", ["header", "1,,,,01/02/2018"])
    assert "2018-01-02" in run("fire-typed", path, "--table", table_name)


def test_device_compact_runs_on_readings_archive(run, frame, tmp_path):
    archive.load(frame(schemas.IOT_DEVICES, [{"timestamp_ms": 0}]), str(tmp_path))
    assert "1970-01-01" in run("device-compact", tmp_path, "--target-bytes", 1000)


def test_batch_and_streaming_jobs_accept_json_readings(run, tmp_path):
    reading = dict.fromkeys(schemas.IOT_DEVICES.names) | {
        "timestamp_ms": 1,
        "c02_level": 941,
    }
    landing_dir = tmp_path / "landing"
    write_lines(landing_dir / "a.json", [json.dumps(reading)])
    assert "941" in run("devices", landing_dir, "--below", 5)
    assert "941" in run(
        "stream", "co2-hourly", landing_dir, tmp_path / "out", "--file-format", "json"
    )


def test_named_queries_can_be_listed_explained_and_saved(
    run, spark, sample_dir, tmp_path
):
    assert "fire_calls_by_month: Calls per month" in run("list")
    output = run(
        "query", "fire_calls_by_month", sample_dir, "--explain", "--save-to", tmp_path
    )
    assert "hazards: none" in output
    assert spark.read.parquet(str(tmp_path)).count() == 12
