"""Run a batch job, a streaming job or a named query."""

from argparse import SUPPRESS, ArgumentParser
from collections.abc import Callable, Mapping, Sequence
from dataclasses import is_dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse import schemas
from tallyhouse.candy import job as candy_job
from tallyhouse.candy import streams as candy_streams
from tallyhouse.devices import archive as device_archive
from tallyhouse.devices import job as device_job
from tallyhouse.devices import streams as device_streams
from tallyhouse.employees import job as employee_job
from tallyhouse.employees.exports import read_whole, snapshot
from tallyhouse.employees.history import write_timeline
from tallyhouse.fire import archive, intake, star, typed
from tallyhouse.fire import job as fire_job
from tallyhouse.fire import streams as fire_streams
from tallyhouse.flights import job as flight_job
from tallyhouse.flights import lake
from tallyhouse.operators.aggregates import count_by
from tallyhouse.plans.inspection import summarize_plan
from tallyhouse.registry import get_named_queries
from tallyhouse.session import build_session
from tallyhouse.sources.files import read_csv, write_parquet
from tallyhouse.sources.jdbc import PASSWORD_VARIABLE, USER_VARIABLE, Database
from tallyhouse.sources.lines import read_lines
from tallyhouse.sources.object_store import Bucket
from tallyhouse.streaming.feeds import Feed
from tallyhouse.trips import job as trip_job
from tallyhouse.trips import streams as trip_streams
from tallyhouse.workspace import materialize

STREAMS = {
    "candy-totals": candy_streams.maintain_totals,
    "trip-ingest": trip_streams.ingest,
    "fire-daily-counts": fire_streams.maintain_daily_counts,
    "co2-hourly": device_streams.maintain_hourly_co2,
    "device-status": device_streams.maintain_status,
    "battery-alerts": device_streams.maintain_alerts,
}

# Omitted options fall back to the job function's defaults.
_ARGUMENTS: dict[str, dict[str, Any]] = {
    "csv_path": {"help": "a headed CSV file, or a folder of them"},
    "json_path": {"help": "a JSON-lines file, or a folder of them"},
    "parquet_path": {"help": "the Parquet folder to replace"},
    "archive_path": {"help": "the folder of the archive"},
    "output": {"help": "the folder to write to"},
    "landing": {"help": "the folder in which new files appear"},
    "data_dir": {"help": "the folder that holds <table>.parquet"},
    "url": {
        "help": f"a JDBC URL; set {USER_VARIABLE} and {PASSWORD_VARIABLE} to log in"
    },
    "source_table": {"help": "a database table with an emp_no column"},
    "stream": {"choices": list(STREAMS)},
    "query": {
        "choices": list(get_named_queries()),
        "metavar": "query",
        "help": "see the list command",
    },
    "--multiline": {
        "action": "store_true",
        "help": "quoted cells may hold line breaks",
    },
    "--state": {"help": "the state that gets a report of its own"},
    "--gender": {"help": "the riders whose trips are counted"},
    "--city": {"help": "the city whose neighborhoods are compared"},
    "--year": {
        "type": int,
        "help": "the year to report on, or to place yearless dates in",
    },
    "--below": {"type": int, "help": "battery levels below this are low"},
    "--time-field": {"help": "the JSON field that holds the time of a reading"},
    "--table": {"help": "the catalog table to replace"},
    "--title": {"help": "the title whose former holders are published"},
    "--top": {"type": int, "help": "how many of the highest salaries are exported"},
    "--connector-class": {
        "help": "the JDBC connector's class, if the URL does not imply it"
    },
    "--bucket": {
        "nargs": 2,
        "metavar": ("NAME", "ENDPOINT"),
        "help": "paths are keys in it",
    },
    "--file-format": {
        "choices": ["parquet", "csv", "json"],
        "help": "of the landing files",
    },
    "--files-per-batch": {
        "type": int,
        "help": "the most files that one batch takes in",
    },
    "--poll-every": {
        "help": "keep running and look for files this often, such as '1 minute'"
    },
    "--state-partitions": {"type": int, "help": "fixed by the first run"},
    "--table-buckets": {
        "type": int,
        "help": "folders of a per-device table; fixed likewise",
    },
    "--target-bytes": {"type": int, "help": "the size of file to aim for"},
    "--save-to": {"help": "replace this Parquet folder with the result"},
    "--explain": {
        "action": "store_true",
        "help": "summarize the plan of the last step",
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print its results."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    max_rows = options.pop("rows")
    if command == "list":
        for name, query in get_named_queries().items():
            print(f"{name}: {query.__doc__}")
    else:
        handler = options.pop("run")
        _print_result(
            command,
            handler(build_session(f"tallyhouse {command}"), **options),
            max_rows,
        )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tallyhouse", description=__doc__)
    parser.add_argument(
        "--rows", type=int, default=20, help="rows to print of each result"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, help_text: str, arg_names: str
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=help_text, argument_default=SUPPRESS
        )
        subparser.set_defaults(run=handler)
        for arg_name in arg_names.split():
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])

    add_command(
        "candy", candy_job.run, "total candy counts", "csv_path --state --multiline"
    )
    add_command(
        "trips", trip_job.run, "read trips under three schemas", "csv_path --gender"
    )
    add_command(
        "fire",
        fire_job.run,
        "store fire calls and answer the standing questions",
        "csv_path parquet_path --table --year --city --multiline",
    )
    add_command(
        "fire-intake",
        _run_fire_intake,
        "load calls and quarantine faults",
        "csv_path output --table",
    )
    add_command(
        "fire-archive",
        _run_fire_archive,
        "store calls by year",
        "csv_path archive_path --multiline",
    )
    add_command(
        "fire-reload",
        _run_fire_reload,
        "rid one archived year of repeats",
        "archive_path --year",
    )
    add_command(
        "fire-merge",
        _run_fire_merge,
        "merge calls into the archive",
        "csv_path archive_path output",
    )
    add_command(
        "fire-typed",
        _run_fire_typed,
        "store calls with real dates and times, and answer the yearly questions",
        "csv_path --table --year --city --multiline",
    )
    add_command(
        "fire-star",
        _run_fire_star,
        "store calls as a star schema",
        "csv_path output --multiline",
    )
    add_command(
        "devices",
        device_job.run,
        "report on device health",
        "json_path --below --time-field",
    )
    add_command(
        "device-compact",
        device_archive.compact,
        "merge the small files of a daily archive of readings",
        "archive_path --target-bytes",
    )
    add_command(
        "flights",
        flight_job.run,
        "report on delays and publish the flights",
        "csv_path output --table --year --multiline",
    )
    add_command(
        "lake",
        _run_flight_lake,
        "curate flights in an object store",
        "csv_path output --bucket --multiline",
    )
    add_command(
        "employees",
        _run_employees,
        "export top salaries and leavers",
        "url output --title --top --table --connector-class",
    )
    add_command(
        "snapshot",
        _run_snapshot,
        "copy a table of the employee database to Parquet",
        "url source_table parquet_path --connector-class",
    )
    add_command(
        "timeline",
        _run_timeline,
        "merge pay and title histories",
        "url --table --connector-class",
    )
    add_command(
        "stream",
        _stream,
        "keep a table up to date as files land",
        "stream landing output --file-format --files-per-batch --poll-every --state-partitions"
        " --table-buckets",
    )
    add_command(
        "query", _run_query, "run a named query", "query data_dir --save-to --explain"
    )
    subparsers.add_parser("list", help="list the named queries")
    return parser


def _run_fire_intake(
    spark: SparkSession, csv_path: str, output: str, table: str = "accepted_calls"
) -> intake.IngestionResult:
    return intake.ingest_batch(read_lines(spark, csv_path), table, output)


def _run_fire_archive(
    spark: SparkSession, csv_path: str, archive_path: str, multiline: bool = False
) -> DataFrame:
    calls_df = read_csv(spark, csv_path, schemas.FIRE_CALLS, multiline=multiline)
    return archive.summarize_by_year(archive.create_archive(calls_df, archive_path))


def _run_fire_reload(
    spark: SparkSession, archive_path: str, **options: Any
) -> DataFrame:
    archive_table = archive.open_archive(spark, archive_path)
    archive.deduplicate_year(archive_table, **options)
    return archive.summarize_by_year(archive_table)


def _run_fire_merge(
    spark: SparkSession, csv_path: str, archive_path: str, output: str
) -> DataFrame:
    archive_table = archive.open_archive(spark, archive_path)
    lines = read_lines(spark, csv_path)
    return count_by(
        archive.upsert_batch(archive_table, lines, f"{output}/set_aside"), "outcome"
    )


def _run_fire_typed(
    spark: SparkSession, csv_path: str, multiline: bool = False, **options: Any
) -> typed.TypedCalls:
    return typed.run(
        read_csv(spark, csv_path, schemas.FIRE_CALLS, multiline=multiline), **options
    )


def _run_fire_star(
    spark: SparkSession, csv_path: str, output: str, multiline: bool = False
) -> star.CallStarSchema:
    calls_df = read_csv(spark, csv_path, schemas.FIRE_CALLS, multiline=multiline)
    return star.build_star_schema(materialize(calls_df), output)


def _run_flight_lake(
    spark: SparkSession, bucket: Sequence[str] = (), **options: Any
) -> DataFrame:
    resolved_bucket = (
        Bucket.from_environment(*bucket) if bucket else Bucket.of_session(spark)
    )
    return lake.run(spark, bucket=resolved_bucket, **options).summary()


def _run_employees(
    spark: SparkSession, url: str, connector_class: str | None = None, **options: Any
) -> employee_job.EmployeeOutputs:
    database = Database.from_environment(url, connector_class=connector_class)
    return employee_job.run(spark, database, **options)


def _run_snapshot(
    spark: SparkSession, url: str, source_table: str, parquet_path: str, **settings: Any
) -> DataFrame:
    return snapshot(
        spark, Database.from_environment(url, **settings), source_table, parquet_path
    )


def _run_timeline(
    spark: SparkSession, url: str, connector_class: str | None = None, **options: Any
) -> DataFrame:
    database = Database.from_environment(url, connector_class=connector_class)
    history_dfs = (
        materialize(read_whole(spark, database, name))
        for name in ("salaries", "titles")
    )
    return write_timeline(*history_dfs, **options)


def _stream(spark: SparkSession, stream: str, **feed: Any) -> DataFrame:
    return STREAMS[stream](spark, Feed(**feed))


def _run_query(
    spark: SparkSession,
    query: str,
    data_dir: str,
    save_to: str = "",
    explain: bool = False,
) -> dict[str, Any]:
    result_df = get_named_queries()[query](spark, data_dir)
    plan = {"plan": str(summarize_plan(result_df))} if explain else {}
    return {**plan, query: write_parquet(result_df, save_to) if save_to else result_df}


def _print_result(title: str, result: Any, rows: int) -> None:
    """Print a DataFrame, schema or scalar, recursing into dataclasses and mappings."""
    if is_dataclass(result):
        result = vars(result)
    if isinstance(result, Mapping):
        for name, value in result.items():
            _print_result(f"{title} / {name}", value, rows)
        return
    print(f"== {title}")
    if isinstance(result, DataFrame):
        result.show(rows, truncate=False)
    else:
        print(result.treeString() if isinstance(result, StructType) else f"{result}\n")
