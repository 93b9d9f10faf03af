import pytest

from tallyhouse import schemas
from tallyhouse.sources import files, folders
from tallyhouse.sources.lines import is_blank, is_header, parse_csv_lines, read_lines
from tallyhouse.sources.records import MissingFieldsError, read_records
from tallyhouse.streaming.feeds import Feed
from tallyhouse.streaming.sinks import append_to_table
from tests.awkward_tables import TEXTS
from tests.support import assert_rows_equal, get_max_partition_size, write_lines

PEOPLE_SCHEMA = schemas.make_schema(
    id=schemas.BIGINT, name=schemas.STRING, year=schemas.INT
)

# Synthetic, deliberately malformed input lines mapped to their expected records.
CSV_CASES = {
    '1,"a, ""b""",1984': (1, 'a, "b"', 1984),
    "2, c\\o ,+7": (2, " c\\o ", 7),
    'n/a,x,"1,260"': (None, "x", None),
    '4,"",1984.0': (4, None, None),
    "5,short": (5, "short", None),
    "6,long,3,surplus": (6, "long", 3),
    ",,99999999999": (None, None, None),
}
JSON_CASES = {
    '{"year": 7, "name": "\\u00e9", "id": 1, "extra": {"id": 9}}': (1, "é", 7, False),
    '{"id": "n/a", "name": "", "year": 51.5}': (None, "", None, False),
    '{"id": "3", "year": 4}': (None, None, 4, False),
    "{}": (None, None, None, False),
    '{"id": 5, "name": "cut': (None, None, None, True),
    "{'id': 6}": (None, None, None, True),
    '[{"id": 7}]': (None, None, None, True),
    "link down": (None, None, None, True),
}


@pytest.mark.parametrize(
    "schema", [PEOPLE_SCHEMA, "id BIGINT, name STRING, year INT"], ids=type
)
def test_read_csv_nulls_invalid_fields_without_dropping_records(
    spark, tmp_path, schema
):
    path = write_lines(
        tmp_path / "in.csv", ["other,header,names", "", *CSV_CASES, "   "]
    )
    assert_rows_equal(files.read_csv(spark, path, schema), CSV_CASES.values())


def test_file_line_and_stream_readers_parse_consistently(spark, tmp_path):
    schema = schemas.make_schema(
        name=schemas.STRING, delay=schemas.FLOAT, count=schemas.INT
    )
    # Additional synthetic malformed lines.
    cases = {
        "\t": ("\t", None, None),
        " \t ": (" \t ", None, None),
        " ,,": (" ", None, None),
        "007,5f,n/a": ("007", None, None),
        "7,0x1p3,٣": ("7", None, None),
        "x,NaN, 5": ("x", None, None),
        "name,delay,count": ("name", None, None),
        "x,1e1,007": ("x", 10, 7),
    }
    path = write_lines(
        tmp_path / "landing" / "a.csv", ["name,delay,count", "  ", *cases, "", " "]
    )
    lines_df = read_lines(spark, path).filter(~is_header() & ~is_blank())
    feed = Feed(f"{tmp_path}/landing", f"{tmp_path}/out", "csv")
    for result_df in (
        files.read_csv(spark, path, schema),
        files.read_csv(spark, path, schema, multiline=True),
        parse_csv_lines(lines_df, schema).select("record.*"),
        append_to_table(feed.read(spark, schema), feed),
    ):
        assert_rows_equal(result_df, cases.values())
        assert result_df.count() == len(cases)


def test_large_file_is_split_across_partitions(spark, tmp_path, settings):
    settings("spark.sql.files.maxPartitionBytes", "1000")
    stored_df = files.write_csv(
        spark.range(2000, numPartitions=1), str(tmp_path), multiline=False
    )
    for result_df in (stored_df, files.read_csv(spark, str(tmp_path), "id BIGINT")):
        assert result_df.count() == 2000
        assert get_max_partition_size(result_df) < 400


def test_schema_is_inferred_from_all_files(spark, tmp_path):
    write_lines(tmp_path / "a.csv", ["whole,mixed,text", "1,2,3"])
    write_lines(tmp_path / "b.csv", ["whole,mixed,text", "4,5.5,six"])
    inferred_df = files.read_csv(spark, str(tmp_path))
    assert inferred_df.dtypes == [
        ("whole", "int"),
        ("mixed", "double"),
        ("text", "string"),
    ]


def test_parse_csv_lines_matches_file_reader_and_flags_errors(frame):
    lines_df = frame(
        schemas.RAW_LINES, [("f", n, line) for n, line in enumerate(CSV_CASES)]
    )
    parsed_df = parse_csv_lines(lines_df, PEOPLE_SCHEMA)
    assert_rows_equal(parsed_df.select("record.*"), CSV_CASES.values())
    assert_rows_equal(parsed_df.filter("bad_shape").select("line_no"), [(4,), (5,)])
    assert_rows_equal(
        parsed_df.filter("bad_value").select("line_no"), [(2,), (3,), (6,)]
    )


def test_line_numbers_continue_across_file_splits(spark, tmp_path, settings):
    settings("spark.sql.files.maxPartitionBytes", "500")
    lines_by_file = {
        "long.csv": ["x" * (n % 9) for n in range(600)],
        "short.csv": ["one", "two"],
    }
    for name, lines in lines_by_file.items():
        write_lines(tmp_path / name, lines)
    expected = [
        (name, n, line)
        for name, lines in lines_by_file.items()
        for n, line in enumerate(lines, 1)
    ]
    assert_rows_equal(read_lines(spark, str(tmp_path)), expected)


def test_line_numbers_restart_for_files_with_same_name(spark, tmp_path):
    for day in ("monday", "tuesday"):
        write_lines(tmp_path / day / "calls.csv", [day])
    assert_rows_equal(
        read_lines(spark, f"{tmp_path}/*").select("line_no"), [(1,), (1,)]
    )


def test_read_records_distinguishes_invalid_fields_from_corrupt_records(
    spark, tmp_path
):
    path = write_lines(tmp_path / "in.json", [*JSON_CASES, "", "  "])
    assert_rows_equal(read_records(spark, path, PEOPLE_SCHEMA), JSON_CASES.values())


def test_read_records_rejects_missing_fields_but_accepts_explicit_nulls(
    spark, tmp_path
):
    lines = ['{"id": 1, "nested": {"year": 2}}'] * 3000 + ['{"name": null}']
    with pytest.raises(MissingFieldsError, match=r": year$"):
        read_records(spark, write_lines(tmp_path / "in.json", lines), PEOPLE_SCHEMA)


def test_snappy_csv_round_trip_is_lossless_except_for_empty_strings(
    spark, frame, tmp_path
):
    rows = [(text, n, text) for n, text in enumerate([*TEXTS, "\r", '"'])] + [
        (None,) * 3
    ]
    df = frame("first string, n int, last string", rows)
    for _ in range(2):
        stored_df = files.write_csv(df, str(tmp_path), compression="snappy")
    assert_rows_equal(
        stored_df, [(first or None, n, last or None) for first, n, last in rows]
    )
    assert all(
        name.endswith(".csv.snappy")
        for name in folders.list_data_files(spark, str(tmp_path))
    )


def test_single_column_csv_preserves_null_rows(frame, tmp_path):
    rows = [(1,), (None,), (None,)]
    assert_rows_equal(files.write_csv(frame("n int", rows), str(tmp_path)), rows)


def test_lz4_json_round_trip_is_lossless(spark, frame, tmp_path):
    rows = [(text, 2**63 - 1, 0.1 + 0.2) for text in TEXTS] + [
        (None,) * 3,
        ("", 0, float("inf")),
    ]
    df = frame("text string, whole bigint, fraction double", rows)
    stored_df = files.write_json(df, str(tmp_path), compression="lz4")
    assert sorted(map(repr, stored_df.collect())) == sorted(map(repr, df.collect()))
    assert all(
        name.endswith(".json.lz4")
        for name in folders.list_data_files(spark, str(tmp_path))
    )


def test_overwrite_replaces_other_formats_and_preserves_sibling_files(spark, tmp_path):
    sibling_file = tmp_path / "out.txt"
    output_dir = str(tmp_path / "out")
    sibling_file.write_text("keep")
    files.write_json(spark.range(9), output_dir)
    assert_rows_equal(files.write_parquet(spark.range(2), output_dir), [(0,), (1,)])
    assert sibling_file.read_text() == "keep"


def test_overwrite_ignores_session_dynamic_partition_overwrite_mode(
    frame, tmp_path, settings
):
    settings("spark.sql.sources.partitionOverwriteMode", "dynamic")
    for part in (1, 2):
        df = frame("value string, part int", [("x", part)])
        stored_df = files.write_parquet(df, str(tmp_path), partition_by=["part"])
    assert_rows_equal(stored_df, [("x", 2)])
