"""Fuzz readers, writers and parsers on synthetic text, using the standard library as reference."""

import csv
import io
import random
import re
from datetime import datetime

import pytest

from tallyhouse import functions, schemas
from tallyhouse.sources import files
from tallyhouse.sources.lines import parse_csv_lines
from tests.support import assert_rows_equal, write_lines

CELLS_SCHEMA = schemas.make_schema(a=schemas.STRING, b=schemas.STRING, c=schemas.STRING)
SINGLE_LINE_CHARS = '""",, \\\'#aé😀\t\u2028'


def make_random_rows(alphabet):
    rng = random.Random(11)
    values = (
        "".join(rng.choices(alphabet, k=rng.randrange(5))) or None
        for _ in range(15_000)
    )
    return list(zip(values, values, values))


def test_csv_readers_parse_stdlib_writer_output(spark, frame, tmp_path):
    rows = make_random_rows(SINGLE_LINE_CHARS)
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(rows)
    lines = buffer.getvalue().split("\n")[:-1]

    file_df = files.read_csv(
        spark, write_lines(tmp_path / "in.csv", ["a,b,c", *lines]), CELLS_SCHEMA
    )
    parsed_lines_df = parse_csv_lines(frame("line string", zip(lines)), CELLS_SCHEMA)

    assert_rows_equal(file_df, rows)
    assert_rows_equal(parsed_lines_df.filter("NOT bad_shape").select("record.*"), rows)


@pytest.mark.parametrize("write", [files.write_csv, files.write_json])
def test_writers_round_trip_random_text(frame, tmp_path, write):
    rows = make_random_rows(SINGLE_LINE_CHARS + "\n\r")
    assert_rows_equal(write(frame(CELLS_SCHEMA, rows), str(tmp_path)), rows)


@pytest.mark.parametrize(
    ("parse", "sample", "layout", "fmt"),
    [
        (functions.parse_date, "02/28/2016", r"\d\d/\d\d/\d{4}", "%m/%d/%Y"),
        (
            functions.parse_wall_clock,
            "3/28/2015 2:30",
            r"\d\d?/\d\d?/\d{4} \d\d?:\d\d",
            "%m/%d/%Y %H:%M",
        ),
        (functions.parse_yearless_time, "02282359", r"\d{8}", "%m%d%H%M"),
    ],
)
def test_time_parsers_match_strptime(frame, parse, sample, layout, fmt):
    rng = random.Random(12)

    def corrupt(text):
        index = rng.randrange(len(text) + 1)
        char = rng.choice([*"0123456789/: T+-\n٣", ""])
        return text[:index] + char + text[index + rng.choice([0, 1, 1]) :]

    def parse_with_strptime(text):
        if not re.fullmatch(layout, text, re.ASCII):
            return None
        strptime_args = (text, fmt) if "%Y" in fmt else (f"1970{text}", f"%Y{fmt}")
        try:
            return datetime.strptime(*strptime_args)
        except ValueError:
            return None

    inputs = {corrupt(corrupt(sample)) for _ in range(8000)}
    parsed_df = frame("x string", zip(inputs)).select(
        "x", parse("x").cast("timestamp_ntz")
    )
    assert_rows_equal(parsed_df, [(text, parse_with_strptime(text)) for text in inputs])
