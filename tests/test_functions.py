"""Tests for column functions. The malformed values are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from tallyhouse import functions, schemas
from tallyhouse.functions.cells import try_cast_cell
from tests.support import assert_rows_equal

NAN, INFINITY = float("nan"), float("inf")


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(request, settings, frame):
    """Assert that an expression of the column ``x`` maps each input to its expected value."""

    def assert_cases(expression, cases, data_type="string"):
        input_df = frame(f"x {data_type}", [(value,) for value in cases])
        assert_rows_equal(input_df.select("x", expression), cases.items())

    settings("spark.sql.ansi.enabled", request.param)
    return assert_cases


def test_parse_date_accepts_only_valid_zero_padded_dates(check):
    rejected = [
        "02/29/2018",
        "13/01/2018",
        "3/7/2018",
        " 01/01/2018",
        "01/01/2018\n",
        "01/1 /2018",
    ]
    rejected += ["01/01/0000", "01/01/20180", "2018-01-01", "", None]
    accepted = {"12/31/2018": date(2018, 12, 31), "02/29/2016": date(2016, 2, 29)}
    check(functions.parse_date("x"), accepted | dict.fromkeys(rejected))


def test_parse_date_uses_custom_format(check):
    cases = {"31.12.2018": date(2018, 12, 31), "31x12x2018": None}
    check(functions.parse_date("x", "dd.MM.yyyy"), cases)


@pytest.mark.parametrize("fmt", ["M/d/yyyy", "MM/dd", "MM/dd/yyyy HH"])
def test_parse_date_rejects_unsupported_formats(fmt):
    with pytest.raises(ValueError, match="date format"):
        functions.parse_date("x", fmt)


def test_parse_wall_clock_preserves_times_in_dst_gap(check):
    cases = {
        "3/8/2015 2:30": datetime(2015, 3, 8, 2, 30),
        "03/09/2015 02:30": datetime(2015, 3, 9, 2, 30),
        **dict.fromkeys(
            ["2/30/2015 1:00", "1/1/2015 24:00", "1/1/2015 1:5", "1/1/2015 1:00 "]
        ),
    }
    check(functions.parse_wall_clock("x"), cases)


def test_parse_yearless_date_defaults_to_1970(check):
    invalid_cases = dict.fromkeys(
        ["02291245", "1011245", "01012460", "01012400", "TBA", None]
    )
    check(
        functions.parse_yearless_date("x"),
        {"01011245": date(1970, 1, 1), **invalid_cases},
    )
    check(functions.parse_yearless_date("x", 2016), {"02291245": date(2016, 2, 29)})


def test_to_int_ignores_leading_zeros_and_spaces(check):
    cases = {
        "0301": 301,
        " 305": 305,
        "-4": -4,
        "3.5": None,
        "TBA": None,
        "99999999999": None,
    }
    check(functions.to_int("x"), cases)


def test_float_guards_handle_nan_and_infinity(check):
    check(
        functions.finite("x"),
        {1.5: 1.5, NAN: None, -INFINITY: None, None: None},
        "float",
    )
    check(functions.not_nan("x"), {NAN: None, INFINITY: INFINITY, None: None}, "float")


def test_floor_to_is_exact_and_rounds_negatives_down(check):
    check(
        functions.floor_to("x", 10), {19: 10, -1: -10, 2**62 + 9: 2**62 + 6}, "bigint"
    )


def test_classify_uses_first_matching_rule(check):
    label = functions.classify([(col("x") > 5, "big"), (col("x") > 0, "some")], "none")
    check(label, {9: "big", 5: "some", 0: "none", None: "none"}, "int")


def test_validity_status_is_current_only_for_sentinel_date(check):
    non_current_cases = dict.fromkeys(
        [date(2001, 1, 1), date(2999, 1, 1), None], "left"
    )
    check(
        functions.validity_status("x"),
        {date(9999, 1, 1): "current", **non_current_cases},
        "date",
    )


@pytest.mark.parametrize(
    ("kind", "cases"),
    [
        (schemas.INT, {"+7": 7, "007": 7, " 7": None, "7.0": None, "2147483648": None}),
        (
            schemas.FLOAT,
            {"2.5": 2.5, "-.5e1": -5.0, "NaN": None, "2.5f": None, "2.5 ": None},
        ),
        (schemas.BOOLEAN, {"TRUE": True, "false": False, "t": None, "1": None}),
    ],
)
def test_try_cast_cell_accepts_only_strict_literals(check, kind, cases):
    check(try_cast_cell(col("x"), kind), cases)


def test_parse_twelve_hour_time_distinguishes_noon_from_midnight(check):
    accepted = {
        "01/02/2018 12:00:01 AM": datetime(2018, 1, 2, 0, 0, 1),
        "01/02/2018 12:30:00 PM": datetime(2018, 1, 2, 12, 30),
        "12/31/9999 11:59:59 PM": datetime(9999, 12, 31, 23, 59, 59),
        "03/11/2018 02:30:00 AM": datetime(2018, 3, 11, 2, 30),
    }
    invalid_times = [
        "00:00:00 AM",
        "13:00:00 PM",
        "1:00:00 AM",
        "01:00:60 AM",
        "01:00:00 am",
        "01:00:00",
    ]
    rejected = [
        *(f"01/02/2018 {time}" for time in invalid_times),
        "02/30/2018 01:00:00 AM",
        "",
        None,
    ]
    check(functions.parse_twelve_hour_time("x"), accepted | dict.fromkeys(rejected))


def test_parsers_accept_date_and_timestamp_inputs(check):
    day = date(2018, 3, 4)
    timestamp = datetime(2018, 3, 11, 2, 30)
    check(functions.parse_date("x"), {day: day, None: None}, "date")
    check(functions.parse_date("x"), {timestamp: timestamp.date()}, "timestamp_ntz")
    check(
        functions.parse_twelve_hour_time("x"), {timestamp: timestamp}, "timestamp_ntz"
    )
