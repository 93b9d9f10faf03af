from datetime import date

import pytest

from tallyhouse import schemas
from tallyhouse.employees import history
from tests.support import assert_rows_equal

OPEN_END = date(9999, 1, 1)


def new_year(year):
    return date(year, 1, 1)


def make_employee(emp_no):
    """Return a synthetic employee row."""
    return emp_no, new_year(1970), "Zoë", "O'Neil", "F", new_year(2000)


def test_earlier_title_resumes_after_overlapping_title_ends(frame):
    titles = [
        (1, "Clerk", new_year(2001), OPEN_END),
        (1, "Chief", new_year(2002), new_year(2003)),
    ]
    salaries = [(1, 7, new_year(year), OPEN_END) for year in range(2000, 2004)]
    result_df = history.aggregate_salary_by_title(
        frame(schemas.EMPLOYEES, []),
        frame(schemas.SALARIES, salaries),
        frame(schemas.TITLES, titles),
    )
    expected = zip([None, "Clerk", "Chief", "Clerk"], range(2000, 2004))
    assert_rows_equal(result_df.select("title", "salary_year"), expected)


def test_payroll_counts_each_employee_once_and_keeps_empty_years(frame):
    salaries = [
        (1, 10, new_year(2001), date(2002, 12, 31)),
        (1, 20, date(2001, 12, 31), new_year(2002)),
        (2, 30, new_year(2003), OPEN_END),
    ]
    payroll_df = history.aggregate_payroll_by_year(frame(schemas.SALARIES, salaries))
    assert_rows_equal(payroll_df, [(2001, 1, 20), (2002, 0, 0), (2003, 1, 30)])


def make_titles(frame, *rows):
    """Build a titles DataFrame from (emp_no, title, start year, end year) tuples."""
    dated_rows = [
        (*key, new_year(start), end and new_year(end)) for *key, start, end in rows
    ]
    return frame(schemas.TITLES, dated_rows)


def make_salaries(frame, *rows):
    """Build a salaries DataFrame from (emp_no, salary, start year, end year) tuples."""
    return frame(
        schemas.SALARIES, [(*row[:2], *map(new_year, row[2:])) for row in rows]
    )


def test_timeline_merges_unchanged_periods_resumes_earlier_ones_and_skips_gaps(
    frame, table_name
):
    salaries_df = make_salaries(
        frame, (1, 10, 2001, 2006), (1, 10, 2002, 2003), (1, 20, 2004, 2005)
    )
    titles_df = make_titles(
        frame,
        (1, "b", 2003, 2007),
        (1, "B", 2003, 2004),
        (1, "b", 2008, 9999),
        (1, "Never", 2009, None),
        (2, "Alone", 2001, 2002),
        (3, "Backwards", 2002, 2001),
    )
    expected = [
        (1, 2001, 2003, 10, None),
        (1, 2003, 2004, 10, "B"),
        (1, 2004, 2005, 20, "b"),
    ]
    expected += [
        (1, 2005, 2006, 10, "b"),
        (1, 2006, 2007, None, "b"),
        (1, 2008, 9999, None, "b"),
    ]
    expected += [(2, 2001, 2002, None, "Alone")]
    for _ in range(2):
        stored_df = history.write_timeline(salaries_df, titles_df, table_name)
    assert_rows_equal(
        stored_df, [(row[0], *map(new_year, row[1:3]), *row[3:]) for row in expected]
    )


def test_salary_changes_follow_start_dates_and_include_decreases_and_zero_salaries(
    frame,
):
    salaries = (
        (1, 0, 2001, 9999),
        (1, 8, 2002, 2001),
        (1, 6, 2009, 2010),
        (2, 5, 2001, 2002),
    )
    assert_rows_equal(
        history.salary_raises(make_salaries(frame, *salaries)),
        [(1, new_year(2002), 8, 0, 8, None), (1, new_year(2009), 6, 8, -2, -0.25)],
    )


@pytest.fixture
def careers(frame):
    return make_titles(
        frame,
        (1, "Clerk", 2001, 2002),
        (1, "Aide", 2001, 2002),
        (1, "b", 2002, 9999),
        (1, "B", 2002, 2003),
        (2, "Clerk", 2001, None),
        (2, "B", 2003, 2004),
        (2, "Clerk", 2005, 2999),
        (3, "Clerk", 2001, 9999),
    )


def test_leaver_next_title_starts_strictly_later(careers):
    assert_rows_equal(
        history.summarize_leaver_next_titles(careers, "Clerk"),
        [("B", True, 1, 1), ("B", False, 1, 1), (None, False, 1, 1)],
    )


def test_transitions_use_first_title_on_next_start_date(careers):
    assert_rows_equal(
        history.compute_title_transitions(careers),
        [("Clerk", "B", 2, 547.5), ("Aide", "B", 1, 365), ("B", "Clerk", 1, 731)],
    )


def test_audit_reports_first_violation_per_period(frame):
    periods = [(2001, 2002), (2002, 2003), (2004, 9999), (2005, 2005), (2006, 2007)]
    violations_df = history.audit_histories(
        frame(schemas.EMPLOYEES, [make_employee(1)]),
        make_salaries(frame, *((1, 5, *period) for period in periods)),
        make_titles(
            frame, (1, "a", 2001, None), (1, "b", 2001, 9999), (2, "a", 2001, None)
        ),
    )
    assert_rows_equal(
        violations_df.selectExpr(
            "source", "emp_no", "year(from_date)", "year(next_from_date)", "fault"
        ),
        [
            ("salaries", 1, 2002, 2004, "gap"),
            ("salaries", 1, 2004, 2005, "overlap"),
            ("salaries", 1, 2005, 2006, "empty_period"),
            ("titles", 1, 2001, None, "no_end"),
            ("titles", 2, 2001, None, "unknown_employee"),
        ],
    )
