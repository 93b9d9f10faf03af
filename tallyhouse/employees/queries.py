"""Named queries over the employee tables, each paired with its DuckDB reference SQL."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.employees import history
from tallyhouse.sources.files import load_table
from tallyhouse.workspace import create_database


def _load_employee_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        load_table(spark, data_dir, name)
        for name in ("employees", "salaries", "titles")
    ]


EMPLOYEE_CURRENT_ROSTER_SQL = """
WITH roster AS (
    SELECT emp_no, last_name, hire_date,
           (SELECT title FROM titles t WHERE t.emp_no = e.emp_no AND to_date = '9999-01-01'
            ORDER BY from_date DESC, title LIMIT 1) AS title,
           (SELECT salary FROM salaries s WHERE s.emp_no = e.emp_no AND to_date = '9999-01-01'
            ORDER BY from_date DESC LIMIT 1) AS salary
    FROM employees e
)
SELECT *, if(title IS NULL, 'left', 'current') AS status FROM roster
"""


TITLE_PAY_BANDS_SQL = f"""
SELECT title, count(*) AS people,
       list(salary ORDER BY salary)[(count(*) + 3) // 4] AS lower_quartile,
       list(salary ORDER BY salary)[(count(*) + 1) // 2] AS median_salary,
       list(salary ORDER BY salary)[(3 * count(*) + 3) // 4] AS upper_quartile
FROM ({EMPLOYEE_CURRENT_ROSTER_SQL})
WHERE title IS NOT NULL AND salary IS NOT NULL
GROUP BY title
"""


SALARY_BY_TITLE_SQL = """
WITH titled AS (
    SELECT salary, gender, year(s.from_date)::INT AS salary_year,
           (SELECT title FROM titles t
            WHERE t.emp_no = s.emp_no AND t.from_date <= s.from_date AND t.to_date > s.from_date
            ORDER BY t.from_date DESC, title LIMIT 1) AS title
    FROM salaries s LEFT JOIN employees e ON e.emp_no = s.emp_no
)
SELECT title, gender, salary_year,
       count(*) AS salary_rows, avg(salary) AS mean_salary, max(salary) AS max_salary
FROM titled
GROUP BY ALL
"""


def salary_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate salaries by title, gender and year, using the title as of each salary's start."""
    return history.aggregate_salary_by_title(*_load_employee_tables(spark, data_dir))


EMPLOYEE_TIMELINE_SQL = """
WITH turns AS (
    SELECT DISTINCT emp_no, unnest([from_date, to_date]) AS turn
    FROM (FROM salaries UNION ALL BY NAME FROM titles)
),
states AS (
    SELECT emp_no, turn,
           (SELECT salary FROM salaries s
            WHERE s.emp_no = d.emp_no AND from_date <= turn AND turn < to_date
            ORDER BY from_date DESC LIMIT 1) AS salary,
           (SELECT title FROM titles t
            WHERE t.emp_no = d.emp_no AND from_date <= turn AND turn < to_date
            ORDER BY from_date DESC, title LIMIT 1) AS title
    FROM turns d
    WHERE turn IS NOT NULL
),
changes AS (
    SELECT * FROM states
    WINDOW career AS (PARTITION BY emp_no ORDER BY turn)
    QUALIFY salary IS DISTINCT FROM lag(salary) OVER career
         OR title IS DISTINCT FROM lag(title) OVER career
)
SELECT emp_no, turn AS from_date, lead(turn) OVER (PARTITION BY emp_no ORDER BY turn) AS to_date,
       salary, title
FROM changes
QUALIFY salary IS NOT NULL OR title IS NOT NULL
"""


def employee_timeline_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each employee's salary and title history as one non-overlapping timeline."""
    _, salaries, titles = _load_employee_tables(spark, data_dir)
    return history.write_timeline(
        salaries, titles, f"{create_database(spark, 'staff')}.timeline"
    )


SALARY_RAISES_SQL = """
SELECT emp_no, later.from_date, later.salary, earlier.salary AS previous_salary,
       later.salary::BIGINT - earlier.salary AS raise_amount,
       raise_amount / nullif(earlier.salary, 0) AS raise_rate
FROM salaries later
ASOF JOIN (SELECT * RENAME (emp_no AS person) FROM salaries) earlier
       ON emp_no = person AND later.from_date > earlier.from_date
"""


def salary_raises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the absolute and relative change between each employee's consecutive salaries."""
    return history.salary_raises(load_table(spark, data_dir, "salaries"))


PAYROLL_BY_YEAR_SQL = """
WITH years AS (
    SELECT unnest(generate_series(year(min(from_date)), year(max(from_date))))::INT AS payroll_year
    FROM salaries
),
paid AS (
    SELECT payroll_year, emp_no, arg_max(salary, from_date) AS salary
    FROM years
    LEFT JOIN salaries ON from_date <= make_date(payroll_year, 12, 31)
                      AND to_date > make_date(payroll_year, 12, 31)
    GROUP BY ALL
)
SELECT payroll_year, count(emp_no) AS headcount, coalesce(sum(salary), 0)::BIGINT AS payroll
FROM paid
GROUP BY ALL
"""


def payroll_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return headcount and total payroll at the end of each year."""
    return history.aggregate_payroll_by_year(load_table(spark, data_dir, "salaries"))


LEAVER_NEXT_TITLE_SQL = """
WITH closed AS (
    SELECT emp_no,
           (SELECT title FROM titles n WHERE n.emp_no = t.emp_no AND n.from_date > t.from_date
            ORDER BY n.from_date, n.title LIMIT 1) AS next_title,
           emp_no IN (SELECT emp_no FROM titles WHERE to_date = '9999-01-01') AS still_employed
    FROM titles t
    WHERE title = 'Senior Engineer' AND to_date IS DISTINCT FROM '9999-01-01'
)
SELECT next_title, still_employed, count(*) AS spells, count(DISTINCT emp_no) AS people
FROM closed
GROUP BY ALL
"""


def leaver_next_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """What became of former senior engineers."""
    return history.summarize_leaver_next_titles(load_table(spark, data_dir, "titles"))


TITLE_TRANSITIONS_SQL = """
WITH moves AS (
    SELECT t.title, n.title AS next_title, n.from_date - t.from_date AS days
    FROM titles t JOIN titles n ON n.emp_no = t.emp_no AND n.from_date > t.from_date
    QUALIFY row_number() OVER (
        PARTITION BY t.emp_no, t.title, t.from_date ORDER BY n.from_date, n.title
    ) = 1
)
SELECT title, next_title, count(*) AS moves, avg(days) AS mean_days FROM moves GROUP BY ALL
"""


def title_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transition count and mean days to transition for each pair of titles."""
    return history.compute_title_transitions(load_table(spark, data_dir, "titles"))


EMPLOYEE_HISTORY_AUDIT_SQL = """
WITH periods AS (
    SELECT 'salaries' AS source, emp_no, from_date, to_date FROM salaries
    UNION ALL
    SELECT 'titles', emp_no, from_date, to_date FROM titles
),
followed AS (
    SELECT p.*, n.from_date AS next_from_date
    FROM periods p
    ASOF LEFT JOIN periods n
         ON p.source = n.source AND p.emp_no = n.emp_no AND p.from_date < n.from_date
)
SELECT *, CASE WHEN emp_no NOT IN (SELECT emp_no FROM employees) THEN 'unknown_employee'
               WHEN to_date IS NULL THEN 'no_end'
               WHEN to_date <= from_date THEN 'empty_period'
               WHEN to_date > next_from_date THEN 'overlap'
               WHEN to_date < next_from_date THEN 'gap' END AS fault
FROM followed
WHERE fault IS NOT NULL
"""


def employee_history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit salaries and titles for unknown employees, invalid periods, overlaps and gaps."""
    return history.audit_histories(*_load_employee_tables(spark, data_dir))
