"""Analysis of salary and title changes over time.

Each period is the half-open interval ``[from_date, to_date)``. Periods may overlap or have gaps.
The primary key allows one salary per employee and start date, and titles are pre-aggregated to
the same grain. Per-employee window partitions thus hold at most one row per day, even with skew.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    lag,
    lead,
    least,
    lit,
    max_by,
    struct,
    try_divide,
)

from tallyhouse.employees.reports import REPORT_TITLE
from tallyhouse.functions import classify, is_open_ended
from tallyhouse.operators.periods import explode_years, join_point_in_time
from tallyhouse.operators.relational import union_with_label
from tallyhouse.sources import catalog

_HISTORY_KEYS = ["emp_no", "from_date"]


def salary_raises(salaries: DataFrame) -> DataFrame:
    """Compute the absolute and relative change between each employee's consecutive salaries."""
    previous_salary = lag("salary").over(_employee_history_window())
    lagged_df = salaries.select(
        "emp_no", "from_date", "salary", previous_salary.alias("previous_salary")
    )
    raise_amount = col("salary").cast("bigint") - col("previous_salary")
    return lagged_df.dropna(subset="previous_salary").withColumns(
        {
            "raise_amount": raise_amount,
            "raise_rate": try_divide(raise_amount, "previous_salary"),
        }
    )


def aggregate_salary_by_title(
    employees: DataFrame, salaries: DataFrame, titles: DataFrame
) -> DataFrame:
    """Aggregate salaries by title, gender and year, using the title as of each salary's start date."""
    salary_df = salaries.select("emp_no", "from_date", "salary")
    salary_df = salary_df.join(employees.select("emp_no", "gender"), "emp_no", "left")
    return (
        join_point_in_time(salary_df, titles, "emp_no", "from_date", "title")
        .groupBy("title", "gender", F.year("from_date").alias("salary_year"))
        .agg(
            count("*").alias("salary_rows"),
            avg("salary").alias("mean_salary"),
            F.max("salary").alias("max_salary"),
        )
    )


def build_timeline(salaries: DataFrame, titles: DataFrame) -> DataFrame:
    """Build an SCD Type 2 timeline: one row per employee and period of unchanged salary and title.

    Where periods overlap, the latest start takes precedence, and an older period resumes when the
    newer one ends. Salary or title is null where none is in effect; periods with neither are dropped.
    """
    periods_df = salaries.drop("salary").unionByName(titles.drop("title"))
    boundaries_df = periods_df.select(
        "emp_no", explode(array("from_date", "to_date")).alias("from_date")
    )
    timeline_df = boundaries_df.dropna().distinct()
    for history_df, value_column in ((salaries, "salary"), (titles, "title")):
        timeline_df = join_point_in_time(
            timeline_df, history_df, "emp_no", "from_date", value_column
        )

    tracked_values = struct("salary", "title")
    return (
        timeline_df.withColumn(
            "same",
            tracked_values.eqNullSafe(
                lag(tracked_values).over(_employee_history_window())
            ),
        )
        .filter("NOT same")
        .withColumn("to_date", lead("from_date").over(_employee_history_window()))
        .dropna(how="all", subset=["salary", "title"])
        .select(*_HISTORY_KEYS, "to_date", "salary", "title")
    )


def write_timeline(
    salaries: DataFrame, titles: DataFrame, table: str = "timeline"
) -> DataFrame:
    """Overwrite a catalog table with the merged timeline and return the table."""
    return catalog.recreate_table(build_timeline(salaries, titles), table)


def aggregate_payroll_by_year(salaries: DataFrame) -> DataFrame:
    """Compute headcount and payroll as of 31 December, from the first to the last salary start year."""
    year_bounds = salaries.agg(
        F.year(F.min("from_date")), F.year(F.max("from_date"))
    ).first()
    first_year, last_year = (lit(year).cast("int") for year in year_bounds)
    years_df = salaries.sparkSession.range(1).select(
        explode_years(first_year, last_year).alias("payroll_year")
    )

    payroll_year = explode_years(
        F.year("from_date"), least(F.year("to_date") - 1, last_year)
    )
    totals_df = (
        salaries.withColumn("payroll_year", payroll_year)
        .groupBy("payroll_year", "emp_no")
        .agg(max_by("salary", "from_date").alias("salary"))
        .groupBy("payroll_year")
        .agg(count("*").alias("headcount"), F.sum("salary").alias("payroll"))
    )
    return years_df.join(totals_df, "payroll_year", "left").fillna(0)


def summarize_leaver_next_titles(
    titles: DataFrame, title: str = REPORT_TITLE
) -> DataFrame:
    """Count closed periods in ``title`` and their employees, by next title and employment status."""
    is_open = is_open_ended("to_date")
    by_start_date_df = _aggregate_by_start_date(
        titles,
        bool_or(is_open).alias("has_open"),
        count_if((col("title") == title) & ~is_open).alias("spells"),
    )
    return (
        by_start_date_df.withColumn(
            "still_employed", bool_or("has_open").over(Window.partitionBy("emp_no"))
        )
        .filter(col("spells") > 0)
        .groupBy("next_title", "still_employed")
        .agg(F.sum("spells").alias("spells"), count_distinct("emp_no").alias("people"))
    )


def compute_title_transitions(titles: DataFrame) -> DataFrame:
    """Compute the transition count and mean days to transition for each pair of titles."""
    days_to_transition = datediff("next_from_date", "from_date")
    return (
        titles.join(_aggregate_by_start_date(titles), _HISTORY_KEYS)
        .dropna(subset="next_from_date")
        .groupBy("title", "next_title")
        .agg(count("*").alias("moves"), avg(days_to_transition).alias("mean_days"))
    )


def audit_histories(
    employees: DataFrame, salaries: DataFrame, titles: DataFrame
) -> DataFrame:
    """Return invalid salary and title periods, with the first failed validation rule in ``fault``."""
    history_dfs = {
        "salaries": salaries.withColumn(
            "next_from_date", lead("from_date").over(_employee_history_window())
        ),
        "titles": titles.join(_aggregate_by_start_date(titles), _HISTORY_KEYS),
    }
    employee_ids_df = employees.select("emp_no", lit(True).alias("known"))
    joined_dfs = {
        name: df.join(employee_ids_df, "emp_no", "left")
        for name, df in history_dfs.items()
    }

    end_date = col("to_date")
    next_start_date = col("next_from_date")
    validation_rules = [
        (col("known").isNull(), "unknown_employee"),
        (end_date.isNull(), "no_end"),
        (end_date <= col("from_date"), "empty_period"),
        (end_date > next_start_date, "overlap"),
        (end_date < next_start_date, "gap"),
    ]
    return (
        union_with_label("source", joined_dfs)
        .select(
            "source",
            *_HISTORY_KEYS,
            end_date,
            next_start_date,
            classify(validation_rules).alias("fault"),
        )
        .dropna(subset="fault")
    )


def _aggregate_by_start_date(titles: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Aggregate titles by employee and start date, adding the next start date and title.

    If several titles share a start date, the first in alphabetical order is used.
    """
    by_start_date_df = titles.groupBy(*_HISTORY_KEYS).agg(
        F.min("title").alias("title"), *agg_exprs
    )
    lead_columns = {
        f"next_{name}": lead(name).over(_employee_history_window())
        for name in ("from_date", "title")
    }
    return by_start_date_df.withColumns(lead_columns).drop("title")


def _employee_history_window() -> WindowSpec:
    return Window.partitionBy("emp_no").orderBy("from_date")
