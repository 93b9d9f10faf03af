"""Column expressions that map conditions to labels."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import lit, when

from tallyhouse.functions.columns import ColumnOrName, as_column

# Sentinel end date that marks an open-ended period in history tables.
OPEN_END = "9999-01-01"


def classify(rules: Iterable[tuple[Column, str]], default: str | None = None) -> Column:
    """Return the label of the first matching rule, or ``default`` if none match."""
    first_rule, *remaining_rules = rules
    case_expr = when(*first_rule)
    for condition, label in remaining_rules:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


def is_open_ended(end_date: ColumnOrName, sentinel: str = OPEN_END) -> Column:
    """Check whether the end date equals the sentinel. Never returns null."""
    return as_column(end_date).eqNullSafe(lit(sentinel).cast("date"))


def validity_status(end_date: ColumnOrName, sentinel: str = OPEN_END) -> Column:
    """Return ``current`` for the sentinel and ``left`` otherwise, regardless of today's date."""
    return classify([(is_open_ended(end_date, sentinel), "current")], "left")
