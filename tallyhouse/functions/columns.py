"""Small helpers for building column expressions."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, from_json, lit

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name or expression to a Column, as Spark's built-in functions do."""
    return col(column) if isinstance(column, str) else column


def numeric_array_literal(numbers: Sequence[float], element_type: str) -> Column:
    """Build an array literal, avoiding the per-element JVM call and plan node of ``lit``."""
    return from_json(lit(json.dumps(list(numbers))), f"array<{element_type}>")
