"""Column profiling and type inference."""

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    length,
    lit,
    struct,
    trim,
    when,
)

from tallyhouse.functions import classify
from tallyhouse.functions.cells import DECIMAL_PATTERN, INTEGER_PATTERN
from tallyhouse.operators.aggregates import count_by


def profile_columns(df: DataFrame) -> DataFrame:
    """Count rows, nulls and exact distinct values per column, plus string blanks and max length.

    Columns of the same type are unpivoted together and counted by value, so every cell is read once
    and the shuffle is partitioned by value rather than only by column.
    """
    by_type = defaultdict(list)
    for name, dtype in df.dtypes:
        by_type[dtype].append(name)
    profiles = [
        _profile_columns_of_type(df, names, dtype) for dtype, names in by_type.items()
    ]
    return reduce(DataFrame.unionByName, profiles)


def _profile_columns_of_type(
    df: DataFrame, names: Sequence[str], dtype: str
) -> DataFrame:
    value, row_count = col("value"), col("rows")
    unpivoted = df.unpivot([], names, "column_name", "value")
    # Zero-count placeholder rows ensure that every column is profiled even if the table is empty.
    placeholders = df.sparkSession.range(1).select(
        explode(lit(names)), lit(None).cast(dtype), lit(0)
    )
    value_counts = count_by(unpivoted, "column_name", "value", name="rows").union(
        placeholders
    )

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, row_count).otherwise(0))

    is_string = dtype == "string"
    blank_count = count_where(trim(value) == "") if is_string else lit(None)
    max_length = F.max(length(value)) if is_string else lit(None)
    return value_counts.groupBy("column_name").agg(
        F.sum(row_count).alias("row_count"),
        count_where(value.isNull()).alias("null_count"),
        count(value).alias("distinct_count"),
        blank_count.cast("bigint").alias("blank_count"),
        max_length.cast("int").alias("max_length"),
    )


def infer_column_types(df: DataFrame) -> DataFrame:
    """Return the inferred type (``kind``) and non-null count (``filled``) of each string column.

    The type is ``integer`` or ``fraction`` if all non-null values have that format, else ``text``.
    Spark's schema inference would treat ``5f``, ``NaN`` and very long integers as fractional.
    """
    integer, fraction, text = range(3)
    aliases = [f"cell_{n}" for n in range(len(df.columns))]

    def summarize_column(ordinal: int, name: str, column: Column) -> Column:
        required_type = (
            when(column.rlike(INTEGER_PATTERN), integer)
            .when(column.rlike(DECIMAL_PATTERN), fraction)
            .when(column.isNotNull(), text)
        )
        widest = F.max(required_type)
        dtype = classify(
            [(widest == integer, "integer"), (widest == fraction, "fraction")], "text"
        )
        return struct(
            lit(ordinal).alias("ordinal"),
            lit(name).alias("column_name"),
            dtype.alias("kind"),
            count(column).alias("filled"),
        )

    stats = [
        summarize_column(n + 1, name, col(aliases[n]))
        for n, name in enumerate(df.columns)
    ]
    return df.toDF(*aliases).agg(array(*stats).alias("all")).select(inline("all"))
