"""Aggregations. Each uses partial aggregation, so a hot key shuffles only one row per task.

Null keys form their own group and null measures are ignored.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, max_by, struct

from tallyhouse.functions.columns import ColumnOrName


def count_rows(df: DataFrame, name: str = "count") -> DataFrame:
    """Return the row count as a lazy single-row DataFrame."""
    return df.agg(count("*").alias(name))


def compute_total(df: DataFrame, measure: ColumnOrName) -> int:
    """Eagerly compute the sum of a measure over all rows, or 0 if there are none."""
    return df.agg(F.sum(measure)).first()[0] or 0


def count_by(df: DataFrame, *keys: ColumnOrName, name: str = "count") -> DataFrame:
    """Count the rows per key."""
    return df.groupBy(*keys).agg(count("*").alias(name))


def sum_by(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    measure: ColumnOrName,
    name: str = "total",
) -> DataFrame:
    """Sum a measure per key. The sum is null if all of the key's values are null."""
    return df.groupBy(*keys).agg(F.sum(measure).alias(name))


def avg_by(df: DataFrame, keys: Sequence[ColumnOrName], *measures: str) -> DataFrame:
    """Average each measure per key, as ``avg_<measure>``."""
    return df.groupBy(*keys).agg(*(avg(name).alias(f"avg_{name}") for name in measures))


def compute_min_max(df: DataFrame, *measures: str) -> DataFrame:
    """Return one row with ``min_<measure>`` and ``max_<measure>`` for each measure, in one pass."""
    agg_funcs = {"min": F.min, "max": F.max}
    return df.agg(
        *(
            func(name).alias(f"{prefix}_{name}")
            for name in measures
            for prefix, func in agg_funcs.items()
        )
    )


def select_distinct(df: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return the distinct combinations of ``columns``, or the distinct rows if none are given."""
    return df.select(*columns or ["*"]).distinct()


def count_row_occurrences(df: DataFrame, name: str = "copies") -> DataFrame:
    """Return each distinct row with its occurrence count."""
    return count_by(df, *df.columns, name=name)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the last row per key when sorted ascending by ``order``, with nulls first."""
    value_cols = [name for name in df.columns if name not in keys]
    last_row = max_by(struct(*value_cols), struct(*order))
    return (
        df.groupBy(*keys)
        .agg(last_row.alias("_last"))
        .select(*keys, "_last.*")
        .select(*df.columns)
    )
