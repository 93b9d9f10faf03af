"""Sorting, top-k and row numbering. Nulls sort first when ascending and last when descending."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, monotonically_increasing_id, shiftright

from tallyhouse.functions.columns import ColumnOrName, as_column, numeric_array_literal
from tallyhouse.operators.aggregates import count_by
from tallyhouse.operators.joins import join_lookup
from tallyhouse.workspace import checkpoint

INPUT_POSITION = "_input_place"

# monotonically_increasing_id stores the row index within a partition in this many low bits.
_ROW_BITS = 33


def sort(df: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Sort by the given keys. A column name prefixed with ``-`` sorts descending."""
    return df.orderBy(
        *(
            desc(key[1:]) if isinstance(key, str) and key.startswith("-") else key
            for key in keys
        )
    )


def with_input_position(df: DataFrame) -> DataFrame:
    """Add ``INPUT_POSITION``, a tiebreaker that lets rows with equal sort keys span partitions.

    The position must be deterministic across task retries, so apply this before any shuffle.
    """
    return df.withColumn(INPUT_POSITION, monotonically_increasing_id())


def sort_skewed(df: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Sort rows read from files by keys that may be heavily skewed."""
    return sort(with_input_position(df), *keys, INPUT_POSITION).drop(INPUT_POSITION)


def head(df: DataFrame, n: int, order_by: Sequence[ColumnOrName] = ()) -> DataFrame:
    """Return the first ``n`` rows. The result is deterministic only if the ordering has no ties."""
    return (sort(df, *order_by) if order_by else df).limit(n)


def top_k(
    df: DataFrame, by: ColumnOrName, k: int, tiebreak: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Return the ``k`` rows with the highest ``by``, using per-task top-k to avoid a full sort."""
    return head(df, k, [as_column(by).desc(), *tiebreak])


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], k: int, name: str
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1.

    Spark also applies the limit before the shuffle, so a skewed group sends ``k`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(name, row_number).filter(col(name) <= k)


def rank_in_group(df: DataFrame, keys: Sequence[str], by: str, name: str) -> DataFrame:
    """Rank each group's rows by a low-cardinality column, in descending order.

    Ties share a rank. Ranks are computed from per-value counts and joined back, so no single task
    has to process an entire group.
    """
    counts = count_by(df, *keys, by, name="_rows")
    row_count = col("_rows")
    rank = (
        F.sum(row_count).over(Window.partitionBy(*keys).orderBy(desc(by)))
        - row_count
        + 1
    )
    return join_lookup(df, counts.select(*keys, by, rank.alias(name)), [*keys, by])


def number_rows(df: DataFrame, order: Sequence[ColumnOrName], name: str) -> DataFrame:
    """Sort a table and number its rows from 1, without moving them to a single partition.

    Rows are range-partitioned, numbered within each partition and offset by the sizes of the
    preceding partitions. The checkpoint pins the range boundaries, which Spark resamples per job.
    """
    sorted_df = checkpoint(
        sort(df, *order).withColumn("_place", monotonically_increasing_id())
    )

    partition_id = shiftright("_place", _ROW_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate((sizes.get(n, 0) for n in range(max(sizes, default=0))), initial=1)
    )
    offset = numeric_array_literal(offsets, "bigint")[partition_id]
    local_index = col("_place").bitwiseAND((1 << _ROW_BITS) - 1)
    return sorted_df.select((offset + local_index).alias(name), *df.columns)
