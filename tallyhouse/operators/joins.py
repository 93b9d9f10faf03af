"""Null-safe joins, and joins that broadcast only tables of bounded or measured size."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    isnull,
    lit,
    octet_length,
    spark_partition_id,
    when,
    zeroifnull,
)

from tallyhouse.workspace import checkpoint, create_database, materialize_and_aggregate

BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024
HOT_KEYS = 10_000

# A repeatedly joined table is broadcast only if its size times this factor is within the limit.
_REPEATED_BROADCAST_FACTOR = 32
_BYTES_PER_BUCKET = 2 * 1024 * 1024


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join using null-safe equality on the join keys."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    weight: str | None = None,
) -> DataFrame:
    """Join a per-key lookup table to a large table using null-safe equality.

    A small lookup is broadcast to avoid shuffling ``rows``. A large one uses a shuffle join, with
    skew handled by ``join_skewed_keys`` if ``weight`` is set, or else by adaptive query execution.
    """
    checkpointed, size_bytes = _checkpoint_and_estimate_size(lookup)
    is_small = fits_broadcast(size_bytes)
    if weight and not is_small:
        return join_skewed_keys(rows, checkpointed, keys, weight, how)
    return join_null_safe(
        rows, broadcast(checkpointed) if is_small else checkpointed, keys, how
    )


def join_nullable_key(
    rows: DataFrame, lookup: DataFrame, key: str, how: str
) -> DataFrame:
    """Join materialized rows on a key that may often be null. Null keys never match.

    Null keys are salted with the input partition ID so they do not all shuffle to one partition.
    """
    salt = when(isnull(key), spark_partition_id()).otherwise(0)
    zero_salt_lookup = broadcast_if_small(lookup.withColumn("_salt", lit(0)))
    return (
        rows.withColumn("_salt", salt)
        .join(zero_salt_lookup, [key, "_salt"], how)
        .drop("_salt")
    )


def join_skewed_keys(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    weight: str,
    how: str = "inner",
) -> DataFrame:
    """Inner- or left-join a lookup of any size whose ``weight`` column holds each key's row count.

    The ``HOT_KEYS`` most frequent keys are broadcast, so their rows are not shuffled. No remaining
    key can account for more than 1 / ``HOT_KEYS`` of the counted rows. Both sides are read more
    than once, so they should be materialized or cheap to recompute.
    """
    hot_keys = broadcast(lookup.orderBy(desc(weight), *keys).limit(HOT_KEYS))
    remaining = join_null_safe(rows, hot_keys, keys, "anti")
    return join_null_safe(rows, hot_keys, keys).union(
        join_null_safe(remaining, lookup, keys, how)
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint a flat table and add a broadcast hint if its estimated size fits the limit."""
    checkpointed, size_bytes = _checkpoint_and_estimate_size(df)
    return broadcast(checkpointed) if fits_broadcast(size_bytes) else checkpointed


def materialize_for_repeated_joins(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Materialize a flat table for repeated joins on ``keys`` with tables of up to the same size.

    Spark rebuilds a broadcast for each plan that uses it, so only very small tables are broadcast.
    Larger ones are bucketed and given a merge join hint, which prevents Spark from automatically
    broadcasting either side. Each bucket costs a task per join, so bucket count scales with size.
    """
    checkpointed, size_bytes = _checkpoint_and_estimate_size(df)
    if fits_broadcast(size_bytes * _REPEATED_BROADCAST_FACTOR):
        return broadcast(checkpointed)
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = min(math.ceil(size_bytes / _BYTES_PER_BUCKET), shuffle_partitions)
    table_name = f"{create_database(spark, 'bucketed')}.stored"
    writer = checkpointed.repartition(num_buckets, *keys).write
    writer.bucketBy(num_buckets, *keys).sortBy(*keys).saveAsTable(table_name)
    return spark.table(table_name).hint("merge")


def _checkpoint_and_estimate_size(df: DataFrame) -> tuple[DataFrame, int]:
    fixed_bytes = lit(8 * (len(df.columns) + 1)).cast("bigint")
    lengths = [
        zeroifnull(octet_length(name)) for name, dtype in df.dtypes if dtype == "string"
    ]
    return materialize_and_aggregate(
        df, zeroifnull(F.sum(sum(lengths, fixed_bytes))), checkpoint
    )


def fits_broadcast(size_in_bytes: int) -> bool:
    """Return whether a table of this size is within the broadcast limit."""
    return size_in_bytes <= BROADCAST_LIMIT_BYTES
