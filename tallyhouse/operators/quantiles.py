"""Exact quantiles per group, without sorting an entire group in a single task."""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log2, rint, signum, when

from tallyhouse.operators.aggregates import count_by, sum_by
from tallyhouse.operators.joins import join_null_safe

_BUCKETS_PER_DOUBLING = 16
# Lower bound on log2 of any positive double.
_MIN_EXPONENT = -1075


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    quantiles: Mapping[str, float],
    count_as: str,
) -> DataFrame:
    """Return each key's non-null count n and, for each quantile q, the value at rank ceil(q * n).

    Duplicate values are pre-aggregated before the shuffle. Counts over narrow value buckets then
    identify the bucket containing each quantile, and only those buckets are sorted.
    """
    count, total = col("_rows"), col(count_as)

    def reaches_quantile(rank: Column, quantile: float) -> Column:
        # Use exact arithmetic: in floating point, 0.07 * 100 is slightly greater than 7.
        fraction = Fraction(quantile).limit_denominator(1_000_000)
        return (rank > 0) & (rank * fraction.denominator >= total * fraction.numerator)

    histogram = count_by(df.filter(col(value).isNotNull()), *keys, value, name="_rows")
    histogram = histogram.withColumn("_band", _log_bucket(col(value)))

    group_window = Window.partitionBy(*keys)
    buckets = sum_by(histogram, [*keys, "_band"], count, "_rows").withColumns(
        {
            "_below": F.sum(count).over(group_window.orderBy("_band")) - count,
            count_as: F.sum(count).over(group_window),
        }
    )
    offset = col("_below")
    has_quantile = [
        reaches_quantile(offset + count, q) & ~reaches_quantile(offset, q)
        for q in quantiles.values()
    ]
    target_buckets = buckets.filter(reduce(or_, has_quantile)).drop("_rows")

    bucket_window = Window.partitionBy(*keys, "_band").orderBy(value)
    ranked = join_null_safe(histogram, target_buckets, [*keys, "_band"]).withColumn(
        "_place", offset + F.sum(count).over(bucket_window)
    )
    quantile_exprs = [
        F.min(when(reaches_quantile(col("_place"), q), col(value))).alias(name)
        for name, q in quantiles.items()
    ]
    return ranked.groupBy(*keys, count_as).agg(*quantile_exprs)


def _log_bucket(value: Column) -> Column:
    """Return a log-scale bucket ID, non-decreasing in ``value``. Each bucket is about 4% wide."""
    index = rint(
        (log2(F.abs(value.cast("double"))) - _MIN_EXPONENT) * _BUCKETS_PER_DOUBLING
    )
    return when(value == 0, 0.0).otherwise(signum(value) * index)
