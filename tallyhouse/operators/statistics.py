"""Categorical association measures and per-group outlier detection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    least,
    lit,
    sqrt,
    try_divide,
    try_multiply,
    try_subtract,
    try_sum,
    when,
)

from tallyhouse.operators.aggregates import count_by, compute_total
from tallyhouse.operators.joins import join_lookup
from tallyhouse.workspace import checkpoint

_EXACT_DECIMAL_TYPE = "decimal(38,0)"


def compute_association(df: DataFrame, first_col: str, second_col: str) -> DataFrame:
    """Compute chi-square and Cramer's V for two columns, ignoring rows where either is null.

    Returns one row with ``rows``, ``first_values``, ``second_values``, ``chi_square`` and
    ``cramers_v``. The last two are null if either column has fewer than two distinct values.
    Unobserved combinations contribute only their expected counts, so their total is derived by
    subtraction without enumerating them.
    """
    observed = col("_observed")
    contingency_df = count_by(
        df.dropna(subset=[first_col, second_col]),
        first_col,
        second_col,
        name="_observed",
    )
    contingency_df = checkpoint(contingency_df)
    total_rows = lit(compute_total(contingency_df, observed)).cast("bigint")

    for side, partition_col, other_col in (
        ("first", first_col, second_col),
        ("second", second_col, first_col),
    ):
        window = Window.partitionBy(partition_col)
        contingency_df = contingency_df.withColumns(
            {
                f"_{side}_rows": F.sum(observed).over(window).cast(_EXACT_DECIMAL_TYPE),
                f"_{side}_lead": col(other_col) == F.min(other_col).over(window),
            }
        )
    marginal_product = col("_first_rows") * col("_second_rows")
    expected = try_divide(marginal_product.cast("double"), total_rows)
    unobserved_term = try_divide(
        (
            total_rows.cast(_EXACT_DECIMAL_TYPE) * total_rows - F.sum(marginal_product)
        ).cast("double"),
        total_rows,
    )
    stats_df = contingency_df.agg(
        total_rows.alias("rows"),
        count_if("_first_lead").alias("first_values"),
        count_if("_second_lead").alias("second_values"),
        (F.sum((observed - expected) ** 2 / expected) + unobserved_term).alias(
            "chi_square"
        ),
    )
    min_dof = least("first_values", "second_values") - 1
    chi_square = when(min_dof > 0, col("chi_square"))
    return stats_df.withColumns(
        {
            "chi_square": chi_square,
            "cramers_v": sqrt(try_divide(chi_square, total_rows * min_dof)),
        }
    )


def find_high_outliers(
    df: DataFrame, keys: Sequence[str], value_col: str, z_threshold: float
) -> DataFrame:
    """Return rows whose integer ``value_col`` has a per-group ``z_score`` above ``z_threshold``.

    For n values with sum s and sum of squares q, the z-score of x is
    (n * x - s) / sqrt(n * q - s * s). Both parenthesized terms are integers, so rounding does not
    turn a value exactly at the threshold into an outlier.
    """
    non_null_df = df.filter(col(value_col).isNotNull())
    row_count = col("_rows")

    def compute_scaled_variance(data_type: str) -> Column:
        """Return n * q - s * s, or null if it overflows ``data_type``."""
        x = col(value_col).cast(data_type)
        s = try_sum(try_multiply(x, row_count))
        q = try_sum(try_multiply(try_multiply(x, x), row_count))
        return try_subtract(try_multiply(F.sum(row_count), q), try_multiply(s, s)).cast(
            "double"
        )

    moments_df = (
        count_by(non_null_df, *keys, value_col, name="_rows")
        .groupBy(*keys)
        .agg(
            F.sum(row_count).cast("double").alias("_n"),
            F.sum(col(value_col).cast(_EXACT_DECIMAL_TYPE) * row_count)
            .cast("double")
            .alias("_sum"),
            coalesce(
                compute_scaled_variance(_EXACT_DECIMAL_TYPE),
                compute_scaled_variance("double"),
            ).alias("_spread"),
        )
        .filter(col("_spread") > 0)
    )
    z_score = (col("_n") * col(value_col) - col("_sum")) / sqrt("_spread")
    scored_df = join_lookup(non_null_df, moments_df, keys).select(
        *df.columns, z_score.alias("z_score")
    )
    return scored_df.filter(col("z_score") > z_threshold)
