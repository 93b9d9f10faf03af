"""Projection, filter and union operators."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from tallyhouse.functions.columns import ColumnOrName


def project(df: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select the given columns, or all columns if none are given."""
    return df.select(*columns or ["*"])


def derive_columns(df: DataFrame, **expressions: Column | str) -> DataFrame:
    """Add or replace columns, each given as a Column or a SQL string."""
    return df.withColumns(
        {name: expr(e) if isinstance(e, str) else e for name, e in expressions.items()}
    )


def filter_rows(df: DataFrame, *predicates: Column | str) -> DataFrame:
    """Return the rows that match all predicates, each given as a Column or a SQL string."""
    return reduce(lambda acc, predicate: acc.filter(predicate), predicates, df)


def union_with_label(label: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, storing each one's name in ``label``. Missing columns are set to null."""
    labelled_dfs = [df.select(lit(name).alias(label), "*") for name, df in dfs.items()]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_dfs
    )
