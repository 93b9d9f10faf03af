"""Helpers for building inputs and comparing results."""

import math
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse import schemas

Rows = Iterable[Sequence | Mapping]

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def make_arrow_table(schema: StructType, rows: Rows) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_frame(spark: SparkSession, schema: StructType | str, rows: Rows) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_lines(path: Path, lines: Iterable[str]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, in the order Spark returns them."""
    return [tuple(row) for row in df.collect()]


def get_max_partition_size(df: DataFrame) -> int:
    return max(size for _, size in df.groupBy(spark_partition_id()).count().collect())


def assert_rows_equal(actual: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the rows match, including duplicates, ignoring order and float rounding."""
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_row_sort_key)
        for rows in (actual.collect(), expected)
    )
    assert len(actual_rows) == len(expected_rows)
    for row, expected_row in zip(actual_rows, expected_rows):
        if row != expected_row:
            assert row == tuple(map(_approx_if_float, expected_row))


def assert_matches_sql(actual: DataFrame, query: str, data_dir: Path) -> None:
    """Assert that column names, column types and rows match the query's result in DuckDB."""
    expected = connect_duckdb(data_dir).sql(query)
    expected_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert actual.dtypes == list(zip(expected.columns, expected_types))
    assert_rows_equal(actual, expected.fetchall())


def connect_duckdb(data_dir: Path) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in schemas.TABLES:
        connection.read_parquet(str(data_dir / f"{name}.parquet")).create_view(name)
    return connection


def exact_page_rank(
    edges: Sequence[tuple[int, int]], damping: float = 0.85
) -> dict[int, float]:
    """Compute exact PageRank scores by solving the linear system."""
    nodes, node_indices = np.unique(edges, return_inverse=True)
    transition_matrix = np.zeros((len(nodes), len(nodes)))
    np.add.at(transition_matrix, tuple(node_indices.reshape(-1, 2).T), 1)
    transition_matrix[transition_matrix.sum(axis=1) == 0] = 1
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    restart = np.full(len(nodes), (1 - damping) / len(nodes))
    scores = np.linalg.solve(
        np.eye(len(nodes)) - damping * transition_matrix.T, restart
    )
    return dict(zip(nodes.tolist(), scores))


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, nan_ok=True)
        if isinstance(value, float)
        else value
    )


def _row_sort_key(row: tuple) -> list[tuple]:
    def value_sort_key(value) -> tuple:
        if value is None:
            return (0,)
        if isinstance(value, float):
            return (2,) if math.isnan(value) else (1, float(f"{value:.8g}"))
        return (1, value)

    return [value_sort_key(value) for value in row]
