"""Manage and query tables and views in the Spark catalog."""

import json
import re
from typing import Any

import pyarrow as pa
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.schemas import INT, STRING, make_schema
from tallyhouse.sources import folders
from tallyhouse.workspace import materialize

_COLUMN_LISTING_SCHEMA = make_schema(ordinal=INT, column_name=STRING, data_type=STRING)


def quote_identifier(name: str) -> str:
    """Quote a table or view name, optionally database-qualified, for safe use in SQL."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def sql(spark: SparkSession, text: str, /, **params: Any) -> DataFrame:
    """Run parameterized SQL. ``:name`` binds a value; ``IDENTIFIER(:name)`` binds a table name."""
    return spark.sql(text, args=params)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a table or view by name."""
    return spark.table(quote_identifier(name))


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop the table if it exists. An external table's files are not deleted."""
    spark.sql(f"DROP TABLE IF EXISTS {quote_identifier(name)}")


def save_table(
    df: DataFrame,
    name: str,
    *,
    path: str | None = None,
    mode: str = "errorifexists",
    file_format: str = "parquet",
) -> DataFrame:
    """Save ``df`` as a managed table, or an external table at ``path``, and return the table."""
    spark = df.sparkSession
    # Qualify the path, since the catalog resolves relative paths against the warehouse directory.
    options = {} if path is None else {"path": folders.qualify_path(spark, path)}
    df.write.saveAsTable(
        quote_identifier(name), format=file_format, mode=mode, **options
    )
    return read_table(spark, name)


def recreate_table(df: DataFrame, name: str) -> DataFrame:
    """Drop a managed Parquet table, recreate it from ``df`` and return it.

    If ``df`` reads from the table being replaced, it is materialized first.

    Without a persistent metastore, table metadata is lost when a session ends but the files
    remain, and Spark cannot create a managed table in a non-empty location. The table is therefore
    created empty and relocated to a sibling directory, where a regular overwrite replaces data
    from earlier sessions. Files that other writers left in the default location are never
    overwritten; ``FileExistsError`` is raised instead.
    """
    spark = df.sparkSession
    quoted_name = quote_identifier(name)
    if spark.catalog.tableExists(quoted_name):
        if not set(df.inputFiles()).isdisjoint(read_table(spark, name).inputFiles()):
            df = materialize(df)
        drop_table(spark, name)
    try:
        spark.catalog.createTable(quoted_name, source="parquet", schema=df.schema)
    except PySparkException as error:
        if error.getCondition() != "LOCATION_ALREADY_EXISTS":
            raise
        raise FileExistsError(
            f"{error.getMessageParameters()['location']} holds files of a table {name} that the "
            "catalog no longer knows. Adopt them with register_table, or choose another name."
        ) from error
    data_path = f"{get_table_location(spark, name)}.rows"
    folders.ensure_folder(spark, data_path)
    sql(spark, f"ALTER TABLE {quoted_name} SET LOCATION :home", home=data_path)
    df.write.insertInto(quoted_name, overwrite=True)
    return read_table(spark, name)


def register_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Register existing Parquet files as an external table without rewriting them."""
    return spark.catalog.createTable(
        quote_identifier(name), folders.qualify_path(spark, path), "parquet"
    )


def get_table_location(spark: SparkSession, name: str) -> str:
    """Return the table's storage location."""
    details_df = spark.sql(f"DESCRIBE TABLE EXTENDED {quote_identifier(name)} AS JSON")
    return json.loads(details_df.first()[0])["location"]


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a temporary view and return the view."""
    df.createOrReplaceTempView(quote_identifier(name))
    return read_table(df.sparkSession, name)


def create_view(
    spark: SparkSession, name: str, query: str, /, **values: str | int
) -> DataFrame:
    """Create or replace a temporary view from a SQL query and return it.

    ``{name}`` placeholders in ``query`` are replaced with escaped literals. Parameter markers are
    unsuitable because Spark reparses the view text on every read and expands ``${...}`` in values.
    """
    rendered_query = query.format(
        **{field: _to_sql_literal(value) for field, value in values.items()}
    )
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY VIEW {quote_identifier(name)} AS {rendered_query}"
    )
    return read_table(spark, name)


def _to_sql_literal(value: str | int) -> str:
    if isinstance(value, str):
        return "'" + re.sub(r"[\\'{]", r"\\\g<0>", value) + "'"
    return f"{value:d}"


def describe_columns(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    """Return ``ordinal``, ``column_name`` and ``data_type`` for each table or DataFrame column."""
    if isinstance(source, str):
        columns = [
            (c.name, c.dataType)
            for c in spark.catalog.listColumns(quote_identifier(source))
        ]
    else:
        columns = source.dtypes
    rows = [(ordinal, *column) for ordinal, column in enumerate(columns, 1)]
    # Arrow makes this a local relation; a plain list would start Python workers.
    arrow_table = pa.table(list(zip(*rows)), names=_COLUMN_LISTING_SCHEMA.names)
    return spark.createDataFrame(arrow_table, _COLUMN_LISTING_SCHEMA)
