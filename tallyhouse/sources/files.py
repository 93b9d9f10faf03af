"""Read and write CSV, JSON and Parquet. Paths are Hadoop URIs: local, HDFS or an object store."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, lit, trim
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tallyhouse import schemas
from tallyhouse.functions.cells import try_cast_cell

Schema = StructType | str

# Follow RFC 4180. By default Spark escapes quotes with a backslash and trims whitespace on write.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load ``<data_dir>/<name>.parquet`` with its declared schema."""
    return read_parquet(spark, f"{data_dir}/{name}.parquet", schemas.TABLES[name])


def read_csv(
    spark: SparkSession,
    path: str,
    schema: Schema | None = None,
    *,
    multiline: bool = False,
) -> DataFrame:
    """Read CSV files with a header row.

    The schema, a ``StructType`` or DDL string, is applied by position. Cells that are empty,
    missing or fail to cast become null, and extra cells are ignored. Only lines that are empty or
    all spaces are skipped. Without a schema, types are inferred in an extra pass.

    ``multiline`` allows line breaks in quoted values. Each file is then read by a single task, so
    leave it off for large files that do not need it.
    """
    if schema is None:
        schema = infer_csv_schema(spark, path, multiline=multiline)
    elif isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return read_csv_records(lambda: spark.read, path, schema, multiline=multiline)


def infer_csv_schema(
    spark: SparkSession, path: str, *, multiline: bool = False
) -> StructType:
    """Infer the schema from all rows, taking column names from the header."""
    reader = spark.read.options(header=True, multiLine=multiline, **CSV_DIALECT)
    return reader.csv(path, inferSchema=True).schema


def read_csv_as_strings(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with all columns as strings, taking column names from the header."""
    return read_csv(
        spark, path, spark.read.options(header=True, **CSV_DIALECT).csv(path).schema
    )


def read_csv_records(
    reader_factory: Callable[[], DataFrameReader | DataStreamReader],
    path: str,
    schema: StructType,
    *,
    multiline: bool = False,
) -> DataFrame:
    """Parse CSV with a batch or streaming reader and cast the cells with ``try_cast_cell``.

    Normalizes Spark's inconsistent handling of blank lines. Multiline mode keeps space-only lines,
    so they are filtered out. Single-line mode drops lines of tabs and control characters, so they
    are restored by a second scan that reads the files as plain text.
    """
    cell_cols = [f"cell_{index}" for index in range(len(schema))]
    raw_schema = schemas.make_schema(**dict.fromkeys(cell_cols, schemas.STRING))
    reader = reader_factory().options(header=True, multiLine=multiline, **CSV_DIALECT)
    if multiline:
        raw_schema.add("raw", schemas.STRING)
        raw_df = reader.csv(path, schema=raw_schema, columnNameOfCorruptRecord="raw")
        is_blank = (trim(concat_ws("", *cell_cols)) == "") & col("raw").rlike(
            r"\A[ \r\n]*\z"
        )
        raw_df = raw_df.filter(~coalesce(is_blank, lit(False)))
    else:
        lines_df = reader_factory().text(path).toDF(cell_cols[0])
        dropped_df = lines_df.filter(col(cell_cols[0]).rlike(r"\A *+[\x00-\x20]++\z"))
        raw_df = reader.csv(path, schema=raw_schema).unionByName(
            dropped_df, allowMissingColumns=True
        )
    fields = zip(map(col, cell_cols), schema)
    return raw_df.select(
        *(try_cast_cell(cell, f.dataType).alias(f.name) for cell, f in fields)
    )


def read_json(
    spark: SparkSession, path: str, schema: Schema | None = None
) -> DataFrame:
    """Read JSON Lines, matching fields by name. See ``records.read_records`` for dirty input."""
    return spark.read.json(path, schema=schema)


def read_parquet(
    spark: SparkSession, path: str, schema: Schema | None = None
) -> DataFrame:
    """Read Parquet files. Passing a schema avoids the job that infers it from a file footer."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return spark.range(1).select().to(schema).filter("false")


def write_csv(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    *,
    compression: str | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Write CSV with a header and lazily read it back. Empty strings are read back as null.

    Disable ``multiline`` if no value contains a line break, so files can be split across tasks.
    """
    # Quote single-column output: a null would otherwise become a blank line, which readers skip.
    writer = df.write.options(header=True, quoteAll=len(df.columns) == 1, **CSV_DIALECT)
    writer.csv(path, mode=mode, compression=compression)
    reader = df.sparkSession.read.options(
        header=True, multiLine=multiline, **CSV_DIALECT
    )
    return reader.csv(path, schema=df.schema)


def write_json(
    df: DataFrame, path: str, mode: str = "overwrite", *, compression: str | None = None
) -> DataFrame:
    """Write JSON Lines and lazily read the output back."""
    df.write.json(path, mode=mode, compression=compression)
    return read_json(df.sparkSession, path, df.schema)


def write_parquet(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    *,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write Parquet and lazily read it back with the written schema.

    Rows are rebalanced by ``partition_by`` to avoid one file per task in every partition.
    """
    output_df = df.hint("rebalance", *partition_by) if partition_by else df
    writer = output_df.write.option("partitionOverwriteMode", "static")
    writer.parquet(path, mode=mode, partitionBy=list(partition_by) or None)
    return read_parquet(df.sparkSession, path, df.schema if partition_by else None)
