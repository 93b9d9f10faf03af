"""Read and parse CSV files as raw lines (``schemas.RAW_LINES``).

Unlike the CSV reader, these functions track each record's source file and line number, which are
needed to trace quarantined records and to order updates during a merge.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    from_csv,
    monotonically_increasing_id,
    struct,
    trim,
)
from pyspark.sql.types import StringType, StructType

from tallyhouse import schemas
from tallyhouse.functions.cells import try_cast_cell
from tallyhouse.operators.joins import join_lookup
from tallyhouse.sources.files import CSV_DIALECT
from tallyhouse.workspace import materialize

_CORRUPT_RECORD_COLUMN = "_misshapen_line"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of text files, numbering the lines within each file.

    Large files are still split into blocks and read in parallel. Lines are numbered per task and
    then offset by the line counts of the file's preceding blocks.
    """
    block_keys = ["file_path", "file_block_start"]
    row_id = monotonically_increasing_id().alias("place")
    metadata_cols = [f"_metadata.{name}" for name in ("file_name", *block_keys)]
    lines_df = materialize(
        spark.read.text(path).select(*metadata_cols, row_id, col("value").alias("line"))
    )

    blocks_df = lines_df.groupBy(*block_keys).agg(
        count("*").alias("size"), F.max("place").alias("last")
    )
    last_line_no = F.sum("size").over(
        Window.partitionBy("file_path").orderBy("file_block_start")
    )
    offsets_df = blocks_df.select(
        *block_keys, (last_line_no - col("last")).alias("shift")
    )
    line_no = (col("place") + col("shift")).alias("line_no")
    return join_lookup(lines_df, offsets_df, block_keys).select(
        "file_name", line_no, "line"
    )


def is_header() -> Column:
    """Match the first line of each file. Repeated headers are treated as records."""
    return col("line_no") == 1


def is_blank() -> Column:
    """Match lines that are empty or contain only spaces."""
    return trim("line") == ""


def parse_csv_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse each line as CSV, adding ``record``, ``bad_shape`` and ``bad_value`` columns.

    ``record`` is a struct of the cells, mapped by position and cast to ``schema``. Cells that are
    empty, missing or fail to cast are null. ``bad_shape`` flags a column count mismatch, and
    ``bad_value`` flags a failed cast.
    """
    # With an all-string schema, Spark marks a line corrupt only for a column count mismatch.
    raw_schema = schemas.to_string_schema(schema).add(
        _CORRUPT_RECORD_COLUMN, StringType()
    )
    options = {**CSV_DIALECT, "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN}
    parsed_df = lines_df.withColumn(
        "cells", from_csv("line", raw_schema.toDDL(), options)
    )

    cells, record = col("cells"), col("record")
    cast_exprs = [
        try_cast_cell(cells[field.name], field.dataType).alias(field.name)
        for field in schema
    ]
    cast_failures = [
        cells[name].isNotNull() & record[name].isNull() for name in schema.names
    ]
    return parsed_df.withColumn("record", struct(*cast_exprs)).select(
        *lines_df.columns,
        record,
        cells[_CORRUPT_RECORD_COLUMN].isNotNull().alias("bad_shape"),
        reduce(or_, cast_failures).alias("bad_value"),
    )
