"""Parse potentially malformed JSON Lines files against a schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    from_json,
    json_object_keys,
    trim,
    try_parse_json,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

_CORRUPT_RECORD_COLUMN = "_unread_line"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
_FIELD_SAMPLE_SIZE = 300


class MissingFieldsError(ValueError):
    """Raised when a schema field is missing from every line, which suggests the wrong input."""


def read_records(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Return one row per non-blank line, with the ``schema`` fields and a ``malformed`` flag.

    A missing or type-mismatched field becomes null without affecting the other fields. A line
    that is not a complete JSON object is flagged as ``malformed`` and all its fields are null.
    """
    line = col("value")
    lines = spark.read.text(path).filter(trim(line) != "")
    _require_fields(lines, schema.names)

    parse_schema = StructType(
        [*schema.fields, StructField(_CORRUPT_RECORD_COLUMN, StringType())]
    )
    parsed_df = lines.select(
        from_json(line, parse_schema, _STRICT_JSON_OPTIONS).alias("record")
    )
    # Spark marks both type mismatches and invalid JSON as corrupt, so reparse to tell them apart.
    corrupt_record = col("record")[_CORRUPT_RECORD_COLUMN]
    is_object = (
        corrupt_record.rlike(r"\A\s*\{") & try_parse_json(corrupt_record).isNotNull()
    )
    flagged_df = parsed_df.withColumn(
        "malformed", col("record").isNull() | (corrupt_record.isNotNull() & ~is_object)
    )
    fields = [when(~col("malformed"), col("record")[n]).alias(n) for n in schema.names]
    return flagged_df.select(*fields, "malformed")


def _require_fields(lines: DataFrame, field_names: Sequence[str]) -> None:
    """Raise ``MissingFieldsError`` unless each field appears in at least one line.

    A sample is checked first, so a full scan is only needed for fields missing from the sample.
    """
    keys_df = lines.select(explode(json_object_keys("value")).alias("name"))
    missing = set(field_names) - {
        row["name"] for row in keys_df.take(_FIELD_SAMPLE_SIZE)
    }
    if missing:
        matched_keys_df = keys_df.filter(col("name").isin(*missing)).distinct()
        missing -= {row["name"] for row in matched_keys_df.collect()}
    if missing:
        raise MissingFieldsError(
            f"No line has the field(s): {', '.join(sorted(missing))}"
        )
