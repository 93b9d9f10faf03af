"""DuckDB reference SQL for parsing raw CSV lines, used to validate the Spark readers."""

from pyspark.sql.types import (
    BooleanType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructType,
)

CSV_CELLS_SQL = """
SELECT *, line_no > 1 AND trim(line, ' ') <> '' AS is_record,
       list_transform(
           regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
           lambda cell: nullif(if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell), '')
       ) AS cells
FROM {lines}
"""

TYPED_CELL_SQL = {
    StringType(): "{0}",
    IntegerType(): r"if(regexp_full_match({0}, '[+-]?\d+'), try_cast({0} AS INT), NULL)",
    LongType(): r"if(regexp_full_match({0}, '[+-]?\d+'), try_cast({0} AS BIGINT), NULL)",
    FloatType(): r"if(regexp_full_match({0}, '[-+.eE\d]+'), try_cast({0} AS FLOAT), NULL)",
    BooleanType(): "CASE lower({0}) WHEN 'true' THEN true WHEN 'false' THEN false END",
}


def build_csv_records_sql(lines_table: str, schema: StructType) -> str:
    """Build SQL adding typed cells, ``is_record``, ``bad_shape`` and ``bad_value`` to each line."""
    cells = {field: f"cells[{index}]" for index, field in enumerate(schema, 1)}
    cast_exprs = [
        f"{TYPED_CELL_SQL[f.dataType].format(cell)} AS {f.name}"
        for f, cell in cells.items()
    ]
    cast_failures = [
        f"({cell} IS NOT NULL AND {field.name} IS NULL)"
        for field, cell in cells.items()
    ]
    return f"""
        SELECT *, len(cells) <> {len(schema)} AS bad_shape, {" OR ".join(cast_failures)} AS bad_value
        FROM (SELECT *, {", ".join(cast_exprs)} FROM ({CSV_CELLS_SQL.format(lines=lines_table)}))
    """
