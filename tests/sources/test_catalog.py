import pytest
from pyspark.errors import AnalysisException

from tallyhouse.sources import catalog, folders
from tallyhouse.workspace import make_unique_name
from tests.support import assert_rows_equal, collect_rows


def test_save_table_does_not_overwrite_by_default(spark, table_name):
    catalog.save_table(spark.range(2), table_name)
    with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
        catalog.save_table(spark.range(5), table_name)
    assert catalog.read_table(spark, table_name).count() == 2


def test_recreate_table_replaces_data_and_schema(spark, frame, table_name):
    catalog.recreate_table(spark.range(9), table_name)
    stored_df = catalog.recreate_table(frame("a string, b int", [("x", 1)]), table_name)
    assert_rows_equal(stored_df, [("x", 1)])
    columns_df = catalog.describe_columns(spark, table_name)
    assert collect_rows(columns_df) == [(1, "a", "string"), (2, "b", "int")]


def test_recreate_table_replaces_orphaned_table_files(spark, tmp_path):
    """Two databases with the same location simulate two sessions with separate metastores."""
    warehouse_dir = tmp_path / "ware house"
    for row_count in (9, 2):
        database = make_unique_name("session")
        spark.sql(f"CREATE DATABASE {database} LOCATION '{warehouse_dir}'")
        stored_df = catalog.recreate_table(
            spark.range(row_count, numPartitions=1), f"{database}.calls"
        )

    assert_rows_equal(stored_df, [(0,), (1,)])
    assert (
        len(list(tmp_path.rglob("*.parquet")))
        == len(list(warehouse_dir.rglob("*.parquet")))
        == 1
    )
    assert spark.catalog.getTable(f"{database}.calls").tableType == "MANAGED"


def test_recreate_table_rejects_files_from_other_writers(spark, tmp_path):
    old_db = make_unique_name("session")
    new_db = make_unique_name("session")
    for database in (old_db, new_db):
        spark.sql(f"CREATE DATABASE {database} LOCATION '{tmp_path}'")
    stored_df = catalog.save_table(spark.range(3), f"{old_db}.calls")
    with pytest.raises(FileExistsError, match="register_table"):
        catalog.recreate_table(spark.range(2), f"{new_db}.calls")
    assert stored_df.count() == 3


def test_recreate_table_can_read_from_target_table(spark, table_name):
    stored_df = catalog.recreate_table(spark.range(9), table_name)
    assert_rows_equal(
        catalog.recreate_table(stored_df.filter("id < 2"), table_name), [(0,), (1,)]
    )


def test_dropping_external_table_preserves_data_files(spark, tmp_path, table_name):
    catalog.save_table(spark.range(3), table_name, path=str(tmp_path), mode="overwrite")
    data_files = folders.list_data_files(spark, str(tmp_path))
    catalog.drop_table(spark, table_name)
    assert not spark.catalog.tableExists(table_name)

    assert catalog.register_table(spark, table_name, str(tmp_path)).count() == 3
    assert folders.list_data_files(spark, str(tmp_path)) == data_files


@pytest.mark.parametrize(
    "text", ["O'Hare", "x' OR '1'='1", "back\\", "{braces}", "${env:HOME}"]
)
def test_query_parameters_prevent_sql_injection(spark, frame, text):
    source = make_unique_name("source")
    view = make_unique_name("view")
    catalog.register_view(frame("name string", [(text,), ("other",)]), source)
    query_prefix = f"SELECT * FROM {source} WHERE name = "
    query_df = catalog.sql(spark, query_prefix + ":text", text=text)
    view_df = catalog.create_view(spark, view, query_prefix + "{text}", text=text)
    assert collect_rows(query_df) == collect_rows(view_df) == [(text,)]
