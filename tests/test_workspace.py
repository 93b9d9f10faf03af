from types import SimpleNamespace

import pytest
from pyspark.sql.functions import expr

from tallyhouse import workspace
from tests.support import collect_rows


def test_workspace_uses_configured_checkpoint_dir_and_unique_paths(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path
        for path in workspace.materialize(spark.range(3)).inputFiles()
    )
    assert workspace.make_temp_path(spark, "job") != workspace.make_temp_path(
        spark, "job"
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize("store", [workspace.checkpoint, workspace.materialize])
@pytest.mark.parametrize("size", [0, 5])
def test_materialized_rows_are_not_recomputed(spark, store, size):
    materialized_df = store(
        spark.range(size).withColumn("now", expr("unix_micros(current_timestamp())"))
    )
    assert len(collect_rows(materialized_df)) == size
    assert collect_rows(materialized_df) == collect_rows(materialized_df.select("*"))


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert workspace.run_concurrently(
        spark, spark.range(3).count, spark.range(1).count
    ) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        workspace.run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
