"""Shared scratch storage that is accessible to all executors and survives executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tallyhouse.sources import folders

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    A session on a single machine may leave it unset and gets a temporary folder that goes away
    with the process. On a cluster that would lose data with the machine, so it is an error.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        temp_dir = tempfile.mkdtemp(prefix="tallyhouse-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        folder = f"file:{temp_dir}"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folders.qualify_path(spark, folder)


def make_unique_name(prefix: str) -> str:
    """Generate a folder, view or database name that is unique across runs."""
    return f"{prefix}_{uuid4().hex[:16]}"


def make_temp_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path inside the shared folder."""
    return f"{get_shared_folder(spark)}/{make_unique_name(prefix)}"


def create_database(spark: SparkSession, prefix: str) -> str:
    """Create a catalog database located in the shared folder and return its name."""
    name = make_unique_name(prefix)
    spark.sql(
        f"CREATE DATABASE {name} LOCATION {{home}}",
        home=f"{get_shared_folder(spark)}/{name}",
    )
    return name


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet so multiple consumers can reuse it with column pruning."""
    spark = df.sparkSession
    path = make_temp_path(spark, "materialized")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to truncate its lineage, preserving partitioning and ordering."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_and_aggregate(
    df: DataFrame,
    agg_expr: Column,
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
) -> tuple[DataFrame, Any]:
    """Materialize ``df`` and compute an aggregate over its rows in the same pass."""
    observation = Observation()
    materialized_df = materialize_fn(df.observe(observation, agg_expr.alias("value")))
    return materialized_df, observation.get["value"]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to make use of otherwise idle cores."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
