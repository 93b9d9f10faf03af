import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tallyhouse.plans.inspection import summarize_plan
from tallyhouse.workspace import create_database
from tests.awkward_tables import write_awkward_tables, write_empty_tables
from tests.support import make_frame


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Create a local session in a DST time zone to catch time-zone-dependent results."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.session.timeZone", "America/Chicago")
        .config("spark.sql.warehouse.dir", str(base_dir / "warehouse"))
        .config("spark.checkpoint.dir", str(base_dir / "shared"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the sample data directory, which has one subdirectory per scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> Path:
    return data_root / "sf0.01"


@pytest.fixture(scope="session", params=["sample", "awkward", "empty"])
def data_dir(
    request: pytest.FixtureRequest,
    data_root: Path,
    tmp_path_factory: pytest.TempPathFactory,
) -> Path:
    """Return a directory with a complete set of sample, edge-case or empty tables."""
    if request.param == "sample":
        return data_root / "sf0.001"
    write_tables = (
        write_awkward_tables if request.param == "awkward" else write_empty_tables
    )
    return write_tables(tmp_path_factory.mktemp(request.param))


@pytest.fixture
def frame(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a DataFrame factory taking a schema and rows (tuples or dicts of non-null values)."""
    return lambda schema, rows: make_frame(spark, schema, rows)


@pytest.fixture
def table_name(spark: SparkSession) -> str:
    """Return the name of a catalog table that does not exist yet."""
    return f"{create_database(spark, 'test')}.subject"


@pytest.fixture
def settings(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Override Spark configs for one test. Use only for configs left at their defaults."""
    overridden_keys = []

    def set_conf(key: str, value: str) -> None:
        overridden_keys.append(key)
        spark.conf.set(key, value)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def many_partitions(settings: Callable[[str, str], None]) -> None:
    """Disable AQE partition coalescing so that small inputs exercise partition boundaries."""
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def hazards(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> Callable[[DataFrame], list]:
    """Return a function listing the plan hazards of a result and all prior writes and checkpoints."""
    recorded_hazards = []

    def spy_on(cls: type, method_name: str, df_arg_index: int) -> None:
        original = getattr(cls, method_name)

        def wrapper(*args, **kwargs):
            recorded_hazards.extend(summarize_plan(args[df_arg_index]).hazards)
            return original(*args, **kwargs)

        monkeypatch.setattr(cls, method_name, wrapper)

    spy_on(DataFrameWriter, "__init__", 1)
    spy_on(type(spark.range(0)), "checkpoint", 0)
    return lambda result_df: recorded_hazards + summarize_plan(result_df).hazards
