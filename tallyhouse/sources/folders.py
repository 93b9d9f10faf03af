"""File and directory utilities for any Hadoop-compatible file system. These process no row data."""

import re
from collections.abc import Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path``, using Spark SQL's Hadoop configuration."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute URI, including its scheme."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_entries(spark: SparkSession, directory: str, prefix: str = "") -> list[str]:
    """List the sorted names directly under ``directory``, if it exists, starting with ``prefix``."""
    escaped_prefix = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", f"{directory}/{prefix}")
    fs, pattern = _resolve_path(spark, f"{escaped_prefix}*")
    return sorted(status.getPath().getName() for status in fs.globStatus(pattern))


def get_size_in_bytes(spark: SparkSession, directory: str) -> int:
    """Return the total size of the files in ``directory`` and its subdirectories."""
    fs, hadoop_path = _resolve_path(spark, directory)
    return fs.getContentSummary(hadoop_path).getLength()


def get_modification_time(spark: SparkSession, path: str) -> int:
    """Return a file's modification time in epoch milliseconds."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime()


def list_data_files(spark: SparkSession, directory: str) -> list[str]:
    """List the entries that Spark reads as data, excluding marker and checksum files."""
    return [
        name
        for name in list_entries(spark, directory)
        if not name.startswith(("_", "."))
    ]


def find_any_data_file(spark: SparkSession, directory: str) -> str | None:
    """Return the name of any entry Spark reads as data, or None, without fetching every name."""
    fs, hadoop_path = _resolve_path(spark, directory)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    names = (status.getPath().getName() for status in statuses)
    return next((name for name in names if not name.startswith(("_", "."))), None)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def ensure_folder(spark: SparkSession, directory: str) -> None:
    """Create the directory if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, directory)
    fs.mkdirs(hadoop_path)


@contextmanager
def scratch(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a hidden temporary directory under ``parent`` and delete it on exit."""
    temp_dir = f"{parent}/.scratch-{uuid4().hex}"
    fs, hadoop_path = _resolve_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield temp_dir
    finally:
        fs.delete(hadoop_path, True)


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or return None if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())


def move_file(spark: SparkSession, source: str, target: str) -> None:
    """Move a file to ``target``, whose parent directory must already exist."""
    fs, source_path = _resolve_path(spark, source)
    _, target_path = _resolve_path(spark, target)
    if not fs.rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}")
