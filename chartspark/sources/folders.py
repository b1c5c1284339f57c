"""Hadoop FileSystem helpers for operations that the DataFrame API does not provide."""

import re
from collections.abc import Iterator

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def escape_glob(text: str) -> str:
    return re.sub(r"([\\*?\[\]{},])", r"\\\1", text)


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths under ``folder`` that match a glob, or an empty list if it does not exist."""
    file_system, path = resolve_hadoop_path(spark, f"{escape_glob(folder)}/{pattern}")
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    ]


def find_descending(spark: SparkSession, folder: str, pattern: str) -> Iterator[str]:
    """Iterate over matching paths in descending name order, fetching each lazily from the JVM."""
    file_system, path = resolve_hadoop_path(spark, f"{escape_glob(folder)}/{pattern}")
    statuses = file_system.globStatus(path) or ()
    return (
        statuses[index].getPath().toString() for index in reversed(range(len(statuses)))
    )


def get_file_stats(spark: SparkSession, folder: str, pattern: str) -> tuple[int, int]:
    """Return the number of matching files and their total size in bytes."""
    file_system, path = resolve_hadoop_path(spark, f"{escape_glob(folder)}/{pattern}")
    sizes = [status.getLen() for status in file_system.globStatus(path) or ()]
    return len(sizes), sum(sizes)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, failing if the target already exists."""
    file_system, path = resolve_hadoop_path(spark, target)
    file_system.mkdirs(path.getParent())
    if file_system.exists(path) or not file_system.rename(
        resolve_hadoop_path(spark, source)[1], path
    ):
        raise OSError(f"could not move {source} to {target}")


def read_text(spark: SparkSession, location: str) -> str:
    file_system, path = resolve_hadoop_path(spark, location)
    stream = file_system.open(path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Create a small text file, failing if it already exists."""
    file_system, path = resolve_hadoop_path(spark, location)
    stream = file_system.create(path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
