"""Intermediate tables stored in the cluster's shared folder so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from chartspark.sources.folders import resolve_hadoop_path

_step_folder: ContextVar[str | None] = ContextVar("step_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may do without."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def get_application_folder(spark: SparkSession) -> str:
    """Return this application's subfolder of the shared folder, which is deleted on exit."""
    return _get_application_folder(spark, get_shared_folder(spark))


def new_scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path that is cleaned up when the current step or the application ends."""
    parent = _step_folder.get() or get_application_folder(spark)
    return f"{parent}/{label}-{uuid4().hex}"


def materialize(
    df: DataFrame, label: str, spark: SparkSession | None = None
) -> DataFrame:
    """Write ``df`` to scratch Parquet and read it back in ``spark`` (default: its own session).

    Besides truncating the lineage, this gives Spark accurate size statistics, so that a join
    broadcasts the data when it is small and shuffles it otherwise.
    """
    spark = spark or df.sparkSession
    location = new_scratch_folder(spark, label)
    df.write.parquet(location)
    return spark.read.schema(df.schema).parquet(location)


@contextmanager
def scratch_step(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit so they do not accumulate in long-running jobs."""
    step_folder = new_scratch_folder(spark, "step")
    file_system, path = resolve_hadoop_path(spark, step_folder)
    token = _step_folder.set(step_folder)
    try:
        yield
    finally:
        _step_folder.reset(token)
        file_system.delete(path, True)


@cache
def _get_application_folder(spark: SparkSession, shared: str) -> str:
    application_folder = f"{shared.rstrip('/')}/chartspark-{uuid4().hex}"
    file_system, path = resolve_hadoop_path(spark, application_folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return application_folder
