"""Helpers for running NumPy code on whole texts in Spark tasks, in size-bounded Arrow slices."""

import io
import math
import zipfile
from collections.abc import Callable, Iterator
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from chartspark.sources.folders import resolve_hadoop_path
from chartspark.sources.scratch import get_application_folder

# Small enough to keep every intermediate array in the CPU cache.
SLICE_BYTES = 1 << 18
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SUM_WIDTH = 32
_SPLITS_PER_TOTAL = 6


def text_function(
    spark: SparkSession, compute: Callable[[list[str]], list], result_type: str
) -> Callable[[Column | str], Column]:
    """Wrap ``compute``, which returns one value per text, in an Arrow UDF; null reads as empty."""
    prepare_workers(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def apply(column: pa.Array) -> pa.Array:
        results = (
            compute(decode(column[a:b])) for a, b in _slice_ranges(column, SLICE_BYTES)
        )
        arrays = [pa.array(result, arrow_type) for result in results]
        return pa.chunked_array(arrays, arrow_type).combine_chunks()

    # Marked nondeterministic so Spark does not evaluate it for a filter and again for a projection.
    return arrow_udf(apply, result_type).asNondeterministic()


def map_texts(
    df: DataFrame, compute: Callable[[pa.RecordBatch, list[str]], dict], schema: str
) -> DataFrame:
    """Flat-map texts to rows; ``compute(batch, texts)`` returns the output columns of a slice."""
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches, SLICE_BYTES):
            yield pa.RecordBatch.from_pydict(
                compute(batch, decode(batch["text"])), arrow_schema
            )

    return df.mapInArrow(apply, schema)


def sum_over_texts(
    df: DataFrame,
    accumulate: Callable[[np.ndarray, list[str]], None],
    shape: tuple[int, ...],
    slice_bytes: int = SLICE_BYTES,
) -> np.ndarray:
    """Aggregate all texts into a fixed-shape array by calling ``accumulate(total, texts)``.

    Each task computes one partial sum over several input splits. A shuffle combines the partial
    sums, so the driver collects only one array regardless of the number of tasks.
    """
    prepare_workers(df.sparkSession)
    size = math.prod(shape)
    num_rows = math.ceil(size / _SUM_WIDTH)
    columns = [f"c{i}" for i in range(_SUM_WIDTH)]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrix = np.zeros((num_rows, _SUM_WIDTH))
        total = matrix.reshape(-1)[:size].reshape(shape)
        for batch in _slice_batches(batches, slice_bytes):
            accumulate(total, decode(batch["text"]))
        nonzero_rows = np.flatnonzero(matrix.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *matrix[nonzero_rows].T], ["line", *columns]
        )

    schema = ", ".join(["line long", *(f"{name} double" for name in columns)])
    texts = df.select("text")
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(parallelism, texts.rdd.getNumPartitions() // _SPLITS_PER_TOTAL)
    sums = (
        texts.coalesce(num_tasks)
        .mapInArrow(apply, schema)
        .groupBy("line")
        .sum(*columns)
        .toArrow()
    )
    row_indices, *values = (column.to_numpy() for column in sums.columns)
    matrix = np.zeros((num_rows, _SUM_WIDTH))
    matrix[row_indices] = np.column_stack(values)
    return matrix.reshape(-1)[:size].reshape(shape)


def decode(column: pa.Array) -> list[str]:
    """Decode to Python strings, mapping null to an empty string and invalid UTF-8 to U+FFFD."""
    encoded = column.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return [text.decode(errors="replace") if text else "" for text in encoded]


@cache
def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to executors and cap the Arrow batch size unless already configured."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "4m")
    _distribute_package(spark)


def _distribute_package(spark: SparkSession) -> None:
    """Make this library importable on executors where it is not installed."""
    package_dir = Path(__file__).resolve().parents[1]
    if not package_dir.is_dir():
        return
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for module in package_dir.rglob("*.py"):
            zip_file.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    folder = get_application_folder(spark)
    location = f"{folder}/{folder.rsplit('/', 1)[-1]}.zip"
    file_system, path = resolve_hadoop_path(spark, location)
    stream = file_system.create(path, False)
    try:
        stream.write(archive.getvalue())
    finally:
        stream.close()
    spark.sparkContext.addPyFile(file_system.makeQualified(path).toString())


def _slice_batches(
    batches: Iterator[pa.RecordBatch], slice_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in _slice_ranges(batch["text"], slice_bytes):
            yield batch[start:end]


def _slice_ranges(texts: pa.Array, slice_bytes: int) -> Iterator[tuple[int, int]]:
    """Return row ranges of about ``slice_bytes`` bytes each, without splitting any text."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy() + 16, dtype=np.int64
    )
    starts = np.flatnonzero(np.diff(end_offsets // slice_bytes, prepend=-1))
    return pairwise([*starts.tolist(), len(texts)])
