"""Incrementally read lines from files that are still being appended to.

Spark's built-in readers always start at the beginning of a file. This module splits the bytes after
a known offset into ranges, which tasks read through Arrow file systems: local or mounted
directories, HDFS, S3, GCS and Azure. Bytes beyond a file's listed size are ignored, so concurrent
appends do not affect a read.
"""

import re
import sys
from collections.abc import Iterator
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull
from pyspark.sql.pandas.types import from_arrow_schema

from chartspark.sources.scratch import materialize

RANGE_BYTES = 16 << 20

_INT64 = pa.int64()
_FILE_FIELDS = {"uri": pa.string(), "size": _INT64, "is_closed": pa.bool_()}
_POSITION_FIELDS = {"offset": _INT64, "head": pa.binary(), "tail": pa.binary()}
_RANGE_SCHEMA = pa.schema(
    _FILE_FIELDS | _POSITION_FIELDS | {"start": _INT64, "end": _INT64}
)
_OUTCOME_FIELDS = {"line_count": _INT64, "bytes_read": _INT64} | _POSITION_FIELDS
_LINE_FIELDS = {
    "uri": pa.string(),
    "start": _INT64,
    "line_no": _INT64,
    "value": pa.binary(),
}
_READ_SCHEMA = pa.schema(_LINE_FIELDS | _OUTCOME_FIELDS)

_HEAD_BYTES = 1024
_TAIL_BYTES = 64
_CHUNK_BYTES = 64 << 10
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}".encode()

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_new_lines(
    files: DataFrame, last_lines: int | None = None, range_bytes: int = RANGE_BYTES
) -> tuple[DataFrame, DataFrame]:
    """Return the complete lines after each file's saved position, and the byte ranges read.

    Each row of ``files`` has a ``uri``, a ``size`` and a position: the ``offset`` of a line, the
    file's first bytes (``head``) and the bytes just before the offset (``tail``). If these no longer
    match, the file is treated as replaced and read from the beginning. An unterminated last line is
    returned only if the file ``is_closed``. If ``last_lines`` is set, reading instead starts that
    many lines before the end of an open file, or at the end of a closed file.

    Each range is keyed by ``uri`` and ``start``, and has the ``line_count`` of the lines starting in
    it and the position after them. The count is null if the file was deleted or truncated, or its
    head changed. Each line has its range key, its ``line_no`` in that range and its raw ``value``.
    """

    def plan_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            positioned_files = (
                file | _get_start_position(file, last_lines)
                for file in batch.to_pylist()
            )
            ranges = [
                byte_range
                for file in positioned_files
                for byte_range in _split_into_ranges(file, range_bytes)
            ]
            yield pa.RecordBatch.from_pylist(ranges, _RANGE_SCHEMA)

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for byte_range in batch.to_pylist():
                yield from _read_range(byte_range)

    ranges = files.select(*_FILE_FIELDS, *_POSITION_FIELDS).mapInArrow(
        plan_ranges, from_arrow_schema(_RANGE_SCHEMA)
    )
    # Rows are tiny but expensive to process, so Spark must not size these partitions by bytes.
    repartitioned = ranges.repartition(
        files.sparkSession.sparkContext.defaultParallelism, "uri", "start"
    )
    results = materialize(
        repartitioned.mapInArrow(read_ranges, from_arrow_schema(_READ_SCHEMA)),
        "new-lines",
    )
    lines = (
        results.select(*_LINE_FIELDS)
        .dropna()
        .withColumn("value", col("value").cast("string"))
    )
    return lines, results.where(isnull("line_no")).select(
        "uri", "start", *_OUTCOME_FIELDS
    )


class _FileChangedError(Exception):
    """Raised when a file was deleted, truncated or replaced after it was listed."""


def _bytes(uri: str, start: int, end: int) -> bytes:
    if start >= end:
        return b""
    file_system, path = FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", uri), safe=punctuation)
    )
    try:
        with file_system.open_input_file(path) as file:
            data = file.read_at(end - start, start) if file.size() >= end else b""
    except FileNotFoundError as exc:
        raise _FileChangedError from exc
    if len(data) < end - start:
        raise _FileChangedError
    return data


def _get_start_position(file: dict, last_lines: int | None) -> dict:
    uri = file["uri"]
    size = file["size"]
    offset = file["offset"]
    tail = file["tail"]
    try:
        head = _bytes(uri, 0, min(size, _HEAD_BYTES))
        is_replaced = offset > size or not head.startswith(file["head"])
        if last_lines is not None:
            offset = (
                size if file["is_closed"] else _find_tail_offset(uri, size, last_lines)
            )
            tail = _bytes(uri, max(0, offset - _TAIL_BYTES), offset)
        elif is_replaced or _bytes(uri, offset - len(tail), offset) != tail:
            offset, tail = 0, b""
    except _FileChangedError:
        return {"offset": None}
    return {"offset": offset, "head": head, "tail": tail}


def _find_tail_offset(uri: str, size: int, num_lines: int) -> int:
    """Return the byte offset where the last ``num_lines`` complete lines start."""
    for end in range(size, 0, -_CHUNK_BYTES):
        start = max(0, end - _CHUNK_BYTES)
        before, *after = _bytes(uri, start, end).rsplit(b"\n", num_lines + 1)
        if len(after) > num_lines:
            return start + len(before) + 1
        num_lines -= len(after)
    return 0


def _split_into_ranges(file: dict, range_bytes: int) -> list[dict]:
    """Split the unread bytes into at least one range, so that every file gets a summary row."""
    offset, size = file["offset"], file["size"]
    starts = [size] if offset in (None, size) else range(offset, size, range_bytes)
    return [
        file | {"start": start, "end": min(start + range_bytes, size)}
        for start in starts
    ]


def _read_range(byte_range: dict) -> Iterator[pa.RecordBatch]:
    """Yield a summary row for the range, followed by its lines."""
    try:
        data_offset, data, bytes_read = _read_complete_lines(byte_range)
    except _FileChangedError:
        yield pa.RecordBatch.from_pylist([byte_range], _READ_SCHEMA)
        return
    text = data if data_offset else data.removeprefix(_BYTE_ORDER_MARK)
    text_array = pa.array([text.removesuffix(b"\n")] if text else [], pa.binary())
    values = pc.split_pattern(text_array, "\n").values
    next_position = (
        {"offset": data_offset + len(data), "tail": data[-_TAIL_BYTES:]} if data else {}
    )
    summary = {"line_count": len(values), "bytes_read": bytes_read} | next_position
    yield pa.RecordBatch.from_pylist([byte_range | summary], _READ_SCHEMA)
    key_columns = (
        pa.repeat(byte_range[name], len(values)) for name in ("uri", "start")
    )
    null_columns = (
        pa.nulls(len(values), data_type) for data_type in _OUTCOME_FIELDS.values()
    )
    yield pa.record_batch(
        [*key_columns, pa.arange(1, len(values) + 1), values, *null_columns],
        _READ_SCHEMA,
    )


def _read_complete_lines(byte_range: dict) -> tuple[int, bytes, int]:
    """Read the lines that start in a range and return ``(offset, data, bytes_read)``."""
    if byte_range["offset"] is None:
        raise _FileChangedError
    uri = byte_range["uri"]
    start = byte_range["start"]
    end = byte_range["end"]
    size = byte_range["size"]
    is_first_range = start == byte_range["offset"]
    chunks = [_bytes(uri, start if is_first_range else start - 1, end)]
    if not is_first_range:
        chunks[0] = chunks[0].partition(b"\n")[2]
    data_offset = end - len(chunks[0])
    while chunks[0] and not chunks[-1].endswith(b"\n") and end < size:
        next_chunk = _bytes(uri, end, min(end + _CHUNK_BYTES, size))
        chunks.append(b"".join(next_chunk.partition(b"\n")[:2]))
        end += len(next_chunk)
    if _bytes(uri, 0, len(byte_range["head"])) != byte_range["head"]:
        raise _FileChangedError
    data = b"".join(chunks)
    return (
        data_offset,
        data if byte_range["is_closed"] else data[: data.rfind(b"\n") + 1],
        end - start,
    )
