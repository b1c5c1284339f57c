"""Zero-copy conversion between Arrow string arrays and flat byte buffers with offsets."""

import numpy as np
import pyarrow as pa


def flatten_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and each string's start offset, plus the end offset."""
    offsets = _offsets(strings)
    values = np.frombuffer(strings.buffers()[2] or b"", np.uint8)
    return values[offsets[0] : offsets[-1]], offsets - offsets[0]


def concat_by_bounds(parts: pa.Array, bounds: np.ndarray) -> pa.Array:
    """Concatenate the parts between each pair of consecutive bounds into one string."""
    buffers = [None, pa.py_buffer(_offsets(parts)[bounds]), parts.buffers()[2]]
    return pa.Array.from_buffers(parts.type, len(bounds) - 1, buffers)


def _offsets(strings: pa.Array) -> np.ndarray:
    is_large = strings.type in (pa.large_binary(), pa.large_string())
    dtype = np.dtype(np.int64 if is_large else np.int32)
    start = strings.offset * dtype.itemsize
    return np.frombuffer(strings.buffers()[1], dtype, len(strings) + 1, start)
