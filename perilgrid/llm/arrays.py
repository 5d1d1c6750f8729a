"""Conversions between Arrow columns and flat NumPy arrays with row offsets."""

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return each row's start offset in a flat array, followed by the last row's end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges given by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def unpack(
    column: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a string or binary column into a flat numeric array and its row offsets."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    raw_bytes = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    return raw_bytes.view(dtype), (offsets - offsets[0]) // np.dtype(dtype).itemsize


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack a flat array into a binary column, which shuffles without per-element overhead."""
    byte_offsets = (offsets * values.itemsize).astype(np.int64)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
