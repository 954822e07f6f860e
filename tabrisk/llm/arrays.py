"""Helpers for ragged arrays, stored as a flat NumPy array of values plus row offsets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def positions_in_runs(values: np.ndarray) -> np.ndarray:
    """Return each value's zero-based position within its run of consecutive equal values."""
    offsets = run_offsets(values)
    return np.arange(len(values)) - np.repeat(offsets[:-1], np.diff(offsets))


def sort_with_indices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stably sort uint32 ``values`` and return them with their original indices. Faster than ``argsort``."""
    packed = values.astype(np.uint64) << 32
    packed |= np.arange(len(values), dtype=np.uint64)
    packed.sort()
    return (packed >> 32).astype(np.uint32), packed.astype(np.uint32)


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes (zero-copy) and offsets of a string or binary array, which must not contain nulls."""
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array in which each element holds the raw bytes of one row's values."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def slice_by_size(
    sizes: np.ndarray, max_size: int, max_rows: int | None = None
) -> Iterator[slice]:
    """Yield consecutive row slices totalling at most ``max_size`` each. An oversized row gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
            start + 1,
        )
        stop = min(stop, start + (max_rows or len(sizes)))
        yield slice(start, stop)
        start = stop


def slice_texts(
    texts: pa.Array, max_bytes: int, max_rows: int | None = None
) -> Iterator[slice]:
    """Split ``texts`` into row slices that bound a kernel's memory use regardless of Spark's batch size."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), max_bytes, max_rows)
