"""Ragged NumPy arrays, stored as flat values and offsets: row i is offsets[i]:offsets[i+1]."""

import numpy as np
import pyarrow as pa

# The odd number nearest to 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each flat value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = np.repeat(starts + sizes - np.cumsum(sizes), sizes)
    return offsets + np.arange(len(offsets))


def change_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is True at index 0 and wherever any column changes value."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def find_runs(is_run_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run, given a mask of run starts."""
    starts = is_run_start.nonzero()[0]
    stops = np.empty_like(starts)
    stops[:-1], stops[-1:] = starts[1:], len(is_run_start)
    return starts, stops - starts


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit-mixing function to unsigned 64-bit integers."""
    mixed = values * HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    mixed *= HASH_MULTIPLIER
    return mixed


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view of each sliding 8-byte window as a little-endian uint64."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, treating nulls as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buf, data = binary.buffers()
    offsets = np.frombuffer(offset_buf, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(
    values: np.ndarray | pa.Array, row_indices: np.ndarray, n_rows: int
) -> pa.ListArray:
    """Build one list per row from flat values and their row indices, which must be ascending."""
    offsets = np.searchsorted(row_indices, np.arange(n_rows + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def flatten_structs(lists: pa.ListArray) -> tuple[np.ndarray, ...]:
    """Flatten lists of structs into an array of row indices followed by one array per field."""
    columns = [lists.value_parent_indices(), *lists.flatten().flatten()]
    return tuple(column.to_numpy(zero_copy_only=False) for column in columns)
