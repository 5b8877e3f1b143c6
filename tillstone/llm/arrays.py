"""NumPy helpers for ragged arrays, stored as flat values plus group boundary ``offsets``."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The multipliers of the SplitMix64 finaliser.
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each group, followed by the end offset of the last group."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the group index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def reduce_groups(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray, empty: float = 0
) -> np.ndarray:
    """Reduce each group with ``ufunc``, returning ``empty`` for groups with no values."""
    result = np.full((len(offsets) - 1, *values.shape[1:]), empty, values.dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    if len(non_empty):
        result[non_empty] = ufunc.reduceat(
            values[: offsets[-1]], offsets[non_empty], axis=0
        )
    return result


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def lookup_sorted(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in a sorted array, or the array's length if not found."""
    if not len(sorted_values):
        return np.zeros(len(targets), np.int64)
    indices = np.searchsorted(sorted_values, targets)
    return np.where(
        sorted_values.take(indices, mode="clip") == targets, indices, len(sorted_values)
    )


def iter_batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most ``limit``; an oversized item gets its own."""
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def downcast_unsigned(counts: np.ndarray) -> np.ndarray:
    """Cast counts to the smallest unsigned dtype that can hold them."""
    return counts.astype(np.min_scalar_type(counts.max(initial=0)))


def hash_integers(values: np.ndarray) -> np.ndarray:
    """Hash each integer to 64 bits with the SplitMix64 finaliser."""
    hashes = values.astype(np.uint64)
    hashes ^= hashes >> np.uint64(30)
    hashes *= _MIX_MULTIPLIER_1
    hashes ^= hashes >> np.uint64(27)
    hashes *= _MIX_MULTIPLIER_2
    hashes ^= hashes >> np.uint64(31)
    return hashes


def hash_to_bucket(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map each hash to a bucket index. ``num_buckets`` must be a power of two."""
    return (hashes & np.uint64(num_buckets - 1)).view(np.int64)


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per group."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one value per group, without copying the data."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow string or binary array, treating nulls as empty."""
    filled = strings.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = filled.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(filled) + 1, 8 * filled.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
