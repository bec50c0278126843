"""NumPy helpers for hashes and for ragged arrays, where `offsets` split a flat array into segments."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment id of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length pair."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of an integer or boolean array."""
    return np.diff(lengths_to_offsets(values)[offsets])


def coverage_mask(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Flag which of `size` positions fall in any `[start, start + length)` span. Spans may extend past either end."""
    start_counts = np.bincount(np.clip(starts, 0, size), minlength=size + 1)
    end_counts = np.bincount(np.clip(starts + length, 0, size), minlength=size + 1)
    return np.cumsum(start_counts - end_counts)[:size] > 0


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection from unsigned 64-bit integers to well-distributed hashes."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def find(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in the sorted `table`, or -1 if it is missing."""
    if not len(table):
        return np.full(keys.shape, -1)
    indices = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return np.where(table[indices] == keys, indices, -1)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Flag the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


class HashGroups(NamedTuple):
    """Hashes grouped by value. `keys[g]` occurs at indices `order[offsets[g]:offsets[g + 1]]`, in ascending order."""

    keys: np.ndarray
    order: np.ndarray
    offsets: np.ndarray

    def sizes(self) -> np.ndarray:
        """Return the number of occurrences of each key."""
        return np.diff(self.offsets)

    def first_places(self) -> np.ndarray:
        """Return the index of each key's first occurrence."""
        return self.order[self.offsets[:-1]]

    def numbers(self) -> np.ndarray:
        """Return the group id of each input element."""
        group_ids = np.empty_like(self.order)
        group_ids[self.order] = offsets_to_segment_ids(self.offsets)
        return group_ids

    def reduce(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Reduce the values in each group with `ufunc`."""
        return ufunc.reduceat(values[self.order], self.offsets[:-1])


def group_hashes(hashes: np.ndarray) -> HashGroups:
    """Group unsigned 64-bit hashes, with the keys in ascending order.

    `np.sort` is several times faster than `np.argsort`, so each index is packed into the low bits of its hash.
    A second sort fixes the order of the rare hashes that differ only in those bits.
    """
    index_bits = len(hashes).bit_length()
    packed = np.sort(
        hashes >> index_bits << index_bits | np.arange(len(hashes), dtype=np.uint64)
    )
    order = (packed & ((1 << index_bits) - 1)).view(np.int64)
    sorted_hashes = hashes[order]
    if np.any(sorted_hashes[1:] < sorted_hashes[:-1]):
        order = order[np.argsort(sorted_hashes, kind="stable")]
        sorted_hashes = hashes[order]
    starts = np.flatnonzero(run_start_mask(sorted_hashes))
    return HashGroups(sorted_hashes[starts], order, np.append(starts, len(order)))


def pack_segments(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each segment into one binary value, which Spark transfers much faster than the equivalent numeric array."""
    values = np.ascontiguousarray(values)
    row_bytes = values.itemsize * int(np.prod(values.shape[1:]))
    buffers = [
        None,
        pa.py_buffer(np.asarray(offsets, np.int64) * row_bytes),
        pa.py_buffer(values.reshape(-1)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack_segments(
    column: pa.Array | pa.ChunkedArray, dtype: DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a non-null binary or string column into a flat array and its row offsets."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize
