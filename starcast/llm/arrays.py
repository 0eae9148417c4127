"""NumPy helpers for ragged arrays, stored as flat values plus group ``offsets``."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values with the bijective SplitMix64 finaliser."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each group, followed by the end offset of the last group."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    offsets[1:] = sizes
    return np.cumsum(offsets, out=offsets)


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the group ID of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + size - 1``."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def group_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each group along the first axis. Empty groups sum to zero."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], axis=0)
    return sums


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first row in each run of equal rows."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def find_sorted_indices(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in a sorted array, or -1 if it is missing."""
    if not len(sorted_values):
        return np.full(len(targets), -1)
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return np.where(sorted_values[indices] == targets, indices, -1)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``limit``. An oversized item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def stable_sort(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort non-negative integers in ascending order and return them with their original indices.

    Packing the indices into the keys' low bits allows a plain sort, which is several times faster than argsort.
    """
    index_bits = len(keys).bit_length()
    if _width(keys) + index_bits > 63:
        order = np.argsort(keys, kind="stable")
        return keys.take(order), order
    packed = np.left_shift(keys, index_bits, dtype=np.int64)
    order = np.arange(len(keys))
    packed |= order
    packed.sort()
    np.bitwise_and(packed, (1 << index_bits) - 1, out=order)
    packed >>= index_bits
    return packed, order


def invert_permutation(order: np.ndarray) -> np.ndarray:
    """Return the inverse permutation, which maps each value to its index in ``order``."""
    inverse = np.empty_like(order)
    inverse[order] = np.arange(len(order))
    return inverse


class SortedRows:
    """Stable multi-column sort of non-negative integers.

    ``order`` holds the sort indices and ``runs`` holds the offsets of the runs of equal rows.
    Columns are bit-packed into as few sort keys as possible, since reordering a column costs as much as a sort.
    """

    def __init__(self, *columns: np.ndarray):
        max_bits, keys, used_bits = 63 - len(columns[0]).bit_length(), [], 0
        self._fields = []
        for column in reversed(columns):
            width = _width(column)
            if keys and used_bits + width <= max_bits:
                keys[-1] = np.left_shift(column, used_bits, dtype=np.int64) | keys[-1]
            else:
                keys, used_bits = [*keys, column], 0
            self._fields.insert(0, (len(keys) - 1, used_bits, (1 << width) - 1))
            used_bits += width

        keys[0], self.order = stable_sort(keys[0])
        for i in range(1, len(keys)):
            keys[i], permutation = stable_sort(gather(keys[i], self.order))
            keys[:i], self.order = [key.take(permutation) for key in keys[:i]], gather(
                self.order, permutation
            )
        self._keys = keys
        self.runs = np.flatnonzero(np.append(mark_run_starts(*keys), True))

    def distinct(self) -> list[np.ndarray]:
        """Return the distinct rows as a list of columns."""
        keys = [key.take(self.runs[:-1]) for key in self._keys]
        return [
            keys[key_index] >> shift & mask for key_index, shift, mask in self._fields
        ]

    def firsts(self) -> np.ndarray:
        """Return the index of the first occurrence of each distinct row."""
        return self.order.take(self.runs[:-1])

    def ranks(self) -> np.ndarray:
        """Return the zero-based dense rank of each row."""
        is_new, ranks = np.zeros((2, len(self.order)), np.int32)
        is_new[self.runs[1:-1]] = 1
        ranks[self.order] = np.cumsum(is_new, out=is_new)
        return ranks.astype(np.int64)


def gather(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Gather non-negative integers by index, reading from the narrowest dtype to reduce cache misses."""
    return (
        values.astype(np.min_scalar_type(values.max(initial=0)))
        .take(indices)
        .astype(np.int64)
    )


def _width(values: np.ndarray) -> int:
    return int(values.max(initial=0)).bit_length()
