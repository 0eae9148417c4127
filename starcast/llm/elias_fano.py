"""Elias-Fano encoding: ``n`` sorted integers below ``u`` in about ``2 + log2(u / n)`` bits each, searchable in place."""

import numpy as np

# Maximum low-bit width that fits in a single 8-byte read at any bit offset.
_MAX_WIDTH = 56


def encode_elias_fano(values: np.ndarray) -> np.ndarray:
    """Encode sorted values as 64-bit words for :class:`EliasFano`, laid out as count, width, low bits, high bits."""
    values = values.astype(np.uint64)
    count = len(values)
    max_value = int(values.max(initial=0))
    width = min(max((max_value // max(count, 1)).bit_length() - 1, 0), _MAX_WIDTH)

    low = np.zeros(_n_low_words(count, width), np.uint64)
    bit_offsets = np.arange(count) * width
    word_indices = bit_offsets >> 6
    shifts = (bit_offsets & 63).view(np.uint64)
    low_parts = values & ((1 << width) - 1)
    np.add.at(low, word_indices, low_parts << shifts)
    np.add.at(low, word_indices + 1, low_parts >> 1 >> (63 - shifts))

    unary = np.zeros(((max_value >> width) + count) // 64 * 64 + 64, bool)
    unary[(values >> width).view(np.int64) + np.arange(count)] = True
    high = np.packbits(unary, bitorder="little").view(np.uint64)
    return np.concatenate([np.array([count, width], np.uint64), low, high])


class EliasFano:
    """In-place reader for an encoded sequence. Only the two select tables for the high bits are built in memory."""

    def __init__(self, words: np.ndarray):
        self._count, self._width = words[:2].tolist()
        low, high = np.split(words[2:], [_n_low_words(self._count, self._width)])
        self._from_each_byte = np.ndarray(low.nbytes - 7, "<i8", low, strides=(1,))
        unary = np.unpackbits(high.view(np.uint8), bitorder="little").view(bool)
        ones = np.flatnonzero(unary)
        zeros = np.flatnonzero(~unary)
        self._high_parts = ones - np.arange(len(ones))
        self._bucket_bounds = np.concatenate(
            [[0], zeros - np.arange(len(zeros)), [self._count]]
        )

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        high_parts = self._high_parts.take(indices)
        return (
            high_parts << self._width | self._low_parts(indices)
            if self._width
            else high_parts
        )

    def successor(
        self, targets: np.ndarray, within: tuple[np.ndarray, np.ndarray] | None = None
    ) -> np.ndarray:
        """Return the index of the first value >= each target, or the sequence length if there is none.

        ``within`` gives per-target lower and upper index bounds; the search and its result are clamped to them.
        """
        buckets = np.minimum(targets >> self._width, len(self._bucket_bounds) - 2)
        starts, ends = self._bucket_bounds.take(buckets), self._bucket_bounds[1:].take(
            buckets
        )
        if within:
            starts, ends = (
                np.minimum(np.maximum(indices, within[0]), within[1])
                for indices in (starts, ends)
            )
        active = np.flatnonzero(starts < ends)
        lower, sizes = starts.take(active), (ends - starts).take(active)
        target_lows = targets.take(active) & ((1 << self._width) - 1)
        while len(active):
            is_below_target = (self._low_parts(lower + (sizes >> 1)) < target_lows) & (
                sizes > 0
            )
            lower += ((sizes + 1) >> 1) * is_below_target
            sizes >>= 1
            # Filtering out finished searches costs as much as an iteration, so defer it until half have finished.
            if 2 * np.count_nonzero(is_active := sizes > 0) <= len(active):
                starts[active], remaining = lower, np.flatnonzero(is_active)
                active, lower, sizes, target_lows = (
                    arr.take(remaining) for arr in (active, lower, sizes, target_lows)
                )
        return starts

    def _low_parts(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self._width
        return self._from_each_byte[bit_offsets >> 3] >> (bit_offsets & 7) & (
            (1 << self._width) - 1
        )


def _n_low_words(count: int, width: int) -> int:
    return count * width // 64 + 2
