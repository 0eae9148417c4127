"""Vectorized tokenization, word hashing and n-gram hashing for batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from starcast.llm.arrays import ODD_MULTIPLIER, mix64

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
NOT_ALPHABETIC = bytes(code for code in range(128) if not chr(code).isalpha())

_LONG_WORD = 32
_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


def raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a string or binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def terminated_bytes(
    texts: pa.Array, terminator: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`raw_bytes`, but append ``terminator`` to each text. Nulls are treated as empty strings."""
    empty, suffix = (pa.scalar(value, pa.large_binary()) for value in (b"", terminator))
    return raw_bytes(
        pc.binary_join_element_wise(
            texts.cast(pa.large_binary()).fill_null(empty), suffix, empty
        )
    )


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts. Word ``i`` is the ``sizes[i]`` bytes of ``data`` at offset ``starts[i]``."""

    data: bytes
    starts: np.ndarray
    sizes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, separators: bytes) -> "Words":
        """Split texts on ASCII ``separators``, which must include the space character, and lowercase A-Z."""
        data, text_offsets = terminated_bytes(texts, b" ")
        table = bytes.maketrans(separators, b" " * len(separators)).lower()
        normalized = b" " + data.tobytes().translate(table) + b" " * 8
        in_word = np.frombuffer(normalized, np.uint8) != ord(" ")
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts = boundaries[::2] + 1
        return cls(
            normalized,
            starts,
            boundaries[1::2] - boundaries[::2],
            np.searchsorted(starts, text_offsets + 1),
        )

    @classmethod
    def of_letters(cls, texts: pa.Array) -> "Words":
        """Tokenize texts into lowercased runs of Unicode letters and combining marks."""
        letters = pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM]+", " ")
        return cls.split(pc.utf8_lower(letters), NOT_ALPHABETIC)

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self))

    def packed(self, starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        """Pack up to eight bytes from each start offset into a little-endian uint64."""
        windows = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return windows[starts] & _BYTE_MASKS[np.minimum(sizes, 8)]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        hashes = mix64(
            self.packed(self.starts, self.sizes)
            + self.sizes.astype(np.uint64) * ODD_MULTIPLIER
        )
        pending = np.flatnonzero(self.sizes > 8)
        for offset in range(8, _LONG_WORD, 8):
            hashes[pending] = mix64(
                hashes[pending]
                + self.packed(
                    self.starts[pending] + offset, self.sizes[pending] - offset
                )
            )
            pending = pending[self.sizes[pending] > offset + 8]
        spans = zip(self.starts[pending].tolist(), self.sizes[pending].tolist())
        digests = (
            xxhash.xxh3_64_intdigest(self.data[start : start + size])
            for start, size in spans
        )
        hashes[pending] = np.fromiter(digests, np.uint64)
        return hashes


def ngram_hashes(hashes: np.ndarray, remaining: np.ndarray, n: int) -> np.ndarray:
    """Hash the n-gram starting at each word, truncating it at the end of its text."""
    ngrams = hashes.copy()
    for step in range(1, n):
        ngrams *= ODD_MULTIPLIER
        ngrams[:-step] += hashes[step:] * (remaining[:-step] > step)
    return mix64(ngrams)
