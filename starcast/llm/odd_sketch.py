"""Shingling, MinHash LSH banding and odd sketches (Mitzenmacher, Pagh and Pham, WWW 2014).

Each MinHash sample flips one bit of a bitmap. Samples shared by two texts cancel out in the XOR of
their bitmaps, so every bit is available to measure the few that differ. As a result, the estimate
becomes more precise as similarity increases.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import expr, greatest, lit, log

from starcast.llm.arrays import (
    sizes_to_offsets,
    group_sums,
    mix64,
    offsets_to_group_ids,
    concat_ranges,
    matrix_to_list_array,
    mark_run_starts,
)
from starcast.llm.components import find_local_components
from starcast.llm.frames import slice_texts
from starcast.llm.words import WHITE_SPACE, Words, ngram_hashes

SKETCH_SCHEMA = (
    "n_shingles LONG, digest BINARY, buckets ARRAY<LONG>, sketch ARRAY<LONG>"
)

_SAFETY_DEVIATIONS = 5.5


@dataclass(frozen=True)
class MinHashSettings:
    """Texts are near duplicates if the Jaccard similarity of their shingle sets reaches ``threshold``.

    There are as many bands of ``band_rows`` samples as it takes for a pair right at the threshold to
    share none with probability ``miss_rate`` at most. All ``n_samples`` go into the odd sketch. A task
    compares about ``tile_rows`` documents with as many others at a time.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    band_rows: int = 5
    miss_rate: float = 1e-6
    n_samples: int = 512
    sketch_bits: int = 1024
    tile_rows: int = 500

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.threshold < 1
            or self.sketch_bits % 64
        ):
            raise ValueError(
                "needs shingle_words >= 1, 0 < threshold < 1 and sketch_bits in multiples of 64"
            )
        if self.n_bands * self.band_rows > self.n_samples:
            raise ValueError(
                f"{self.n_bands} bands need more samples, or fewer band_rows"
            )

    @property
    def n_bands(self) -> int:
        return math.ceil(
            math.log(self.miss_rate) / math.log1p(-(self.threshold**self.band_rows))
        )

    @property
    def max_odd_bits(self) -> int:
        """High-probability upper bound on the Hamming distance between the sketches of a pair at the threshold."""
        expected_flips = 2 * self.n_samples * (1 - self.threshold)
        slope = math.exp(-2 * expected_flips / self.sketch_bits)
        collision_variance = (
            self.sketch_bits / 4 * (1 - slope**2) - expected_flips * slope**2
        )
        sampling_variance = 2 * expected_flips * self.threshold * slope**2
        mean = self.sketch_bits / 2 * (1 - slope)
        return math.ceil(
            mean
            + _SAFETY_DEVIATIONS * math.sqrt(collision_variance + sampling_variance)
        )

    def is_reached(
        self, intersection_sizes: np.ndarray, union_sizes: np.ndarray
    ) -> np.ndarray:
        """Return whether each pair's Jaccard similarity meets the threshold, using exact integer arithmetic."""
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        return (intersection_sizes > 0) & (
            intersection_sizes * ratio.denominator >= union_sizes * ratio.numerator
        )

    def odd_bits(self, left_col: str, right_col: str) -> Column:
        """Return the Hamming distance (popcount of the XOR) between two sketch columns."""
        return expr(
            " + ".join(
                f"bit_count({left_col}[{i}] ^ {right_col}[{i}])"
                for i in range(self.sketch_bits // 64)
            )
        )

    def estimated_similarity(self, hamming_distance: Column) -> Column:
        """Estimate Jaccard similarity from the Hamming distance. Returns 0 once the sketch is saturated."""
        estimate = 1 + self.sketch_bits / (4 * self.n_samples) * log(
            1 - 2 * hamming_distance / self.sketch_bits
        )
        return greatest(estimate, lit(0.0))


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, and the offsets that delimit the texts."""
    words = Words.split(texts, WHITE_SPACE)
    remaining = words.remaining()
    is_shingle_start = remaining >= np.repeat(
        np.minimum(words.counts, shingle_size), words.counts
    )
    shingles = ngram_hashes(words.hashes(), remaining, shingle_size)[is_shingle_start]
    offsets = sizes_to_offsets(is_shingle_start)[words.bounds]
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    is_run_start = mark_run_starts(shingles, offsets_to_group_ids(offsets))
    return shingles[is_run_start], sizes_to_offsets(is_run_start)[offsets]


def sketch_texts(texts: pa.Array, settings: MinHashSettings) -> tuple:
    """Compute the ``SKETCH_SCHEMA`` columns. Equal digests mean equal shingle sets; a bucket is one band's hash."""
    shingles, offsets = shingle_sets(texts, settings.shingle_words)
    digests = [
        xxhash.xxh3_128_digest(shingles[start:stop])
        for start, stop in pairwise(offsets.tolist())
    ]
    signatures = _compute_minhash_signatures(shingles, offsets, settings.n_samples)

    bands = signatures[:, : settings.n_bands * settings.band_rows].reshape(
        len(texts), settings.n_bands, -1
    )
    buckets = bands.sum(axis=2).view(np.int64)

    bit_indices = (signatures % settings.sketch_bits).view(
        np.int64
    ) + settings.sketch_bits * np.arange(len(texts))[:, None]
    parities = (
        np.bincount(
            bit_indices.ravel(), minlength=len(texts) * settings.sketch_bits
        ).astype(np.uint8)
        & 1
    )
    sketches = np.packbits(parities).view(np.int64).reshape(len(texts), -1)
    return (
        np.diff(offsets),
        digests,
        matrix_to_list_array(buckets),
        matrix_to_list_array(sketches),
    )


def _compute_minhash_signatures(
    shingles: np.ndarray, offsets: np.ndarray, n_samples: int
) -> np.ndarray:
    """Return one signature row per text. Each entry hashes a permutation's index with its minimum shingle."""
    keys = shingles.astype(np.uint32) | 1
    permuted = np.empty_like(keys)
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    starts = offsets[non_empty_rows]
    min_hashes = np.empty((n_samples, len(non_empty_rows)), np.uint32)
    seeds = mix64(np.arange(1, n_samples + 1))
    for row, multiplier in zip(min_hashes, seeds.astype(np.uint32) | 1):
        np.minimum.reduceat(
            np.multiply(keys, multiplier, out=permuted), starts, out=row
        )
    signatures = np.zeros((len(offsets) - 1, n_samples), np.uint64)
    signatures[non_empty_rows] = mix64(min_hashes.T + seeds)
    return signatures


def reach_threshold(
    texts: pa.Array, others: pa.Array, settings: MinHashSettings
) -> tuple[list[bool]]:
    """Return whether the exact Jaccard similarity of each text pair's shingle sets meets the threshold."""
    encoded_texts = pa.concat_arrays([texts, others]).dictionary_encode()
    shingles, offsets = shingle_sets(encoded_texts.dictionary, settings.shingle_words)
    sets = np.split(shingles, offsets[1:-1])
    pair_indices = encoded_texts.indices.to_numpy().reshape(2, -1)
    intersection_sizes = np.array(
        [
            len(np.intersect1d(sets[a], sets[b], assume_unique=True))
            for a, b in pair_indices.T.tolist()
        ]
    )
    return (
        settings.is_reached(
            intersection_sizes,
            np.diff(offsets)[pair_indices].sum(axis=0) - intersection_sizes,
        ).tolist(),
    )


def spanning_links(
    tile: pa.RecordBatch, left: np.ndarray, right: np.ndarray, settings: MinHashSettings
) -> pa.RecordBatch:
    """Return spanning forest edges that connect the components of all similar ``left`` and ``right`` rows.

    A pair is similar if it passes the size and sketch filters and, if the tile has texts, the exact Jaccard check.
    """
    doc_ids, sizes, component_ids = (
        np.array(tile[name]) for name in ("doc_id", "n_shingles", "component_id")
    )
    sketches = (
        tile["sketch"].flatten().to_numpy().view(np.uint64).reshape(len(tile), -1)
    )
    verifier = (
        _ExactJaccardVerifier(tile["text"], settings)
        if "text" in tile.column_names
        else None
    )
    max_distance = settings.max_odd_bits
    src = []
    dst = []
    for i, row in enumerate(left):
        candidates = right[i + 1 :] if left is right else right
        size_ratios = np.minimum(sizes[candidates], sizes[row]) / np.maximum(
            sizes[candidates], sizes[row]
        )
        candidates = candidates[
            (component_ids[candidates] != component_ids[row])
            & (size_ratios >= settings.threshold)
        ]
        candidates = candidates[
            np.bitwise_count(sketches[candidates] ^ sketches[row]).sum(axis=1)
            <= max_distance
        ]
        if len(candidates):
            dst.append(
                candidates[verifier.confirm(row, candidates)]
                if verifier
                else candidates
            )
            src.append(np.full(len(dst[-1]), row))
    roots = (
        doc_ids[
            find_local_components(len(tile), np.concatenate(src), np.concatenate(dst))
        ]
        if src
        else doc_ids
    )
    return pa.record_batch(
        {"a": roots[roots != doc_ids], "b": doc_ids[roots != doc_ids]}
    )


class _ExactJaccardVerifier:
    def __init__(self, texts: pa.Array, settings: MinHashSettings):
        chunks = [
            shingle_sets(texts[text_slice], settings.shingle_words)
            for text_slice in slice_texts(texts)
        ]
        self._settings = settings
        self._sizes = np.concatenate([np.diff(offsets) for _, offsets in chunks])
        self._bounds = sizes_to_offsets(self._sizes)
        self._members, unique_shingles = pd.factorize(
            np.concatenate([shingles for shingles, _ in chunks])
        )
        self._holder = np.full(len(unique_shingles), -1, np.int32)

    def confirm(self, row: int, others: np.ndarray) -> np.ndarray:
        self._holder[self._members[self._bounds[row] : self._bounds[row + 1]]] = row
        sizes = self._sizes[others]
        is_shared = (
            self._holder[self._members[concat_ranges(self._bounds[others], sizes)]]
            == row
        )
        intersection_sizes = group_sums(
            is_shared.astype(np.int64), sizes_to_offsets(sizes)
        )
        return self._settings.is_reached(
            intersection_sizes, sizes + self._sizes[row] - intersection_sizes
        )
