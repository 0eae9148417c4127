"""Elias-Fano trie for one shard of an n-gram model (Pibiri and Venturini, SIGIR 2017).

Level ``k`` stores the last word of each k-gram, grouped by context. Each group's word ids are offset by
the last value before the group, so the whole level is monotonic and can be Elias-Fano encoded, like the
group pointers. Probabilities are smoothed with interpolated absolute discounting:

    P(word | context) = share(context, word) + backoff(context) * P(word | shorter context)

Word ids start at 1; a 0 in an n-gram represents an unknown word or padding after the end of a text.
"""

from collections.abc import Mapping, Sequence

import numpy as np

from starcast.llm.arrays import sizes_to_offsets, group_sums, mark_run_starts
from starcast.llm.elias_fano import EliasFano, encode_elias_fano

# Probabilities are quantised to one byte. Codes 0 and 1 map to 0 and 1; the rest fall to 1e-15 in widening log steps.
_DECADES = 15
CODEBOOK = np.append(0.0, 10.0 ** (-_DECADES * np.linspace(0, 1, 255) ** 2))


def quantise(probabilities: np.ndarray) -> np.ndarray:
    """Quantise positive probabilities to one-byte codes. Relative error is within 9% at 1e-6 and lower above it."""
    return (
        1 + np.rint(254 * np.sqrt(np.clip(-np.log10(probabilities) / _DECADES, 0, 1)))
    ).astype(np.uint8)


def code_names(order: int) -> list[str]:
    """Return the names of the codes stored for an n-gram's prefixes. Unigrams are stored in the vocabulary."""
    return [f"share{level}" for level in range(2, order + 1)] + [
        f"backoff{level}" for level in range(2, order)
    ]


def build_levels(
    ngrams: Sequence[np.ndarray],
    counts: np.ndarray,
    first_word_counts: np.ndarray,
    discount: float,
) -> dict[str, np.ndarray]:
    """Build the trie arrays from sorted, distinct n-grams, given as one column of word ids per position.

    N-grams that share their first two words must all be in the same shard. ``first_word_counts`` are corpus-wide.
    """
    arrays = {}
    parents = np.zeros(len(counts), np.int64)
    parent_counts = np.ones(1)
    is_new_prefix = np.zeros(len(counts), bool)
    for level, column in enumerate(ngrams, 1):
        is_new_prefix |= mark_run_starts(column)
        starts = np.flatnonzero(is_new_prefix)
        node_counts = group_sums(counts, np.append(starts, len(counts)))[
            column[starts] > 0
        ]
        rows = starts[column[starts] > 0]

        n_children = np.bincount(parents[rows], minlength=len(parent_counts))
        pointers = sizes_to_offsets(n_children)
        last_word_ids = np.append(0, column[rows])[pointers[1:]] * (n_children > 0)
        arrays[f"pointers{level}"] = encode_elias_fano(pointers)
        arrays[f"words{level}"] = encode_elias_fano(
            np.append(0, column[rows] + sizes_to_offsets(last_word_ids)[parents[rows]])
        )
        if level >= 2:
            context_counts = (
                first_word_counts[rows] if level == 2 else parent_counts[parents[rows]]
            )
            arrays[f"share{level}"] = quantise(
                (node_counts - discount) / context_counts
            )
        if level >= 3:
            arrays[f"backoff{level - 1}"] = quantise(
                np.where(n_children > 0, discount * n_children / parent_counts, 1)
            )
        parents = np.cumsum(is_new_prefix & (column > 0)) - 1
        parent_counts = node_counts
    return arrays


class NgramTrie:
    """Read-only trie over the arrays from :func:`build_levels`, which may be memory-mapped."""

    def __init__(self, arrays: Mapping[str, np.ndarray], order: int):
        self._arrays, self._order = arrays, order
        levels = range(1, order + 1)
        self._levels = [
            (EliasFano(arrays[f"pointers{k}"]), EliasFano(arrays[f"words{k}"]))
            for k in levels
        ]

    def codes(self, ngrams: Sequence[np.ndarray]) -> dict[str, np.ndarray]:
        """Look up each n-gram's codes, keyed by :func:`code_names`. Unseen prefixes get share 0 and backoff 1."""
        batch_size = len(ngrams[0])
        codes = {
            name: np.full(batch_size, name.startswith("backoff"), np.uint8)
            for name in code_names(self._order)
        }
        active_rows = np.arange(batch_size)
        nodes = np.zeros(batch_size, np.int64)
        for level, column in enumerate(ngrams, 1):
            word_ids = column.take(active_rows)
            run_starts = np.flatnonzero(mark_run_starts(nodes, word_ids))
            children = self._children(
                level, nodes.take(run_starts), word_ids.take(run_starts)
            )
            nodes = (
                children
                if len(run_starts) == len(active_rows)
                else children.repeat(np.diff(run_starts, append=len(active_rows)))
            )
            matched = np.flatnonzero(nodes >= 0)
            active_rows = active_rows.take(matched)
            nodes = nodes.take(matched)
            for name in codes.keys() & {f"share{level}", f"backoff{level}"}:
                codes[name][active_rows] = self._arrays[name].take(nodes)
        return codes

    def _children(
        self, level: int, parents: np.ndarray, word_ids: np.ndarray
    ) -> np.ndarray:
        """Return the child node for each (parent, word), or -1, by successor search from the parent's base offset."""
        pointers, words = self._levels[level - 1]
        starts = pointers[parents]
        ends = pointers[parents + 1]
        targets = words[starts] + word_ids
        indices = words.successor(targets, within=(starts + 1, ends))
        return indices * ((word_ids > 0) & (words[indices] == targets)) - 1
