"""Exact top-k cosine similarity search using a block-max inverted index (Ding and Suel, SIGIR 2011)."""

import numpy as np

from starcast.llm.arrays import offsets_to_group_ids, concat_ranges, mark_run_starts

BLOCK_ROWS = 64

_DECIMALS = 12
_INITIAL_BLOCKS = 4


class BlockMaxIndex:
    """An inverted index of sparse unit vectors with positive weights, with one posting list per term.

    Rows are clustered by their highest-weighted term so that similar rows share blocks. Each term stores
    its maximum weight per block, which gives an upper bound on the score of any row in that block.
    """

    def __init__(
        self,
        row_offsets: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        n_terms: int,
    ):
        rows = offsets_to_group_ids(row_offsets)
        by_weight = np.lexsort((-weights, rows))
        top_postings = by_weight[mark_run_starts(rows[by_weight])]
        self._rows = rows[
            top_postings[np.lexsort((-weights[top_postings], terms[top_postings]))]
        ]
        row_to_slot = np.zeros(len(row_offsets) - 1, np.int64)
        row_to_slot[self._rows] = np.arange(len(self._rows))

        order = np.lexsort((row_to_slot[rows], terms))
        terms, (blocks, offsets) = terms[order], np.divmod(
            row_to_slot[rows[order]], BLOCK_ROWS
        )
        self._offsets = offsets.astype(np.uint8)
        self._weights = weights[order]

        # A run holds the postings for one (term, block) pair.
        starts = np.flatnonzero(mark_run_starts(terms, blocks))
        self._run_starts = starts
        self._run_sizes = np.diff(starts, append=len(terms))
        self._run_blocks, self._run_maxima = blocks[starts], np.maximum.reduceat(
            self._weights, starts
        )
        self._first_runs = np.searchsorted(terms[starts], np.arange(n_terms + 1))

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return up to ``k`` rows with the highest positive cosine similarity, and their scores.

        Ties are broken by lowest row index.
        """
        n_runs = self._first_runs[terms + 1] - self._first_runs[terms]
        runs = concat_ranges(self._first_runs[terms], n_runs)
        query_weights = np.repeat(weights, n_runs)
        upper_bounds = np.bincount(
            self._run_blocks[runs], query_weights * self._run_maxima[runs]
        )
        blocks = np.argsort(-upper_bounds)
        block_ranks = np.argsort(blocks)[self._run_blocks[runs]]

        rows, cosines = np.empty(0, np.int64), np.empty(0)
        start, threshold = 0, 0.0
        while start < len(blocks) and upper_bounds[blocks[start]] > threshold:
            stop = max(_INITIAL_BLOCKS, 4 * start)
            in_batch = (
                (block_ranks >= start)
                & (block_ranks < stop)
                & (upper_bounds[self._run_blocks[runs]] > threshold)
            )
            sizes = self._run_sizes[runs[in_batch]]
            postings = concat_ranges(self._run_starts[runs[in_batch]], sizes)
            batch_slots = (
                np.repeat(block_ranks[in_batch] - start, sizes) * BLOCK_ROWS
                + self._offsets[postings]
            )
            scores = np.bincount(
                batch_slots,
                np.repeat(query_weights[in_batch], sizes) * self._weights[postings],
            )

            batch_slots = np.flatnonzero(scores > threshold)
            slots = (
                blocks[start + batch_slots // BLOCK_ROWS] * BLOCK_ROWS
                + batch_slots % BLOCK_ROWS
            )
            rows = np.append(rows, self._rows[slots])
            cosines = np.append(cosines, scores[batch_slots].round(_DECIMALS))
            top_k = np.lexsort((rows, -cosines))[:k]
            rows = rows[top_k]
            cosines = cosines[top_k]
            start = stop
            if len(rows) == k:
                threshold = max(cosines[-1] - 10.0**-_DECIMALS, 0.0)
        return rows, cosines
