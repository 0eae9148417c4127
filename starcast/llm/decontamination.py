"""Detect benchmark contamination in training text by winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003).

The minimum of each window of ``w`` consecutive k-gram hashes is a fingerprint. Two texts that share
``w + k - 1`` consecutive words therefore share a fingerprint within that span. Texts are joined on
fingerprint, and each candidate match is extended word by word to check that it reaches the required length.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    inline,
    octet_length,
    sort_array,
    struct,
)

from starcast.llm.arrays import (
    to_list_array,
    offsets_to_group_ids,
    slice_by_size,
    concat_ranges,
    mark_run_starts,
)
from starcast.llm.frames import (
    with_arrow_columns,
    unnest_columns,
    digest128,
    nest_columns,
)
from starcast.llm.words import NOT_ALPHANUMERIC, Words, ngram_hashes
from starcast.operators.skew import lookup, tiled_join
from starcast.sources.scratch import materialize

_COVERAGE_SCHEMA = (
    "n_words LONG, n_hit LONG, hit_spans ARRAY<STRUCT<start: LONG, end: LONG>>"
)
_OVERLAP_SCHEMA = f"{_COVERAGE_SCHEMA}, item_ids ARRAY<STRING>, contaminated BOOLEAN"
_OVERLAP_COLUMNS = ("n_words", "n_hit", "hit_spans", "item_ids", "contaminated")
_WINDOWS_SCHEMA = (
    "windows ARRAY<STRUCT<start: LONG, size: LONG, print: LONG, words: LONG>>"
)
_GRAM_WORDS = 5
_HITS_PER_BATCH = 200_000
_ITEM_OVERHEAD_BYTES = 32


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    span_words: int = 10,
    max_broadcast_bytes: int = 16 << 20,
) -> DataFrame:
    """Annotate ``docs`` with the spans where ``text`` shares ``span_words`` consecutive words with a benchmark item.

    The full text is tokenized into runs of digits, a-z (A-Z is lower-cased) and non-ASCII characters.
    Items shorter than ``span_words`` must match in full. The added columns are:

    - ``n_words``: the total word count.
    - ``n_hit``: the number of words inside matching spans.
    - ``hit_spans``: the zero-based, end-exclusive word ranges of those spans.
    - ``item_ids``: the distinct IDs of the matching items, sorted as strings.
    - ``contaminated``: whether any span matched.

    Null or empty texts have no words and never match. Items with a null ID can match but are omitted
    from ``item_ids``. Rows are evaluated independently, so duplicates are preserved. If the benchmark
    is empty, no rows are flagged.

    A benchmark that fits in ``max_broadcast_bytes`` uses a map-side join. A larger one uses a shuffle
    join on fingerprints, with the same result.
    """
    items = (
        benchmark.filter("text <> ''")
        .select(col("item_id").cast("string"), "text")
        .distinct()
    )
    estimated_bytes = (
        items.agg(F.sum(octet_length("text") + _ITEM_OVERHEAD_BYTES)).first()[0] or 0
    )
    if estimated_bytes <= max_broadcast_bytes:
        return with_arrow_columns(
            docs,
            _ItemIndex(items.toArrow(), span_words).overlaps,
            _OVERLAP_SCHEMA,
            "text",
        )
    return _find_overlaps_by_shuffle(docs, items, span_words)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, span_words: int = 10
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination` and return the rest unchanged."""
    return unnest_columns(
        find_contamination(
            nest_columns(docs, text=col("text")), benchmark, span_words
        ).filter("NOT contaminated")
    )


def winnow(
    hashes: np.ndarray, remaining: np.ndarray, span: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return fingerprint positions and values, with at least one per window of ``span`` words. All ties are kept."""
    gram_hashes, minima = _sliding_minima(hashes, remaining, span)
    is_window_start = remaining >= span
    is_selected = is_window_start & (gram_hashes == minima)
    for step in range(1, span - _GRAM_WORDS + 1):
        is_selected[step:] |= is_window_start[:-step] & (
            gram_hashes[step:] == minima[:-step]
        )
    positions = np.flatnonzero(is_selected)
    return positions, gram_hashes[positions]


def _sliding_minima(
    hashes: np.ndarray, remaining: np.ndarray, span: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the k-gram hash at each position and the minimum hash in the ``span``-word window starting there."""
    gram_hashes = ngram_hashes(hashes, remaining, min(_GRAM_WORDS, span))
    minima = gram_hashes.copy()
    for step in range(1, span - _GRAM_WORDS + 1):
        np.minimum(minima[:-step], gram_hashes[step:], out=minima[:-step])
    return gram_hashes, minima


class _TokenizedTexts:
    """A batch of texts as word hashes, with each word's text index and the number of words remaining in that text."""

    def __init__(self, texts: pa.Array):
        words = Words.split(texts, NOT_ALPHANUMERIC)
        self.bounds = words.bounds
        self.counts = words.counts
        self.owners = offsets_to_group_ids(words.bounds)
        self.hashes = words.hashes()
        self.remaining = words.remaining()

    def room(self, positions: np.ndarray, direction: int) -> np.ndarray:
        """Count the words after (+1) or before (-1) each position within the same text."""
        return (
            self.remaining[positions] - 1
            if direction > 0
            else positions - self.bounds[self.owners[positions]]
        )

    def fingerprints(self, span: int) -> tuple[np.ndarray, np.ndarray]:
        return winnow(self.hashes, self.remaining, span)

    def item_fingerprints(
        self, span_words: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Group items by required match length and yield ``(span, positions, fingerprints)``, sorted by fingerprint."""
        spans = np.minimum(self.counts, span_words)
        for span in np.unique(spans[spans > 0]).tolist():
            positions, fingerprints = self.fingerprints(span)
            indices = np.flatnonzero(spans[self.owners[positions]] == span)
            indices = indices[np.argsort(fingerprints[indices])]
            yield span, positions[indices], fingerprints[indices]

    def windows(
        self, spans: Sequence[int], predicate: Callable[[int, np.ndarray], np.ndarray]
    ) -> pa.ListArray:
        """Return each text's word windows for every length in ``spans``, with their fingerprint and content hash.

        ``predicate`` takes a span length and the fingerprint at each position, and returns a mask of positions to include.
        """
        parts = [np.empty((4, 0), np.int64)]
        for span in spans:
            fingerprints = _sliding_minima(self.hashes, self.remaining, span)[1].view(
                np.int64
            )
            window_hashes = ngram_hashes(self.hashes, self.remaining, span).view(
                np.int64
            )
            starts = np.flatnonzero(
                (self.remaining >= span) & predicate(span, fingerprints)
            )
            parts.append(
                np.stack(
                    [
                        starts,
                        np.full(len(starts), span),
                        fingerprints[starts],
                        window_hashes[starts],
                    ]
                )
            )
        table = np.concatenate(parts, axis=1)
        starts, *columns = table.take(np.argsort(table[0], kind="stable"), axis=1)
        windows = pa.StructArray.from_arrays(
            [self.room(starts, -1), *columns], ["start", "size", "print", "words"]
        )
        return to_list_array(windows, np.searchsorted(starts, self.bounds))

    def coverage(self, hits: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.ListArray]:
        """Return each text's word count, hit count and contiguous hit spans, given the sorted word positions ``hits``."""
        gapped_hits = hits + self.owners[hits]
        first_hits = hits[np.diff(gapped_hits, prepend=-2) != 1]
        last_hits = hits[np.diff(gapped_hits, append=-2) != 1]
        runs = pa.StructArray.from_arrays(
            [self.room(first_hits, -1), self.room(last_hits, -1) + 1], ["start", "end"]
        )
        n_hit = np.diff(np.searchsorted(hits, self.bounds))
        return (
            self.counts,
            n_hit,
            to_list_array(runs, np.searchsorted(first_hits, self.bounds)),
        )


class _ItemIndex:
    """An in-memory fingerprint index of a size-limited benchmark, used as the build side of a map-side join."""

    def __init__(self, items: pa.Table, span_words: int):
        ids = items["item_id"].to_pylist()
        distinct_ids = sorted(set(ids) - {None})
        ranks = {item_id: rank for rank, item_id in enumerate(distinct_ids)}
        self._names = pa.array(distinct_ids, pa.string())
        self._ranks = np.array([ranks.get(item_id, -1) for item_id in ids], np.int64)
        self._items = _TokenizedTexts(items["text"].combine_chunks())
        self._tables = list(self._items.item_fingerprints(span_words))

    def overlaps(self, texts: pa.Array) -> tuple:
        """Compute the ``_OVERLAP_SCHEMA`` columns for a batch of texts."""
        docs = _TokenizedTexts(texts)
        is_hit = np.zeros(len(docs.hashes), bool)
        matches = np.empty((0, 2), np.int64)
        for starts, sizes, items in self._shared_spans(docs):
            is_hit[concat_ranges(starts, sizes)] = True
            pairs = np.column_stack([docs.owners[starts], self._ranks[items]])
            matches = np.unique(
                np.concatenate([matches, pairs[pairs[:, 1] >= 0]]), axis=0
            )

        n_words, n_hit, hit_spans = docs.coverage(np.flatnonzero(is_hit))
        item_ids = to_list_array(
            self._names.take(matches[:, 1]),
            np.searchsorted(matches[:, 0], np.arange(len(texts) + 1)),
        )
        return n_words, n_hit, hit_spans, item_ids, n_hit > 0

    def _shared_spans(
        self, docs: _TokenizedTexts
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the start positions, lengths and item indices of matching spans. Spans may overlap."""
        for span, item_positions, item_fingerprints in self._tables:
            positions, fingerprints = docs.fingerprints(span)
            starts = np.searchsorted(item_fingerprints, fingerprints)
            matched = np.flatnonzero(
                item_fingerprints.take(starts, mode="clip") == fingerprints
            )
            positions = positions[matched]
            starts = starts[matched]
            counts = (
                np.searchsorted(item_fingerprints, fingerprints[matched], "right")
                - starts
            )
            for batch in slice_by_size(counts, _HITS_PER_BATCH):
                doc_pos = np.repeat(positions[batch], counts[batch])
                item_pos = item_positions[concat_ranges(starts[batch], counts[batch])]
                n_before, n_after = (
                    self._extend(docs, doc_pos, item_pos, direction, span - 1)
                    for direction in (-1, 1)
                )
                sizes = n_before + 1 + n_after
                is_full_span = sizes >= span
                yield (doc_pos - n_before)[is_full_span], sizes[
                    is_full_span
                ], self._items.owners[item_pos[is_full_span]]

    def _extend(
        self,
        docs: _TokenizedTexts,
        doc_pos: np.ndarray,
        item_pos: np.ndarray,
        direction: int,
        max_words: int,
    ) -> np.ndarray:
        """Count additional matching words in ``direction``, up to ``max_words``. Other hits cover longer spans."""
        n_available = np.minimum(
            docs.room(doc_pos, direction), self._items.room(item_pos, direction)
        )
        n_matched = np.zeros(len(doc_pos), np.int64)
        active = np.arange(len(doc_pos))
        for step in range(1, max_words + 1):
            active = active[n_available[active] >= step]
            offset = direction * step
            active = active[
                docs.hashes[doc_pos[active] + offset]
                == self._items.hashes[item_pos[active] + offset]
            ]
            n_matched[active] = step
        return n_matched


def _find_overlaps_by_shuffle(
    docs: DataFrame, items: DataFrame, span_words: int
) -> DataFrame:
    """Find overlaps with a shuffle join.

    Texts are keyed by ``digest``, so duplicates are aggregated once. The data collected per text is
    bounded by the size of its result.
    """

    def extract_item_windows(batch: pa.Array) -> tuple[pa.ListArray]:
        texts = _TokenizedTexts(batch)
        spans = np.minimum(texts.counts, span_words)[texts.owners]
        return (
            texts.windows(np.unique(spans).tolist(), lambda span, _: spans == span),
        )

    def compute_coverage(batch: pa.Array, passages: pa.ListArray) -> tuple:
        texts, (starts, sizes) = _TokenizedTexts(batch), (
            column.to_numpy() for column in passages.flatten().flatten()
        )
        text_offsets = np.repeat(
            texts.bounds[:-1], passages.value_lengths().fill_null(0)
        )
        return texts.coverage(np.unique(concat_ranges(text_offsets + starts, sizes)))

    item_windows = with_arrow_columns(
        items, extract_item_windows, _WINDOWS_SCHEMA, "text"
    ).select("item_id", inline("windows"))
    item_windows = materialize(item_windows.drop("start").distinct(), "item-windows")
    keyed = nest_columns(docs, digest=digest128("text"))
    shared_windows = _find_matching_windows(
        keyed.select("digest", "row.text"), item_windows
    )

    item_matches = tiled_join(
        shared_windows.select("digest", "words").distinct(),
        item_windows.select("words", "item_id"),
        "words",
    )
    item_ids = item_matches.groupBy("digest").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    passages = shared_windows.groupBy("digest").agg(
        collect_list(struct("start", "size")).alias("passages")
    )
    joined = lookup(
        keyed, materialize(passages.join(item_ids, "digest"), "overlaps"), "digest"
    )
    annotated = with_arrow_columns(
        joined, compute_coverage, _COVERAGE_SCHEMA, "row.text", "passages"
    )
    result_columns = {
        "item_ids": coalesce("item_ids", array()),
        "contaminated": col("n_hit") > 0,
    }
    return unnest_columns(annotated.withColumns(result_columns), *_OVERLAP_COLUMNS)


def _find_matching_windows(texts: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Return ``digest``, ``start``, ``size`` and ``words`` for each text window that also occurs in a benchmark item.

    Text fingerprints are semi-joined to the distinct item fingerprints, and each hit is expanded to the
    windows that selected it. A common phrase in M texts and N items therefore costs O(M + N), not O(M * N).
    """
    spans = [span for (span,) in item_windows.select("size").distinct().collect()]

    def extract_fingerprint_windows(batch: pa.Array) -> tuple[pa.ListArray]:
        tokenized = _TokenizedTexts(batch)
        return (
            tokenized.windows(
                spans,
                lambda _, fingerprints: mark_run_starts(fingerprints, tokenized.owners),
            ),
        )

    def extract_candidate_windows(
        batch: pa.Array, hits: pa.ListArray
    ) -> tuple[pa.ListArray]:
        return (
            _TokenizedTexts(batch).windows(
                spans, lambda _, fingerprints: np.isin(fingerprints, hits.flatten())
            ),
        )

    def semi_join_items(df: DataFrame, key: str) -> DataFrame:
        item_keys = materialize(item_windows.select(key).distinct(), "item-hashes")
        return lookup(materialize(df, "text-hashes"), item_keys, key, "left_semi")

    windowed = with_arrow_columns(
        texts, extract_fingerprint_windows, _WINDOWS_SCHEMA, "text"
    )
    text_fingerprints = windowed.select(
        "digest", explode(array_distinct("windows.print")).alias("print")
    )
    hits = (
        semi_join_items(text_fingerprints, "print")
        .groupBy("digest")
        .agg(collect_set("print").alias("hits"))
    )
    candidates = lookup(texts, materialize(hits, "hits"), "digest", "inner")
    candidate_windows = with_arrow_columns(
        candidates, extract_candidate_windows, _WINDOWS_SCHEMA, "text", "hits"
    ).select("digest", inline("windows"))
    return materialize(
        semi_join_items(candidate_windows.drop("print"), "words").distinct(),
        "shared-windows",
    )
