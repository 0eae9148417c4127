"""Toxicity scoring by k-nearest-neighbor voting over labeled examples, returning the neighbors as evidence.

Texts are TF-IDF vectors over the words and stems associated with toxicity in the examples. With the full
vocabulary, a long text's nearest neighbor would be determined by topic rather than by toxic language.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    explode,
    expr,
    log,
    size,
    when,
    xxhash64,
)

from starcast.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    group_sums,
    mix64,
    offsets_to_group_ids,
    mark_run_starts,
)
from starcast.llm.block_max import BlockMaxIndex
from starcast.llm.frames import with_arrow_columns, bounded_sample, slice_texts
from starcast.llm.words import Words
from starcast.sources.scratch import materialize, release_tables

_SCORE_SCHEMA = (
    "score DOUBLE, evidence ARRAY<STRUCT<doc_id: LONG, toxic: BOOLEAN, cosine: DOUBLE>>"
)
_STEM_BYTES = 4
_SLICE_BYTES = 1 << 20
_COUNTING_BYTES = 1 << 22
_PRIOR_VOTES = 0.5


@dataclass(frozen=True)
class ToxicitySettings:
    """Model settings. ``max_examples``, ``max_terms`` and ``max_postings`` cap the index, which every task loads.

    A term is selected if its odds ratio for toxicity is at least ``min_odds_ratio`` and its G statistic
    is at least ``min_significance``. The default gives a false positive rate of 1 in 10,000.
    """

    n_neighbors: int = 15
    max_examples: int = 100_000
    max_terms: int = 20_000
    max_postings: int = 2_000_000
    min_odds_ratio: float = 8.0
    min_significance: float = 15.1


@dataclass(frozen=True)
class Vocabulary:
    """Term hashes and their inverse document frequencies."""

    terms: pa.UInt64Array
    idf: np.ndarray

    def counts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return term frequencies in CSR form: text offsets, term ids (ascending within each text) and counts."""
        text_ids, hashes = _extract_terms(texts)
        term_ids = pc.index_in(hashes, self.terms).fill_null(-1).to_numpy()
        width = max(len(self.terms), 1)
        keys, counts = np.unique(
            text_ids[term_ids >= 0] * width + term_ids[term_ids >= 0],
            return_counts=True,
        )
        return (
            np.searchsorted(keys, np.arange(len(texts) + 1) * width),
            keys % width,
            counts,
        )

    def vectors(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Like :meth:`counts`, but return L2-normalized ``(1 + ln count) * idf`` weights."""
        offsets, terms, counts = self.counts(texts)
        weights = (1 + np.log(counts)) * self.idf[terms]
        return (
            offsets,
            terms,
            weights
            / np.repeat(np.sqrt(group_sums(weights**2, offsets)), np.diff(offsets)),
        )

    def with_vectors(self, docs: DataFrame) -> DataFrame:
        """Add each text's sparse TF-IDF vector as ``terms`` and ``weights`` columns."""

        def vectorize(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
            offsets, terms, weights = self.vectors(texts)
            return to_list_array(terms, offsets), to_list_array(weights, offsets)

        return with_arrow_columns(
            docs,
            vectorize,
            "terms ARRAY<LONG>, weights ARRAY<DOUBLE>",
            "text",
            slice_bytes=_SLICE_BYTES,
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Indexed examples, sorted by id, and the logistic calibration that maps a vote to a probability."""

    vocabulary: Vocabulary
    index: BlockMaxIndex
    example_ids: np.ndarray
    is_toxic: np.ndarray
    n_neighbors: int
    base_rate: float
    slope: float = 0.0
    intercept: float = 0.0

    def neighbors(
        self, texts: pa.Array, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return text offsets, and the row indices and cosine similarities of each text's nearest examples."""
        offsets, terms, weights = self.vocabulary.vectors(texts)
        empty = np.empty(0, np.int64), np.empty(0)
        spans = (slice(*span) for span in pairwise(offsets.tolist()))
        results = [
            (
                self.index.nearest(terms[span], weights[span], k)
                if span.stop > span.start
                else empty
            )
            for span in spans
        ]
        rows, cosines = zip(*results)
        return (
            sizes_to_offsets([len(indices) for indices in rows]),
            np.concatenate(rows),
            np.concatenate(cosines),
        )

    def scores(self, texts: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        offsets, rows, cosines = self.neighbors(texts, self.n_neighbors)
        votes = self._votes(offsets, rows, cosines)
        columns = [self.example_ids[rows], self.is_toxic[rows], cosines]
        evidence = to_list_array(
            pa.StructArray.from_arrays(columns, ["doc_id", "toxic", "cosine"]), offsets
        )
        return _logistic(self.slope * votes + self.intercept), evidence

    def votes_of_others(self, texts: pa.Array, ids: pa.Array) -> tuple[np.ndarray]:
        """Return the leave-one-out vote for each example."""
        offsets, rows, cosines = self.neighbors(texts, self.n_neighbors + 1)
        is_other = self.example_ids[rows] != np.repeat(ids.to_numpy(), np.diff(offsets))
        return (self._votes(offsets, rows, cosines * is_other),)

    def _votes(
        self, offsets: np.ndarray, rows: np.ndarray, cosines: np.ndarray
    ) -> np.ndarray:
        """Return the fraction of toxic neighbors, weighted by squared cosine and smoothed toward the base rate."""
        weights = cosines**2
        toxic = group_sums(weights * self.is_toxic[rows], offsets)
        total = group_sums(weights, offsets)
        return (toxic + _PRIOR_VOTES * self.base_rate) / (total + _PRIOR_VOTES)


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Index the documents listed in ``labels`` (``doc_id``, ``toxic``), computing IDF over all ``docs``.

    Labels with a null id or value are ignored. Examples are deduplicated by id and by text, and are toxic
    if any of their labels is toxic. Scores are calibrated with Platt scaling on leave-one-out votes.
    """
    examples = materialize(
        _select_examples(docs, labels, settings.max_examples), "examples"
    )
    n_examples, n_toxic = examples.agg(count("*"), count_if("toxic")).first()
    vocabulary = _compute_idf(
        docs, _select_terms(examples, n_examples, n_toxic, settings)
    )

    vectors = vocabulary.with_vectors(examples).drop("text").where("size(terms) > 0")
    cumulative_postings = F.sum(size("terms")).over(
        Window.orderBy(xxhash64("doc_id"), "terms")
    )
    indexed = vectors.withColumn("postings", cumulative_postings).where(
        col("postings") <= settings.max_postings
    )
    table = indexed.sortWithinPartitions("doc_id", "terms", "weights").toArrow()
    terms, weights = (table[name].combine_chunks() for name in ("terms", "weights"))
    offsets = sizes_to_offsets(terms.value_lengths().to_numpy())
    index = BlockMaxIndex(
        offsets,
        terms.flatten().to_numpy(),
        weights.flatten().to_numpy(),
        len(vocabulary.terms),
    )

    ids = table["doc_id"].to_numpy()
    is_toxic = table["toxic"].to_numpy()
    model = ToxicityModel(
        vocabulary,
        index,
        ids,
        is_toxic,
        settings.n_neighbors,
        n_toxic / max(n_examples, 1),
    )
    votes = with_arrow_columns(
        examples,
        model.votes_of_others,
        "vote DOUBLE",
        "text",
        "doc_id",
        slice_bytes=_SLICE_BYTES,
    )
    vote_bins = (
        votes.groupBy(F.round("vote", 3))
        .agg(count_if("toxic"), count_if(~col("toxic")))
        .collect()
    )
    release_tables(examples)
    slope, intercept = _fit_platt_scaling(
        *np.array(sorted(vote_bins), float).reshape(-1, 3).T
    )
    return replace(model, slope=slope, intercept=intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the toxicity probability of the full ``text``, and ``evidence``, its nearest examples.

    Similarity ties are broken by lowest example id. A text with no vocabulary terms, including null or empty
    text, has no evidence and gets the toxicity rate of such examples. A model with no examples always scores 0.
    Rows are scored independently, so duplicates are preserved and empty input produces empty output.
    """
    return with_arrow_columns(
        docs, model.scores, _SCORE_SCHEMA, "text", slice_bytes=_SLICE_BYTES
    )


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return text indices and hashes for all words, and for the stems of words longer than ``_STEM_BYTES``."""
    words = Words.of_letters(texts)
    text_ids = offsets_to_group_ids(words.bounds)
    long_words = np.flatnonzero(words.sizes > _STEM_BYTES)
    stems = mix64(words.packed(words.starts[long_words], _STEM_BYTES))
    return np.concatenate([text_ids, text_ids[long_words]]), np.concatenate(
        [words.hashes(), stems]
    )


def _select_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    valid_labels = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
    doc_labels = valid_labels.groupBy(col("doc_id").cast("long")).agg(
        expr("any(boolean(toxic)) AS toxic")
    )
    sample = broadcast(bounded_sample(doc_labels, max_examples, "doc_id"))
    labeled_docs = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(text, '') AS text"
    ).join(sample, "doc_id")
    return labeled_docs.groupBy("text").agg(
        F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")
    )


def _select_terms(
    examples: DataFrame, n_examples: int, n_toxic: int, settings: ToxicitySettings
) -> pa.UInt64Array:
    if not 0 < n_toxic < n_examples:
        return pa.array([], pa.uint64())
    counts = examples.select("text", "toxic").mapInArrow(
        _count_terms, "term LONG, toxic LONG, clean LONG"
    )
    totals = counts.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )

    n_clean = n_examples - n_toxic
    toxic, clean = col("toxic"), col("clean")
    term_rate = (toxic + clean) / n_examples
    observed = (toxic, clean, n_toxic - toxic, n_clean - clean)
    expected = (
        term_rate * n_toxic,
        term_rate * n_clean,
        (1 - term_rate) * n_toxic,
        (1 - term_rate) * n_clean,
    )
    g_statistic = 2 * sum(
        when(n > 0, n * log(n / n_expected)).otherwise(0)
        for n, n_expected in zip(observed, expected)
    )
    a, b, c, d = (n + 0.5 for n in observed)
    candidates = totals.where(
        (g_statistic >= settings.min_significance)
        & (a * d / (b * c) >= settings.min_odds_ratio)
    )
    top_terms = (
        candidates.orderBy(g_statistic.desc(), "term")
        .limit(settings.max_terms)
        .select("term")
        .toArrow()
    )
    return pa.array(top_terms["term"].to_numpy().view(np.uint64))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial counts, per batch slice, of the toxic and clean examples that contain each term."""
    for batch in batches:
        for chunk in slice_texts(batch["text"], _COUNTING_BYTES):
            text_ids, hashes = _extract_terms(batch["text"][chunk])
            term_ids, terms = pd.factorize(hashes)
            keys = np.sort(text_ids * len(terms) + term_ids)
            text_ids, term_ids = np.divmod(keys[mark_run_starts(keys)], len(terms))
            is_toxic = batch["toxic"][chunk].to_numpy(zero_copy_only=False)[text_ids]
            toxic, clean = (
                np.bincount(term_ids[mask], minlength=len(terms))
                for mask in (is_toxic, ~is_toxic)
            )
            yield pa.record_batch(
                {"term": terms.view(np.int64), "toxic": toxic, "clean": clean}
            )


def _compute_idf(docs: DataFrame, terms: pa.UInt64Array) -> Vocabulary:
    vectors = Vocabulary(terms, np.ones(len(terms))).with_vectors(docs.select("text"))
    doc_counts = (
        vectors.select(explode("terms").alias("term")).groupBy("term").count().toArrow()
    )
    frequencies = np.zeros(len(terms))
    frequencies[doc_counts["term"].to_numpy()] = doc_counts["count"].to_numpy()
    return Vocabulary(terms, 1 + np.log((1 + docs.count()) / (1 + frequencies)))


def _fit_platt_scaling(
    votes: np.ndarray, n_toxic: np.ndarray, n_clean: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic regression of labels on votes using Newton's method and Platt's smoothed targets."""
    if not len(votes):
        return 0.0, -np.inf
    targets = n_toxic * (n_toxic.sum() + 1) / (n_toxic.sum() + 2) + n_clean / (
        n_clean.sum() + 2
    )
    bin_sizes = n_toxic + n_clean
    design = np.column_stack([votes, np.ones(len(votes))])
    ridge = np.diag([1e-3, 1e-9])
    coefficients = np.zeros(2)
    for _ in range(100):
        fitted = _logistic(design @ coefficients)
        gradient = design.T @ (targets - bin_sizes * fitted) - ridge @ coefficients
        step = np.linalg.solve(
            design.T * (bin_sizes * fitted * (1 - fitted)) @ design + ridge, gradient
        )
        coefficients += step / max(1.0, np.abs(step).max())
    return float(coefficients[0]), float(coefficients[1])


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
