"""Word-level language identification that supports code-switching anywhere in a text.

A conditional random field labels each word using its affixes, byte n-grams and a lexicon. It is trained
on document-level labels by splicing runs of words from those documents into code-switched sequences.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    create_map,
    desc,
    greatest,
    length,
    lit,
    substring,
)

from starcast.llm.arrays import (
    ODD_MULTIPLIER,
    to_list_array,
    sizes_to_offsets,
    find_sorted_indices,
    group_sums,
    mix64,
    offsets_to_group_ids,
    slice_by_size,
    concat_ranges,
    mark_run_starts,
)
from starcast.llm.crf import LinearChainCRF, Features, fit_crf
from starcast.llm.frames import (
    with_arrow_columns,
    deterministic_uniform,
    unnest_columns,
    nest_columns,
)
from starcast.llm.words import Words
from starcast.operators.ordering import top_k

UNDETERMINED = "und"

_SCHEMA = "lang_pred STRING, score DOUBLE, segments ARRAY<STRUCT<lang: STRING, start: LONG, end: LONG>>"
_N_FEATURES = 1 << 17
_AFFIX_SIZES = (1, 2, 3, 4)
_GRAM_SIZES = (2, 3)
_TRAINING_CHAIN_WORDS = 48
_MEAN_RUN_WORDS = 20
_VALUES_PER_BATCH = 1 << 23


@dataclass(frozen=True)
class TrainingSample:
    """Training sample limits: up to ``max_passages`` passages of ``passage_chars`` characters, one per document.

    The passage budget is split equally among the ``max_languages`` most frequent languages.
    """

    max_passages: int = 2000
    passage_chars: int = 600
    max_languages: int = 200


@dataclass(frozen=True)
class Lexicon:
    """Sorted hashes of known words, each mapped to the language where its relative frequency is highest."""

    hashes: np.ndarray
    languages: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, labels: np.ndarray, n_labels: int) -> "Lexicon":
        """Build a lexicon, dropping rare words so that training also sees out-of-vocabulary words."""
        unique_hashes, word_ids = np.unique(hashes, return_inverse=True)
        counts = np.zeros((len(unique_hashes), n_labels), np.float32)
        np.add.at(counts, (word_ids, labels), 1)
        is_common = counts.sum(axis=1) >= 3
        return cls(
            unique_hashes[is_common],
            (counts[is_common] / (counts.sum(axis=0) + 1)).argmax(axis=1),
        )

    def features(
        self, words: Words, indices: np.ndarray, hashes: np.ndarray
    ) -> Features:
        """Extract word, lexicon, affix and n-gram features for the words at ``indices``, given their ``hashes``."""
        starts = words.starts[indices]
        sizes = words.sizes[indices]
        entries = np.append(self.languages + 1, 0)[
            find_sorted_indices(self.hashes, hashes)
        ]
        ones = np.ones_like(sizes)
        feature_groups = [(hashes, ones), (entries.astype(np.uint64), ones)]
        for size in _AFFIX_SIZES:
            lengths = np.minimum(sizes, size)
            feature_groups += [
                (words.packed(starts, lengths), ones),
                (words.packed(starts + sizes - lengths, lengths), ones),
            ]
        for size in _GRAM_SIZES:
            counts = np.maximum(sizes - size + 1, 0)
            feature_groups.append(
                (words.packed(concat_ranges(starts, counts), size), counts)
            )

        offsets = sizes_to_offsets(sum(counts for _, counts in feature_groups))
        feature_ids = np.empty(offsets[-1], np.int32)
        write_offsets = offsets[:-1]
        for salt, (values, counts) in zip(
            mix64(np.arange(len(feature_groups))), feature_groups
        ):
            positions = (
                write_offsets
                if counts is ones
                else concat_ranges(write_offsets, counts)
            )
            feature_ids[positions] = ((values + salt) * ODD_MULTIPLIER) >> (
                65 - _N_FEATURES.bit_length()
            )
            write_offsets = write_offsets + counts
        return Features(feature_ids, offsets)


@dataclass(frozen=True)
class LanguageIdentifier:
    languages: tuple[str, ...]
    lexicon: Lexicon
    chain_model: LinearChainCRF

    def word_probabilities(self, words: Words) -> np.ndarray:
        """Return per-word language probabilities. Each text is a single CRF sequence, regardless of length."""
        word_ids, hashes = pd.factorize(words.hashes())
        word_indices = np.empty(len(hashes), np.int64)
        word_indices[word_ids] = np.arange(len(words))
        potentials = np.empty((len(hashes), len(self.languages)), np.float32)
        for chunk in slice_by_size(
            4 * words.sizes[word_indices] * len(self.languages), _VALUES_PER_BATCH
        ):
            potentials[chunk] = self.chain_model.potentials(
                self.lexicon.features(words, word_indices[chunk], hashes[chunk])
            )
        return self.chain_model.marginals(
            potentials.take(word_ids, axis=0), words.bounds
        )

    def identify(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, pa.ListArray]:
        has_letter = pc.match_substring_regex(texts, r"\pL")
        words = Words.of_letters(
            texts.take(pc.if_else(has_letter, np.arange(len(texts)), None))
        )
        probabilities = self.word_probabilities(words)
        fractions = (
            group_sums(probabilities.astype(np.float64), words.bounds)
            / np.maximum(words.counts, 1)[:, None]
        )
        lang_codes = pa.array([*self.languages, UNDETERMINED])
        predictions = lang_codes.take(
            np.where(words.counts > 0, fractions.argmax(axis=1), len(self.languages))
        )
        is_determined = pc.not_equal(predictions, UNDETERMINED).to_numpy(
            zero_copy_only=False
        )

        labels = probabilities.argmax(axis=1)
        doc_indices = offsets_to_group_ids(words.bounds)
        starts = np.flatnonzero(mark_run_starts(labels, doc_indices))
        offsets = starts - words.bounds[doc_indices[starts]]
        columns = [
            lang_codes.take(labels[starts]),
            offsets,
            offsets + np.diff(starts, append=len(words)),
        ]
        segments = pa.StructArray.from_arrays(columns, ["lang", "start", "end"])
        scores = np.minimum(fractions.max(axis=1), 1) * is_determined
        return (
            predictions,
            scores,
            to_list_array(segments, np.searchsorted(starts, words.bounds)),
        )


def fit_language_identifier(
    docs: DataFrame, sample: TrainingSample = TrainingSample()
) -> LanguageIdentifier:
    """Train on the ``text`` of documents with a non-null ``lang``. If there are none, every prediction is ``und``."""
    passages = _sample_passages(
        docs.select("text", "lang").where("lang IS NOT NULL"), sample
    )
    words = Words.of_letters(passages["passage"].combine_chunks())
    if not len(words):
        empty_crf = LinearChainCRF(
            np.zeros((_N_FEATURES, 1), np.float32), np.zeros((1, 1), np.float32)
        )
        return LanguageIdentifier(
            (UNDETERMINED,),
            Lexicon(np.empty(0, np.uint64), np.empty(0, np.int64)),
            empty_crf,
        )

    languages, passage_labels = np.unique(
        passages["lang"].to_pylist(), return_inverse=True
    )
    labels = np.repeat(passage_labels, words.counts)
    hashes = words.hashes()
    lexicon = Lexicon.of(hashes, labels, len(languages))
    shuffled_indices = _shuffle_word_runs(words)
    features = lexicon.features(words, shuffled_indices, hashes[shuffled_indices])
    sequence_offsets = np.append(
        np.arange(0, len(words), _TRAINING_CHAIN_WORDS), len(words)
    )
    crf = fit_crf(
        features,
        labels[shuffled_indices],
        sequence_offsets,
        _N_FEATURES,
        len(languages),
    )
    return LanguageIdentifier(tuple(languages.tolist()), lexicon, crf)


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``segments`` columns, computed from every word in ``text``.

    The prediction is the language with the highest expected fraction of words, with ties broken by name,
    and the score is that fraction. Segments are runs of words in the same language, given as zero-based,
    end-exclusive word offsets. Null texts and texts with no letters get ``und`` and a score of 0. Rows are
    processed independently, so duplicates are preserved and empty input produces empty output.
    """
    slice_bytes = _VALUES_PER_BATCH // max(len(identifier.languages), 4)
    return with_arrow_columns(
        docs, identifier.identify, _SCHEMA, "text", slice_bytes=slice_bytes
    )


def drop_unidentified(
    docs: DataFrame, identifier: LanguageIdentifier, min_score: float = 0.5
) -> DataFrame:
    """Keep rows where one language accounts for at least ``min_score`` of the words. Columns are unchanged.

    An identifier fitted without training data only drops texts that contain no letters.
    """
    if identifier.languages == (UNDETERMINED,):
        return docs.where(col("text").rlike(r"\p{L}"))
    scored = identify_languages(nest_columns(docs, text=col("text")), identifier)
    return unnest_columns(
        scored.where((col("lang_pred") != UNDETERMINED) & (col("score") >= min_score))
    )


def _sample_passages(labelled: DataFrame, sample: TrainingSample) -> pa.Table:
    lang_counts = (
        labelled.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .limit(sample.max_languages)
        .collect()
    )
    n_per_lang = max(sample.max_passages // max(len(lang_counts), 1), 1)
    # Pre-filter so that almost all rows skip the ranking. Oversample to allow for duplicate or empty texts.
    rates = create_map(
        *(
            lit(value)
            for lang, count in lang_counts
            for value in (lang, 4 * n_per_lang / count)
        )
    )
    sampled = labelled.withColumn("draw", deterministic_uniform("text"))
    sampled = sampled.where(
        (col("draw") < rates.cast("map<string, double>")[col("lang")])
        & (col("text") != "")
    )
    max_offset = greatest(length("text") - sample.passage_chars, lit(0))
    start = (deterministic_uniform("draw") * max_offset).cast("int") + 1
    passages = sampled.select(
        "lang", "draw", substring("text", start, sample.passage_chars).alias("passage")
    )
    selected = top_k(passages.distinct(), ["lang"], ["draw"], n_per_lang, "place")
    return selected.toArrow().sort_by([("lang", "ascending"), ("place", "ascending")])


def _shuffle_word_runs(words: Words) -> np.ndarray:
    """Split the word indices into runs of random length and concatenate the runs in random order."""
    rng = np.random.default_rng(0)
    starts = np.flatnonzero(
        mark_run_starts(offsets_to_group_ids(words.bounds))
        | (rng.random(len(words)) < 1 / _MEAN_RUN_WORDS)
    )
    order = rng.permutation(len(starts))
    return concat_ranges(starts[order], np.diff(starts, append=len(words))[order])
