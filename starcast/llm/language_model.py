"""Distributed, unpruned n-gram language model, sharded so that no single machine has to hold all of it.

Documents are tokenised into blocks of token indices. Each block sends its distinct words, and then its
distinct n-grams, to the shards that own them. Words are partitioned by hash and n-grams by their first
two words, which spreads a frequent word across all shards. During fitting, each shard aggregates the counts
it receives and writes its file; shards skewed by a very frequent bigram are pre-aggregated across several
tasks. During scoring, each shard serves lookups from its file, and the blocks combine the responses.
"""

import json
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from functools import cached_property, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from starcast.llm.arrays import (
    ODD_MULTIPLIER,
    SortedRows,
    to_list_array,
    sizes_to_offsets,
    find_sorted_indices,
    gather,
    group_sums,
    invert_permutation,
    mix64,
    concat_ranges,
    mark_run_starts,
    stable_sort,
)
from starcast.llm.frames import slice_texts, without_leftovers
from starcast.llm.ngram_trie import CODEBOOK, NgramTrie, build_levels, code_names
from starcast.llm.shards import (
    query_shards,
    build_shards,
    combine_skewed_shards,
    build_messages,
    mmap_arrays,
    create_shard_folder,
    encode_varints,
    message_schema,
    iter_shard_messages,
    replace_payload,
    decode_varints,
    write_arrays,
)
from starcast.llm.words import WHITE_SPACE, Words
from starcast.sources.scratch import (
    materialize,
    release_tables,
    new_scratch_path,
    scratch_scope,
)
from starcast.sources.storage import read_text, write_text

_BLOCK_SCHEMA = "doc_ids ARRAY<LONG>, lengths BINARY, tokens BINARY, words BINARY, counts BINARY, n_tokens LONG, n_words LONG"
_SCORE_SCHEMA = (
    "doc_id LONG, n_tokens LONG, n_known LONG, base_score DOUBLE, score DOUBLE"
)
_END_HASH = 0
_BLOCK_BYTES = 6 << 20
_BLOCKS_PER_LOAD_SAMPLE = 32

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class LanguageModel:
    """Model metadata: the location of the shard files and the parameters shared by all shards."""

    folder: str
    order: int
    discount: float
    n_word_shards: int
    n_gram_shards: int
    n_tokens: int
    n_words: int = 0

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageModel":
        """Load the model that a completed :func:`fit_language_model` run wrote to ``folder``."""
        return cls(**json.loads(read_text(spark, f"{folder}/model.json")))

    @property
    def gram_fields(self) -> list[str]:
        return [f"word{position}" for position in range(1, self.order + 1)]

    def file(self, kind: str, shard: int) -> str:
        return f"{self.folder}/{kind}-{shard:07d}.arrow"


def fit_language_model(
    docs: DataFrame,
    folder: str | None = None,
    order: int = 3,
    discount: float = 0.75,
    shard_entries: int = 1_000_000,
) -> LanguageModel:
    """Count all n-grams in ``text`` and write the model to a new ``folder`` (a scratch folder by default).

    Texts are split on ASCII whitespace, with A-Z lowercased. Each text gets one end token, which also
    serves as the context for its first word. Null texts are treated as empty, and duplicate rows are
    counted each time. Tasks must be able to access the folder through PyArrow: a mount, HDFS, S3 or GCS.
    """
    if order < 2 or not 0 < discount < 1:
        raise ValueError("needs an order of 2 or more and a discount between 0 and 1")
    spark = docs.sparkSession
    folder = folder or new_scratch_path(spark, "language-model")
    uri = create_shard_folder(spark, folder)
    with without_leftovers(spark), scratch_scope():
        blocks = _tokenise(docs.select(lit(None).alias("doc_id"), "text"))
        n_entries, n_tokens = (
            total or 0
            for total in blocks.agg(F.sum("n_words"), F.sum("n_tokens")).first()
        )
        n_shards = (
            max(math.ceil(total / shard_entries), 1) for total in (n_entries, n_tokens)
        )
        model = LanguageModel(uri, order, discount, *n_shards, n_tokens)
        model = replace(model, n_words=_write_vocabulary(blocks, model))
        encoded_blocks = _encode(blocks, model, ["count"])
        release_tables(blocks)
        _write_tries(encoded_blocks, model)
    write_text(spark, f"{folder}/model.json", json.dumps(asdict(model)))
    return model


def score_documents(
    docs: DataFrame, model: LanguageModel, n_waves: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row of ``docs``.

    ``score`` is the log10 probability of the whole text under the model, and ``base_score`` is the same under
    its lowest order alone, the add-one unigram model. ``n_known`` counts the tokens seen in training. A null
    or empty text consists of just the end token. Null and duplicate ids are passed through, other columns are
    ignored, and empty input gives an empty result. A model fitted on an empty corpus contains only the
    unknown word and scores every text 0.

    Blocks are scored in ``n_waves`` passes. More passes use less scratch space, but each one rereads the model.
    """
    with without_leftovers(docs.sparkSession):
        blocks = _tokenise(docs)
        wave_scores = [
            _score_blocks(
                blocks.where(f"pmod(xxhash64(block), {n_waves}) = {wave}"), model
            )
            for wave in range(n_waves)
        ]
    release_tables(blocks)
    return reduce(DataFrame.union, wave_scores)


def _score_blocks(blocks: DataFrame, model: LanguageModel) -> DataFrame:
    def lookup_ngrams(shard: int, messages: Batches) -> Batches:
        trie = NgramTrie(mmap_arrays(model.file("trie", shard)), model.order)
        for batch in messages:
            yield replace_payload(
                batch,
                trie.codes([decode_varints(batch[name]) for name in model.gram_fields]),
            )

    encoded_blocks = _encode(blocks, model, ["count", "n_followers"])
    sequences = encoded_blocks.select("block", "lengths", "ids")
    requests = _map_blocks(
        sequences, model, _Block.gram_parcels, message_schema(model.gram_fields)
    )
    responses = materialize(
        query_shards(requests, lookup_ngrams, code_names(model.order)), "gram-codes"
    )
    joined = _join_responses(encoded_blocks, responses)
    scores = materialize(
        _map_blocks(joined, model, _Block.scores, _SCORE_SCHEMA), "scores"
    )
    release_tables(encoded_blocks, responses)
    return scores


class _Block:
    """Executor-side wrapper around one row of the blocks DataFrame.

    Before encoding, ``tokens`` holds each token's index into the block's distinct words. After encoding, the
    row holds vocabulary ``ids`` instead, plus vocabulary statistics per distinct id in first-occurrence order.
    """

    def __init__(self, row: pa.RecordBatch, model: LanguageModel):
        self._row, self._model = row, model
        self.number = row["block"][0].as_py()

    def word_parcels(self) -> pa.RecordBatch:
        hashes = decode_varints(self._row["words"])
        shards, indices = stable_sort(hashes % self._model.n_word_shards)
        fields = {
            "hash": hashes[indices],
            "place": indices,
            "count": decode_varints(self._row["counts"])[indices],
        }
        return build_messages(self.number, shards, fields)

    def encoded(self, stat_names: Sequence[str]) -> pa.RecordBatch:
        responses = self._row["answers"].flatten()
        response_indices = invert_permutation(
            decode_varints(responses.field("place"))
        ).take(decode_varints(self._row["tokens"]))
        word_ids = decode_varints(responses.field("id"))
        unique_indices = pd.unique(response_indices)
        # All out-of-vocabulary words share id 0, so keep only the first occurrence among them.
        token_ids = word_ids.take(response_indices)
        first_indices = unique_indices[
            ~pd.Index(word_ids.take(unique_indices)).duplicated()
        ]
        columns = {
            name: self._row[name] for name in ("block", "doc_ids", "lengths")
        } | {"ids": encode_varints(token_ids)}
        return pa.record_batch(
            columns
            | {
                name: encode_varints(
                    decode_varints(responses.field(name))[first_indices]
                )
                for name in stat_names
            }
        )

    @cached_property
    def _ids(self) -> np.ndarray:
        return decode_varints(self._row["ids"])

    @cached_property
    def _words(self) -> np.ndarray:
        """Each token's index into the block's vocabulary statistics."""
        return pd.factorize(self._ids, size_hint=len(self._ids) // 4)[0]

    @cached_property
    def _routed_grams(self) -> SortedRows:
        """For each token, the shard and word ids of the n-gram that has the token as its second word."""
        token_ids = self._ids
        end_indices = np.cumsum(decode_varints(self._row["lengths"])) - 1
        ngrams = [np.roll(token_ids, 1), token_ids]
        while len(ngrams) < self._model.order:
            ngrams.append(np.roll(ngrams[-1], -1))
            ngrams[-1][end_indices] = 0
        bigram_hashes = mix64(
            ngrams[0].view(np.uint64) * ODD_MULTIPLIER + token_ids.view(np.uint64)
        )
        shards = ((bigram_hashes >> 32) * self._model.n_gram_shards >> 32).view(
            np.int64
        )
        return SortedRows(shards, *ngrams)

    def gram_parcels(self, **extra_fields: np.ndarray) -> pa.RecordBatch:
        """Build per-shard messages containing the block's distinct n-grams and any ``extra_fields``."""
        shards, *ngrams = self._routed_grams.distinct()
        return build_messages(
            self.number,
            shards,
            dict(zip(self._model.gram_fields, ngrams)) | extra_fields,
        )

    def counted_grams(self) -> pa.RecordBatch:
        first_word_counts = gather(
            decode_varints(self._row["count"]),
            gather(self._words, self._routed_grams.firsts() - 1),
        )
        return self.gram_parcels(
            first_word_count=first_word_counts, count=np.diff(self._routed_grams.runs)
        )

    def scores(self) -> pa.RecordBatch:
        model = self._model
        ranks = self._routed_grams.ranks()
        responses = self._row["answers"].flatten()
        lengths = decode_varints(self._row["lengths"])
        offsets = sizes_to_offsets(lengths)
        positions = concat_ranges(np.zeros_like(lengths), lengths)

        def dequantise(name: str, lag: int) -> np.ndarray:
            return CODEBOOK.take(
                np.roll(
                    decode_varints(responses.field(name)).astype(np.uint8).take(ranks),
                    lag,
                )
            )

        counts = decode_varints(self._row["count"])
        n_followers = decode_varints(self._row["n_followers"])
        word_backoffs = np.where(
            counts > 0, model.discount * n_followers / np.maximum(counts, 1), 1
        ).take(self._words)
        counts = counts.take(self._words)
        unigram_probs = (counts + 1) / (model.n_tokens + model.n_words + 1)
        probs = dequantise("share2", 0) + np.roll(word_backoffs, 1) * unigram_probs
        for level in range(3, model.order + 1):
            higher_order_probs = (
                dequantise(f"share{level}", level - 2)
                + dequantise(f"backoff{level - 1}", level - 2) * probs
            )
            probs = np.where(positions >= level - 2, higher_order_probs, probs)

        token_metrics = {
            "n_known": np.minimum(counts, 1),
            "base_score": np.log10(unigram_probs),
            "score": np.log10(probs.clip(max=1)),
        }
        columns = {"doc_id": self._row["doc_ids"].flatten(), "n_tokens": lengths}
        return pa.record_batch(
            columns
            | {
                name: group_sums(values, offsets)
                for name, values in token_metrics.items()
            }
        )


def _tokenise(docs: DataFrame) -> DataFrame:
    def split_into_blocks(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in slice_texts(batch["text"], _BLOCK_BYTES):
                yield _build_block(batch["doc_id"][chunk], batch["text"][chunk])

    blocks = docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        split_into_blocks, _BLOCK_SCHEMA
    )
    return materialize(
        blocks.withColumn("block", monotonically_increasing_id()), "token-blocks"
    )


def _build_block(doc_ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
    words = Words.split(texts, WHITE_SPACE)
    tokens, hashes = pd.factorize(
        np.insert(words.hashes() >> 1, words.bounds[1:], _END_HASH)
    )
    counts = np.bincount(tokens)
    # Sort by descending frequency so that most tokens fit in a one-byte varint.
    frequency_order = _argsort_by_frequency(counts)
    arrays = {
        "lengths": words.counts + 1,
        "tokens": invert_permutation(frequency_order).take(tokens),
    }
    arrays |= {"words": hashes[frequency_order], "counts": counts[frequency_order]}
    columns = {"doc_ids": to_list_array(doc_ids, [0, len(doc_ids)])} | {
        name: encode_varints(values) for name, values in arrays.items()
    }
    return pa.record_batch(
        columns | {"n_tokens": [len(tokens)], "n_words": [len(hashes)]}
    )


def _argsort_by_frequency(counts: np.ndarray) -> np.ndarray:
    return stable_sort(counts.max(initial=0) - counts)[1]


def _map_blocks(
    blocks: DataFrame,
    model: LanguageModel,
    func: Callable[[_Block], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    def map_partition(batches: Batches) -> Batches:
        for batch in batches:
            for row in range(len(batch)):
                yield func(_Block(batch[row : row + 1], model))

    return blocks.mapInArrow(map_partition, schema)


def _build_word_messages(blocks: DataFrame, model: LanguageModel) -> DataFrame:
    schema = message_schema(["hash", "place", "count"])
    return _map_blocks(
        blocks.select("block", "words", "counts"), model, _Block.word_parcels, schema
    )


def _join_responses(blocks: DataFrame, responses: DataFrame) -> DataFrame:
    """Join each block to its responses, sorted by shard. Their total size is bounded by the block's size."""
    sorted_responses = sort_array(collect_list(struct("shard", *responses.columns[3:])))
    return blocks.join(
        responses.groupBy(col("sender").alias("block")).agg(
            sorted_responses.alias("answers")
        ),
        "block",
    )


def _encode(
    blocks: DataFrame, model: LanguageModel, stat_names: Sequence[str]
) -> DataFrame:
    """Replace word hashes with vocabulary ids and attach the vocabulary statistics in ``stat_names``."""

    def lookup_words(shard: int, messages: Batches) -> Batches:
        vocabulary = mmap_arrays(model.file("words", shard))
        if "n_followers" in stat_names:
            vocabulary |= mmap_arrays(model.file("followers", shard))
        columns = {name: np.append(vocabulary[name], 0) for name in ("id", *stat_names)}
        for batch in messages:
            indices = find_sorted_indices(
                vocabulary["hash"], decode_varints(batch["hash"])
            )
            yield replace_payload(
                batch,
                {"place": decode_varints(batch["place"])}
                | {name: values[indices] for name, values in columns.items()},
            )

    responses = query_shards(
        _build_word_messages(blocks, model).drop("count"),
        lookup_words,
        ["place", "id", *stat_names],
    )
    joined = _join_responses(
        blocks.select("block", "doc_ids", "lengths", "tokens"), responses
    )
    schema = "block LONG, doc_ids ARRAY<LONG>" + "".join(
        f", {name} BINARY" for name in ("lengths", "ids", *stat_names)
    )
    return materialize(
        _map_blocks(joined, model, lambda block: block.encoded(stat_names), schema),
        "encoded-blocks",
    )


def _write_vocabulary(blocks: DataFrame, model: LanguageModel) -> int:
    """Write each word's count and id to the vocabulary shards, and return the vocabulary size.

    Ids are assigned round-robin across shards and by descending frequency within each shard, so frequent
    words get small ids without a global sort.
    """

    def write_shard(shard: int, messages: Batches) -> Batches:
        chunks = (
            [
                *np.divmod(decode_varints(batch["hash"]), 1 << 32),
                decode_varints(batch["count"]),
            ]
            for batch in messages
        )
        high_bits, low_bits, counts = _sum_by_key(chunks)
        ranks = invert_permutation(_argsort_by_frequency(counts))
        arrays = {
            "hash": high_bits << 32 | low_bits,
            "id": 1 + shard + ranks * model.n_word_shards,
            "count": counts,
        }
        write_arrays(model.file("words", shard), arrays)
        yield pa.record_batch({"n_words": [len(counts)]})

    shard_sizes = build_shards(
        _build_word_messages(blocks, model).drop("place"),
        model.n_word_shards,
        write_shard,
        "n_words LONG",
    )
    return shard_sizes.agg(F.sum("n_words")).first()[0]


def _write_tries(encoded_blocks: DataFrame, model: LanguageModel) -> None:
    """Write the trie shards and, alongside the vocabulary, each word's distinct follower count across all tries."""
    fields = [*model.gram_fields, "first_word_count", "count"]

    def count_ngrams(blocks: DataFrame) -> DataFrame:
        return _map_blocks(blocks, model, _Block.counted_grams, message_schema(fields))

    def sum_counts(messages: Batches) -> list[np.ndarray]:
        return _sum_by_key(
            ([decode_varints(batch[name]) for name in fields] for batch in messages),
            n_keys=model.order,
        )

    def pre_aggregate(shard: int, messages: Batches) -> Batches:
        return iter_shard_messages(shard, dict(zip(fields, sum_counts(messages))))

    def write_trie(shard: int, messages: Batches) -> Batches:
        *ngrams, first_word_counts, counts = sum_counts(messages)
        write_arrays(
            model.file("trie", shard),
            build_levels(ngrams, counts, first_word_counts, model.discount),
        )

        word_ids, n_followers = np.unique(
            ngrams[0].compress(mark_run_starts(*ngrams[:2])), return_counts=True
        )
        ranks, word_shards = np.divmod(word_ids - 1, model.n_word_shards)
        word_shards, sort_indices = stable_sort(word_shards)
        yield build_messages(
            shard,
            word_shards,
            {"rank": ranks[sort_indices], "count": n_followers[sort_indices]},
        )

    def write_follower_counts(shard: int, messages: Batches) -> Batches:
        ranks = (
            mmap_arrays(model.file("words", shard))["id"] - 1
        ) // model.n_word_shards
        totals = np.zeros(len(ranks), np.int64)
        for batch in messages:
            np.add.at(
                totals, decode_varints(batch["rank"]), decode_varints(batch["count"])
            )
        write_arrays(model.file("followers", shard), {"n_followers": totals[ranks]})
        yield pa.record_batch({"shard": [shard]})

    sampled_blocks = encoded_blocks.where(
        pmod(xxhash64("block"), _BLOCKS_PER_LOAD_SAMPLE) == 0
    )
    ngram_counts = combine_skewed_shards(
        count_ngrams(encoded_blocks),
        count_ngrams(sampled_blocks),
        model.n_gram_shards,
        pre_aggregate,
    )
    follower_counts = build_shards(
        ngram_counts, model.n_gram_shards, write_trie, message_schema(["rank", "count"])
    )
    build_shards(
        follower_counts, model.n_word_shards, write_follower_counts, "shard LONG"
    ).count()


def _sum_by_key(
    chunks: Iterator[list[np.ndarray]], n_keys: int = 2
) -> list[np.ndarray]:
    """Group by the first ``n_keys`` columns and sum the last column. The result is sorted by key.

    Merging whenever the buffer doubles in size keeps memory proportional to the number of distinct keys.
    """

    def merge_chunks(pending: list[list[np.ndarray]]) -> list[np.ndarray]:
        *columns, counts = (np.concatenate(column) for column in zip(*pending))
        pending.clear()
        rows = SortedRows(*columns[:n_keys])
        totals = np.diff(sizes_to_offsets(gather(counts, rows.order)).take(rows.runs))
        return [
            *rows.distinct(),
            *(gather(column, rows.firsts()) for column in columns[n_keys:]),
            totals,
        ]

    buffer, merge_threshold = [], 1 << 21
    for columns in chunks:
        buffer.append(columns)
        if sum(len(chunk[0]) for chunk in buffer) > merge_threshold:
            buffer = [merge_chunks(buffer)]
            merge_threshold = max(merge_threshold, 2 * len(buffer[0][0]))
    return merge_chunks(buffer)
