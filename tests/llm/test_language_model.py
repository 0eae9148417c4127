import math
import random
from bisect import bisect_left
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from starcast.llm.arrays import SortedRows
from starcast.llm.elias_fano import EliasFano, encode_elias_fano
from starcast.llm.language_model import (
    LanguageModel,
    fit_language_model,
    score_documents,
)
from starcast.llm.ngram_trie import CODEBOOK, quantise
from starcast.llm.shards import (
    combine_skewed_shards,
    mmap_arrays,
    encode_varints,
    iter_shard_messages,
    decode_varints,
    write_arrays,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import generate_text, create_texts_df, add_colliding_columns

END_TOKEN = " "


class ReferenceModel:
    """Dictionary-based reference n-gram model. ``stored`` maps a probability to its stored (quantised) value."""

    def __init__(
        self,
        texts,
        order,
        stored=lambda value: float(CODEBOOK[quantise(np.float64(value))]),
    ):
        self.order = order
        self.stored = stored
        self.after = defaultdict(Counter)
        for text in texts:
            for context, word in self.steps(text):
                for start in range(len(context) + 1):
                    self.after[context[start:]][word] += 1
        self.totals = {
            context: counts.total() for context, counts in self.after.items()
        }

    def steps(self, text):
        tokens = (
            END_TOKEN,
            *(word.decode() for word in (text or "").encode().lower().split()),
            END_TOKEN,
        )
        return [
            (tokens[max(i + 1 - self.order, 0) : i], tokens[i])
            for i in range(1, len(tokens))
        ]

    def chance(self, context, word):
        counts = self.after[context]
        total = self.totals.get(context)
        if not context:
            return (counts[word] + 1) / (total + len(counts) + 1)
        if not counts:
            return self.chance(context[1:], word)
        backoff = 0.75 * len(counts) / total
        discounted_prob = (
            self.stored((counts[word] - 0.75) / total) if word in counts else 0
        )
        return discounted_prob + (
            self.stored(backoff) if context[1:] else backoff
        ) * self.chance(context[1:], word)

    def row(self, doc_id, text):
        ngrams = Counter(self.steps(text))
        unigram_score = sum(
            n * math.log10(self.chance((), word)) for (_, word), n in ngrams.items()
        )
        score = sum(
            n * math.log10(min(self.chance(*ngram), 1)) for ngram, n in ngrams.items()
        )
        return (
            doc_id,
            ngrams.total(),
            sum(n for (_, word), n in ngrams.items() if word in self.after[()]),
            unigram_score,
            score,
        )


@pytest.mark.parametrize("order", [2, 3, 4])
def test_sharded_scores_match_reference_model(shuffling, order):
    rng = random.Random(order)
    texts = [generate_text(rng, rng.randint(0, 60)) for _ in range(150)] + [
        "ta ko " * 200,
        None,
        "É É é",
    ]
    texts += [" ".join(rng.choices("abC", k=30)) for _ in range(30)]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    model = fit_language_model(
        create_texts_df(shuffling, rows[:130]), order=order, shard_entries=700
    )
    assert min(model.n_word_shards, model.n_gram_shards) > 2
    reference = ReferenceModel(texts[:130], order)
    assert_same_rows(
        score_documents(create_texts_df(shuffling, rows), model),
        [reference.row(*row) for row in rows],
    )


def test_skewed_trigram_prefix_is_fully_counted(spark, written):
    session = spark.newSession()
    rng = random.Random(0)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "8")
    texts = [
        " ".join(f"of the w{rng.randrange(40)}" for _ in range(10)) for _ in range(1000)
    ]
    rows = list(enumerate(texts))
    model = fit_language_model(create_texts_df(session, rows), shard_entries=1600)
    assert any("crowded-shards" in path for _, path in written)
    reference = ReferenceModel(texts, 3)
    assert_same_rows(
        score_documents(create_texts_df(spark, rows), model, n_waves=1),
        [reference.row(*row) for row in rows],
    )


def test_skewed_shard_is_combined_across_tasks_and_other_shards_are_unchanged(
    any_session,
):
    def combine(shard, batches):
        return iter_shard_messages(
            shard,
            {
                "n": np.array(
                    [sum(decode_varints(batch["n"]).sum() for batch in batches)]
                )
            },
        )

    columns = (
        "if(id % 3 = 0, 0, 1 + id % 199) AS shard",
        "id AS sender",
        "1L AS size",
        "X'01' AS n",
    )
    messages_df = any_session.range(6000).selectExpr(*columns)
    combined = combine_skewed_shards(
        messages_df, messages_df.filter("sender < 1500"), 200, combine
    ).toArrow()
    counts = decode_varints(combined["n"].combine_chunks())
    is_hot = combined["shard"].to_numpy() == 0
    assert counts[~is_hot].tolist() == [1] * 4000
    assert (
        counts[is_hot].sum() == 2000
        and counts[is_hot].max() < 1200
        and is_hot.sum() <= 9
    )


def test_large_shard_payload_is_split_into_multiple_messages():
    messages = pa.concat_batches(
        list(iter_shard_messages(7, {"n": np.arange(600_000)}))
    )
    assert messages["shard"].to_pylist() == [7, 7, 7] and np.array_equal(
        decode_varints(messages["n"]), np.arange(600_000)
    )


def test_smoothed_probabilities_sum_to_one_per_context():
    reference = ReferenceModel(["a b c a b", "b b a", ""], 3, stored=float)
    for context in [
        ("a", "b"),
        (END_TOKEN,),
        (END_TOKEN, "b"),
        ("c", "c"),
        ("new", "new"),
    ]:
        assert sum(
            reference.chance(context, word)
            for word in ("a", "b", "c", END_TOKEN, "new")
        ) == pytest.approx(1)


def test_saved_model_handles_edge_case_rows(spark, tmp_path):
    rows = [
        (1, None),
        (2, ""),
        (3, " \t"),
        (None, "a b"),
        (4, "A\x0bb\xa0c"),
        (4, "A\x0bb\xa0c"),
    ]
    rows.append((5, "a b " * 400_000))
    docs_df = add_colliding_columns(create_texts_df(spark, rows), "tokens")
    model_dir = str(tmp_path / "a model")
    model = fit_language_model(docs_df, model_dir)
    assert (model.n_tokens, model.n_words) == (800_013, 4)
    reference = ReferenceModel([text for _, text in rows], 3)
    assert_same_rows(
        score_documents(docs_df, LanguageModel.load(spark, model_dir)),
        [reference.row(*row) for row in rows],
    )
    assert score_documents(create_texts_df(spark, []), model).collect() == []
    with pytest.raises(FileExistsError):
        fit_language_model(docs_df, model_dir)


def test_empty_model_scores_zero(spark):
    model = fit_language_model(create_texts_df(spark, []))
    assert_same_rows(
        score_documents(create_texts_df(spark, [(1, "a b")]), model),
        [(1, 3, 0, 0.0, 0.0)],
    )


@given(
    st.lists(st.integers(0, 50) | st.integers(0, 2**61)),
    st.lists(st.integers(0, 60) | st.integers(0, 2**62)),
)
def test_elias_fano_round_trips_and_finds_successors(values, targets):
    values, targets = sorted(values), targets + values
    encoded = EliasFano(encode_elias_fano(np.array(values, np.int64)))
    assert encoded[np.arange(len(encoded))].tolist() == values
    assert encoded.successor(np.array(targets, np.int64)).tolist() == [
        bisect_left(values, target) for target in targets
    ]


@given(
    st.lists(st.integers(0, 50) | st.integers(0, 2**40)), st.integers(0, 60), st.data()
)
def test_bounded_successor_search_clamps_index_to_range(values, target, data):
    values = sorted(values)
    low, high = sorted(data.draw(st.integers(0, len(values))) for _ in range(2))
    encoded = EliasFano(encode_elias_fano(np.array(values, np.int64)))
    (index,) = encoded.successor(
        np.array([target]), within=(np.array([low]), np.array([high]))
    )
    assert index == min(max(bisect_left(values, target), low), high)


@given(
    st.lists(
        st.tuples(
            *[st.integers(0, 2) | st.integers(0, 2**25) | st.integers(0, 2**63 - 1)] * 3
        )
    )
)
def test_rows_of_any_bit_width_are_stably_sorted_into_runs(rows):
    table = SortedRows(*np.array(rows, np.int64).reshape(-1, 3).T)
    distinct = sorted(set(rows))
    assert table.order.tolist() == sorted(range(len(rows)), key=rows.__getitem__)
    assert list(zip(*table.distinct())) == distinct
    assert np.diff(table.runs).tolist() == list(map(rows.count, distinct))
    assert table.firsts().tolist() == list(map(rows.index, distinct))
    assert table.ranks().tolist() == list(map(distinct.index, rows))


def test_elias_fano_stays_within_space_bound():
    values = np.sort(np.random.default_rng(0).integers(100_000 << 10, size=100_000))
    assert 8 * encode_elias_fano(values).nbytes / len(values) < 12.1


@given(st.lists(st.lists(st.integers(0, 300) | st.integers(0, 2**63 - 1)), min_size=1))
def test_varints_round_trip_from_full_and_sliced_arrays(groups):
    encoded = encode_varints(
        np.array(sum(groups, []), np.int64), np.cumsum([0, *map(len, groups)])
    )
    assert decode_varints(encoded).tolist() == sum(groups, [])
    assert decode_varints(encoded[1:]).tolist() == sum(groups[1:], [])


def test_quantisation_error_is_within_nine_percent():
    probabilities = np.logspace(0, -6, 5000)
    assert np.allclose(
        CODEBOOK[quantise(probabilities)], probabilities, rtol=0.09, atol=0
    )


def test_shard_files_are_memory_mapped_without_copying(tmp_path):
    write_arrays(f"{tmp_path}/shard", {"numbers": np.arange(1_000_000)})
    bytes_before = pa.total_allocated_bytes()
    numbers = mmap_arrays(f"{tmp_path}/shard")["numbers"]
    assert (
        numbers[-1] == 999_999
        and not numbers.flags.owndata
        and pa.total_allocated_bytes() - bytes_before < 10_000
    )
