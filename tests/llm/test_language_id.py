import random
from itertools import pairwise, product

import numpy as np
import pytest

from starcast.llm.crf import LinearChainCRF
from starcast.llm.language_id import (
    TrainingSample,
    drop_unidentified,
    fit_language_identifier,
    identify_languages,
)
from tests.compare import assert_same_rows, create_df
from tests.llm.corpus import (
    SYLLABLES,
    generate_text,
    create_texts_df,
    add_colliding_columns,
)


def create_labelled_df(spark, rows):
    return create_df(spark, rows, "text STRING, lang STRING")


def generate_labelled_rows(seed, n_per_language, n_words):
    rng = random.Random(seed)
    return [
        (generate_text(rng, n_words, lang), lang)
        for lang in SYLLABLES
        for _ in range(n_per_language)
    ]


@pytest.fixture(scope="module")
def identifier(spark):
    edge_case_rows = [(None, "aa"), ("", "bb"), ("123", "cc"), ("tako", None)]
    return fit_language_identifier(
        add_colliding_columns(
            create_labelled_df(
                spark, generate_labelled_rows(0, 60, 80) + edge_case_rows * 2
            ),
            "draw",
        )
    )


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    model = LinearChainCRF(np.empty((0, 3)), rng.normal(size=(3, 3)))
    potentials = rng.random((10, 3))
    offsets = np.array([0, 1, 5, 5, 10])
    marginals = np.zeros((10, 3))
    transitions = np.zeros((3, 3))
    for start, stop in pairwise(np.unique(offsets)):
        positions = np.arange(start, stop)
        paths = np.array(list(product(range(3), repeat=stop - start)))
        weights = potentials[positions, paths].prod(axis=1) * np.exp(
            model.transitions[paths[:, :-1], paths[:, 1:]].sum(1)
        )
        for path, weight in zip(paths, weights / weights.sum()):
            marginals[positions, path] += weight
            np.add.at(transitions, (path[:-1], path[1:]), weight)
    actual = model.forward_backward(potentials, offsets)
    assert np.allclose(actual[0], marginals) and np.allclose(actual[1], transitions)


@pytest.mark.parametrize("evidence", [0.01, 3.0])
def test_long_chain_marginals_match_sequential_forward_backward(evidence):
    rng = np.random.default_rng(1)
    model = LinearChainCRF(np.empty((0, 3)), 7 * np.eye(3) + rng.normal(size=(3, 3)))
    offsets = np.array([0, 128, 257, 257, 3000])
    transitions = np.exp(model.transitions)
    potentials = np.exp(rng.normal(0, evidence, (3000, 3)))
    forward, backward = np.ones((2, 3000, 3))
    for start, stop in pairwise(offsets):
        for i in range(start + 1, stop):
            forward[i] = (
                forward[i - 1] / forward[i - 1].sum() * potentials[i - 1] @ transitions
            )
        for i in range(stop - 2, start - 1, -1):
            backward[i] = transitions @ (
                backward[i + 1] / backward[i + 1].sum() * potentials[i + 1]
            )
    weights = forward * potentials * backward
    expected = weights / weights.sum(axis=1, keepdims=True)
    assert np.allclose(
        model.marginals(potentials, offsets), expected, rtol=1e-9, atol=0
    )


def test_single_informative_position_determines_labels_of_long_chain():
    potentials = np.ones((1000, 2), np.float32)
    potentials[500, 0] = 1e-6
    model = LinearChainCRF(np.empty((0, 2)), 10 * np.eye(2, dtype=np.float32))
    assert model.marginals(potentials, np.array([0, 1000]))[:, 1].min() > 0.95


def test_identifies_language_of_short_held_out_texts(spark, identifier):
    identified_df = identify_languages(
        create_labelled_df(spark, generate_labelled_rows(1, 100, 4)), identifier
    )
    assert identified_df.filter("lang_pred = lang AND score > 0.9").count() == 300


def test_detects_language_boundary_and_labels_unknown_words_from_context(
    spark, identifier
):
    rng = random.Random(2)
    parts = [
        generate_text(rng, 100, "aa"),
        "qq",
        generate_text(rng, 199, "aa"),
        "brüschach qq",
        generate_text(rng, 98, "bb"),
    ]
    (row,) = identify_languages(
        create_texts_df(spark, [(1, " ".join(parts))]), identifier
    ).collect()
    assert [tuple(segment) for segment in row.segments] == [
        ("aa", 0, 300),
        ("bb", 300, 400),
    ]
    assert (row.lang_pred, row.score) == ("aa", pytest.approx(0.75, abs=0.01))


def test_handles_edge_case_rows(spark, identifier):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 — 😀 \u0301"),
        (None, "ЖИЛО!!"),
        (4, "tako"),
        (4, "tako"),
    ]
    rows += [(5, "tako " * 200_000 + "жило " * 300_000), (6, "schach" * 100_000)]
    identified_df = identify_languages(
        add_colliding_columns(create_texts_df(spark, rows), "lang_pred"), identifier
    )
    expected = [
        (1, "und", 0.0),
        (2, "und", 0.0),
        (3, "und", 0.0),
        (None, "cc", 1.0),
        (4, "aa", 1.0),
        (4, "aa", 1.0),
    ]
    expected += [(5, "cc", 0.6), (6, "bb", 1.0)]
    assert_same_rows(
        identified_df.select("doc_id", "lang_pred", "score"), expected, tolerance=0.1
    )
    assert identify_languages(create_texts_df(spark, []), identifier).collect() == []


def test_drops_texts_without_letters_or_dominant_language(spark, identifier):
    multilingual_text = " ".join(text for text, _ in generate_labelled_rows(3, 1, 50))
    docs_df = add_colliding_columns(
        create_texts_df(
            spark, [(1, "tako mina"), (2, multilingual_text), (3, "42"), (4, None)]
        )
    )
    assert_same_rows(
        drop_unidentified(docs_df, identifier), docs_df.filter("doc_id = 1")
    )


def test_model_is_independent_of_row_order_and_partitioning(spark):
    rows = generate_labelled_rows(4, 100, 30)
    sample = TrainingSample(max_passages=30)
    baseline_model = fit_language_identifier(create_labelled_df(spark, rows), sample)
    reordered_model = fit_language_identifier(
        create_labelled_df(spark, rows[::-1]).repartition(5), sample
    )
    assert np.array_equal(
        baseline_model.chain_model.weights, reordered_model.chain_model.weights
    )


def test_empty_model_predicts_undetermined_and_keeps_texts_with_letters(spark):
    empty_model = fit_language_identifier(create_labelled_df(spark, []))
    docs_df = create_texts_df(spark, [(1, "tako"), (2, "42")])
    assert_same_rows(
        identify_languages(docs_df, empty_model).select("lang_pred", "score"),
        [("und", 0.0)] * 2,
    )
    assert_same_rows(drop_unidentified(docs_df, empty_model), [(1, "tako")])
