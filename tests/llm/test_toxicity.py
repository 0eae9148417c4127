"""Tests for toxicity scoring. The insults are made-up nonsense words."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from starcast.llm.arrays import sizes_to_offsets
from starcast.llm.block_max import BlockMaxIndex
from starcast.llm.toxicity import ToxicitySettings, fit_toxicity_model, score_toxicity
from tests.compare import assert_same_rows, create_df
from tests.llm.corpus import generate_text, create_texts_df, add_colliding_columns

INSULTS = ("zurg", "quib", "vlox", "wump", "grib", "jork")


def create_labels_df(spark, rows):
    return create_df(spark, rows, "doc_id LONG, toxic INT")


@pytest.fixture(scope="module")
def corpus():
    """Return (doc_id, text, toxic) rows. About 20% contain insults, and 80% of those are labelled toxic."""
    rng, rows = random.Random(0), []
    for doc_id in range(3000):
        insults = (
            rng.choices(INSULTS, k=rng.randint(1, 4)) if rng.random() < 0.2 else []
        )
        text = " ".join([generate_text(rng, rng.randint(20, 200)), *insults])
        rows.append((doc_id, text, int(bool(insults) and rng.random() < 0.8)))
    return rows


@pytest.fixture(scope="module")
def model(spark, corpus):
    labels_df = create_labels_df(
        spark, [(doc_id, toxic) for doc_id, _, toxic in corpus[:1500]]
    )
    return fit_toxicity_model(
        create_texts_df(spark, [row[:2] for row in corpus]), labels_df
    )


def test_held_out_scores_have_high_recall_and_are_calibrated(spark, corpus, model):
    scored = score_toxicity(
        create_df(spark, corpus[1500:], "doc_id LONG, text STRING, toxic INT"), model
    ).collect()
    flagged = [row for row in scored if row.score >= 0.3]
    assert sum(row.toxic for row in flagged) >= 0.97 * sum(row.toxic for row in scored)
    assert all(set(row.text.split()) & set(INSULTS) for row in flagged)
    assert np.mean([row.score - row.toxic for row in flagged]) == pytest.approx(
        0, abs=0.06
    )


def test_evidence_matches_nearest_neighbours_by_corpus_wide_tf_idf(
    spark, corpus, model
):
    doc_frequencies = Counter(
        word for _, text, _ in corpus for word in set(text.split())
    )

    def vectorise(text):
        counts = Counter(text.split())
        idf = [
            1 + math.log((1 + len(corpus)) / (1 + doc_frequencies[word]))
            for word in INSULTS
        ]
        weights = (
            np.array([counts[word] and 1 + math.log(counts[word]) for word in INSULTS])
            * idf
        )
        return weights / (np.linalg.norm(weights) or 1)

    query = "zurg zurg and vlox"
    ranked = sorted(
        (-round(vectorise(query) @ vectorise(text), 10), doc_id, toxic)
        for doc_id, text, toxic in corpus[:1500]
    )
    (row,) = score_toxicity(create_texts_df(spark, [(0, query)]), model).collect()
    assert [(-round(e.cosine, 10), e.doc_id, e.toxic) for e in row.evidence] == ranked[
        :15
    ]


@pytest.mark.parametrize("k", [1, 7, 5000])
def test_block_max_top_k_matches_brute_force_search(k):
    rng = np.random.default_rng(0)
    matrix = rng.integers(1, 3, (3040, 25)) * (rng.random((3040, 25)) < 0.1)
    matrix = matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1)
    indexed, queries = matrix[:3000], matrix[3000:]
    rows, terms = np.nonzero(indexed)
    index = BlockMaxIndex(
        sizes_to_offsets(np.bincount(rows, minlength=3000)),
        terms,
        indexed[rows, terms],
        25,
    )
    for query in queries:
        cosines = (indexed @ query).round(12)
        expected = [
            row for row in np.argsort(-cosines, kind="stable")[:k] if cosines[row] > 0
        ]
        actual, scores = index.nearest(np.flatnonzero(query), query[query > 0], k)
        assert actual.tolist() == expected and np.allclose(scores, cosines[expected])


def test_handles_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (None, "tako " * 300_000 + "ZURG!"),
        (3, "zurg"),
        (3, "zurg"),
    ]
    scored_df = score_toxicity(
        add_colliding_columns(create_texts_df(spark, rows), "evidence"), model
    )
    expected = [
        (1, False, 0),
        (2, False, 0),
        (None, True, 15),
        (3, True, 15),
        (3, True, 15),
    ]
    assert_same_rows(
        scored_df.selectExpr("doc_id", "score > 0.3", "size(evidence)"), expected
    )
    assert score_toxicity(create_texts_df(spark, []), model).collect() == []


def test_handles_edge_case_labels_and_respects_max_postings(spark, corpus):
    rows = [row[:2] for row in corpus[:600]] * 2 + [(None, "zurg"), (-1, None)]
    docs_df = add_colliding_columns(create_texts_df(spark, rows), "toxic")
    labels = [
        (doc_id, label) for doc_id, _, toxic in corpus for label in (toxic, 0, None)
    ] + [(None, 1), (-1, 0)]
    capped_model = fit_toxicity_model(
        docs_df,
        add_colliding_columns(create_labels_df(spark, labels)),
        ToxicitySettings(max_postings=80),
    )
    assert 20 <= len(capped_model.example_ids) <= 80
    assert capped_model.is_toxic.tolist() == [
        corpus[doc_id][2] for doc_id in sorted(set(capped_model.example_ids))
    ]


def test_model_without_labelled_examples_scores_zero(spark):
    docs_df = create_texts_df(spark, [(1, "zurg")])
    assert_same_rows(
        score_toxicity(
            docs_df, fit_toxicity_model(docs_df, create_labels_df(spark, []))
        ),
        [(1, "zurg", 0.0, [])],
    )
