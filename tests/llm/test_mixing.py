import math
import random
from collections import Counter

import pytest

from starcast.llm import mixing
from starcast.llm.mixing import MixingSettings, mix_sources, compute_source_weights
from tests.compare import assert_same_rows, create_df
from tests.llm.corpus import add_colliding_columns

TOKENS_BY_SOURCE = {"web": 90_000, "books": 9_000, "code": 1_000}


def create_docs_df(spark, rows):
    return create_df(spark, rows, "doc_id LONG, text STRING, source STRING")


def collect_source_weights(spark, settings):
    return compute_source_weights(
        create_df(spark, TOKENS_BY_SOURCE.items(), "source STRING, tokens LONG"),
        settings,
    ).collect()


def test_exponent_achieves_target_entropy(spark):
    rows = collect_source_weights(
        spark, MixingSettings(target_entropy=0.8, max_epochs=100)
    )
    assert -sum(row.weight * math.log(row.weight, 3) for row in rows) == pytest.approx(
        0.8, abs=1e-6
    )
    total = sum(row.tokens**row.exponent for row in rows)
    assert [row.weight for row in rows] == pytest.approx(
        [row.tokens**row.exponent / total for row in rows]
    )


def test_max_epochs_caps_upsampling(spark):
    rows = collect_source_weights(spark, MixingSettings(target_entropy=1, max_epochs=4))
    assert max(row.budget / row.tokens for row in rows) == 4


def test_proportions_are_unchanged_when_target_entropy_is_already_met(spark):
    assert {
        row.exponent
        for row in collect_source_weights(spark, MixingSettings(target_entropy=0.2))
    } == {1}


def test_mix_fills_budgets_evenly_and_deterministically_without_python_udfs(
    spark, shuffling, monkeypatch
):
    rng = random.Random(0)
    sources = [
        source
        for source, tokens in TOKENS_BY_SOURCE.items()
        for _ in range(tokens // 20)
    ]
    rows = [
        (doc_id, "word " * rng.randint(10, 30), source)
        for doc_id, source in enumerate(sources)
    ]
    settings = MixingSettings(
        target_entropy=1, max_epochs=50, budget_share=0.6, block_tokens=500
    )
    materialized_dfs = []
    materialize = mixing.materialize
    monkeypatch.setattr(
        mixing,
        "materialize",
        lambda df, label: materialized_dfs.append(df) or materialize(df, label),
    )
    mixed_df = mix_sources(create_docs_df(spark, rows), settings)
    mixed_rows = mixed_df.collect()

    budget = 0.6 * sum(len(text.split()) for _, text, _ in rows) / 3
    for source in TOKENS_BY_SOURCE:
        source_rows = [row for row in mixed_rows if row.source == source]
        assert sum(row.n_tokens for row in source_rows) == pytest.approx(budget, abs=16)
        assert sum(
            row.n_tokens for row in source_rows if row.position <= 0.25
        ) == pytest.approx(budget / 4, abs=16)
        counts_by_doc = Counter(row.doc_id for row in source_rows)
        counts = [
            counts_by_doc[doc_id]
            for doc_id, _, doc_source in rows
            if doc_source == source
        ]
        assert max(counts) - min(counts) == 1
    assert len({(row.doc_id, row.epoch) for row in mixed_rows}) == len(mixed_rows)
    sorted_rows = sorted(mixed_rows, key=lambda row: row.position)
    first_epoch, second_epoch = (
        [row.doc_id for row in sorted_rows if (row.source, row.epoch) == ("code", n)]
        for n in (0, 1)
    )
    assert first_epoch != second_epoch and sorted(first_epoch) == sorted(second_epoch)

    for df in [*materialized_dfs, mixed_df]:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert not any(
            operator in plan
            for operator in ("Python", "Pandas", "Arrow", "Cartesian", "NestedLoop")
        )
    assert_same_rows(
        mix_sources(create_docs_df(shuffling, rows[::-1]).repartition(7), settings),
        mixed_rows,
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "a b", None),
        (None, "a b c", ""),
        (2, "x " * 200_000, "s"),
        (3, "y", "s"),
        (3, "y", "s"),
    ]
    docs_df = add_colliding_columns(
        create_docs_df(spark, [*rows, (4, None, "s"), (5, " \n", "blank")]), "weight"
    )
    mixed_df = mix_sources(docs_df, MixingSettings(target_entropy=0, budget_share=1))
    assert mixed_df.columns == [
        *docs_df.columns[:-1],
        "n_tokens",
        "weight",
        "epoch",
        "position",
    ]
    expected = [(*row, len(row[1].split()), 0) for row in rows]
    assert_same_rows(
        mixed_df.select("doc_id", "text", "source", "n_tokens", "epoch"), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(create_docs_df(spark, [])).collect() == []


def test_rejects_budget_exceeding_max_epochs():
    with pytest.raises(ValueError):
        MixingSettings(budget_share=5, max_epochs=4)
