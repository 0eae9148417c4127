import random
import re

import numpy as np
import pytest

from starcast.llm.arrays import mix64
from starcast.llm.decontamination import drop_contaminated, find_contamination, winnow
from tests.compare import assert_same_rows, create_df
from tests.llm.corpus import generate_text, create_texts_df, add_colliding_columns


def create_items_df(spark, rows):
    return create_df(spark, rows, "item_id LONG, text STRING")


def brute_force_contamination(text, items):
    def tokenize(raw_text):
        return tuple(
            re.findall(
                r"[^\x00-/:-`{-\x7F]+", (raw_text or "").encode().lower().decode()
            )
        )

    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        size = min(10, len(item := tokenize(item)))
        ngrams = {
            item[start : start + size] for start in range(len(item) - size + 1)
        } - {()}
        for start in range(len(words)):
            if words[start : start + size] in ngrams:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return len(words), hit_positions, sorted(map(str, matched_ids - {None}))


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, 0])
def test_find_contamination_matches_brute_force(shuffling, max_broadcast_bytes):
    rng = random.Random(0)

    def generate_two_word_vocab_text(n_words):
        return " ".join(rng.choices(["x", "Y"], k=n_words))

    items = [
        (item_id, generate_text(rng, rng.randint(10, 40))) for item_id in range(8, 14)
    ]
    items += [
        (100 + size, " ".join(f"é{size}w{position}" for position in range(size)))
        for size in range(1, 10)
    ]
    items += [
        (200, generate_two_word_vocab_text(30)),
        (201, generate_two_word_vocab_text(7)),
        (202, "z " * 30),
        (203, None),
        (204, "?!"),
    ]
    items += [(None, "has no id"), (8, "said twice"), (8, "said twice")]
    texts = [generate_two_word_vocab_text(rng.randint(0, 200)) for _ in range(40)] + [
        None,
        "",
        "z " * 9,
        "z, " * 30_000,
    ]
    for _, item in items:
        words = (item or "").split()
        texts += [
            f"{generate_text(rng, 5)} {'-'.join(words[1 : 1 + size]).upper()}. ta"
            for size in (9, 10, 11, 25)
        ]
        texts += [
            item,
            f"{item} {items[0][1]} {items[2][1]}",
            " ".join(words[:5]),
            " ".join(words[5:10]),
        ]

    docs = create_texts_df(shuffling, [(None, text) for text in texts])
    results = find_contamination(
        docs, create_items_df(shuffling, items), max_broadcast_bytes=max_broadcast_bytes
    ).collect()
    assert len(results) == len(texts)
    for row in results:
        hit_positions = {
            position for start, end in row.hit_spans for position in range(start, end)
        }
        assert (row.n_words, hit_positions, row.item_ids) == brute_force_contamination(
            row.text, items
        )
        assert (row.n_hit, row.contaminated) == (
            len(hit_positions),
            bool(hit_positions),
        )


def test_common_phrase_does_not_cause_join_explosion(spark, written):
    phrase = "which one of the following statements is most accurate"
    n_rows = 300
    items = [(i, f"q{i} {phrase} a{i}") for i in range(n_rows)]
    docs = create_texts_df(
        spark, [(i, f"d{i} {phrase} e{i}") for i in range(n_rows)] + items[7:8]
    )
    result_df = find_contamination(
        docs, create_items_df(spark, items), max_broadcast_bytes=0
    )
    assert_same_rows(
        result_df.filter("contaminated").select("doc_id", "n_hit", "item_ids"),
        [(7, 11, ["7"])],
    )
    assert max(spark.read.parquet(path).count() for _, path in written) < 3 * n_rows


def test_winnow_keeps_two_in_seven_ngrams_and_covers_every_window():
    positions, _ = winnow(mix64(np.arange(70_000)), np.arange(70_000, 0, -1), 10)
    assert len(positions) == pytest.approx(20_000, rel=0.02)
    assert np.diff(positions).max() == 6


def test_drop_contaminated_preserves_clean_rows_and_input_columns(spark):
    rows = [(1, "A leak!"), (2, "a clean leak"), (2, "a clean leak"), (3, None)]
    docs = add_colliding_columns(create_texts_df(spark, rows), "n_hit")
    clean_df = drop_contaminated(
        docs, add_colliding_columns(create_items_df(spark, [(1, "a leak")]))
    )
    assert clean_df.columns == docs.columns
    assert_same_rows(
        clean_df.select("doc_id", "n_hit"), [(2, "n_hit"), (2, "n_hit"), (3, "n_hit")]
    )


def test_shuffle_join_handles_empty_corpus_and_items_without_words(spark):
    docs = add_colliding_columns(
        create_texts_df(spark, [(1, "a b"), (2, None)]), "passages"
    )
    result_df = find_contamination(
        docs, create_items_df(spark, [(1, "?")]), max_broadcast_bytes=0
    )
    assert_same_rows(
        result_df.select("n_words", "item_ids", "contaminated"),
        [(2, [], False), (0, [], False)],
    )
    assert (
        find_contamination(
            docs.limit(0), create_items_df(spark, [(1, "a")]), max_broadcast_bytes=0
        ).collect()
        == []
    )


def test_handles_empty_tables(spark):
    result_df = find_contamination(
        add_colliding_columns(create_texts_df(spark, [(1, "a b")]), "n_hit"),
        create_items_df(spark, []),
    )
    assert_same_rows(
        result_df.select("n_words", "n_hit", "item_ids", "contaminated"),
        [(2, 0, [], False)],
    )
    assert (
        drop_contaminated(
            create_texts_df(spark, []), create_items_df(spark, [(1, "a")])
        ).count()
        == 0
    )
