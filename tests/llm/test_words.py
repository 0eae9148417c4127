import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from starcast.llm.arrays import SortedRows, slice_by_size
from starcast.llm.words import NOT_ALPHANUMERIC, WHITE_SPACE, Words

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aAbé日 \t\n\x0b\x1c\xa0.-0\x00", max_size=60), max_size=6
)


def listed(words: Words) -> list[list[str]]:
    tokens = [
        words.data[start : start + size].decode()
        for start, size in zip(words.starts, words.sizes)
    ]
    return [tokens[start:stop] for start, stop in zip(words.bounds, words.bounds[1:])]


@given(TEXTS_STRATEGY)
def test_split_matches_regex_tokenisation(texts):
    batch = pa.array(["cut off", *texts], pa.string())[1:]
    for separators, pattern in (
        (WHITE_SPACE, r"[^\x20\x09-\x0D]+"),
        (NOT_ALPHANUMERIC, r"[^\x00-/:-`{-\x7F]+"),
    ):
        expected = [
            re.findall(pattern, (text or "").replace("A", "a")) for text in texts
        ]
        assert listed(Words.split(batch, separators)) == expected


def test_lowercases_unicode_letters_and_splits_on_non_letters():
    batch = pa.array(["Ünï—ЖИЛО«x»42y", None, "12 !?"])
    assert listed(Words.of_letters(batch)) == [["ünï", "жило", "x", "y"], [], []]


def test_hashes_distinguish_words_by_any_byte_at_any_length():
    words = {"x" * size for size in range(1, 70)} | {"x\x00", "x\x00\x00"}
    words |= {
        "x" * i + "y" + "x" * (size - i) for size in range(70) for i in range(size + 1)
    }
    hashes = Words.split(pa.array([" ".join(words)] * 2), WHITE_SPACE).hashes()
    assert len(set(hashes)) == len(words)
    assert hashes[: len(words)].tolist() == hashes[len(words) :].tolist()


@given(st.lists(st.tuples(*[st.sampled_from([0, 1, 7, 2**40])] * 3)))
def test_dense_ranks_follow_sort_order_even_beyond_64_bits(rows):
    table = SortedRows(*np.array(rows, np.int64).reshape(-1, 3).T)
    first_indices = table.firsts()
    ranks = table.ranks()
    assert [rows[i] for i in first_indices] == sorted(set(rows))
    assert [rows[first_indices[rank]] for rank in ranks] == rows


def test_oversized_item_gets_its_own_slice():
    assert list(slice_by_size(np.array([2, 2, 9, 1, 3]), 4)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]
