"""Tests that vectorized word operations match plain Python string operations."""

import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from cardloom.llm.documents import slice_by_size
from cardloom.llm.words import (
    ALPHANUMERIC,
    VERBATIM,
    TokenizedTexts,
    rolling_reduce,
    find_runs,
)

TEXTS = st.lists(st.text("ab A_\t\n.é😀\x00", max_size=40).map(str.encode), max_size=6)
PROPERTY_TEST_SETTINGS = settings(database=None, deadline=None, derandomize=True)


@PROPERTY_TEST_SETTINGS
@given(TEXTS)
def test_tokenization_matches_split_and_regex(texts):
    expected = {
        VERBATIM: [text.split() for text in texts],
        ALPHANUMERIC: [
            re.findall(rb"[0-9a-z\x80-\xff]+", text.lower()) for text in texts
        ],
    }
    for alphabet, words_per_text in expected.items():
        words = TokenizedTexts(texts, alphabet)
        assert words.counts.tolist() == list(map(len, words_per_text))
        assert [words.phrase(position, 1) for position in range(len(words))] == sum(
            words_per_text, []
        )


@PROPERTY_TEST_SETTINGS
@given(
    st.lists(st.text("ab\x00", min_size=1, max_size=30).map(str.encode), max_size=30)
)
def test_hashes_are_equal_iff_words_are_equal(tokens):
    hashes = TokenizedTexts([b" ".join(tokens)], VERBATIM).hashes().tolist()
    assert len(set(tokens)) == len(set(hashes)) == len(set(zip(tokens, hashes)))


@PROPERTY_TEST_SETTINGS
@given(st.lists(st.integers(0, 99), max_size=40), st.integers(1, 45))
def test_rolling_reduce_returns_minimum_of_each_window(values, window_size):
    expected = [
        min(values[i : i + window_size]) for i in range(len(values) - window_size + 1)
    ]
    assert (
        rolling_reduce(np.array(values), window_size, np.minimum).tolist() == expected
    )


def test_runs_end_where_any_key_changes():
    first, last = find_runs(np.array([1, 1, 1, 2]), np.array([5, 6, 6, 6]))
    assert (first.tolist(), last.tolist()) == ([0, 1, 3], [0, 2, 3])
    assert [indices.tolist() for indices in find_runs(np.array([]))] == [[], []]


def test_slice_by_size_splits_at_limit_and_covers_all_items():
    sizes = np.array([4, 4, 4, 30, 0, 1])
    assert list(slice_by_size(sizes, 10)) == [slice(0, 3), slice(3, 4), slice(4, 6)]
    assert list(slice_by_size(np.array([], int), 10)) == []
