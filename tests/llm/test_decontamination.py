"""Tests for benchmark decontamination against a brute-force sliding-window search."""

import random
import re
import string

import pytest

from cardloom.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_corpus,
    make_corpus_from_texts,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows_of, table

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_benchmark(spark, *items):
    return table(spark, "item_id bigint, text string", *items)


def reference_contamination(text, items, window):
    def tokenize(value):
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
            (value or "").translate(ASCII_LOWERCASE_MAP),
        )

    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        pattern = tokenize(item_text)
        width = min(window, len(pattern))
        windows = {
            tuple(pattern[i : i + width]) for i in range(len(pattern) - width + 1)
        }
        for start in range(len(words) - width + 1 if width else 0):
            if tuple(words[start : start + width]) in windows:
                hit_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    return (
        len(words),
        sorted(hit_positions),
        len(hit_positions),
        sorted(map(str, matched_ids - {None})),
        bool(hit_positions),
    )


def assert_matches_reference(spark, texts, items, window=10, **options):
    docs = with_conflicting_columns(make_corpus_from_texts(spark, texts))
    report_df = find_contamination(
        docs, make_benchmark(spark, *items), window, **options
    )
    actual = {
        row.doc_id: (
            row.n_words,
            [position for hit in row.hits for position in range(hit.start, hit.end)],
            row.n_hit,
            row.item_ids,
            row.contaminated,
        )
        for row in report_df.collect()
    }
    assert actual == {
        doc_id: reference_contamination(text, items, window)
        for doc_id, text in enumerate(texts)
    }
    return actual


def test_matches_passages_ignoring_case_and_punctuation(spark):
    passage = generate_text("item", 30)
    head = passage.split()[:9]
    tail = passage.split()[9:18]
    items = [
        (10, passage),
        (9, passage),
        (2, "two words"),
        (3, None),
        (4, "..."),
        (None, "word"),
    ]
    texts = [
        f"{generate_text(1, 5000)} {passage.replace(' ', ', ').replace('a', 'A')}",
        " ".join(head),
        " ".join(tail),
        *EDGE_CASE_TEXTS,
    ]
    actual = assert_matches_reference(spark, texts, items)
    assert actual[0][2:4] == (30, ["10", "9"])
    assert not actual[1][4] and not actual[2][4]


@pytest.mark.parametrize("shard_bytes", [1 << 20, 300])
def test_dense_and_overlapping_patterns_of_all_lengths(spark, shard_bytes):
    rng = random.Random(1)

    def make_random_text(num_words):
        return " ".join(rng.choices("abcd", k=num_words))

    items = [(item_id, make_random_text(rng.randint(3, 14))) for item_id in range(30)]
    texts = [make_random_text(rng.randint(0, 400)) for _ in range(40)]
    assert_matches_reference(
        spark, texts, items + items[:3], window=6, shard_bytes=shard_bytes
    )


def test_handles_empty_input(spark):
    assert (
        find_contamination(
            make_corpus(spark), make_benchmark(spark, (1, "a b"))
        ).count()
        == 0
    )
    assert_matches_reference(spark, ["a b", None], [])


def test_drop_contaminated_filters_by_row_not_doc_id(spark):
    rows = [
        (1, "a leak"),
        (1, "clean"),
        (None, "a leak"),
        (None, None),
        (2, "ok"),
        (2, "ok"),
    ]
    docs = with_conflicting_columns(make_corpus(spark, *rows))
    clean_df = drop_contaminated(docs, make_benchmark(spark, (7, "Leak")))
    assert clean_df.columns == docs.columns
    assert rows_of(clean_df.select("doc_id", "text")) == [
        (1, "clean"),
        *rows[-2:],
        (None, None),
    ]
