"""Tests for passage deduplication against a brute-force index of all sliding windows."""

import random

import pytest

from cardloom.llm.repeated_passages import remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def reference_passage_dedup(rows, window):
    def get_ngrams(words):
        return [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]

    min_doc_id_by_ngram = {}
    for doc_id, text in rows:
        for ngram in get_ngrams(split_words(text)) if doc_id is not None else ():
            min_doc_id_by_ngram[ngram] = min(
                doc_id, min_doc_id_by_ngram.get(ngram, doc_id)
            )
    for doc_id, text in rows:
        words, removed_positions = split_words(text), set()
        for start, ngram in enumerate(get_ngrams(words)):
            if doc_id is not None and min_doc_id_by_ngram[ngram] < doc_id:
                removed_positions.update(range(start, start + window))
        deduped_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), deduped_text


def assert_matches_reference(spark, rows, window=50, **options):
    docs = with_conflicting_columns(make_corpus(spark, *rows))
    actual = [
        tuple(row)
        for row in remove_repeated_passages(docs, window, **options).collect()
    ]
    assert sorted(actual, key=repr) == sorted(
        reference_passage_dedup(rows, window), key=repr
    )
    return {row[0]: row[2] for row in actual}


def test_removes_only_full_windows_from_later_documents(spark):
    passage = generate_text("shared", 80).split()
    rows = [
        (7, f"{generate_text(1, 30)} {' '.join(passage)} {' '.join(passage)}"),
        (8, "é😀 " + "\n\t".join(passage[10:60]) + " end"),
        (9, " ".join(passage[:49])),
        (10, " ".join(passage).upper()),
        (11, " ".join(passage)),
        (11, " ".join(passage)),
        (11, generate_text(2, 70)),
        (None, " ".join(passage)),
        *enumerate(EDGE_CASE_TEXTS * 2, 20),
    ]
    removed_counts = assert_matches_reference(spark, rows)
    assert [removed_counts[doc_id] for doc_id in (7, 8, 9, 10, None)] == [
        0,
        50,
        0,
        0,
        0,
    ]


@pytest.mark.parametrize("window, shard_bytes", [(1, 4000), (8, 600), (11, 1 << 20)])
def test_overlapping_repeats_with_small_vocabulary(spark, window, shard_bytes):
    rng = random.Random(window)
    texts = [
        " ".join(rng.choices(["a", "b", "ab"], k=rng.randint(0, 150)))
        for _ in range(70)
    ]
    removed_counts = assert_matches_reference(
        spark, list(enumerate(texts)), window, shard_bytes=shard_bytes
    )
    assert any(removed_counts.values())


def test_detects_cross_shard_repeats_absent_from_first_document_in_group(
    spark, as_if_large
):
    base_words = generate_text("base", 120).split()
    edits = [(5 + n % 110, f"edit{n % 330}") for n in range(500)]
    texts = [
        " ".join(base_words[:pos] + [word] + base_words[pos:]) for pos, word in edits
    ]
    removed_counts = assert_matches_reference(
        spark, list(enumerate(texts)), shard_bytes=20_000
    )
    assert removed_counts[400] == 121 > removed_counts[70]


def test_handles_empty_input(spark):
    assert assert_matches_reference(spark, []) == {}
