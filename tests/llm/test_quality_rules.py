"""Tests for quality rules: text counts against a Python reference, and a failing text per rule."""

import random
import re

from cardloom.llm.quality_rules import RULES, QualityRule, apply_rules, drop_low_quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_corpus,
    make_corpus_from_texts,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.plain import reference_counts
from tests.support import collect_by_key, get_query_plan, rows_of

CLEAN_TEXT = generate_text("clean", 120)
WORDS = CLEAN_TEXT.split()

# Synthetic low-quality texts, keyed by the rule each is designed to violate.
FAILING_TEXT_BY_RULE = {
    "length": "far too short",
    "repeated_phrases": f"{CLEAN_TEXT} {CLEAN_TEXT}",
    "word_length": " ".join(word * 3 for word in WORDS),
    "symbols": " ".join(f"{word}#" for word in WORDS),
    "words_with_letters": " ".join(
        f"{word} {n + 1000}" for n, word in enumerate(WORDS)
    ),
    "capitals": CLEAN_TEXT.upper(),
    "stop_words": " ".join(f"{word}q" for word in WORDS),
    "stutter": " ".join(f"{word} {word}" for word in WORDS),
    "repeated_lines": "\n".join(
        f"{generate_text(n, 30)}\nmenu\nmenu" for n in range(6)
    ),
    "line_length": "\n".join(WORDS),
    "bullet_lines": "\n".join(f"  • {generate_text(n, 9)}" for n in range(9)),
    "cut_off_lines": "\n".join(f"{generate_text(n, 9)}... " for n in range(9)),
}


def test_counts_match_python_reference(spark):
    rng = random.Random(4)
    random_texts = [
        "".join(rng.choices(["a ", "b ", "<\n", "\r\n", " "], k=n)) for n in range(120)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *FAILING_TEXT_BY_RULE.values(),
        *random_texts,
        f"{EDGE_CASE_TEXTS[-1]} {EDGE_CASE_TEXTS[-1][:999]}",
    ]
    counts_df = apply_rules(
        with_conflicting_columns(make_corpus_from_texts(spark, texts))
    ).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert rows_of(counts_df) == [
        (n, *reference_counts(text)) for n, text in enumerate(texts)
    ]


def test_each_rule_rejects_violating_text(spark):
    assert list(FAILING_TEXT_BY_RULE) == [rule.name for rule in RULES]
    results = collect_by_key(
        apply_rules(
            make_corpus_from_texts(spark, [*FAILING_TEXT_BY_RULE.values(), CLEAN_TEXT])
        ),
        "text",
    )
    for name, text in FAILING_TEXT_BY_RULE.items():
        assert name in results[text].broken_rules and not results[text].kept
    assert results[CLEAN_TEXT].kept and results[CLEAN_TEXT].broken_rules == []


def test_rule_passes_at_threshold_and_with_zero_denominator(spark):
    rule = QualityRule("symbols", "n_symbols", "n_words", at_most=0.2)
    texts = ["# # # " + "w " * 12, "# # # " + "w " * 11, None]
    result_df = apply_rules(make_corpus_from_texts(spark, texts), [rule])
    assert rows_of(result_df.select("doc_id", "kept")) == [
        (0, True),
        (1, False),
        (2, True),
    ]


def test_drop_low_quality_filters_in_one_pass_and_preserves_columns(spark):
    rows = [(1, CLEAN_TEXT), (1, CLEAN_TEXT), (None, CLEAN_TEXT), (2, None), (3, "")]
    docs = with_conflicting_columns(make_corpus(spark, *rows))
    filtered_df = drop_low_quality(docs)
    plan = get_query_plan(filtered_df)
    assert plan.count("xxhash64") == 1
    assert not re.search("Exchange|Python|Arrow", plan)
    assert filtered_df.columns == docs.columns
    assert rows_of(filtered_df.select("doc_id", "text", "kept")) == [
        (*row, "extra") for row in rows[:3]
    ]
    assert drop_low_quality(make_corpus(spark)).count() == 0
