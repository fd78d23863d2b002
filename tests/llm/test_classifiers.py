"""Tests for both multiple-instance classifiers: gradients, held-out accuracy and localization."""

import random

import numpy as np
import pytest

from cardloom.llm import quality_classifier as quality
from cardloom.llm import toxicity
from cardloom.llm.learning import SampleLimits, collect_encoded_sample
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_corpus,
    make_corpus_from_texts,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_by_key, table

# Made-up insults.
INSULTS = ["grobnak", "Slurvish", "wrätchel"]


def labels(spark, *rows):
    return table(spark, "doc_id bigint, label int", *rows)


def numeric_gradient(loss, values, step=1e-6):
    gradient = np.zeros_like(values)
    for index in np.ndindex(values.shape):
        values[index] += step
        loss_plus = loss()
        values[index] -= 2 * step
        gradient[index] = (loss_plus - loss()) / (2 * step)
        values[index] += step
    return gradient


def log_loss(scores, y_true):
    return -np.log(np.where(y_true, scores, 1 - scores))


def test_noisy_or_gradient_matches_finite_differences():
    logits = np.array([-2.0, 0.5, 1, -4])
    bag_ids = np.array([0, 0, 1, 1])
    y_true = np.array([1, 0])

    def loss():
        prob_all_negative = np.prod(1 / (1 + np.exp(logits.reshape(2, 2))), axis=1)
        return log_loss(
            1 - (1 - toxicity.LEAK_PROBABILITY) * prob_all_negative, y_true
        ).sum()

    expected = numeric_gradient(loss, logits)
    np.testing.assert_allclose(
        toxicity.noisy_or_gradient(logits, bag_ids, y_true), expected, 1e-5
    )


def test_attention_network_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    initial_network = quality.initialize_network(
        quality.QualitySettings(encoding_size=4, attention_size=3)
    )
    network = {
        name: rng.normal(0, 0.4, values.shape)
        for name, values in initial_network.items()
    }
    passages = rng.normal(0, 0.3, (7, quality.NUM_FEATURES))
    bag_sizes = np.array([4, 1, 2])
    y_true = np.array([1, 0, 0])

    def loss():
        return log_loss(
            quality.forward(network, passages, bag_sizes).scores, y_true
        ).mean()

    for name, gradient in quality.gradients(
        network, passages, bag_sizes, y_true
    ).items():
        np.testing.assert_allclose(
            gradient, numeric_gradient(loss, network[name]), atol=1e-7
        )


def test_locates_toxic_sentences_using_only_document_labels(spark):
    rng = random.Random(7)
    sentences = [
        f"é{generate_text(-n, 4)} {rng.choice(INSULTS) if n % 5 == 0 else ''} {generate_text(n + 0.1, 3)}"
        for n in range(600)
    ]
    texts = [
        f"{generate_text(n, n % 90)}. {sentence}! {generate_text(n + 0.2, 20)}"
        for n, sentence in enumerate(sentences)
    ]
    texts.append(
        f"{generate_text('long', 20_000)}. Such a grobnak. {generate_text('end', 500)}"
    )
    docs = with_conflicting_columns(
        make_corpus_from_texts(spark, texts + EDGE_CASE_TEXTS)
    )
    model = toxicity.fit_toxicity(
        docs, labels(spark, *((n, int(n % 5 == 0)) for n in range(400)))
    )
    scored = collect_by_key(toxicity.score_toxicity(docs, model), "doc_id")

    for n in range(400, 600):
        flagged = [texts[n][span.start : span.end] for span in scored[n].offending]
        assert (scored[n].score >= 0.5, flagged) == (
            n % 5 == 0,
            [sentences[n]] * (n % 5 == 0),
        )
    assert [texts[600][s.start : s.end] for s in scored[600].offending] == [
        "Such a grobnak"
    ]
    assert all(0 <= scored[n].score < 0.5 for n in range(601, len(scored)))
    assert scored[601].score == scored[602].score == 0


def test_detects_insults_regardless_of_unicode_case_and_punctuation(spark):
    texts = [
        f"{generate_text(n, 30)} {'ärgling' * (n % 5 == 0)} {generate_text(-n, 9)}"
        for n in range(200)
    ]
    labels_df = labels(spark, *((n, int(n % 5 == 0)) for n in range(200)))
    model = toxicity.fit_toxicity(make_corpus_from_texts(spark, texts), labels_df)
    templates = ["“{}”", "¡{}!", "«\xa0{}\xa0»", "😀{}…", "İ 好。{}！好", "—{}—"]
    cases = [
        (template.format(word), word)
        for template in templates
        for word in ("ärgling", "ÄRGLING")
    ]
    docs = make_corpus_from_texts(spark, [text for text, _ in cases])
    scored = collect_by_key(toxicity.score_toxicity(docs, model), "doc_id")
    for n, (text, word) in enumerate(cases):
        assert [text[span.start : span.end] for span in scored[n].offending] == [word]


def test_detects_toxic_phrase_made_of_non_toxic_words(spark):
    phrases = ["go rot", "rot go", "go. Rot", "go", "rot"]
    texts = [
        f"{generate_text(n, 20)} {phrases[n % 5]} {generate_text(-n, 9)}"
        for n in range(400)
    ]
    docs = make_corpus_from_texts(spark, texts)
    model = toxicity.fit_toxicity(
        docs, labels(spark, *((n, int(n % 5 == 0)) for n in range(300)))
    )
    scored = collect_by_key(toxicity.score_toxicity(docs, model), "doc_id")
    assert [n for n in range(300, 400) if scored[n].score >= 0.5] == list(
        range(300, 400, 5)
    )


def test_attention_is_highest_on_corrupted_passage(spark):
    def make_document(n):
        passages = [generate_text(f"{n}/{i}", quality.PASSAGE_WORDS) for i in range(6)]
        if n % 3 == 0:
            # Deliberately corrupt one passage.
            passages[n % 5] = passages[n % 5].replace(" ", "$$ ")
        return " ".join(passages)

    docs = with_conflicting_columns(
        make_corpus_from_texts(
            spark, [*map(make_document, range(400)), *EDGE_CASE_TEXTS]
        )
    )
    model = quality.fit_quality(
        docs, labels(spark, *((n, min(n % 3, 1)) for n in range(300)))
    )
    scored = collect_by_key(quality.score_quality(docs, model), "doc_id")

    assert all((scored[n].score >= 0.5) == bool(n % 3) for n in range(300, 400))
    assert all(np.argmax(scored[n].attention) == n % 5 for n in range(300, 400, 3))
    for row in scored.values():
        assert 0 <= row.score <= 1 and sum(row.attention) == pytest.approx(1)
    assert scored[400].attention == [1.0]


def test_passage_features_are_independent_of_batching():
    texts = [
        (text or "").encode() for text in [*EDGE_CASE_TEXTS, "again again again x", "x"]
    ]
    unbatched = np.concatenate(
        [quality.extract_passage_features([text])[0] for text in texts]
    )
    np.testing.assert_array_equal(quality.extract_passage_features(texts)[0], unbatched)


@pytest.mark.parametrize(
    "fit, score, expected",
    [
        (toxicity.fit_toxicity, toxicity.score_toxicity, 0),
        (quality.fit_quality, quality.score_quality, 0.5),
    ],
)
def test_scores_every_row_when_fitted_without_labels(spark, fit, score, expected):
    docs = make_corpus(spark, (1, "some words"), (1, "some words"), (None, None))
    model = fit(docs, labels(spark, (1, None), (None, 1), (9, 1)))
    scores = [row.score for row in score(docs, model).collect()]
    assert scores == pytest.approx([expected] * 3, abs=1e-6)
    assert (
        score(make_corpus(spark), fit(make_corpus(spark), labels(spark))).count() == 0
    )


def test_sample_respects_limits_without_truncating_texts(spark):
    docs = make_corpus_from_texts(spark, [f"{n // 2:09} " * 10 for n in range(200)])
    labels_df = labels(spark, *((n, n % 2) for n in range(200)))

    def sample(df, limits):
        def encode_lengths(texts):
            return {"length": list(map(len, texts))}

        return collect_encoded_sample(
            df, labels_df, limits, encode_lengths, "length int"
        )

    assert sample(docs, SampleLimits())["label"].to_pylist() == [0.5] * 100
    assert 15 <= sample(docs, SampleLimits(documents=30)).num_rows <= 30
    byte_limit = SampleLimits(text_bytes=750)
    assert sample(docs, byte_limit)["length"].to_pylist() == [100] * 7
    assert sample(docs.repartition(5), byte_limit) == sample(docs, byte_limit)
