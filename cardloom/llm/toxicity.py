"""Toxicity detection with multiple-instance learning: a document is toxic if any sentence is.

A logistic model scores each sentence using hashed unigram, stem and bigram features. Sentence
scores are aggregated with noisy-OR, `1 - product(1 - score)`, so training needs only document-level
labels. The fitted model still scores individual sentences and can locate the toxic ones.

Weights are sparse and non-negative, so padding a sentence with benign words cannot lower its score.
A single toxic term is enough to explain a positive label, so the loss alone would leave most toxic
terms with zero weight. Weights are therefore regularized towards a prior that increases with the
strength of a feature's association with toxic documents.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from cardloom.llm import documents
from cardloom.llm.learning import (
    Adam,
    Parameters,
    SampleLimits,
    collect_encoded_sample,
    shuffled_batches,
    sigmoid,
)
from cardloom.llm.words import (
    ALPHANUMERIC,
    TokenizedTexts,
    normalize_non_ascii,
    mix64,
    concat_ranges,
    window_hashes,
)

STEM_BYTES = (4, 6)
SENTENCE_TERMINATORS = b".!?\n"
# Text without punctuation is split into sentences of at most this many words.
MAX_SENTENCE_WORDS = 64
# Noisy-OR leak: the probability of a toxic label when no sentence is toxic. Without it, training
# would give every sentence a small score, and long benign texts would be classified as toxic.
LEAK_PROBABILITY = 0.002

# The prior assumes that offending features are rare and that texts containing one are almost always
# toxic. A feature that is certainly offending has enough weight to flag a sentence on its own.
_OFFENDING_PRIOR = 1e-5
_P_TOXIC_GIVEN_OFFENDING = 0.98
_OFFENDING_WEIGHT = 20.0
_INITIAL_BIAS = -14.0

_FEATURES_PER_WORD = 2 + len(STEM_BYTES)
_FEATURES_PER_BATCH = 1 << 20
_NO_FEATURES = np.zeros(0, np.int32)
_IS_SENTENCE_TERMINATOR = np.isin(np.arange(256), list(SENTENCE_TERMINATORS))


@dataclass(frozen=True)
class ToxicitySettings:
    """Training hyperparameters for the toxicity model.

    `sparsity` is the L1 penalty on the weights and `shrinkage` is the L2 penalty on their distance
    from the prior. Both are added to the loss, which is summed over texts.
    """

    sample: SampleLimits = SampleLimits()
    steps: int = 400
    batch_size: int = 256
    learning_rate: float = 0.2
    sparsity: float = 0.15
    shrinkage: float = 0.3
    seed: int = 0


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> Parameters:
    """Train a sentence-level model from document-level `labels` (`doc_id`, `label`).

    Returns the `bias`, `features` and their `weights`, which can be saved with `save_model`.
    Training uses a sample limited by `settings.sample`; see `collect_encoded_sample` for how null
    and duplicate labels are handled. A model trained without toxic examples flags nothing.
    """
    output_schema = "features array<int>, sentence_sizes array<int>"
    sample = collect_encoded_sample(
        docs, labels, settings.sample, _encode, output_schema
    )
    return _fit(_SentenceBags(sample), settings)


def score_toxicity(
    docs: DataFrame, model: Parameters, threshold: float = 0.5
) -> DataFrame:
    """Return `doc_id`, `score` (0 to 1), `n_sentences` and the `offending` sentences for each row.

    `offending` lists the sentences scoring at least `threshold`, or the highest-scoring ones if
    only the document reaches it. Each has a `score`, and `start` and exclusive `end` offsets in
    code points. Rows are scored independently of their ids. Null or wordless texts score 0.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(dict(model))
    return documents.map_texts(
        docs.select(documents.doc_id(), "text"),
        partial(_score, broadcast_model, threshold),
        "score double, n_sentences bigint,"
        " offending array<struct<start: int, end: int, score: double>>",
    )


def noisy_or_gradient(
    logits: np.ndarray, bag_ids: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return the gradient of the summed bag-level log loss with respect to each instance logit."""
    hazards = np.bincount(bag_ids, np.logaddexp(0, logits), len(labels))
    bag_probs = 1 - (1 - LEAK_PROBABILITY) * np.exp(-hazards)
    return sigmoid(logits) * (1 - labels / bag_probs)[bag_ids]


def _split_sentences(texts: list[bytes]) -> tuple[TokenizedTexts, np.ndarray]:
    """Return lowercased words without punctuation, and the index of each sentence's first word."""
    words = TokenizedTexts(normalize_non_ascii(texts), ALPHANUMERIC)
    terminators = np.flatnonzero(
        _IS_SENTENCE_TERMINATOR[np.frombuffer(words.joined, np.uint8)]
    )
    boundaries = np.union1d(np.searchsorted(words.starts, terminators), words.bounds)
    chunk_counts = -(-np.diff(boundaries) // MAX_SENTENCE_WORDS)
    offsets = MAX_SENTENCE_WORDS * concat_ranges(
        np.zeros_like(chunk_counts), chunk_counts
    )
    return words, np.repeat(boundaries[:-1], chunk_counts) + offsets


def _features(words: TokenizedTexts, sentence_starts: np.ndarray) -> np.ndarray:
    """Return 32-bit hashes of each word, its stems and its bigram with the previous word."""
    word_hashes = words.hashes()
    prev_hashes = np.roll(word_hashes, 1)
    prev_hashes[sentence_starts] = 0
    stem_hashes = (mix64(words.hashes(size) + np.uint64(size)) for size in STEM_BYTES)
    # mix64(0) == 0, so the bigram hash of a sentence's first word equals its unigram hash.
    hashes = [word_hashes, *stem_hashes, mix64(prev_hashes) + word_hashes]
    return np.column_stack([column.astype(np.int32) for column in hashes])


def _lookup_feature_indices(features: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Return the index of each feature in `vocabulary`, or -1 if it is missing."""
    return (
        pc.index_in(features, pa.array(vocabulary, pa.int32())).fill_null(-1).to_numpy()
    )


def _build_sentence_feature_pairs(
    columns: np.ndarray, sentence_sizes: np.ndarray
) -> np.ndarray:
    """Return distinct (sentence, feature) index pairs as a 2 x N array, skipping unknown features."""
    sentence_ids = np.repeat(np.arange(len(sentence_sizes)), sentence_sizes)
    pairs = np.unique((sentence_ids << 32 | columns)[columns >= 0])
    return np.array(np.divmod(pairs, 1 << 32), np.int32)


def _encode(texts: list[bytes]) -> dict[str, pa.Array]:
    words, starts = _split_sentences(texts)
    sizes = (_FEATURES_PER_WORD * np.diff(starts, append=len(words))).astype(np.int32)
    features = _features(words, starts).ravel()
    return {
        "features": pa.ListArray.from_arrays(
            _FEATURES_PER_WORD * words.bounds, features
        ),
        "sentence_sizes": pa.ListArray.from_arrays(
            np.searchsorted(starts, words.bounds), sizes
        ),
    }


class _SentenceBags:
    """The training sample as bags of sentences, restricted to candidate features.

    Candidate `features` occur in a larger fraction of toxic texts than of non-toxic texts.
    Near-duplicates are dropped, or every word of a heavily duplicated toxic text would look toxic.
    """

    def __init__(self, sample: pa.Table):
        deduplicated = {}
        for label, features, sizes in zip(
            *sample.select(["label", "features", "sentence_sizes"])
        ):
            example = label.as_py(), features.values.to_numpy(), sizes.values.to_numpy()
            deduplicated.setdefault(
                (label.as_py(), _min_phrase_hash(example[1])), example
            )
        self.labels = np.array([label for label, _, _ in deduplicated.values()])
        _, texts, sentence_sizes = (
            zip(*deduplicated.values()) if deduplicated else ((), (), ())
        )
        self.sizes = np.array([len(sizes) for sizes in sentence_sizes])
        self.features, self.prior = _compute_prior_weights(texts, self.labels)

        lengths = np.array([len(text) for text in texts], int)
        self.present = []
        for batch in documents.slice_by_size(lengths, _FEATURES_PER_BATCH):
            columns = _lookup_feature_indices(
                np.concatenate(texts[batch]), self.features
            )
            by_text = np.split(columns, np.cumsum(lengths[batch]))
            self.present += map(
                _build_sentence_feature_pairs, by_text, sentence_sizes[batch]
            )

    def gradients(self, model: Parameters, batch: np.ndarray) -> Parameters:
        """Return a mini-batch estimate of the gradient of the loss summed over all bags."""
        sizes = self.sizes[batch]
        offsets = np.cumsum(sizes) - sizes
        sentences, columns = np.hstack(
            [self.present[bag] + [[offset], [0]] for bag, offset in zip(batch, offsets)]
        )
        logits = model["bias"] + np.bincount(
            sentences, model["weights"][columns], sizes.sum()
        )
        bag_ids = np.repeat(np.arange(len(batch)), sizes)
        logit_grads = noisy_or_gradient(logits, bag_ids, self.labels[batch])
        logit_grads *= len(self.labels) / len(batch)
        return {
            "weights": np.bincount(columns, logit_grads[sentences], len(self.features)),
            "bias": logit_grads.sum(keepdims=True),
        }


def _compute_prior_weights(
    texts: Sequence[np.ndarray], labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return features overrepresented in toxic texts (and seen in two or more), with their priors."""

    def distinct_features_per_text(mask: np.ndarray) -> np.ndarray:
        distinct = (
            pc.unique(texts[index]).to_numpy() for index in np.flatnonzero(mask)
        )
        return np.concatenate([_NO_FEATURES, *distinct])

    is_toxic = labels >= 0.5
    features, n_toxic = np.unique(
        distinct_features_per_text(is_toxic), return_counts=True
    )
    benign = distinct_features_per_text(~is_toxic)
    benign.sort()
    n_benign = np.searchsorted(benign, features, "right") - np.searchsorted(
        benign, features
    )
    base_rate = (is_toxic.sum() + 1) / (len(labels) + 2)
    log_odds = (
        np.log(_OFFENDING_PRIOR)
        + n_toxic * np.log(_P_TOXIC_GIVEN_OFFENDING / base_rate)
        + n_benign * np.log((1 - _P_TOXIC_GIVEN_OFFENDING) / (1 - base_rate))
    )
    is_candidate = (n_toxic > 1) & (n_toxic > base_rate * (n_toxic + n_benign))
    return features[is_candidate], _OFFENDING_WEIGHT * sigmoid(log_odds[is_candidate])


def _min_phrase_hash(features: np.ndarray) -> int:
    """Return the MinHash of a text's word shingles, which near-duplicates are likely to share."""
    words = features[::_FEATURES_PER_WORD].astype(np.uint64)
    return int(
        window_hashes(words, min(len(words), 5)).min(initial=np.iinfo(np.uint64).max)
    )


def _fit(bags: _SentenceBags, settings: ToxicitySettings) -> Parameters:
    model = {"weights": bags.prior.copy(), "bias": np.array([_INITIAL_BIAS])}
    optimizer = Adam(model, settings.learning_rate, settings.steps)
    batches = shuffled_batches(
        len(bags.labels), settings.batch_size, settings.steps, settings.seed
    )
    for batch in batches:
        gradients = bags.gradients(model, batch)
        penalty = settings.sparsity + settings.shrinkage * (
            model["weights"] - bags.prior
        )
        optimizer.step(gradients | {"weights": gradients["weights"] + penalty})
        np.maximum(model["weights"], 0, out=model["weights"])
    nonzero = model["weights"] > 0
    return model | {
        "features": bags.features[nonzero],
        "weights": model["weights"][nonzero],
    }


def _score(model: Broadcast, threshold: float, texts: list[bytes]) -> dict[str, Any]:
    words, starts = _split_sentences(texts)
    columns = _lookup_feature_indices(
        _features(words, starts).ravel(), model.value["features"]
    )
    sentences, columns = _build_sentence_feature_pairs(
        columns, _FEATURES_PER_WORD * np.diff(starts, append=len(words))
    )
    weight_sums = np.bincount(sentences, model.value["weights"][columns], len(starts))
    logits = model.value["bias"] + weight_sums
    hazards = np.bincount(words.text_of[starts], np.logaddexp(0, logits), len(texts))
    scores = 0.0 - np.expm1(-hazards)
    sentence_scores = sigmoid(logits)

    bounds = np.searchsorted(starts, words.bounds)
    spans = np.column_stack(
        words.byte_spans(starts, np.append(starts, len(words))[1:] - 1)
    )
    offending = [[] for _ in texts]
    for row in np.flatnonzero((scores >= threshold) & (words.counts > 0)):
        indices = np.arange(bounds[row], bounds[row + 1])
        flagged = indices[
            sentence_scores[indices] >= min(threshold, sentence_scores[indices].max())
        ]
        offsets = _to_code_point_offsets(texts[row], spans[flagged]).tolist()
        offending[row] = [
            (*span, score) for span, score in zip(offsets, sentence_scores[flagged])
        ]
    return {"score": scores, "n_sentences": np.diff(bounds), "offending": offending}


def _to_code_point_offsets(text: bytes, byte_offsets: np.ndarray) -> np.ndarray:
    continuation_bytes = np.flatnonzero(np.frombuffer(text, np.uint8) >> 6 == 0b10)
    return byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)
