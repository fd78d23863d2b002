"""A document quality classifier with attention pooling over passages.

A small network encodes each passage of a text. Gated attention assigns each encoding a weight, and
the weighted mean is scored. The encoder, attention and output layers are trained jointly on
document-level labels. (Ilse, Tomczak and Welling, "Attention-based deep multiple instance
learning", 2018.)
"""

import string
from dataclasses import dataclass
from functools import partial
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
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
    VERBATIM,
    TokenizedTexts,
    mix64,
    concat_ranges,
    window_hashes,
)

PASSAGE_WORDS = 64

# Passage features include the fraction of bytes in each of these classes, plus an "other" class.
_BYTE_KINDS = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t\r",
    "\n",
    ".",
    ",;:",
    "!?",
    "\"'()-",
    string.punctuation,
)
_BYTE_KIND_LOOKUP = np.array(
    [
        next(
            (n for n, chars in enumerate(_BYTE_KINDS) if chr(byte) in chars),
            len(_BYTE_KINDS),
        )
        for byte in range(256)
    ],
    np.int32,
)
_NUM_STATISTICS = len(_BYTE_KINDS) + 6
_NUM_WORD_BUCKETS = 48
NUM_FEATURES = _NUM_STATISTICS + _NUM_WORD_BUCKETS


@dataclass(frozen=True)
class QualitySettings:
    """Network dimensions and training hyperparameters."""

    sample: SampleLimits = SampleLimits()
    encoding_size: int = 32
    attention_size: int = 16
    steps: int = 1200
    batch_size: int = 96
    learning_rate: float = 0.01
    weight_decay: float = 3e-4
    seed: int = 0


class Activations(NamedTuple):
    """Forward pass activations for a batch of passage bags."""

    encodings: np.ndarray
    signals: np.ndarray
    gates: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


def fit_quality(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()
) -> Parameters:
    """Train the classifier on `labels` (`doc_id`, `label`), where 1 means high quality.

    The model is a few small arrays that can be persisted with `save_model`. It is trained on a
    sample limited by `settings.sample`; see `collect_encoded_sample` for how null and duplicate
    labels are handled. With no labels, the model scores every document 0.5.
    """
    sample = collect_encoded_sample(
        docs, labels, settings.sample, _encode, "features array<float>"
    )
    bags = [
        features.values.to_numpy().reshape(-1, NUM_FEATURES)
        for features in sample["features"]
    ]
    targets = sample["label"].to_numpy()
    network = initialize_network(settings)
    scaling = _fit_scaling(bags)
    optimizer = Adam(network, settings.learning_rate, settings.steps)
    for batch in shuffled_batches(
        len(bags), settings.batch_size, settings.steps, settings.seed
    ):
        passages = _apply_scaling(np.concatenate([bags[i] for i in batch]), scaling)
        sizes = np.array([len(bags[i]) for i in batch])
        grads = gradients(network, passages, sizes, targets[batch])
        decay = settings.weight_decay
        optimizer.step({name: grads[name] + decay * network[name] for name in grads})
    return network | scaling


def score_quality(docs: DataFrame, model: Parameters) -> DataFrame:
    """Return each row's `doc_id`, `score` from 0 to 1, and per-passage `attention` weights.

    Each text is split evenly into passages of at most `PASSAGE_WORDS` words, without truncation.
    Rows are scored independently, regardless of id. A text that is null or has no words is treated
    as one empty passage.
    """
    return documents.map_texts(
        docs.select(documents.doc_id(), "text"),
        partial(_score, dict(model)),
        "score double, attention array<double>",
    )


def initialize_network(settings: QualitySettings) -> Parameters:
    """Initialize the weights randomly, with the biases and the output layer set to zero."""
    rng = np.random.default_rng(settings.seed)
    encoding_size = settings.encoding_size
    attention_size = settings.attention_size

    def init_weights(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[0] ** -0.5, shape)

    return {
        "encoder": init_weights(NUM_FEATURES, encoding_size),
        "encoder_bias": np.zeros(encoding_size),
        "signal": init_weights(encoding_size, attention_size),
        "gate": init_weights(encoding_size, attention_size),
        "attention": init_weights(attention_size),
        "output": np.zeros(encoding_size),
        "output_bias": np.zeros(1),
    }


def forward(
    network: Parameters, passages: np.ndarray, sizes: np.ndarray
) -> Activations:
    """Run the forward pass on concatenated, non-empty bags of `sizes` passages each."""
    offsets = np.cumsum(sizes) - sizes
    encodings = np.tanh(passages @ network["encoder"] + network["encoder_bias"])
    signals = np.tanh(encodings @ network["signal"])
    gates = sigmoid(encodings @ network["gate"])
    attn_logits = (signals * gates) @ network["attention"]
    attention = np.exp(
        attn_logits - np.repeat(np.maximum.reduceat(attn_logits, offsets), sizes)
    )
    attention /= np.repeat(np.add.reduceat(attention, offsets), sizes)
    pooled = np.add.reduceat(attention[:, None] * encodings, offsets)
    scores = sigmoid(pooled @ network["output"] + network["output_bias"])
    return Activations(encodings, signals, gates, attention, pooled, scores)


def gradients(
    network: Parameters, passages: np.ndarray, sizes: np.ndarray, labels: np.ndarray
) -> Parameters:
    """Backpropagate the mean log loss over bags. `grad_x` is the gradient with respect to `x`."""
    encodings, signals, gates, attention, pooled, scores = forward(
        network, passages, sizes
    )
    bag_ids = np.repeat(np.arange(len(sizes)), sizes)
    grad_logit = (scores - labels) / len(sizes)
    weighted_grad = attention * grad_logit[bag_ids]
    grad_attn_logits = weighted_grad * (
        (encodings - pooled[bag_ids]) @ network["output"]
    )
    grad_product = np.outer(grad_attn_logits, network["attention"])
    grad_signal = grad_product * gates * (1 - signals**2)
    grad_gate = grad_product * signals * gates * (1 - gates)
    grad_encoding = (1 - encodings**2) * (
        np.outer(weighted_grad, network["output"])
        + grad_signal @ network["signal"].T
        + grad_gate @ network["gate"].T
    )
    return {
        "encoder": passages.T @ grad_encoding,
        "encoder_bias": grad_encoding.sum(axis=0),
        "signal": encodings.T @ grad_signal,
        "gate": encodings.T @ grad_gate,
        "attention": (signals * gates).T @ grad_attn_logits,
        "output": pooled.T @ grad_logit,
        "output_bias": grad_logit.sum(keepdims=True),
    }


def extract_passage_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a row of `NUM_FEATURES` features per passage, and the passage count of each text."""
    words = TokenizedTexts(texts, VERBATIM)
    sizes = np.maximum(-(-words.counts // PASSAGE_WORDS), 1)
    text_ids = words.text_of
    num_passages = sizes.sum()
    positions = concat_ranges(np.zeros_like(sizes), words.counts)
    passage_offsets = np.cumsum(sizes) - sizes
    passage_ids = (
        passage_offsets[text_ids]
        + positions * sizes[text_ids] // words.counts[text_ids]
    )
    word_counts = np.bincount(passage_ids, minlength=num_passages)

    def average_by_passage(values: np.ndarray) -> np.ndarray:
        return np.bincount(passage_ids, values, num_passages) / np.maximum(
            word_counts, 1
        )

    def compute_frequencies(
        passage: np.ndarray, bin_ids: np.ndarray, num_bins: int
    ) -> np.ndarray:
        num_cells = num_passages * num_bins
        counts = np.bincount(passage * num_bins + bin_ids, minlength=num_cells)[
            :num_cells
        ].reshape(num_passages, num_bins)
        return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

    # A word's byte range extends to the next word. Bytes between texts go to a dummy passage.
    is_last = positions == words.counts[text_ids] - 1
    boundaries = np.column_stack([words.starts, words.ends]).ravel()
    span_passage_ids = np.column_stack(
        [passage_ids, np.where(is_last, num_passages, passage_ids)]
    ).ravel()
    span_lengths = np.diff(boundaries, prepend=0, append=len(words.joined))
    byte_passage_ids = np.repeat(
        np.append(num_passages, span_passage_ids), span_lengths
    )
    byte_classes = _BYTE_KIND_LOOKUP[np.frombuffer(words.joined, np.uint8)]

    hashes = words.hashes()
    trigram_starts = words.window_starts(3)
    is_repeated_trigram = np.zeros(len(words), bool)
    is_repeated_trigram[trigram_starts] = _is_duplicate_in_scope(
        window_hashes(hashes, 3)[trigram_starts], text_ids[trigram_starts]
    )
    columns = [
        compute_frequencies(byte_passage_ids, byte_classes, len(_BYTE_KINDS) + 1),
        np.log1p(word_counts),
        np.log1p(average_by_passage(words.ends - words.starts)),
        average_by_passage((hashes == np.roll(hashes, 1)) & (positions > 0)),
        average_by_passage(_is_duplicate_in_scope(hashes, passage_ids)),
        average_by_passage(is_repeated_trigram),
        compute_frequencies(
            passage_ids, (hashes % _NUM_WORD_BUCKETS).astype(int), _NUM_WORD_BUCKETS
        ),
    ]
    return np.column_stack(columns).astype(np.float32), sizes


def _is_duplicate_in_scope(hashes: np.ndarray, scope: np.ndarray) -> np.ndarray:
    """Return whether each hash has occurred earlier in the same scope."""
    codes = (
        pa.array(hashes + mix64(scope.astype(np.uint64)))
        .dictionary_encode()
        .indices.to_numpy()
    )
    return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0


def _fit_scaling(bags: list[np.ndarray]) -> Parameters:
    """Fit standardization parameters for the statistical features.

    Word bucket frequencies are left unscaled, so they need more evidence to affect the score.
    """
    mean = np.zeros(NUM_FEATURES)
    std = np.ones(NUM_FEATURES)
    if bags:
        statistics = np.concatenate([bag[:, :_NUM_STATISTICS] for bag in bags])
        mean[:_NUM_STATISTICS] = statistics.mean(axis=0, dtype=float)
        std[:_NUM_STATISTICS] = np.maximum(statistics.std(axis=0, dtype=float), 0.05)
    return {"centre": mean, "spread": std}


def _apply_scaling(passages: np.ndarray, scaling: Parameters) -> np.ndarray:
    return (passages - scaling["centre"]) / scaling["spread"]


def _encode(texts: list[bytes]) -> dict[str, pa.Array]:
    passages, sizes = extract_passage_features(texts)
    return {"features": _to_list_array(passages.ravel(), sizes * NUM_FEATURES)}


def _score(model: Parameters, texts: list[bytes]) -> dict[str, Any]:
    passages, sizes = extract_passage_features(texts)
    activations = forward(model, _apply_scaling(passages, model), sizes)
    return {
        "score": activations.scores,
        "attention": _to_list_array(activations.attention, sizes),
    }


def _to_list_array(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes)), values)
