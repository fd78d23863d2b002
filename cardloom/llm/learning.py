"""Shared text classifier utilities: sampling, holdout split, optimizer and model persistence."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom import filesystem
from cardloom.llm import documents
from cardloom.workspace import materialize_as_parquet

Parameters = dict[str, np.ndarray]


@dataclass(frozen=True)
class SampleLimits:
    """Size limits for the training sample. Scoring always covers every document."""

    documents: int = 20_000
    text_bytes: int = 24 << 20


def is_held_out(folds: int = 5) -> Column:
    """Return whether `doc_id` hashes to the one fold out of `folds` reserved for evaluation."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == 0


def collect_encoded_sample(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits,
    encode: documents.TextBatchFunction,
    result_schema: str,
) -> pa.Table:
    """Encode a sample of untruncated texts on the executors and collect it with its labels.

    `labels` has `doc_id` and `label`; rows whose label is not 0 or 1 are ignored. Identical texts
    are deduplicated, and conflicting labels are averaged. The sample is selected and ordered by
    hash, so it does not depend on the partitioning.
    """
    label = F.col("label").cast("double")
    sampled_labels = (
        labels.filter(label.isin(0, 1))
        .groupBy(documents.doc_id())
        .agg(F.avg(label).alias("label"))
        .join(docs.select(documents.doc_id()), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limits.documents)
    )
    texts = (
        docs.select(documents.doc_id(), documents.text())
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("text")
        .agg(F.avg("label").alias("label"))
        .withColumns({"place": F.xxhash64("text"), "bytes": F.octet_length("text")})
        .filter(F.col("bytes") <= limits.text_bytes)
    )
    texts = materialize_as_parquet(texts, "training-sample")
    sizes = (
        texts.select("place", "bytes")
        .orderBy("place")
        .limit(limits.documents)
        .toArrow()
    )
    num_rows = np.searchsorted(
        np.cumsum(sizes["bytes"].to_numpy()), limits.text_bytes, "right"
    )
    max_hash = sizes["place"][int(num_rows) - 1].as_py() if num_rows else None
    sample = texts.filter(F.col("place") <= F.lit(max_hash)).drop("bytes")
    return documents.map_texts(sample, encode, result_schema).toArrow().sort_by("place")


def save_model(spark: SparkSession, model: Parameters, path: str) -> None:
    """Write a fitted model to a new JSON file, so that later runs can score without labels."""
    arrays = {
        name: {
            "type": array.dtype.name,
            "shape": array.shape,
            "values": array.ravel().tolist(),
        }
        for name, array in model.items()
    }
    filesystem.write_json(spark, path, arrays)


def load_model(spark: SparkSession, path: str) -> Parameters:
    """Load a model written by `save_model`. The round trip is lossless."""
    return {
        name: np.array(array["values"], array["type"]).reshape(array["shape"])
        for name, array in filesystem.read_json(spark, path).items()
    }


def shuffled_batches(
    size: int, batch_size: int, steps: int, seed: int
) -> Iterator[np.ndarray]:
    """Yield `steps` mini-batches of indices in `range(size)`, reshuffling after each epoch."""
    rng = np.random.default_rng(seed)
    batches = []
    for _ in range(steps if size else 0):
        batches = batches or np.array_split(
            rng.permutation(size), -(-size // batch_size)
        )
        yield batches.pop()


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


class Adam:
    """Adam optimizer (Kingma and Ba) with linear learning rate decay to zero over `steps` steps."""

    MOMENTUM, MEMORY, EPSILON = 0.9, 0.999, 1e-8

    def __init__(self, parameters: Parameters, rate: float, steps: int):
        self.parameters = parameters
        self.rate = rate
        self.steps = steps
        self.taken = 0
        self.means = {
            name: np.zeros_like(values) for name, values in parameters.items()
        }
        self.squares = {
            name: np.zeros_like(values) for name, values in parameters.items()
        }

    def step(self, gradients: Mapping[str, np.ndarray]) -> None:
        """Run one optimization step, updating the parameters in place."""
        learning_rate = self.rate * (1 - self.taken / self.steps)
        self.taken += 1
        for name, gradient in gradients.items():
            self.means[name] += (1 - self.MOMENTUM) * (gradient - self.means[name])
            self.squares[name] += (1 - self.MEMORY) * (
                gradient * gradient - self.squares[name]
            )
            mean = self.means[name] / (1 - self.MOMENTUM**self.taken)
            rms = np.sqrt(self.squares[name] / (1 - self.MEMORY**self.taken))
            self.parameters[name] -= learning_rate * mean / (rms + self.EPSILON)
