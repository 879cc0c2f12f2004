"""Shared utilities for the neural text classifiers: sampling, optimisation and persistence."""

import io
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, xxhash64

from barsmith.llm.frames import CHUNK_BYTES, iter_chunks
from barsmith.operators.skew import materialize_join_side
from barsmith.session import materialize
from barsmith.sources import files

Weights = dict[str, np.ndarray]

MOMENTUM, VARIANCE_MOMENTUM, EPSILON = 0.9, 0.999, 1e-8


class SampleLimits(NamedTuple):
    """Maximum document count and total text size, in bytes, of a training sample."""

    documents: int = 8_000
    text_bytes: int = 24 * 2**20


def clean_labels(labels: DataFrame) -> DataFrame:
    """Return one ``label`` per ``doc_id``, ignoring non-binary values. Conflicts resolve to 1."""
    valid_labels = labels.where(col("doc_id").isNotNull() & col("label").isin(0, 1))
    return valid_labels.groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))


def sample_training_chunks(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits
) -> list[pa.RecordBatch]:
    """Sample untruncated texts and their labels by id hash until either limit is reached.

    The sample and its order are independent of input partitioning.
    """
    sampled_labels = (
        clean_labels(labels)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(limits.documents)
    )
    text_size = octet_length("text")
    sample = materialize(
        docs.select("doc_id", "text")
        .where(text_size <= limits.text_bytes)
        .join(materialize_join_side(sampled_labels).hinted, "doc_id")
        .select(xxhash64("doc_id", "text").alias("draw"), "text", "label")
        .distinct()
    )
    sizes = (
        sample.select("draw", text_size.alias("size"))
        .orderBy("draw")
        .limit(limits.documents)
    )
    hashes, sizes = (column.to_numpy() for column in sizes.toArrow().columns)
    selected_hashes = hashes[np.cumsum(sizes) <= limits.text_bytes]
    if not len(selected_hashes):
        return []
    table = (
        sample.where(col("draw") <= int(selected_hashes[-1])).toArrow().sort_by("draw")
    )
    return list(iter_chunks(table.combine_chunks().to_batches()[0], CHUNK_BYTES))


def minibatches(
    n_examples: int, batch_size: int, steps: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield a random batch of example indices per step, or nothing if there are no examples."""
    for _ in range(steps if n_examples else 0):
        yield rng.choice(n_examples, min(batch_size, n_examples), replace=False)


def adam(
    weights: Weights, learning_rate: float, weight_decay: float
) -> Callable[[Weights], None]:
    """Return an AdamW step function that takes gradients and updates ``weights`` in place."""
    first_moments = {name: np.zeros_like(value) for name, value in weights.items()}
    second_moments = {name: np.zeros_like(value) for name, value in weights.items()}
    steps = 0

    def step(gradients: Weights) -> None:
        nonlocal steps
        steps += 1
        for name, gradient in gradients.items():
            first_moments[name] += (1 - MOMENTUM) * (gradient - first_moments[name])
            second_moments[name] += (1 - VARIANCE_MOMENTUM) * (
                gradient**2 - second_moments[name]
            )
            denominator = (
                np.sqrt(second_moments[name] / (1 - VARIANCE_MOMENTUM**steps)) + EPSILON
            )
            update = first_moments[name] / (1 - MOMENTUM**steps) / denominator
            weights[name] -= learning_rate * (update + weight_decay * weights[name])

    return step


def save_arrays(spark: SparkSession, location: str, **arrays: np.ndarray) -> None:
    buffer = io.BytesIO()
    np.savez_compressed(buffer, **arrays)
    files.write_bytes(spark, location, buffer.getvalue())


def load_arrays(spark: SparkSession, location: str) -> Weights:
    return dict(
        np.load(
            io.BytesIO(files.read_bytes(spark, files.require_exists(spark, location)))
        )
    )


def init_layer_weights(
    rng: np.random.Generator, n_inputs: int, n_outputs: int
) -> np.ndarray:
    return rng.normal(0, n_inputs**-0.5, (n_inputs, n_outputs)).astype(np.float32)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
