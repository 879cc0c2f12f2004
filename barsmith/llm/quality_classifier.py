"""A quality classifier by gated-attention multiple-instance learning (Ilse et al., ICML 2018).

A document is a bag of passages, and only the bag has a label. Every passage is encoded, attention
decides how much each one matters, and a logistic head scores their weighted mean. One spoiled
passage can thus decide about a long text, where an average over the text would drown it.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from barsmith.llm import arrays, learning
from barsmith.llm.frames import annotate
from barsmith.llm.learning import SampleLimits, Weights, sigmoid
from barsmith.llm.words import split_words

PASSAGE_WORDS = 64
WORD_BUCKETS = 64
BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
    *string.punctuation,
)
N_SHAPE_FEATURES = 5
N_FEATURES = len(BYTE_CLASSES) + 1 + WORD_BUCKETS + N_SHAPE_FEATURES
# Prevents standardisation from amplifying features with near-zero variance in the training data.
MIN_FEATURE_SCALE = 0.1

ENCODING_SIZE, ATTENTION_SIZE = 32, 16
STEPS = 1200
BATCH_SIZE = 64
LEARNING_RATE = 0.003
WEIGHT_DECAY = 0.1


class Bags(NamedTuple):
    """Passage feature matrix with per-document row offsets. No bag is empty."""

    features: np.ndarray
    bounds: np.ndarray

    def take(self, doc_indices: np.ndarray) -> "Bags":
        sizes = self.bounds[doc_indices + 1] - self.bounds[doc_indices]
        passage_indices = arrays.concat_ranges(self.bounds[doc_indices], sizes)
        return Bags(self.features[passage_indices], arrays.sizes_to_offsets(sizes))


class _ForwardCache(NamedTuple):
    """Forward-pass activations cached for backpropagation."""

    inputs: np.ndarray
    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """Feature scaling parameters and the encoder, attention and head weights (about 20 kB)."""

    center: np.ndarray
    spread: np.ndarray
    weights: Weights

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        limits: SampleLimits = SampleLimits(),
        seed: int = 0,
    ) -> "QualityModel":
        """Train on a sample bounded by ``limits``, using ``labels`` (``doc_id``, ``label``).

        Rows with a null text, id or label are ignored, and duplicate rows count once. If there are
        no labelled texts, the model scores every document 0.5.
        """
        chunks = learning.sample_training_chunks(docs, labels, limits)
        bags = [extract_passage_features(chunk["text"]) for chunk in chunks] or [
            extract_passage_features(pa.array([""]))
        ]
        sizes = np.concatenate([np.diff(chunk.bounds) for chunk in bags])
        bags = Bags(
            np.concatenate([chunk.features for chunk in bags]),
            arrays.sizes_to_offsets(sizes),
        )
        targets = np.array(
            [label for chunk in chunks for label in chunk["label"].to_pylist()]
        )

        rng = np.random.default_rng(seed)
        model = cls.untrained(bags.features, rng)
        step = learning.adam(model.weights, LEARNING_RATE, WEIGHT_DECAY)
        for batch in learning.minibatches(len(targets), BATCH_SIZE, STEPS, rng):
            step(model.gradients(bags.take(batch), targets[batch]))
        return model

    @classmethod
    def untrained(
        cls, features: np.ndarray, rng: np.random.Generator
    ) -> "QualityModel":
        weights = {
            "encoder": learning.init_layer_weights(rng, N_FEATURES, ENCODING_SIZE),
            "encoder_bias": np.zeros(ENCODING_SIZE, np.float32),
            "content": learning.init_layer_weights(rng, ENCODING_SIZE, ATTENTION_SIZE),
            "gate": learning.init_layer_weights(rng, ENCODING_SIZE, ATTENTION_SIZE),
            "attention": np.zeros(ATTENTION_SIZE, np.float32),
            "head": np.zeros(ENCODING_SIZE, np.float32),
            "head_bias": np.zeros(1, np.float32),
        }
        return cls(
            features.mean(0), np.maximum(features.std(0), MIN_FEATURE_SCALE), weights
        )

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "QualityModel":
        params = learning.load_arrays(spark, location)
        return cls(params.pop("center"), params.pop("spread"), params)

    def save(self, spark: SparkSession, location: str) -> None:
        """Save the model as a single ``.npz`` file."""
        scaling = {"center": self.center, "spread": self.spread}
        learning.save_arrays(spark, location, **scaling, **self.weights)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score`` (the probability of label 1), ``n_passages`` and ``key_passage``.

        Each row is scored independently, using only its full text. A text that is null or has no
        words is treated as one empty passage. ``key_passage`` is the index of the passage with the
        highest attention weight; ties go to the first.
        """
        return annotate(
            docs, self._columns, "score double, n_passages int, key_passage int"
        )

    def forward(self, bags: Bags) -> _ForwardCache:
        w = self.weights
        bag_starts = bags.bounds[:-1]
        bag_indices = arrays.offsets_to_row_indices(bags.bounds)
        inputs = (bags.features - self.center) / self.spread
        encoded = np.tanh(inputs @ w["encoder"] + w["encoder_bias"])
        content = np.tanh(encoded @ w["content"])
        gate = sigmoid(encoded @ w["gate"])
        attention_logits = (content * gate) @ w["attention"]
        attention = np.exp(
            attention_logits
            - np.maximum.reduceat(attention_logits, bag_starts)[bag_indices]
        )
        attention /= np.add.reduceat(attention, bag_starts)[bag_indices]
        pooled = np.add.reduceat(attention[:, None] * encoded, bag_starts)
        scores = sigmoid((pooled @ w["head"] + w["head_bias"]).astype(np.float64))
        return _ForwardCache(inputs, encoded, content, gate, attention, pooled, scores)

    def gradients(self, bags: Bags, targets: np.ndarray) -> Weights:
        """Compute the gradients of the mean cross-entropy loss with respect to the weights."""
        w = self.weights
        bag_indices = arrays.offsets_to_row_indices(bags.bounds)
        inputs, encoded, content, gate, attention, pooled, scores = self.forward(bags)
        d_logit = ((scores - targets) / len(targets)).astype(pooled.dtype)
        weighted_d_logit = d_logit[bag_indices] * attention
        d_attention_logits = weighted_d_logit * (
            (encoded - pooled[bag_indices]) @ w["head"]
        )
        d_gated = np.outer(d_attention_logits, w["attention"])
        d_content = d_gated * gate * (1 - content**2)
        d_gate = d_gated * content * gate * (1 - gate)
        d_encoded = (
            np.outer(weighted_d_logit, w["head"])
            + d_content @ w["content"].T
            + d_gate @ w["gate"].T
        )
        d_encoded *= 1 - encoded**2
        return {
            "encoder": inputs.T @ d_encoded,
            "encoder_bias": d_encoded.sum(0),
            "content": encoded.T @ d_content,
            "gate": encoded.T @ d_gate,
            "attention": d_attention_logits @ (content * gate),
            "head": d_logit @ pooled,
            "head_bias": d_logit.sum(keepdims=True),
        }

    def _columns(self, texts: pa.Array) -> Sequence:
        bags = extract_passage_features(texts)
        result = self.forward(bags)
        bag_starts = bags.bounds[:-1]
        attention_order = np.lexsort(
            (-result.attention, arrays.offsets_to_row_indices(bags.bounds))
        )
        return [
            result.scores,
            np.diff(bags.bounds),
            attention_order[bag_starts] - bag_starts,
        ]


def extract_passage_features(texts: pa.Array) -> Bags:
    """Split each text evenly into passages of at most ``PASSAGE_WORDS`` words and extract features.

    The features are character class frequencies, a hashed bag of words, and length and repetition
    statistics for each passage.
    """
    words = split_words(texts)
    n_passages = np.maximum(-(-words.counts // PASSAGE_WORDS), 1)
    bag_offsets = arrays.sizes_to_offsets(n_passages)
    text_indices = arrays.offsets_to_row_indices(bag_offsets)
    position_in_bag = np.arange(bag_offsets[-1]) - bag_offsets[text_indices]
    word_starts = (
        words.bounds[text_indices]
        + position_in_bag * words.counts[text_indices] // n_passages[text_indices]
    )
    word_offsets = np.append(word_starts, len(words.ids))

    data, text_offsets = arrays.flatten_bytes(texts)
    byte_starts = text_offsets[text_indices]
    byte_starts[position_in_bag > 0] += words.starts[word_starts[position_in_bag > 0]]
    byte_offsets = np.append(byte_starts, len(data))

    word_hashes = words.hashes()
    passage_indices = arrays.offsets_to_row_indices(word_offsets)
    n_words = np.diff(word_offsets)
    has_next_word = ~np.append(arrays.change_mask(passage_indices), True)[1:]
    bigram_hashes = arrays.mix64(word_hashes) + np.roll(word_hashes, -1) * has_next_word

    def compute_duplicate_ratio(
        values: np.ndarray, group_ids: np.ndarray
    ) -> np.ndarray:
        is_duplicate = _duplicate_mask(
            values + arrays.mix64(group_ids.astype(np.uint64))
        )
        return np.bincount(passage_indices, is_duplicate, len(n_words)) / np.maximum(
            n_words, 1
        )

    features = [
        _sqrt_frequencies(_BYTE_CLASS[data], byte_offsets, len(BYTE_CLASSES) + 1),
        _sqrt_frequencies(
            (word_hashes % WORD_BUCKETS).astype(np.int64), word_offsets, WORD_BUCKETS
        ),
        n_words / PASSAGE_WORDS,
        np.log1p(np.diff(byte_offsets) / np.maximum(n_words, 1)),
        compute_duplicate_ratio(word_hashes, passage_indices),
        compute_duplicate_ratio(bigram_hashes, passage_indices),
        compute_duplicate_ratio(bigram_hashes, text_indices[passage_indices]),
    ]
    return Bags(np.column_stack(features).astype(np.float32), bag_offsets)


def _sqrt_frequencies(
    categories: np.ndarray, offsets: np.ndarray, n_categories: int
) -> np.ndarray:
    """Return the square root of each category's relative frequency in each row."""
    sizes = np.diff(offsets)
    flat_indices = np.repeat(np.arange(len(sizes)) * n_categories, sizes) + categories
    counts = np.bincount(flat_indices, minlength=len(sizes) * n_categories).reshape(
        -1, n_categories
    )
    return np.sqrt(counts / np.maximum(sizes, 1)[:, None])


def _duplicate_mask(values: np.ndarray) -> np.ndarray:
    # Dictionary codes are assigned in order of first occurrence.
    codes = pa.array(values).dictionary_encode().indices.to_numpy()
    return ~arrays.change_mask(np.maximum.accumulate(codes))


_BYTE_CLASS = np.array(
    [
        next((i for i, chars in enumerate(BYTE_CLASSES, 1) if chr(code) in chars), 0)
        for code in range(256)
    ],
    np.uint8,
)
