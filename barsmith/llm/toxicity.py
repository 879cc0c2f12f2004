"""A convolutional toxicity classifier (Kim, EMNLP 2014) with thresholds calibrated by language.

Each word embedding is the sum of several rows of a hashed embedding table. Multiple hashes of the
full word keep words distinguishable after a single collision, and hashes of its stems let inflected
forms share parameters. The embeddings pass through convolution filters of several widths, global
max pooling and a logistic output layer.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    floor,
    lead,
    least,
    lit,
    struct,
)

from barsmith.llm import arrays, learning
from barsmith.llm.frames import annotate, pack_rows, unpack_rows
from barsmith.llm.learning import SampleLimits, Weights, sigmoid
from barsmith.llm.words import NOT_ALPHANUMERIC, split_words
from barsmith.operators.skew import lookup_join

TABLE_ROWS, EMBEDDING_SIZE = 2**20, 8
WORD_HASHES, STEM_BYTES = 3, (4, 6)
PADDING = 0
WIDTHS, FILTERS_PER_WIDTH = (1, 2, 3, 5), 8
REACH = max(WIDTHS)
N_FILTERS = len(WIDTHS) * FILTERS_PER_WIDTH
POSITIONS_PER_STEP = 8192

STEPS, BATCH_SIZE = 500, 48
LEARNING_RATE = 0.01
EMBEDDING_RATE = 0.05
WEIGHT_DECAY = 0.01
# Log-likelihood ratios that map to confidence 0 and 1 that an embedding row indicates toxicity.
CHANCE_EVIDENCE, FULL_EVIDENCE = 6, 18

SCORE_BINS = 1000
DEFAULT_THRESHOLD = 0.7

# Filters are stored at the maximum width; the mask zeroes weights beyond each filter's own width.
_FILTER_MASK = np.less.outer(
    np.arange(REACH).repeat(EMBEDDING_SIZE), np.repeat(WIDTHS, FILTERS_PER_WIDTH)
)


class Sequences(NamedTuple):
    """Right-padded texts flattened into ``tokens``, with the embedding ``rows`` of each token."""

    tokens: np.ndarray
    bounds: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Sequences":
        words = split_words(texts, NOT_ALPHANUMERIC)
        keys = [words.vocabulary_hashes()] * WORD_HASHES + [
            *map(words.stems, STEM_BYTES)
        ]
        hashes = [
            arrays.mix64(arrays.mix64(key) + np.uint64(i)) >> 32
            for i, key in enumerate(keys)
        ]
        rows = (np.column_stack(hashes) % (TABLE_ROWS - 1) + 1).astype(np.int32)
        return cls(
            np.insert(words.ids + 1, words.bounds[1:].repeat(REACH), PADDING),
            arrays.sizes_to_offsets(words.counts + REACH),
            np.insert(rows, 0, PADDING, axis=0),
        )

    @classmethod
    def concatenated(cls, chunks: Sequence["Sequences"]) -> "Sequences":
        offsets = arrays.sizes_to_offsets(
            [len(chunk.rows) for chunk in chunks]
        ).tolist()
        return cls(
            np.concatenate(
                [chunk.tokens + offset for chunk, offset in zip(chunks, offsets)]
            ),
            arrays.sizes_to_offsets(
                np.concatenate([np.diff(chunk.bounds) for chunk in chunks])
            ),
            np.concatenate([chunk.rows for chunk in chunks]),
        )

    def take(self, indices: np.ndarray) -> "Sequences":
        lengths = self.bounds[indices + 1] - self.bounds[indices]
        rows = self.rows[
            self.tokens[arrays.concat_ranges(self.bounds[indices], lengths)]
        ]
        return Sequences(np.arange(len(rows)), arrays.sizes_to_offsets(lengths), rows)


class _ForwardCache(NamedTuple):
    """Max-pooled activations and argmax positions per text and filter, and the score per text."""

    pooled: np.ndarray
    peaks: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """The embedding table (32 MB regardless of corpus size) and the filter and head weights."""

    table: np.ndarray
    weights: Weights

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        limits: SampleLimits = SampleLimits(),
        seed: int = 0,
    ) -> "ToxicityModel":
        """Train on a sample bounded by ``limits``, using ``labels`` (``doc_id``, ``label``).

        Rows with a null text, id or label are ignored, and duplicate rows count once. If there is
        no labeled text, the model scores every input 0.5.
        """
        rng = np.random.default_rng(seed)
        model = cls.untrained(rng)
        chunks = learning.sample_training_chunks(docs, labels, limits)
        if chunks:
            sequences = Sequences.concatenated(
                [Sequences.of(chunk["text"]) for chunk in chunks]
            )
            model.train(
                sequences, np.concatenate([chunk["label"] for chunk in chunks]), rng
            )
        return model

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "ToxicityModel":
        filters = (
            learning.init_layer_weights(rng, REACH * EMBEDDING_SIZE, N_FILTERS)
            * _FILTER_MASK
        )
        weights = {
            "filters": filters,
            "filter_bias": np.zeros(N_FILTERS, np.float32),
            "head": np.zeros(N_FILTERS, np.float32),
            "head_bias": np.zeros(1, np.float32),
        }
        return cls(np.zeros((TABLE_ROWS, EMBEDDING_SIZE), np.float32), weights)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        params = learning.load_arrays(spark, path)
        return cls(params.pop("table"), params)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single ``.npz`` file."""
        learning.save_arrays(spark, path, table=self.table, **self.weights)

    def train(
        self, sequences: Sequences, targets: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Train the filters and head with Adam, and the embeddings with plain SGD.

        SGD keeps the updates to rare words small. Max pooling backpropagates only to the argmax
        window, which rarely contains the toxic word under random initialization. One embedding
        dimension is therefore initialized with count-based toxicity association scores.
        """
        self.table[:, 0] = _toxicity_association_scores(sequences, targets)
        self.weights["head_bias"][:] = np.log(
            (targets.sum() + 1) / ((1 - targets).sum() + 1)
        )
        adam_step = learning.adam(self.weights, LEARNING_RATE, WEIGHT_DECAY)
        for batch in learning.minibatches(len(targets), BATCH_SIZE, STEPS, rng):
            d_weights, rows, d_rows = self.gradients(
                sequences.take(batch), targets[batch]
            )
            adam_step(d_weights)
            np.subtract.at(self.table, rows, EMBEDDING_RATE * d_rows)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` column with the predicted probability of label 1.

        The text is the only input and is never truncated. Null texts and texts with no words are
        scored as padding only. Rows are scored independently.
        """
        model = docs.sparkSession.sparkContext.broadcast(self)
        return annotate(
            docs,
            lambda texts: [model.value.forward(Sequences.of(texts)).scores],
            "score double",
        )

    def forward(self, sequences: Sequences) -> _ForwardCache:
        w = self.weights
        n_texts = len(sequences.bounds) - 1
        embeddings = self._embed(sequences.rows).take(sequences.tokens, axis=0)
        windows = np.lib.stride_tricks.sliding_window_view(
            embeddings.ravel(), len(w["filters"])
        )
        windows = windows[::EMBEDDING_SIZE]
        maxima = np.full((n_texts, N_FILTERS), -np.inf, embeddings.dtype)
        argmax = np.zeros((n_texts, N_FILTERS), np.int64)
        for i, stop in enumerate(sequences.bounds[1:] - REACH + 1):
            for start in range(sequences.bounds[i], stop, POSITIONS_PER_STEP):
                chunk = windows[start : min(start + POSITIONS_PER_STEP, stop)].copy()
                responses = w["filters"].T @ chunk.T
                chunk_max = responses.max(axis=1)
                np.copyto(
                    argmax[i],
                    start + responses.argmax(axis=1),
                    where=chunk_max > maxima[i],
                )
                np.maximum(maxima[i], chunk_max, out=maxima[i])
        pooled = np.maximum(maxima + w["filter_bias"], 0)
        logits = pooled @ w["head"] + w["head_bias"]
        return _ForwardCache(pooled, argmax, sigmoid(logits.astype(np.float64)))

    def gradients(
        self, sequences: Sequences, targets: np.ndarray
    ) -> tuple[Weights, np.ndarray, np.ndarray]:
        """Compute the gradients of the mean cross-entropy loss.

        Returns the weight gradients, the affected embedding row indices (which may repeat) and
        the gradients for those rows.
        """
        w = self.weights
        pooled, argmax, scores = self.forward(sequences)
        d_logit = ((scores - targets) / len(targets)).astype(pooled.dtype)
        d_pooled = np.outer(d_logit, w["head"]) * (pooled > 0)
        rows = sequences.rows[
            sequences.tokens[(argmax[..., None] + np.arange(REACH)).ravel()]
        ]
        max_windows = self._embed(rows).reshape(*argmax.shape, -1)
        d_words = (d_pooled[..., None] * w["filters"].T).reshape(-1, EMBEDDING_SIZE)
        d_weights = {
            "filters": np.einsum("tf,tfi->if", d_pooled, max_windows) * _FILTER_MASK,
            "filter_bias": d_pooled.sum(0),
            "head": d_logit @ pooled,
            "head_bias": d_logit.sum(keepdims=True),
        }
        has_grad = (rows[:, 0] != PADDING) & d_words.any(axis=1)
        return (
            d_weights,
            rows[has_grad].ravel(),
            d_words[has_grad].repeat(rows.shape[1], axis=0),
        )

    def _embed(self, rows: np.ndarray) -> np.ndarray:
        return sum(self.table.take(indices, axis=0) for indices in rows.T)


def fit_language_thresholds(
    scored_df: DataFrame, labels: DataFrame, min_rows_per_class: int = 5
) -> DataFrame:
    """Return the ``threshold`` for each ``lang`` that maximizes F1 over all its labeled rows.

    Thresholds are multiples of ``1 / SCORE_BINS``, placed midway across the score gap between the
    predicted classes. Ties go to the highest threshold. Null languages and languages with fewer
    than ``min_rows_per_class`` rows of either label are omitted.
    """
    score_bin = least(floor(col("score") * SCORE_BINS), lit(SCORE_BINS - 1))
    histogram = (
        scored_df.select("doc_id", "lang", score_bin.alias("bin"))
        .where(col("lang").isNotNull())
        .join(learning.clean_labels(labels), "doc_id")
        .groupBy("lang", "bin")
        .agg(count("*").alias("n_rows"), F.sum("label").alias("n_toxic"))
    )
    by_lang = Window.partitionBy("lang")
    by_bin_desc = by_lang.orderBy(desc("bin"))
    n_rows = F.sum("n_rows")
    n_toxic = F.sum("n_toxic")
    f1 = (
        2
        * n_toxic.over(by_bin_desc)
        / (n_rows.over(by_bin_desc) + n_toxic.over(by_lang))
    )
    midpoint = ceil((col("bin") + lead("bin", default=-1).over(by_bin_desc) + 1) / 2)
    minority_count = least(
        n_toxic.over(by_lang), n_rows.over(by_lang) - n_toxic.over(by_lang)
    )
    return (
        histogram.select(
            "lang",
            struct(f1.alias("f1"), (midpoint / SCORE_BINS).alias("threshold")).alias(
                "choice"
            ),
            minority_count.alias("smaller_class"),
        )
        .where(col("smaller_class") >= min_rows_per_class)
        .groupBy("lang")
        .agg(F.max("choice")["threshold"].alias("threshold"))
    )


def flag_by_language(
    scored_df: DataFrame, thresholds: DataFrame, default: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add the per-language ``threshold`` (falling back to ``default``) and ``flagged`` columns."""
    threshold = coalesce("threshold", lit(default))
    joined_df = lookup_join(pack_rows(scored_df, "lang"), thresholds, ["lang"])
    return unpack_rows(
        joined_df, threshold=threshold, flagged=col("row.score") >= threshold
    )


def _toxicity_association_scores(
    sequences: Sequences, targets: np.ndarray
) -> np.ndarray:
    """Score each embedding row's association with toxic texts from 0 to 1, using a G-test."""
    counts = np.zeros((2, TABLE_ROWS), np.float32)
    for i, label in enumerate(targets):
        counts[label, sequences.take(np.array([i])).rows] += 1
    prior = np.bincount(targets, minlength=2).astype(np.float32) / len(targets)
    expected = np.outer(prior, counts.sum(0))
    lift = np.divide(counts, expected, out=np.ones_like(counts), where=counts > 0)
    log_ratio = (counts * np.log(lift)).sum(0)
    confidence = np.clip(
        (log_ratio - CHANCE_EVIDENCE) / (FULL_EVIDENCE - CHANCE_EVIDENCE), 0, 1
    )
    return (
        confidence
        * np.maximum(counts[1] - expected[1], 0)
        / np.maximum(expected[0], 1e-9)
    )
