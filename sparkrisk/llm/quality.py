"""A quality classifier: logistic regression on hashed word n-grams, trained by follow-the-regularised-leader.

Training uses FTRL-Proximal (McMahan et al., 2013). Its updates are sequential, so the examples are partitioned into
shards for parallelism. In each epoch every shard starts from the shared state, and Spark averages the per-shard
updates (iterative parameter mixing; McDonald et al., 2010). The weight vector has a fixed size and is broadcast.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from sparkrisk.llm.tasks import releasing_memory, broadcast_value
from sparkrisk.llm.texts import (
    SparseRows,
    to_list_array,
    hash_words,
    map_texts,
    named,
    to_utf8_bytes,
)
from sparkrisk.operators.rows import deduplicate_by_min
from sparkrisk.scratch import checkpoint

# A word is a run of letters and digits. Runs of punctuation also count, since they are a strong quality signal.
_WORD_PATTERN = re.compile(rb"[\w\x80-\xff]+|[^\w\s\x80-\xff]+")

# Consecutive repeats of a word get this sentinel hash, so the model learns repetition independently of the word.
_REPEAT_MARKER_HASH = np.uint64(0xD1770D1770D1770D)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Ftrl:
    """An FTRL-Proximal optimizer with per-feature learning rates ``alpha / (beta + sqrt(n))`` and L1/L2 penalties.

    Its state has two rows: ``z``, the adjusted sum of each feature's gradients, and ``n``, the sum of their squares.
    """

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.001

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the cumulative regularised loss; exactly 0 wherever ``|z| <= l1``."""
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )

    def learn(
        self, state: np.ndarray, indices: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Update the state in place with one example. Its feature indices must be unique."""
        z, n = state[0, indices], state[1, indices]
        weights = self.weights(z, n)
        gradient = (_logistic(weights @ values) - label) * values
        updated_n = n + gradient**2
        state[0, indices] = (
            z + gradient - (np.sqrt(updated_n) - np.sqrt(n)) / self.alpha * weights
        )
        state[1, indices] = updated_n


@dataclass(frozen=True)
class WordNgrams:
    """A feature extractor that hashes n-grams of 1 to ``max_order`` words into ``2**bits`` buckets."""

    max_order: int = 2
    bits: int = 18

    @property
    def n_features(self) -> int:
        """The number of hash buckets, plus one for the intercept at the last index."""
        return (1 << self.bits) + 1

    def count(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the text's distinct n-gram hash buckets and their counts."""
        word_hashes = hash_words(_WORD_PATTERN.findall(text))
        word_hashes[1:][word_hashes[1:] == word_hashes[:-1]] = _REPEAT_MARKER_HASH
        ngram_hashes = [word_hashes]
        for offset in range(1, self.max_order):
            ngram_hashes.append(
                ngram_hashes[-1][:-1] * _HASH_MULTIPLIER + word_hashes[offset:]
            )
        return np.unique(
            (np.concatenate(ngram_hashes) >> np.uint64(64 - self.bits)).astype(
                np.int32
            ),
            return_counts=True,
        )

    def vector(
        self, buckets: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return feature indices and values, using square roots of relative frequencies to normalise for text length."""
        return np.append(buckets, self.n_features - 1), np.append(
            np.sqrt(counts / counts.sum()), 1.0
        )


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression model: the feature extractor and one weight per feature."""

    ngrams: WordNgrams
    weights: np.ndarray


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    max_examples: int = 20_000,
    examples_per_shard: int = 4096,
    epochs: int = 4,
    ngrams: WordNgrams = WordNgrams(),
    optimizer: Ftrl = Ftrl(),
) -> QualityModel:
    """Train a binary classifier on the full texts of at most ``max_examples`` labelled documents.

    Sampling and ordering are based on id hashes, so the model doesn't depend on input partitioning. Null ids and
    labels other than 0 and 1 are ignored, and null texts are treated as empty. Examples are deduplicated by id,
    keeping the lowest label. With no examples, all weights are 0 and every text scores 0.5.
    """
    valid_labels = labels.select(
        named(id_column).alias("id"), named(label_column).cast("int").alias("label")
    )
    valid_labels = (
        valid_labels.where("id IS NOT NULL AND label IN (0, 1)")
        .groupBy("id")
        .agg(F.min("label").alias("label"))
    )
    texts = documents.select(
        named(id_column).alias("id"), to_utf8_bytes(text_column).alias("text")
    )
    matched_labels = valid_labels.join(texts.select("id").distinct(), "id").withColumn(
        "draw", xxhash64("id")
    )
    sample = checkpoint(matched_labels.orderBy("draw", "id").limit(max_examples))
    n_shards = math.ceil(sample.count() / examples_per_shard)

    state = np.zeros((2, ngrams.n_features))
    if n_shards:
        examples = deduplicate_by_min(
            _add_ngram_counts(texts.join(broadcast(sample), "id"), ngrams),
            ["id"],
            ["buckets"],
        )
        shard_id = pmod("draw", lit(n_shards)).cast("int")
        examples = checkpoint(
            examples.repartitionById(n_shards, shard_id).sortWithinPartitions("draw")
        )
        for _ in range(epochs):
            state = (
                state
                + _sum_shard_updates(examples, state, ngrams, optimizer) / n_shards
            )
    return QualityModel(ngrams, optimizer.weights(*state))


def score_quality(
    documents: DataFrame, model: QualityModel, text_column: str = "text"
) -> DataFrame:
    """Add or overwrite ``quality_score``, the predicted probability of label 1 for the full text.

    A null or empty text is scored by the intercept alone.
    """
    return documents.withColumn(
        "quality_score", _predict_quality(documents, model, text_column)
    )


def filter_by_quality(
    documents: DataFrame,
    model: QualityModel,
    min_score: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Keep rows whose text scores at least ``min_score``, without adding columns."""
    return documents.where(_predict_quality(documents, model, text_column) >= min_score)


def _add_ngram_counts(examples: DataFrame, ngrams: WordNgrams) -> DataFrame:
    def count_ngrams(texts: list[bytes]) -> pa.Array:
        columns = [
            to_list_array(rows, np.int32) for rows in zip(*map(ngrams.count, texts))
        ]
        return pa.StructArray.from_arrays(columns, ["buckets", "counts"])

    ngram_counts = map_texts(
        count_ngrams, col("text"), "struct<buckets: array<int>, counts: array<int>>"
    )
    return examples.withColumn("counted", ngram_counts).select(
        "id", "draw", "label", "counted.*"
    )


def _sum_shard_updates(
    examples: DataFrame, initial_state: np.ndarray, ngrams: WordNgrams, optimizer: Ftrl
) -> np.ndarray:
    """Train each shard for one epoch from ``initial_state`` and return the sum of the state deltas."""
    state_broadcast = broadcast_value(examples.sparkSession, initial_state)

    @releasing_memory
    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = state_broadcast().copy()
        for batch in batches:
            for buckets, counts, label in zip(
                batch["buckets"], batch["counts"], batch["label"].to_pylist()
            ):
                optimizer.learn(
                    state,
                    *ngrams.vector(buckets.values.to_numpy(), counts.values.to_numpy()),
                    label,
                )
        delta = state - state_broadcast()
        changed = np.flatnonzero(delta.any(axis=0))
        yield pa.record_batch(
            {"feature": changed, "z": delta[0, changed], "n": delta[1, changed]}
        )

    shard_deltas = examples.mapInArrow(train_shard, "feature long, z double, n double")
    summed = (
        shard_deltas.groupBy("feature")
        .agg(F.sum("z").alias("z"), F.sum("n").alias("n"))
        .toArrow()
    )
    total_delta = np.zeros_like(initial_state)
    total_delta[:, summed["feature"].to_numpy()] = (
        summed["z"].to_numpy(),
        summed["n"].to_numpy(),
    )
    return total_delta


def _predict_quality(
    documents: DataFrame, model: QualityModel, text_column: str
) -> Column:
    ngrams = model.ngrams
    weights_broadcast = broadcast_value(documents.sparkSession, model.weights)

    def score(texts: list[bytes]) -> pa.Array:
        features = SparseRows.of(ngrams.vector(*ngrams.count(text)) for text in texts)
        return pa.array(_logistic(features.dot(weights_broadcast())))

    return map_texts(score, to_utf8_bytes(text_column), "double")


def _logistic(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)
