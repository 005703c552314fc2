"""Language identification using multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of all labelled texts in one pass. Each task pre-aggregates its counts, so the shuffle
contains at most one row per task, language and bucket. The model is a matrix of log-probabilities whose size is
independent of the corpus size. It is broadcast, so scoring needs no shuffle.

An extra background class with a uniform n-gram distribution represents unknown languages. It is never predicted, but
it absorbs probability mass from texts that fit no trained language, such as those in another script.
"""

from __future__ import annotations

import sys
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from sparkrisk.llm.tasks import releasing_memory, broadcast_value
from sparkrisk.llm.texts import SparseRows, map_texts, named, to_utf8_bytes

UNDETERMINED = "und"

_MAX_MODEL_BYTES = 512 << 20
_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_BATCH_CHARS = 1 << 20

# Sentinel bucket that stores each language's text count alongside its n-gram counts.
_TEXT_COUNT_BUCKET = -1


class CharNgrams:
    """Hashed n-grams of 1 to ``max_order`` characters, lowercased, with runs of non-letters collapsed to one space."""

    def __init__(self, max_order: int, bits: int):
        self._max_order = max_order
        self._shift = np.uint32(32 - bits)
        codepoints = np.arange(sys.maxunicode + 1, dtype=np.uint32)
        self._letter_or_space = np.where(
            np.strings.isalpha(codepoints.view("U1")), codepoints, _SPACE
        )

    def count(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the text's n-gram hash buckets and their counts, or empty arrays if it has no letters."""
        padded = f" {text.decode(errors='replace').lower()} "
        codepoints = self._letter_or_space[
            np.frombuffer(padded.encode("utf-32-le"), np.uint32)
        ]
        is_letter = codepoints != _SPACE
        if not is_letter.any():
            return np.empty(0, np.uint32), np.empty(0, np.int64)
        codepoints = codepoints[
            np.concatenate([[True], is_letter[1:] | is_letter[:-1]])
        ]
        batch_counts = [
            self._count_from(codepoints[start:])
            for start in range(0, len(codepoints), _BATCH_CHARS)
        ]
        buckets, counts = zip(*batch_counts)
        return np.concatenate(buckets), np.concatenate(counts)

    def _count_from(self, codepoints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count the n-grams that start within the first ``_BATCH_CHARS`` characters."""
        hashes = np.zeros(min(len(codepoints), _BATCH_CHARS), np.uint32)
        buckets = []
        for offset in range(self._max_order):
            last_chars = codepoints[offset : offset + _BATCH_CHARS]
            hashes = (hashes[: len(last_chars)] ^ last_chars) * _HASH_MULTIPLIER
            buckets.append(hashes >> self._shift)
        return np.unique(np.concatenate(buckets), return_counts=True)


@dataclass(frozen=True)
class LanguageModel:
    """Log priors and per-bucket log-probabilities for each language. The last class represents unknown languages."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    max_order: int
    bits: int


def train_language_model(
    documents: DataFrame,
    text_column: str = "text",
    label_column: str = "lang",
    max_order: int = 3,
    bits: int = 18,
    smoothing: float = 0.1,
) -> LanguageModel:
    """Train on the full text of every labelled document that contains a letter. Rows are not deduplicated.

    The model uses ``4 * 2**bits`` bytes per language. Raises ``ValueError`` if the total exceeds 512 MB, which can
    happen when the label column contains something other than languages.
    """
    labelled = documents.select(
        named(label_column).cast("string").alias("language"),
        to_utf8_bytes(text_column).alias("text"),
    )
    labelled = labelled.where("language IS NOT NULL")
    n_languages = labelled.select("language").distinct().count()
    if n_languages * 4 << bits > _MAX_MODEL_BYTES:
        raise ValueError(
            f"A model of {n_languages} languages is too large to broadcast with bits={bits}"
        )

    @releasing_memory
    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        ngrams = CharNgrams(max_order, bits)
        n_texts = Counter()
        totals = defaultdict(lambda: np.zeros(1 << bits, np.int64))
        for batch in batches:
            for language, text in zip(
                batch["language"].to_pylist(), batch["text"].to_pylist()
            ):
                buckets, counts = ngrams.count(text)
                if len(buckets):
                    np.add.at(totals[language], buckets, counts)
                    n_texts[language] += 1
        for language, total in totals.items():
            nonzero = np.flatnonzero(total)
            buckets = np.append(nonzero, _TEXT_COUNT_BUCKET)
            counts = np.append(total[nonzero], n_texts[language])
            yield pa.record_batch(
                {
                    "language": pa.repeat(language, len(buckets)),
                    "bucket": buckets,
                    "n": counts,
                }
            )

    partial_counts = labelled.mapInArrow(
        count_partition_ngrams, "language string, bucket long, n long"
    )
    counts = (
        partial_counts.groupBy("language", "bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    return _model_from_counts(counts, max_order, bits, smoothing)


def identify_language(
    documents: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full text, and its posterior probability ``lang_score``.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has no languages.
    A text in an unknown script gets a trained language with a score near 0. Ties are broken alphabetically by
    language. Existing columns with these two names are overwritten.
    """
    prediction = _predict_language(documents, model, text_column)
    return documents.withColumns(
        {"lang_pred": prediction["language"], "lang_score": prediction["score"]}
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    languages: list[str] | None = None,
    min_score: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` (default: any trained language) with at least ``min_score``."""
    prediction = _predict_language(documents, model, text_column)
    allowed = (
        [language for language in model.languages if language != UNDETERMINED]
        if languages is None
        else languages
    )
    return documents.where(
        prediction["language"].isin(allowed) & (prediction["score"] >= min_score)
    )


def _model_from_counts(
    counts: pa.Table, max_order: int, bits: int, smoothing: float
) -> LanguageModel:
    languages = sorted(counts["language"].unique().to_pylist())
    language_indices = pc.index_in(
        counts["language"], pa.array(languages, counts["language"].type)
    ).to_numpy()
    count_matrix = np.zeros((len(languages), (1 << bits) + 1))
    count_matrix[language_indices, counts["bucket"].to_numpy()] = counts["n"].to_numpy()
    n_texts = count_matrix[:, _TEXT_COUNT_BUCKET]
    n_ngrams = count_matrix[:, :_TEXT_COUNT_BUCKET]

    # Smoothing a bucket never observed in training would favour the language with the least text. Instead, all
    # languages use the bucket's smoothed probability in the language with the most text.
    is_observed = n_ngrams.any(axis=0)
    totals = n_ngrams.sum(axis=1, keepdims=True) + smoothing * is_observed.sum()
    log_probabilities = np.full(
        (len(languages) + 1, 1 << bits), -bits * np.log(2), np.float32
    )
    log_probabilities[:-1] = np.log(smoothing / totals.max(initial=1))
    log_probabilities[:-1, is_observed] = np.log(
        (n_ngrams[:, is_observed] + smoothing) / totals
    )
    log_priors = np.log(np.append(n_texts, 1) / (n_texts.sum() + 1))
    return LanguageModel(
        tuple(languages), log_priors, log_probabilities, max_order, bits
    )


def _predict_language(
    documents: DataFrame, model: LanguageModel, text_column: str
) -> Column:
    if not model.languages:
        return struct(lit(UNDETERMINED).alias("language"), lit(0.0).alias("score"))
    labels = pa.array([*model.languages, UNDETERMINED])
    log_priors = model.log_priors
    model_broadcast = broadcast_value(
        documents.sparkSession,
        (CharNgrams(model.max_order, model.bits), model.log_probabilities),
    )

    def predict(texts: list[bytes]) -> pa.Array:
        ngrams, log_probabilities = model_broadcast()
        counts = SparseRows.of(map(ngrams.count, texts))
        log_joint = (
            np.column_stack([counts.dot(row) for row in log_probabilities]) + log_priors
        )
        odds = np.exp(log_joint - log_joint.max(axis=1, keepdims=True))
        posterior = odds[:, :-1].max(axis=1) / odds.sum(axis=1)
        label_ids = np.where(
            counts.is_filled, log_joint[:, :-1].argmax(axis=1), len(labels) - 1
        )
        return pa.StructArray.from_arrays(
            [labels.take(label_ids), posterior * counts.is_filled],
            ["language", "score"],
        )

    return map_texts(
        predict, to_utf8_bytes(text_column), "struct<language: string, score: double>"
    )
