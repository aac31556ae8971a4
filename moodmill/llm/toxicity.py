"""Toxicity classification using a CNN over hashed words, with per-language thresholds."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    floor,
    greatest,
    lead,
    least,
    lit,
    max_by,
    octet_length,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from moodmill.cluster import Lookup, checkpointed
from moodmill.config import SEED
from moodmill.llm.convolution import (
    ALL_ROWS,
    Adam,
    FilterBank,
    Gradient,
    max_pool_by_text,
    sigmoid,
    max_pool_backward,
)
from moodmill.llm.frames import CHUNK_SIZE, map_column, named
from moodmill.llm.labelled_sample import LabelledSample, binary_labels
from moodmill.llm.ragged import RaggedArray, bounded_slices, lengths_to_offsets
from moodmill.llm.words import hash_words

DEFAULT_THRESHOLD = 0.5

# Every non-alphanumeric ASCII character is a word separator.
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_CHUNK_WORDS = 64
# Word truncation serves as a language-independent stemmer (McNamee et al., 2009).
_STEM_BYTES = (5, 7)
_THRESHOLD_STEPS = 1000
_CALIBRATION_FOLDS = 5


@dataclass(frozen=True)
class ToxicitySettings:
    """Model and training hyperparameters. ``*_per_class`` fields limit the training sample size."""

    buckets: int = 1 << 20
    embedding_size: int = 4
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    steps: int = 300
    batch_size: int = 48
    learning_rate: float = 0.02
    embedding_rate: float = 0.01
    word_dropout: float = 0.3
    rows_per_class: int = 6000
    bytes_per_class: int = 24 << 20
    seed: int = SEED


@dataclass(frozen=True)
class WordNetwork:
    """A CNN with hashed word embeddings, multi-width filters, max pooling and a logistic output.

    Each word is embedded using its own hash and its stem hashes, so a word form absent from the
    training data is still scored like other words with the same stem.
    """

    bank: FilterBank
    biases: np.ndarray
    weights: np.ndarray
    intercept: np.ndarray

    @classmethod
    def fit(cls, sample: LabelledSample, settings: ToxicitySettings) -> WordNetwork:
        """Train by backpropagation. If a class is missing, the model predicts the smoothed prior.

        Max pooling only passes gradients to the words with the highest activation, so rare words
        would never be updated. The first dimension of each embedding is therefore initialised with
        the word's class log ratio. Word dropout lets the model learn weaker features as well.
        """
        rng = np.random.default_rng(settings.seed)
        words = word_buckets(sample.texts, settings.buckets)
        embeddings = rng.standard_normal(
            (settings.buckets, settings.embedding_size), np.float32
        )
        embeddings *= 0.05
        embeddings[:, 0] += _bucket_log_ratios(words, sample.labels, settings.buckets)
        widths = np.repeat(settings.widths, settings.filters_per_width)
        bank = FilterBank.random(rng, embeddings, widths, parts=1 + len(_STEM_BYTES))
        bank.filters[::2, np.arange(bank.parts) * settings.embedding_size] = 1
        zeros = np.zeros(len(widths), np.float32)
        network = cls(bank, zeros, zeros.copy(), np.array([sample.prior_logit]))
        if sample.has_both_classes:
            network.weights[:] = 0.1
            adam = Adam(settings.learning_rate, settings.embedding_rate, settings.steps)
            for _ in adam.steps():
                batch_idx, sample_weights = sample.batch(rng, settings.batch_size)
                batch_words = _apply_word_dropout(
                    words.take(batch_idx), bank.parts, settings.word_dropout, rng
                )
                adam.update(
                    network.gradients(
                        batch_words, sample.labels[batch_idx], sample_weights
                    )
                )
        return network

    def scores(self, texts: RaggedArray) -> np.ndarray:
        chunks = self.bank.chunks(
            word_buckets(texts, len(self.bank.embeddings) - 1), _CHUNK_WORDS
        )
        return self._output(self.bank.forward(chunks.values)[0], chunks)[1]

    def gradients(
        self, words: RaggedArray, labels: np.ndarray, sample_weights: np.ndarray
    ) -> list[Gradient]:
        """Compute the gradients of the weighted log loss."""
        chunks = self.bank.chunks(words, _CHUNK_WORDS)
        max_activations, positions = self.bank.forward(chunks.values)
        features, scores = self._output(max_activations, chunks)
        logit_grads = sample_weights * (scores - labels)
        pooled_grads = np.outer(logit_grads, self.weights) * (features > 0)
        return [
            (self.intercept, ALL_ROWS, logit_grads.sum(keepdims=True)),
            (self.weights, ALL_ROWS, logit_grads @ features),
            (self.biases, ALL_ROWS, pooled_grads.sum(0)),
            *self.bank.gradients(
                chunks.values,
                positions,
                max_pool_backward(pooled_grads, max_activations, chunks),
            ),
        ]

    def _output(
        self, max_activations: np.ndarray, chunks: RaggedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(
            max_pool_by_text(max_activations, chunks) + self.biases, 0
        )
        return features, sigmoid(features @ self.weights + self.intercept)


def word_buckets(texts: RaggedArray, n_buckets: int) -> RaggedArray:
    """Return each text's embedding indices, with each word's index followed by its stems'."""
    rows = []
    for row_slice in bounded_slices(texts.lengths, 2 * CHUNK_SIZE):
        offsets = texts.offsets[row_slice.start : row_slice.stop + 1]
        batch = RaggedArray(
            texts.values[offsets[0] : offsets[-1]], offsets - offsets[0]
        )
        words = hash_words(batch, _SEPARATORS, _STEM_BYTES)
        rows.extend(
            RaggedArray((words.values % n_buckets).astype(np.int32), words.offsets)
        )
    return RaggedArray.of_rows(rows, np.int32)


def _apply_word_dropout(
    words: RaggedArray, hashes_per_word: int, dropout: float, rng: np.random.Generator
) -> RaggedArray:
    keep_mask = np.repeat(
        rng.random(len(words.values) // hashes_per_word) >= dropout, hashes_per_word
    )
    return RaggedArray(
        words.values[keep_mask], lengths_to_offsets(keep_mask)[words.offsets]
    )


def _bucket_log_ratios(
    words: RaggedArray, labels: np.ndarray, n_buckets: int
) -> np.ndarray:
    """Return each bucket's smoothed toxic/non-toxic document frequency log ratio, floored at 0."""
    counts = np.zeros((2, n_buckets), np.float32)
    for text, label in zip(words, labels):
        counts[label, text] += 1
    class_ratio = (labels.sum() + 1) / (len(labels) - labels.sum() + 1)
    expected = class_ratio * (counts[0] + 1) + 2
    return np.log(np.maximum(counts[1] / expected, 1))


@dataclass(frozen=True)
class ToxicityClassifier:
    """A fitted network and the held-out labels used to calibrate its thresholds.

    Scores depend only on the text, which is never truncated. Null text is treated as empty, and
    duplicate rows are each scored. Output columns overwrite input columns of the same name. Empty
    input produces no rows.
    """

    network: WordNetwork
    unseen_labels: DataFrame
    id_column: str
    text_column: str

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_column: str = "toxic",
        id_column: str = "doc_id",
        text_column: str = "text",
        settings: ToxicitySettings = ToxicitySettings(),
    ) -> ToxicityClassifier:
        """Fit on a bounded sample of the labelled rows, always holding out one fifth of them."""
        all_labels = checkpointed(binary_labels(labels, id_column, label_column))
        fold = pmod(xxhash64(lit("calibration"), "id"), lit(_CALIBRATION_FOLDS))
        sampling_args = settings.rows_per_class, settings.bytes_per_class, settings.seed
        sample = LabelledSample.draw(
            docs, all_labels.filter(fold != 0), id_column, text_column, *sampling_args
        )
        holdout_labels = all_labels.join(broadcast(sample.ids), "id", "left_anti")
        return cls(
            WordNetwork.fit(sample, settings), holdout_labels, id_column, text_column
        )

    def score(
        self, docs: DataFrame, keep_columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Return ``keep_columns`` (all by default) and ``score``, the probability of toxicity."""
        broadcast_network = docs.sparkSession.sparkContext.broadcast(self.network)

        def score_batch(texts: pa.Array) -> list:
            return [broadcast_network.value.scores(RaggedArray.of_bytes(texts))]

        return map_column(
            docs, self.text_column, score_batch, "score double", keep_columns
        )

    def thresholds(
        self,
        scored: DataFrame,
        language_column: str = "lang",
        min_rows_per_class: int = 10,
    ) -> DataFrame:
        """Return the ``threshold`` that maximises F1 on the held-out labels for each ``language``.

        Thresholds are multiples of 0.001, and ties go to the one closest to 0.5. Null is treated as
        a separate language. Languages with fewer than ``min_rows_per_class`` held-out rows in
        either class are omitted.
        """
        score_bin = least(
            floor(col("score") * _THRESHOLD_STEPS), lit(_THRESHOLD_STEPS - 1)
        )
        labelled_scores = scored.select(
            named(self.id_column).alias("id"),
            named(language_column).alias("language"),
            score_bin.alias("step"),
        ).join(self.unseen_labels, "id")
        bin_counts = labelled_scores.groupBy("language", "step").agg(
            count("*").alias("rows"), F.sum("label").alias("toxic")
        )
        language_window = Window.partitionBy("language")
        desc_window = language_window.orderBy(desc("step"))
        n_toxic, n_rows = (
            F.sum(name).over(language_window) for name in ("toxic", "rows")
        )
        f1 = (
            2
            * F.sum("toxic").over(desc_window)
            / (F.sum("rows").over(desc_window) + n_toxic)
        )
        # All cutoffs above the next non-empty bin, up to this bin, flag the same rows.
        default_cutoff = lit(int(DEFAULT_THRESHOLD * _THRESHOLD_STEPS))
        cutoff = least(
            "step", greatest(default_cutoff, lead("step").over(desc_window) + 1)
        )
        has_min_rows = least(n_toxic, n_rows - n_toxic) >= min_rows_per_class
        best_cutoff = max_by(
            "cut", struct("f1", -F.abs(col("cut") - default_cutoff), "cut")
        )
        return (
            bin_counts.select(
                "language",
                f1.alias("f1"),
                cutoff.alias("cut"),
                has_min_rows.alias("enough"),
            )
            .filter("enough")
            .groupBy("language")
            .agg((best_cutoff / _THRESHOLD_STEPS).alias("threshold"))
        )

    def flag(
        self,
        docs: DataFrame,
        language_column: str = "lang",
        min_rows_per_class: int = 10,
        thresholds: DataFrame | None = None,
    ) -> DataFrame:
        """Return id, language, ``score``, per-language ``threshold`` (default 0.5) and ``flagged``.

        By default, thresholds are calibrated on ``docs``, which must then be the labelled table.
        For any other table, pass the ``thresholds`` calibrated on the labelled one.
        """
        scored = checkpointed(self.score(docs, [self.id_column, language_column]))
        language_thresholds = thresholds or self.thresholds(
            scored, language_column, min_rows_per_class
        )
        keyed_thresholds = checkpointed(
            language_thresholds.select(struct("language").alias("key"), "threshold")
        )
        keyed_scores = scored.toDF("id", "language", "score").withColumn(
            "key", struct("language")
        )
        threshold = coalesce("threshold", lit(DEFAULT_THRESHOLD))
        return (
            Lookup.measure(keyed_thresholds, octet_length(to_json("key")))
            .join(keyed_scores, ["key"], "left", ["id"])
            .select("id", "language", "score", threshold, col("score") >= threshold)
            .toDF(*scored.columns, "threshold", "flagged")
        )
