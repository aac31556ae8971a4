"""Score document quality with a byte-level convolutional network over the full text."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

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
from moodmill.llm.frames import map_column
from moodmill.llm.labelled_sample import LabelledSample, binary_labels
from moodmill.llm.ragged import RaggedArray, concat_ranges


@dataclass(frozen=True)
class QualitySettings:
    """Architecture and training hyperparameters; ``*_per_class`` limit the training sample size."""

    embedding_size: int = 4
    width: int = 4
    filters: int = 24
    hidden: int = 16
    chunk_bytes: int = 128
    steps: int = 300
    batch_size: int = 32
    learning_rate: float = 0.02
    rows_per_class: int = 3000
    bytes_per_class: int = 16 << 20
    seed: int = SEED


class _Activations(NamedTuple):
    chunks: RaggedArray
    positions: np.ndarray
    pooled: np.ndarray
    inputs: np.ndarray
    hidden: np.ndarray
    shares: np.ndarray
    features: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class ByteNetwork:
    """Byte-level CNN that applies max pooling and a hidden layer to each overlapping text chunk.

    The output layer combines the mean and maximum activations across chunks, so it can detect both
    document-wide defects and defects confined to a single chunk.
    """

    bank: FilterBank
    chunk_bytes: int
    layer: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, sample: LabelledSample, settings: QualitySettings) -> ByteNetwork:
        """Train with backpropagation. If a class is missing, the model always predicts the prior."""
        rng = np.random.default_rng(settings.seed)
        embeddings = 0.5 * rng.normal(size=(256, settings.embedding_size))
        bank = FilterBank.random(
            rng, embeddings, np.full(settings.filters, settings.width)
        )
        layer = (
            rng.normal(size=(settings.filters + 2, settings.hidden))
            / settings.filters**0.5
        )
        weights = np.append(np.zeros(2 * settings.hidden), sample.prior_logit)
        network = cls(bank, settings.chunk_bytes, layer - layer.mean(0), weights)
        if sample.has_both_classes:
            optimizer = Adam(
                settings.learning_rate, settings.learning_rate, settings.steps
            )
            for _ in optimizer.steps():
                indices, sample_weights = sample.batch(rng, settings.batch_size)
                optimizer.update(
                    network.gradients(
                        sample.texts.take(indices),
                        sample.labels[indices],
                        sample_weights,
                    )
                )
        return network

    def scores(self, texts: RaggedArray) -> np.ndarray:
        return self._forward(texts).scores

    def gradients(
        self, texts: RaggedArray, labels: np.ndarray, sample_weights: np.ndarray
    ) -> list[Gradient]:
        """Compute the gradients of the weighted log loss."""
        activations = self._forward(texts)
        grad_logits = sample_weights * (activations.scores - labels)
        grad_mean, grad_max = np.split(
            np.outer(grad_logits, self.weights[:-1]), 2, axis=1
        )
        grad_hidden = grad_mean[activations.chunks.owners()] * activations.shares
        grad_hidden += max_pool_backward(
            grad_max, activations.hidden, activations.chunks
        )
        grad_hidden *= 1 - activations.hidden**2
        grad_pooled = grad_hidden @ self.layer[: activations.pooled.shape[1]].T
        return [
            (self.weights, ALL_ROWS, grad_logits @ activations.features),
            (self.layer, ALL_ROWS, activations.inputs.T @ grad_hidden),
            *self.bank.gradients(
                activations.chunks.values, activations.positions, grad_pooled
            ),
        ]

    def _forward(self, texts: RaggedArray) -> _Activations:
        chunks = self.bank.chunks(texts, self.chunk_bytes)
        pooled, positions = self.bank.forward(chunks.values)
        text_lengths = np.maximum(texts.lengths, 1)[chunks.owners(), None]
        chunk_offsets = self.chunk_bytes * concat_ranges(0, chunks.lengths)[:, None]
        chunk_lengths = np.minimum(text_lengths - chunk_offsets, self.chunk_bytes)
        # Max pooling over fewer bytes gives lower values, so add the chunk fill ratio as a feature.
        inputs = np.hstack(
            [
                pooled,
                np.log(chunk_lengths / self.chunk_bytes),
                np.ones_like(chunk_lengths),
            ]
        )
        hidden = np.tanh(inputs @ self.layer)
        chunk_weights = chunk_lengths / text_lengths
        mean = np.add.reduceat(hidden * chunk_weights, chunks.starts)
        features = np.hstack(
            [mean, max_pool_by_text(hidden, chunks), np.ones((len(texts), 1))]
        )
        scores = sigmoid(features @ self.weights)
        return _Activations(
            chunks, positions, pooled, inputs, hidden, chunk_weights, features, scores
        )


@dataclass(frozen=True)
class QualityClassifier:
    """Scores the documents in a DataFrame with a fitted network.

    Scores depend only on the text, which is never truncated; null text is treated as empty.
    Duplicate rows are each scored. An existing column with the output column's name is overwritten.
    Empty input returns no rows.
    """

    network: ByteNetwork
    text_column: str

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_column: str = "quality",
        id_column: str = "doc_id",
        text_column: str = "text",
        settings: QualitySettings = QualitySettings(),
    ) -> QualityClassifier:
        """Fit on a bounded sample of the rows labelled 1 (high quality) or 0 (low quality)."""
        valid_labels = binary_labels(labels, id_column, label_column)
        sampling_args = settings.rows_per_class, settings.bytes_per_class, settings.seed
        sample = LabelledSample.draw(
            docs, valid_labels, id_column, text_column, *sampling_args
        )
        return cls(ByteNetwork.fit(sample, settings), text_column)

    def score(
        self,
        docs: DataFrame,
        keep: Sequence[str] | None = None,
        score_column: str = "score",
    ) -> DataFrame:
        """Return the ``keep`` columns (all by default) and the probability of high quality."""
        network = self.network

        def score_batch(texts: pa.Array) -> list:
            return [network.scores(RaggedArray.of_bytes(texts))]

        return map_column(
            docs, self.text_column, score_batch, f"{score_column} double", keep
        )

    def accepted(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score at least ``threshold``, with their columns unchanged."""
        temp_column = "score" + "_" * max(map(len, docs.columns))
        return (
            self.score(docs, score_column=temp_column)
            .filter(f"{temp_column} >= {threshold}")
            .drop(temp_column)
        )
