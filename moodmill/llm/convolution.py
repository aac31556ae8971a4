"""Chunking, a max-pooled filter bank and Adam, shared by the two convolutional classifiers."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from moodmill.llm.ragged import RaggedArray, lengths_to_offsets, concat_ranges

# Windows convolved per batch, sized so that their activations stay in the CPU cache.
_WINDOW_BATCH_SIZE = 8192

# Decay rates for Adam's first and second moment estimates.
_ADAM_BETAS = (0.9, 0.99)

# (parameter array, rows that have a gradient, gradient for those rows)
Gradient = tuple[np.ndarray, np.ndarray | slice, np.ndarray]
ALL_ROWS = slice(None)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits.astype(float))


def overlapping_chunks(
    texts: RaggedArray, stride: int, overlap: int, pad_id: int
) -> RaggedArray:
    """Split each text into chunks of ``stride + overlap`` symbols, starting ``stride`` apart.

    The last chunk is padded with ``pad_id``. An empty text produces one all-padding chunk.
    """
    counts = np.maximum(1, -(-texts.lengths // stride))
    offsets = lengths_to_offsets(counts * stride + overlap)
    padded = np.full(offsets[-1] + stride + overlap, pad_id, np.min_scalar_type(pad_id))
    for offset, text in zip(offsets.tolist(), texts):
        padded[offset : offset + len(text)] = text
    starts = np.repeat(offsets[:-1], counts) + stride * concat_ranges(0, counts)
    return RaggedArray(
        sliding_window_view(padded, stride + overlap)[starts],
        lengths_to_offsets(counts),
    )


def max_pool_by_text(activations: np.ndarray, chunks: RaggedArray) -> np.ndarray:
    return np.maximum.reduceat(activations, chunks.starts)


def max_pool_backward(
    grads: np.ndarray, activations: np.ndarray, chunks: RaggedArray
) -> np.ndarray:
    """Backpropagate ``max_pool_by_text`` gradients to the chunks that produced each maximum."""
    text_idx = chunks.owners()
    is_max = activations == max_pool_by_text(activations, chunks)[text_idx]
    return (
        is_max
        * (grads / np.add.reduceat(is_max, chunks.starts, dtype=np.float32))[text_idx]
    )


@dataclass(frozen=True)
class FilterBank:
    """1D convolution filters over symbol embeddings, max-pooled per chunk.

    The last embedding is for padding and stays zero. Narrow filters are stored as masked wide ones.
    Filters advance by ``parts`` symbols, so each item in a text can have multiple embeddings.
    """

    embeddings: np.ndarray
    filters: np.ndarray
    mask: np.ndarray
    parts: int = 1

    @classmethod
    def random(
        cls,
        rng: np.random.Generator,
        embeddings: np.ndarray,
        widths: np.ndarray,
        parts: int = 1,
    ) -> FilterBank:
        dim, widths = embeddings.shape[1], widths * parts
        mask = np.arange(widths.max() * dim) < widths[:, None] * dim
        filters = rng.normal(size=mask.shape) * mask / np.sqrt(widths[:, None] * dim)
        padded_embeddings = np.vstack(
            [embeddings, np.zeros((1, dim))], dtype=np.float32
        )
        return cls(padded_embeddings, filters.astype(np.float32), mask, parts)

    @property
    def width(self) -> int:
        return self.filters.shape[1] // self.embeddings.shape[1]

    def chunks(self, texts: RaggedArray, stride: int) -> RaggedArray:
        """Split texts with just enough overlap that each window falls in exactly one chunk."""
        pad_id = len(self.embeddings) - 1
        return overlapping_chunks(
            texts, stride * self.parts, self.width - self.parts, pad_id
        )

    def forward(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the maximum activation and its position for each chunk and filter."""
        dim = self.embeddings.shape[1]
        stride = (chunks.shape[1] - self.width) // self.parts + 1
        pooled = np.empty((len(chunks), len(self.filters)), np.float32)
        positions = np.empty(pooled.shape, np.intp)
        batch_size = max(1, _WINDOW_BATCH_SIZE // stride)
        for start in range(0, len(chunks), batch_size):
            batch = slice(start, start + batch_size)
            embedded = self.embeddings.take(chunks[batch], 0).reshape(
                -1, chunks.shape[1] * dim
            )
            windows = sliding_window_view(embedded, self.width * dim, 1)[
                :, :: dim * self.parts
            ]
            activations = self.filters @ windows.reshape(-1, self.width * dim).T
            activations = activations.reshape(len(self.filters), -1, stride)
            max_idx = activations.argmax(2)
            pooled[batch] = np.take_along_axis(activations, max_idx[..., None], 2)[
                ..., 0
            ].T
            positions[batch] = max_idx.T * self.parts
        return pooled, positions

    def gradients(
        self, chunks: np.ndarray, positions: np.ndarray, output_grads: np.ndarray
    ) -> list[Gradient]:
        """Backpropagate ``output_grads`` through the windows selected by ``forward``."""
        chunk_idx, filter_idx = np.nonzero(output_grads)
        grads = output_grads[chunk_idx, filter_idx, None].astype(np.float32)
        dim = self.embeddings.shape[1]
        symbols = chunks[
            chunk_idx[:, None],
            positions[chunk_idx, filter_idx, None] + np.arange(self.width),
        ]
        windows = self.embeddings.take(symbols, axis=0).reshape(-1, self.width * dim)
        filter_grads = (filter_idx == np.arange(len(self.filters))[:, None]) @ (
            grads * windows
        )

        seen = np.zeros(len(self.embeddings), bool)
        seen[symbols] = True
        rows = np.flatnonzero(seen)
        inverse = seen.cumsum(dtype=np.int32)[symbols.ravel()] - 1
        input_grads = (grads * self.filters[filter_idx]).reshape(-1, dim)
        embedding_grads = np.stack(
            [np.bincount(inverse, grad, len(rows)) for grad in input_grads.T], 1
        )
        embedding_grads[rows == len(self.embeddings) - 1] = 0
        return [
            (self.filters, ALL_ROWS, filter_grads * self.mask),
            (self.embeddings, rows, embedding_grads),
        ]


class Adam:
    """Adam optimiser with learning rates that decay to zero and sparse embedding updates."""

    def __init__(self, lr: float, embedding_lr: float, n_steps: int):
        self._rate = lr
        self._embedding_rate = embedding_lr
        self._n_steps, self._step = n_steps, 0
        self._moments: dict[int, np.ndarray] = {}

    def steps(self) -> Iterator[int]:
        for self._step in range(1, self._n_steps + 1):
            yield self._step

    def update(self, gradients: list[Gradient]) -> None:
        lr_scale = min(1, 2 * (1 - (self._step - 1) / self._n_steps))
        for idx, (parameters, rows, gradient) in enumerate(gradients):
            lr = lr_scale * (self._rate if rows is ALL_ROWS else self._embedding_rate)
            if idx not in self._moments:
                self._moments[idx] = np.zeros((2, *parameters.shape), np.float32)
            estimates = []
            for moment, beta, power in zip(self._moments[idx], _ADAM_BETAS, (1, 2)):
                moment[rows] = beta * moment[rows] + (1 - beta) * gradient**power
                estimates.append(moment[rows] / (1 - beta**self._step))
            parameters[rows] -= lr * estimates[0] / (np.sqrt(estimates[1]) + 1e-3)
