"""Skip-gram training with negative sampling, with the model sharded across the executors.

Shards hold words: their word and context vectors, and the optimiser state. Tiles hold word pairs.
Both stay in their partitions. In each iteration, shards send every tile the vectors it needs, tiles
return gradients, and shards apply an update. Nothing is collected or broadcast. As in MLlib's ALS,
this is an RDD job, because the same shuffle is repeated many times and needs no query planning.

Every Python worker imports this module, so it avoids importing ``pyspark.ml``, which loads slowly.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel

from moodmill.linalg.blocks import freeze_imports
from moodmill.linalg.rows import lengths_to_offsets

NOISE_POWER = 0.75

_NEGATIVES_PER_PAIR = 5
_NEGATIVES_PER_PASS = 512
# Words above this corpus frequency are downweighted, as in word2vec's subsampling.
_SUBSAMPLING_THRESHOLD = 1e-3
_RECTANGLE_PAIRS = 2048
# Gradients below this magnitude get smaller updates, so that rare words keep small vector norms.
_DAMPING = 5.0
_START_SCALE = 0.02
_STEP = 0.1
_MOMENTUM = 0.8
_SCALE_MEMORY = 0.9
_PASSES_PER_CHECKPOINT = 6

# (receiver key, (message kind, sender key, payload)), where each key identifies a shard or tile.
Message = tuple[int, tuple[str, int, Any]]


class FoldMetadata(NamedTuple):
    """One fold's shard key range, total word count and total noise weight."""

    fold: int
    first_shard: int
    n_shards: int
    n_total: int
    noise: float


def train(tiles: RDD, shards: RDD, n_passes: int) -> RDD:
    """Run ``n_passes`` iterations with a decaying learning rate and return checkpointed shards."""

    def partition_by_receiver(letters: RDD) -> RDD:
        return letters.partitionBy(tiles.getNumPartitions())

    cached_tiles = partition_by_receiver(
        tiles.map(lambda tile: (tile.key, ("tile", tile.key, tile)))
    )
    cached_tiles.persist(StorageLevel.MEMORY_AND_DISK)
    requests = cached_tiles.flatMap(lambda message: message[1][2].orders())
    shard_inputs = partition_by_receiver(
        requests.union(shards.map(EmbeddingShard.to_self))
    )
    shards = shard_inputs.mapPartitions(
        _register_vector_requests, preservesPartitioning=True
    )
    persisted = []
    for iteration in range(n_passes):
        persisted.append(shards.persist(StorageLevel.MEMORY_AND_DISK))
        # A union of co-partitioned RDDs preserves partitioning, so only the messages are shuffled.
        tile_inputs = cached_tiles.union(
            partition_by_receiver(
                shards.flatMap(lambda message: message[1][2].letters())
            )
        )
        gradient_messages = partition_by_receiver(
            tile_inputs.mapPartitions(_compute_gradients)
        )
        update_shards = partial(
            _apply_gradients, step=_STEP * (1 - iteration / n_passes)
        )
        shards = shards.union(gradient_messages).mapPartitions(
            update_shards, preservesPartitioning=True
        )
        if (n_passes - iteration - 1) % _PASSES_PER_CHECKPOINT == 0:
            shards.persist(StorageLevel.MEMORY_AND_DISK).checkpoint()
            shards.count()
            gradient_messages.cleanShuffleDependencies()
            while persisted:
                persisted.pop().unpersist()
    cached_tiles.unpersist()
    return shards.unpersist().map(lambda message: message[1][2])


def _group_messages(letters: Iterable[Message]) -> dict[int, dict[str, dict[int, Any]]]:
    """Group message payloads by receiver, kind and sender, sorted by sender for determinism."""
    inboxes = defaultdict(lambda: defaultdict(dict))
    for receiver, (kind, sender, payload) in sorted(
        letters, key=lambda message: message[1][1]
    ):
        inboxes[receiver][kind][sender] = payload
    freeze_imports()
    return inboxes


def _register_vector_requests(letters: Iterable[Message]) -> Iterator[Message]:
    for inbox in _group_messages(letters).values():
        for shard in inbox["shard"].values():
            shard.take_orders(inbox["order"])
            yield shard.to_self()


def _compute_gradients(letters: Iterable[Message]) -> Iterator[Message]:
    for key, inbox in _group_messages(letters).items():
        for tile in inbox["tile"].values():
            yield from tile.gradients(inbox["vectors"])
        if negatives := inbox["negatives"].values():
            yield key, (
                "negatives",
                key,
                [np.hstack(arrays) for arrays in zip(*negatives)],
            )


def _apply_gradients(letters: Iterable[Message], step: float) -> Iterator[Message]:
    for key, inbox in _group_messages(letters).items():
        for shard in inbox["shard"].values():
            shard.ascend(inbox["gradients"], inbox["negatives"].get(key, []), step)
            yield shard.to_self()


def _positive_pair_probability(scores: np.ndarray) -> np.ndarray:
    """Apply the sigmoid, shifted by the prior log odds of a positive pair against its negatives."""
    return 0.5 + 0.5 * np.tanh((scores - math.log(_NEGATIVES_PER_PAIR)) / 2)


class EmbeddingShard:
    """A shard of word and context vectors, optimised by Adam with one second moment per vector."""

    def __init__(
        self,
        key: int,
        fold: FoldMetadata,
        words: pa.Array,
        counts: np.ndarray,
        dimensions: int,
        seed: int,
    ):
        self.key = key
        self.fold = fold
        self.words = words
        self.counts = counts
        self.random = np.random.default_rng([seed, key - fold.first_shard])
        shape = 2, len(counts), dimensions
        self.vectors = _START_SCALE * self.random.standard_normal(shape, np.float32)
        threshold_ratio = _SUBSAMPLING_THRESHOLD * fold.n_total / counts
        self.keep = np.minimum(1, np.sqrt(threshold_ratio) + threshold_ratio).astype(
            np.float32
        )
        # Each word's negative sampling weights: as the target word, and as a noise context.
        self.masses = np.stack(
            [np.zeros(len(counts)), counts**NOISE_POWER / fold.noise]
        )
        self.routes: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        self._offered: tuple[np.ndarray, np.ndarray] | None = None
        self._drift, self._scale, self._steps = 0, 0, 0

    def take_orders(self, requests: dict[int, tuple[int, pa.Array]]) -> None:
        """Build the routing table: the shard rows each tile needs and their positions in it."""
        for tile, (offset, requested_words) in requests.items():
            rows = pc.index_in(requested_words, self.words)
            positions = offset + np.flatnonzero(rows.is_valid())
            self.routes[tile] = rows.drop_null().to_numpy(), positions
        self._offer_negatives()

    def to_self(self) -> Message:
        return self.key, ("shard", self.key, self)

    def letters(self) -> Iterator[Message]:
        """Yield messages with vectors for the tiles and negative samples for the fold's shards."""
        for tile, (rows, positions) in self.routes.items():
            yield tile, (
                "vectors",
                self.key,
                (positions, self.keep[rows], self.vectors.take(rows, 1)),
            )
        for shard_idx in range(self.fold.n_shards if self._offered else 0):
            yield self.fold.first_shard + shard_idx, (
                "negatives",
                self.key,
                self._offered,
            )

    def ascend(
        self,
        tile_gradients: dict[int, tuple[np.ndarray, ...]],
        negatives: list[np.ndarray],
        step: float,
    ) -> None:
        gradient, self.masses[0] = np.zeros_like(self.vectors), 0
        for tile, (partial_gradient, weights) in tile_gradients.items():
            rows = self.routes[tile][0]
            gradient[:, rows] += partial_gradient
            self.masses[0, rows] += weights
        for side, (samples, sample_weights) in zip((1, 0), zip(*negatives)):
            noise_gradient = _positive_pair_probability(
                self.vectors[side] @ samples.T
            ) @ (samples * sample_weights[:, None])
            gradient[side] -= (_NEGATIVES_PER_PAIR * self.masses[side, :, None]).astype(
                "f4"
            ) * noise_gradient

        self._steps += 1
        self._drift += (1 - _MOMENTUM) * (gradient - self._drift)
        self._scale += (1 - _SCALE_MEMORY) * (
            (gradient**2).mean(2, keepdims=True) - self._scale
        )
        denominator = np.sqrt(self._scale / (1 - _SCALE_MEMORY**self._steps)) + _DAMPING
        self.vectors += self._drift * (
            step / (1 - _MOMENTUM**self._steps) / denominator
        )
        self._offer_negatives()

    def rows(self) -> Iterator[tuple]:
        """Yield one row per word, summing its word and context vectors (Levy et al., 2015)."""
        for word, count, vector in zip(
            self.words, self.counts.tolist(), self.vectors.sum(0)
        ):
            yield self.fold.fold, word.as_py(), count, vector.tolist()

    def _offer_negatives(self) -> None:
        """Sample this shard's negatives for the next pass, round-robin if shards outnumber them."""
        n_shards, self._offered = self.fold.n_shards, None
        n_senders = min(n_shards, _NEGATIVES_PER_PASS)
        if (self.key - self._steps * n_senders) % n_shards < n_senders:
            self._offered = self._draw(
                _NEGATIVES_PER_PASS // n_senders, n_shards / n_senders
            )

    def _draw(self, n_samples: int, scale: float) -> tuple[np.ndarray, np.ndarray]:
        """Return weighted systematic samples of word and context vectors, with sample weights."""
        quantiles = (np.arange(n_samples) + self.random.random()) / n_samples
        cumulative_weights = self.masses.cumsum(axis=1)
        samples = [
            vectors[np.searchsorted(cumulative[:-1], quantiles * cumulative[-1])]
            for vectors, cumulative in zip(self.vectors, cumulative_weights)
        ]
        return np.stack(samples), np.tile(
            cumulative_weights[:, -1:] * scale / n_samples, n_samples
        ).astype("f4")


class PairTile:
    """Weighted co-occurrence pairs among ``words``, which are sorted by shard key (``shards``)."""

    def __init__(
        self,
        key: int,
        words: pa.Array,
        shards: np.ndarray,
        left_ids: np.ndarray,
        right_ids: np.ndarray,
        pair_weights: np.ndarray,
    ):
        self.key = key
        self.words = words
        self.shards = shards
        rows = np.concatenate([left_ids, right_ids])
        contexts = np.concatenate([right_ids, left_ids])
        order = np.lexsort((contexts, rows))
        contexts = contexts[order]
        pair_weights = np.tile(pair_weights, 2)[order].astype(np.float32)

        # Bucket words by context count and pad them, so that matrix products can be batched.
        lengths, self.rectangles = np.bincount(rows), []
        offsets = lengths_to_offsets(lengths)
        padded_lengths = 2 ** np.ceil(np.log2(lengths)).astype(int)
        for length in np.unique(padded_lengths):
            bucket = np.flatnonzero(padded_lengths == length)
            n_batches = min(len(bucket), len(bucket) * length // _RECTANGLE_PAIRS + 1)
            for word_ids in np.array_split(bucket, n_batches):
                is_valid = np.arange(length) < lengths[word_ids, None]
                entries = offsets[word_ids, None] + np.arange(length) * is_valid
                self.rectangles.append(
                    (word_ids, contexts[entries], pair_weights[entries] * is_valid)
                )

    def orders(self) -> Iterator[Message]:
        for shard, offset, n_words in zip(
            *np.unique(self.shards, return_index=True, return_counts=True)
        ):
            requested_words = self.words.take(np.arange(offset, offset + n_words))
            yield int(shard), ("order", self.key, (offset, requested_words))

    def gradients(
        self, vectors_by_shard: dict[int, tuple[np.ndarray, ...]]
    ) -> Iterator[Message]:
        """Yield positive-pair gradients. Words too rare to be in any shard have zero weight."""
        if not vectors_by_shard:
            return
        dimensions = next(iter(vectors_by_shard.values()))[2].shape[2]
        vectors, gradient = np.zeros((2, 2, len(self.words), dimensions), np.float32)
        keep_probs, total_weights = np.zeros((2, len(self.words)), np.float32)
        for positions, shard_keep_probs, shard_vectors in vectors_by_shard.values():
            keep_probs[positions], vectors[:, positions] = (
                shard_keep_probs,
                shard_vectors,
            )

        for word_ids, contexts, pair_weights in self.rectangles:
            weights = (
                pair_weights * keep_probs[word_ids, None] * keep_probs.take(contexts)
            )
            total_weights[word_ids] = weights.sum(axis=1)
            for side in (0, 1):
                paired_vectors = vectors[1 - side].take(contexts, axis=0)
                residuals = weights * (
                    1
                    - _positive_pair_probability(
                        np.matvec(paired_vectors, vectors[side, word_ids])
                    )
                )
                gradient[side, word_ids] = np.matmul(
                    residuals[:, None], paired_vectors
                )[:, 0]
        for shard, (positions, *_) in vectors_by_shard.items():
            yield shard, (
                "gradients",
                self.key,
                (gradient.take(positions, 1), total_weights[positions]),
            )
