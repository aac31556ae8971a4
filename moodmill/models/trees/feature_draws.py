"""Sample the candidate split features for each frontier node of a tree."""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np

from moodmill.functions.draws import splitmix64

# Number of precomputed feature permutations that nodes choose from.
_N_PERMUTATIONS = 16


@lru_cache(maxsize=32)
def _build_permutation_tables(width: int, seed: int) -> tuple[np.ndarray, ...]:
    """Build feature permutations, strides coprime to ``width``, and the inverses of both."""
    permutations = (
        np.random.default_rng(seed).random((_N_PERMUTATIONS, width)).argsort()
    )
    strides = np.flatnonzero(np.gcd(np.arange(width), width) == 1)
    inverse_strides = np.array([pow(stride, -1, width) for stride in strides.tolist()])
    tables = (
        permutations.ravel(),
        permutations.argsort().ravel(),
        strides,
        inverse_strides,
    )
    # Use int32 where possible, because 32-bit division is several times faster.
    return tuple(
        table.astype(np.int32 if width < 1 << 15 else np.int64) for table in tables
    )


@dataclass(frozen=True)
class FeatureSampler:
    """Samples ``n_drawn`` features for each node, indexed by slot, from a feature permutation.

    The node's key determines the permutation, start offset and stride. Samples need not be stored,
    and both looking up a sampled feature and testing membership take constant time.
    """

    width: int
    n_drawn: int
    seed: int
    trees: np.ndarray
    decks: np.ndarray
    firsts: np.ndarray
    strides: np.ndarray
    inverse_strides: np.ndarray

    @classmethod
    def of(
        cls,
        width: int,
        sample_size: int,
        seed: int,
        trees: np.ndarray,
        keys: np.ndarray,
        attempts: np.ndarray,
    ) -> FeatureSampler:
        """Create a sampler. Each attempt resumes after the last, until all features are covered."""
        *_, strides, inverse_strides = _build_permutation_tables(width, seed)
        hashes, permutation_idx = np.divmod(
            (splitmix64(keys) >> np.uint64(1)).astype(np.int64), _N_PERMUTATIONS
        )
        hashes, stride_idx = np.divmod(hashes, len(strides))
        start_offsets = (
            (hashes + strides[stride_idx] * attempts * sample_size) % width
        ).astype(strides.dtype)
        return cls(
            width,
            sample_size,
            seed,
            trees,
            permutation_idx * width,
            start_offsets,
            strides[stride_idx],
            inverse_strides[stride_idx],
        )

    @property
    def takes_all(self) -> bool:
        return self.n_drawn == self.width

    def features(
        self, slots: np.ndarray, positions: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the sampled features at ``positions``, or by default one full sample per slot."""
        if positions is None:
            slots = slots[:, None]
            positions = np.arange(self.n_drawn, dtype=self.strides.dtype)
        if self.takes_all:
            return np.broadcast_arrays(positions, slots)[0]
        indices = self.firsts[slots] + self.strides[slots] * positions
        indices -= indices // self.width * self.width
        return _build_permutation_tables(self.width, self.seed)[0].take(
            self.decks[slots] + indices
        )

    def places(self, slots: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Return each feature's position in its slot's sample; at least ``n_drawn`` if absent."""
        if self.takes_all:
            return features
        indices = _build_permutation_tables(self.width, self.seed)[1].take(
            self.decks.take(slots) + features
        )
        indices += (self.width - self.firsts).take(slots)
        indices *= self.inverse_strides.take(slots)
        return indices - indices // self.width * self.width
