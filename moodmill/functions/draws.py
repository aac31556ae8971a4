"""Deterministic random values, derived by hashing a seed, a purpose string and the row key.

The values are independent of partitioning and row order, and are stable across task retries.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, conv, lit, md5, substring

from moodmill.config import SEED

MAX_BOOTSTRAP_WEIGHT = 15

_POISSON_CDF = np.cumsum(
    [math.exp(-1) / math.factorial(k) for k in range(MAX_BOOTSTRAP_WEIGHT)]
)


def random_key(purpose: str, *key: Column | str, seed: int = SEED) -> Column:
    """Return a uniformly distributed sort key: the MD5 hex digest of ``seed:purpose:key``."""
    return md5(concat_ws(":", lit(f"{seed}:{purpose}"), *key))


def random_fraction(purpose: str, *key: Column | str, seed: int = SEED) -> Column:
    """Return a deterministic, uniformly distributed value in [0, 1)."""
    n_digits = 13
    hash_value = conv(
        substring(random_key(purpose, *key, seed=seed), 1, n_digits), 16, 10
    )
    return hash_value.cast("double") / float(16**n_digits)


def splitmix64(keys: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash that mixes each input bit into all 64."""
    keys = keys.astype(np.uint64)
    keys ^= keys >> np.uint64(30)
    keys *= np.uint64(0xBF58476D1CE4E5B9)
    keys ^= keys >> np.uint64(27)
    keys *= np.uint64(0x94D049BB133111EB)
    keys ^= keys >> np.uint64(31)
    return keys


def bootstrap_weights(
    seed: int, sample_ids: np.ndarray, row_ids: np.ndarray
) -> np.ndarray:
    """Return Poisson bootstrap weights per sample and row, with no coordination between tasks."""
    sample_keys = splitmix64(sample_ids.astype(np.uint64) + np.uint64(seed << 32))
    uniform = splitmix64(splitmix64(row_ids) ^ sample_keys[:, None]) / 2.0**64
    return np.searchsorted(_POISSON_CDF, uniform).astype(np.int8)
