"""Approximate nearest neighbour search by Euclidean distance, using an LSH forest.

Each tree hashes a vector to 32 hyperplane bits and is stored as a sorted array of hashes, so a
prefix maps to a contiguous range. A query descends each tree to its longest matching prefix. The
search then ascends all trees in lockstep, one bit at a time, until it has enough candidates, which
are ranked by exact distance (Bawa, Condie and Ganesan, "LSH Forest", 2005).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exists, lit, xxhash64

from moodmill.config import SEED
from moodmill.llm.ragged import RaggedArray, bounded_slices, concat_ranges
from moodmill.llm.shards import (
    SHARD_ROWS,
    Arrays,
    Shards,
    VectorTable,
    merge_top_k,
    filter_finite_vectors,
    to_padded_matrix,
)

HASH_BITS = 32

_ROW_BATCH_SIZE = 256
_ENTRY_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class Hyperplanes:
    """Hash functions for all trees: bit ``i`` is set if ``vector @ normals[:, i] > cuts[i]``."""

    normals: np.ndarray
    cuts: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_trees: int, seed: int) -> Hyperplanes:
        """Draw random hyperplanes and fit their thresholds to ``sample``.

        Leading bits split at the median; later bits use increasingly extreme quantiles to
        distinguish vectors by magnitude.
        """
        rng = np.random.default_rng(seed)
        normals = rng.normal(size=(sample.shape[1], n_trees * HASH_BITS))
        if not len(sample):
            return cls(normals, np.zeros(normals.shape[1]))
        projections = np.sort(normals.T @ sample.T)
        spread = np.tile(np.arange(HASH_BITS) / HASH_BITS, n_trees) ** 2
        ranks = (0.5 + spread * rng.uniform(-0.5, 0.5, len(spread))) * len(sample)
        thresholds = projections[np.arange(len(projections)), ranks.astype(int)]
        # Offset the thresholds so that rounding cannot flip bits for copies of a sampled vector.
        return cls(normals, thresholds + 1e-9 * np.abs(thresholds))

    def strings(self, vectors: np.ndarray) -> np.ndarray:
        """Return an (n_vectors, n_trees) array of hashes, each prefixed with its tree index."""
        dim = min(vectors.shape[1], len(self.normals))
        packed = [
            np.packbits(batch[:, :dim] @ self.normals[:dim] > self.cuts, axis=1)
            for batch in np.split(
                vectors, range(_ROW_BATCH_SIZE, len(vectors), _ROW_BATCH_SIZE)
            )
        ]
        hashes = np.concatenate(packed).view(">u4").astype(np.int64)
        return hashes | np.arange(hashes.shape[1]) << HASH_BITS

    def sorted_trees(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all trees as one sorted array, plus the row index of each hash."""
        hashes = self.strings(vectors).T
        rows = np.argsort(hashes, kind="stable")
        return np.take_along_axis(hashes, rows, 1).ravel(), rows.ravel()


@dataclass(frozen=True)
class HashForest:
    """LSH forest index over all rows, split into shards that are searched in parallel.

    Rows and queries are dropped if their id is null, or if their vector is null, empty, all zeros
    or has a null or non-finite component. Short vectors are zero-padded. Rows are deduplicated by
    id, keeping the smallest vector. Other columns are ignored.
    """

    shards: Shards
    planes: Hyperplanes
    seed: int

    @classmethod
    def build(
        cls,
        df: DataFrame,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        n_trees: int = 64,
        sample_rows: int = 1024,
        shard_rows: int = SHARD_ROWS,
        seed: int = SEED,
    ) -> HashForest:
        """Fit hyperplanes on a seeded sample of up to ``sample_rows`` rows, then index all rows."""
        vectors = _filter_valid_vectors(df, id_column, vector_column)
        sample = (
            _sample(vectors, sample_rows, seed).toArrow()["vector"].combine_chunks()
        )
        planes = Hyperplanes.fit(
            to_padded_matrix(RaggedArray.of_lists(sample), vectors.width), n_trees, seed
        )
        columns = ("strings array<bigint>", "rows array<int>")
        shards = vectors.in_shards(planes.sorted_trees, columns, shard_rows)
        return cls(shards.stored(), planes, seed)

    def search(
        self,
        queries_df: DataFrame,
        k: int,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        candidates: int | None = None,
        recall: float = 0.96,
        sample_queries: int = 128,
    ) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and distance ``score`` for the top ``k`` hits.

        The search of a shard stops once it has found ``candidates`` rows. This defaults to the
        smallest count that achieves ``recall`` on a seeded sample of up to ``sample_queries``
        queries, measured against a brute-force search of all rows. Ties are broken by smallest id,
        and self-matches by id are excluded. If fewer than ``k`` other rows exist, all are returned.
        """
        queries = _filter_valid_vectors(queries_df, id_column, vector_column)
        if candidates is None:
            candidates = self._candidates_for(recall, queries, sample_queries, k)
        probe = partial(
            _search_shard, planes=self.planes, k=k, wanted=max(candidates, k)
        )
        hits_df = self.shards.search(queries, k, probe, "cost double")
        return hits_df.select("query_id", "rank", "vec_id", col("cost").alias("score"))

    def _candidates_for(
        self, recall: float, queries: VectorTable, n_queries: int, k: int
    ) -> int:
        sample_df = _sample(queries, n_queries, self.seed + 1)
        sample = VectorTable(sample_df, min(n_queries, queries.n_rows), queries.width)
        probe = partial(_find_exact_neighbours, planes=self.planes, k=k)
        ground_truth_df = self.shards.search(
            sample, k, probe, "cost double, needed bigint"
        )
        candidate_counts = [
            row.needed for row in ground_truth_df.select("needed").collect()
        ]
        return int(np.quantile(candidate_counts or [k], recall, method="higher"))


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> VectorTable:
    finite_df = filter_finite_vectors(df, id_column, vector_column)
    return VectorTable.of(finite_df.filter(exists("vector", lambda x: x != 0)))


def _sample(vectors: VectorTable, n_rows: int, seed: int) -> DataFrame:
    """Sample the rows with the lowest seeded id hashes, prefiltering to keep the sort small."""
    sample_key = xxhash64(lit(seed), "id") / 2.0**64 + 0.5
    prefiltered_df = vectors.table.filter(
        sample_key * vectors.n_rows <= n_rows + 8 * n_rows**0.5
    )
    return prefiltered_df.orderBy(sample_key, "id").limit(n_rows)


def matched_prefix_lengths(
    shard: Arrays, query_hashes: np.ndarray, is_self: np.ndarray, wanted: int
) -> np.ndarray:
    """Return the prefix length at which each query found each row, or -1 if it was not found.

    ``is_self`` masks the rows to exclude from each query's candidates.
    """
    hashes = shard["strings"]
    n_rows = len(shard["ids"])
    low = np.searchsorted(hashes, query_hashes)
    high = low.copy()
    # In a sorted array, the longest prefix match is adjacent to the insertion point.
    diff_bits = np.minimum(
        *(hashes.take(idx, mode="clip") ^ query_hashes for idx in (low - 1, low))
    )
    max_depths = HASH_BITS - np.frexp(diff_bits)[1]

    depths = np.full((len(query_hashes), n_rows), -1, np.int8)
    seen = is_self.copy()
    is_active = np.ones(len(query_hashes), bool)
    target_counts = np.minimum(wanted + is_self.sum(1), n_rows)
    for depth in range(max_depths.max(), -1, -1):
        query, tree = np.nonzero(is_active[:, None] & (max_depths >= depth))
        suffix_bits = HASH_BITS - depth
        prefix = query_hashes[query, tree] >> suffix_bits
        new_low, new_high = np.searchsorted(
            hashes, [prefix << suffix_bits, (prefix + 1) << suffix_bits]
        )
        prev_seen = seen.copy()
        for starts, ends in (
            (new_low, low[query, tree]),
            (high[query, tree], new_high),
        ):
            lengths = ends - starts
            for batch in bounded_slices(lengths, _ENTRY_BATCH_SIZE):
                rows = shard["rows"][concat_ranges(starts[batch], lengths[batch])]
                seen[np.repeat(query[batch], lengths[batch]), rows] = True
        low[query, tree], high[query, tree] = new_low, new_high
        depths[seen != prev_seen] = depth
        is_active = np.count_nonzero(seen, axis=1) < target_counts
        if not is_active.any():
            break
    return depths


def _search_bottom_up(
    shard: Arrays, block: Arrays, planes: Hyperplanes, k: int, wanted: int
) -> Iterator[tuple[Arrays, np.ndarray, np.ndarray]]:
    """Yield each query's top ``k`` hits, their row indices, and the match depths of all rows."""
    dim = max(arrays["vectors"].shape[1] for arrays in (shard, block))
    vectors, queries = (
        np.pad(arrays["vectors"], ((0, 0), (0, dim - arrays["vectors"].shape[1])))
        for arrays in (shard, block)
    )
    for start in range(0, len(queries), _ROW_BATCH_SIZE):
        batch = slice(start, start + _ROW_BATCH_SIZE)
        is_self = block["ids"][batch, None] == shard["ids"]
        batch_depths = matched_prefix_lengths(
            shard, planes.strings(queries[batch]), is_self, wanted
        )
        for query, depths in enumerate(batch_depths, start):
            rows = np.flatnonzero(depths >= 0)
            diffs = vectors[rows]
            diffs -= queries[query]
            distances = np.sqrt(np.square(diffs, out=diffs).sum(1))
            nearest = np.argsort(distances, kind="stable")[:k]
            hits = {
                "query": np.full(len(nearest), query),
                "vec_id": shard["ids"][rows[nearest]],
                "cost": distances[nearest],
            }
            yield hits, rows[nearest], depths


def _search_shard(
    shard: Arrays,
    block: Arrays,
    _: Arrays | None,
    planes: Hyperplanes,
    k: int,
    wanted: int,
) -> Arrays:
    return merge_top_k(
        [hits for hits, *_ in _search_bottom_up(shard, block, planes, k, wanted)], k
    )


def _find_exact_neighbours(
    shard: Arrays, block: Arrays, _: Arrays | None, planes: Hyperplanes, k: int
) -> Arrays:
    """Return the exact nearest neighbours and the minimum candidate count needed to find each."""
    return merge_top_k(
        [
            hits | {"needed": 1 + np.count_nonzero(depths > depths[rows, None], axis=1)}
            for hits, rows, depths in _search_bottom_up(
                shard, block, planes, k, len(shard["ids"])
            )
        ],
        k,
    )
