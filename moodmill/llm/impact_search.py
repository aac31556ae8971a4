"""Exact top-k search by inner product on an impact-ordered, score-at-a-time index.

Each dimension has a posting list, split into segments of equal quantized impact. A search adds
segments to its accumulators in descending order of contribution. A query terminates early only when
an upper bound on the unread segments leaves few top-k candidates, which are then rescored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, floor, lit, transform

from moodmill.llm.ragged import RaggedArray, run_starts
from moodmill.llm.shards import (
    SHARD_ROWS,
    Arrays,
    Shards,
    VectorTable,
    merge_top_k,
    filter_finite_vectors,
    places,
)

# Number of queries per segment scan, and number of vector components per rescoring batch.
_QUERY_BATCH_SIZE = 128
_RESCORE_BATCH_VALUES = 1 << 20

# Check for early termination when these fractions of the squared contributions remain unread.
_UNREAD_FRACTIONS = (1 / 16, 1 / 64, 1 / 256)

# At this many candidates per result, rescoring is cheaper than scanning more segments.
_CANDIDATES_PER_RESULT = 16

_SEGMENT_COLUMNS = (
    "postings array<int>",
    "segment_offsets array<int>",
    "dimensions array<int>",
    "impacts array<bigint>",
)


@dataclass(frozen=True)
class ImpactIndex:
    """An index of the integer vectors ``floor(scale * x)``.

    Rows and queries are dropped if they have a null id, a null vector, a null or non-finite
    component, or a squared norm that overflows 64 bits. Short and empty vectors are zero-padded.
    Rows are deduplicated by id, keeping the smallest vector. Other columns are ignored.
    """

    shards: Shards
    scale: float

    @classmethod
    def build(
        cls,
        df: DataFrame,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        scale: float = 256,
        impact_levels: int = 32,
        shard_rows: int = SHARD_ROWS,
    ) -> ImpactIndex:
        """Build the index. ``impact_levels`` (per sign) affects performance but not results."""
        vectors = _quantize_vectors(df, id_column, vector_column, scale)
        build_segments = partial(posting_segments, levels=impact_levels)
        return cls(
            vectors.in_shards(build_segments, _SEGMENT_COLUMNS, shard_rows).stored(),
            scale,
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` rows.

        Ties go to the smaller id, and the row with the query's own id is excluded. If there are
        fewer than ``k`` other rows, all are returned, so an empty table returns no rows.
        """
        vectors = _quantize_vectors(queries, id_column, vector_column, self.scale)
        hits = self.shards.search(
            vectors, k, partial(_search_shard, k=k), "cost bigint"
        )
        return hits.select("query_id", "rank", "vec_id", (-col("cost")).alias("score"))


def _quantize_vectors(
    df: DataFrame, id_column: str, vector_column: str, scale: float
) -> VectorTable:
    scaled = transform("vector", lambda x: floor(x * float(scale)))
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    vectors = filter_finite_vectors(df, id_column, vector_column).withColumn(
        "vector", scaled
    )
    return VectorTable.of(vectors.filter(squared_norm < 2.0**63))


def posting_segments(vectors: np.ndarray, levels: int) -> tuple[np.ndarray, ...]:
    """Return postings and segment offsets, dimensions and impacts, by descending absolute impact."""
    step = max(1, -(-int(np.abs(vectors).max()) // levels))
    quantized = np.rint(vectors / step).astype(np.int64)
    rows, dimensions = np.nonzero(quantized)
    level = quantized[rows, dimensions]
    segment_keys = ((levels - np.abs(level)) * vectors.shape[1] + dimensions) * 2 + (
        level < 0
    )
    order = np.argsort(segment_keys, kind="stable")
    starts = run_starts(segment_keys[order])
    first = order[starts]
    return (
        rows[order],
        np.append(starts, len(order)),
        dimensions[first],
        level[first] * step,
    )


def _search_shard(shard: Arrays, block: Arrays, best: Arrays | None, k: int) -> Arrays:
    """Return the shard's top-k rows for a query block, pruning with results from earlier shards."""
    vectors = shard["vectors"]
    queries = block["vectors"][:, : vectors.shape[1]]
    queries = np.pad(queries, ((0, 0), (0, vectors.shape[1] - queries.shape[1])))
    thresholds = np.full(len(queries), -np.inf)
    if best:
        is_kth = places(best["query"]) == k - 1
        thresholds[best["query"][is_kth]] = -best["cost"][is_kth]

    results = []
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        is_self = shard["ids"][:, None] == block["ids"][batch]
        for rows, query_idx, _ in find_top_k_candidates(
            shard, queries[batch], is_self, thresholds[batch], k
        ):
            cost = -_exact_scores(vectors, rows, queries[batch], query_idx)
            hits = {
                "query": start + query_idx,
                "vec_id": shard["ids"][rows],
                "cost": cost,
            }
            results.append(merge_top_k([hits], k))
    return merge_top_k(results, k)


def find_top_k_candidates(
    shard: Arrays,
    queries: np.ndarray,
    is_self: np.ndarray,
    thresholds: np.ndarray,
    k: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """As queries finish, yield row and query indices to rescore and the count of segments read."""
    vectors = shard["vectors"]
    dimensions = shard["dimensions"]
    impacts = shard["impacts"]
    postings = RaggedArray(shard["postings"].astype(np.intp), shard["segment_offsets"])
    residuals = vectors.astype(float)
    norms = np.linalg.norm(queries, axis=1)
    # Upper bound on any partial sum, since quantization at most doubles a value.
    sum_bounds = 2 * norms * np.linalg.norm(residuals, axis=1).max()
    exact_dtype = np.float32 if sum_bounds.max() < 2**24 else np.float64
    partial_scores = np.where(is_self, -np.inf, 0).astype(exact_dtype)
    active, n_read = np.arange(len(queries)), 0

    stages = _plan_scan_stages(
        np.abs(impacts) * np.abs(queries).max(0)[dimensions].astype(float), postings
    )
    for stage in stages:
        weights = np.ascontiguousarray(queries[active].T, exact_dtype)
        for segment in stage:
            rows = postings[segment]
            dimension = dimensions[segment]
            impact = int(impacts[segment])
            partial_scores[rows] += impact * weights[dimension]
            residuals[rows, dimension] -= impact
        n_read += len(stage)

        # Bound the remaining score by both Cauchy-Schwarz and each dimension's largest residual.
        upper = np.outer(np.linalg.norm(residuals, axis=1), norms[active])
        np.minimum(upper, np.abs(queries[active]) @ np.abs(residuals).max(0), out=upper)
        upper += partial_scores
        cutoff = np.maximum(
            thresholds[active],
            _kth_score_lower_bound(partial_scores, vectors, queries[active], k),
        )
        tolerance = 0.5 + 1e-9 * sum_bounds[active]
        is_candidate = upper > cutoff - tolerance
        is_done = (is_candidate.sum(0) <= _CANDIDATES_PER_RESULT * k) | (
            stage is stages[-1]
        )
        rows, columns = np.nonzero(is_candidate[:, is_done])
        yield rows, active[is_done][columns], n_read
        if is_done.all():
            return
        active = active[~is_done]
        partial_scores = partial_scores.compress(~is_done, axis=1)


def _plan_scan_stages(
    contributions: np.ndarray, postings: RaggedArray
) -> list[np.ndarray]:
    """Sort contributing segments, largest first, and split them at the early termination checks."""
    order = np.argsort(-contributions, kind="stable")[: np.count_nonzero(contributions)]
    mass = contributions[order] ** 2 * postings.lengths[order]
    ends = (
        np.searchsorted(mass.cumsum(), mass.sum() * (1 - np.array(_UNREAD_FRACTIONS)))
        + 1
    )
    return np.split(order, np.unique(ends[ends < len(order)]))


def _kth_score_lower_bound(
    partial_scores: np.ndarray, vectors: np.ndarray, queries: np.ndarray, k: int
) -> np.ndarray:
    """Lower-bound the k-th best score by exactly rescoring the top ``k`` rows by partial score."""
    if len(vectors) <= k:
        return np.full(len(queries), -np.inf)
    top_rows = np.argpartition(np.ascontiguousarray(partial_scores.T), -k)[:, -k:]
    query_idx = np.repeat(np.arange(len(queries)), k)
    return (
        _exact_scores(vectors, top_rows.ravel(), queries, query_idx)
        .reshape(-1, k)
        .min(1)
    )


def _exact_scores(
    vectors: np.ndarray, rows: np.ndarray, queries: np.ndarray, query_idx: np.ndarray
) -> np.ndarray:
    scores = np.empty(len(rows), np.int64)
    batch_size = max(1, _RESCORE_BATCH_VALUES // vectors.shape[1])
    for start in range(0, len(rows), batch_size):
        batch = slice(start, start + batch_size)
        scores[batch] = np.einsum(
            "ij,ij->i", vectors[rows[batch]], queries[query_idx[batch]]
        )
    return scores
