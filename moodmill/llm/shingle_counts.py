"""Corpus-wide shingle frequency counting, with shingles packed into arrays.

Each task pre-aggregates its shingles and shuffles each distinct one once to its hash bucket. This
limits skew: even a shingle found in a third of all documents adds at most one entry per text block.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from moodmill.cluster import MAX_TASKS, get_num_partitions
from moodmill.functions.draws import splitmix64
from moodmill.llm.frames import (
    Batches,
    map_batches,
    split_batches,
    checkpoint_and_clean_shuffle,
    iter_sorted_groups,
)
from moodmill.llm.ragged import RaggedArray, lengths_to_offsets, run_starts
from moodmill.llm.words import shingle_sets

# Number of shingles a task counts at a time.
BLOCK_SHINGLES = 1 << 20

# Prefix filtering extends each set's minimum prefix by this fraction of the set size.
_EXTRA_FRACTION = Fraction(1, 12)

# Partial count of a set's shared prefix shingles. Only the set's first record carries its size.
_COUNTS_DTYPE = np.dtype([("id", np.int64), ("size", np.int32), ("shared", np.int32)])


def ceil_multiply(sizes: np.ndarray, fraction: Fraction) -> np.ndarray:
    return -(-sizes * fraction.numerator // fraction.denominator)


def flag_link_candidates(
    texts: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return ``n_shingles`` and ``may_link`` (false only if no link is possible) for each ``id``.

    Uses prefix filtering: if two sets sorted by hash share at least t shingles, the first c of
    those appear in the first ``size - t + c`` of each set. A set is pruned if too few of its prefix
    shingles occur in other prefixes, which keeps most documents out of the join.
    """
    n_buckets = min(2 * get_num_partitions(texts), MAX_TASKS)

    def extra_prefix_lengths(sizes: np.ndarray) -> np.ndarray:
        return np.minimum(
            ceil_multiply(sizes, _EXTRA_FRACTION), ceil_multiply(sizes, threshold)
        )

    def iter_prefixes(batches: Batches) -> Iterator[tuple[np.ndarray, ...]]:
        for batch in split_batches(batches, "text"):
            sets = shingle_sets(RaggedArray.of_bytes(batch["text"]), width)
            sizes = sets.lengths
            prefixes = sets.heads(
                sizes - ceil_multiply(sizes, threshold) + extra_prefix_lengths(sizes)
            )
            yield batch[
                "id"
            ].to_numpy().copy(), sizes, prefixes.lengths, prefixes.values

    def pre_aggregate(batches: Batches) -> Iterator[list]:
        """Count shingles shared within each block, and send the rest to buckets for lookup."""
        for ids, sizes, lengths, shingles in _concat_into_blocks(
            iter_prefixes(batches)
        ):
            order = np.argsort(shingles)
            row_idx = np.repeat(np.arange(len(ids)), lengths)
            starts = run_starts(shingles[order])
            is_singleton = np.diff(starts, append=len(order)) == 1
            singleton_idx = np.sort(order[starts[is_singleton]])
            common = shingles[order[starts[~is_singleton]]]
            n_shared = lengths - np.bincount(row_idx[singleton_idx], minlength=len(ids))

            queries, doc_ids = _group_by_bucket(
                n_buckets, shingles[singleton_idx], ids[row_idx[singleton_idx]]
            )
            run_bounds = np.union1d(run_starts(doc_ids.values), doc_ids.offsets)
            bucket_offsets = np.searchsorted(run_bounds, doc_ids.offsets)
            columns = (
                pack_counts(ids, sizes, n_shared),
                queries,
                RaggedArray(doc_ids.values[run_bounds[:-1]], bucket_offsets),
                RaggedArray(np.diff(run_bounds).astype(np.int32), bucket_offsets),
                *_group_by_bucket(n_buckets, common),
            )
            yield [range(n_buckets), *map(RaggedArray.to_binary, columns)]

    def pack_counts(
        ids: np.ndarray, sizes: np.ndarray, n_shared: np.ndarray
    ) -> RaggedArray:
        records = np.rec.fromarrays([ids, sizes, n_shared], dtype=_COUNTS_DTYPE)
        return _group_by_bucket(n_buckets, splitmix64(ids), records)[1]

    def count_shared(batches: Batches) -> Iterator[list]:
        """Count each set's shingles found in other prefixes, and bucket the counts by id."""
        for rows in iter_sorted_groups(batches, "bucket"):
            yield [rows["bucket"], rows["tallies"]]
            queries = _unpack_values(rows["asked"])
            counts = _totals_by_shingle(
                np.concatenate([queries, _unpack_values(rows["common"])])
            )
            doc_ids = np.repeat(
                _unpack_values(rows["askers"]), _unpack_values(rows["runs"], np.int32)
            )
            ids, n_shared = np.unique(
                doc_ids[counts[: len(queries)] > 1], return_counts=True
            )
            yield [
                range(n_buckets),
                pack_counts(ids, np.zeros_like(ids), n_shared).to_binary(),
            ]

    def flag_candidates(batches: Batches) -> Iterator[list]:
        for rows in iter_sorted_groups(batches, "bucket"):
            records = _unpack_values(rows["tallies"], _COUNTS_DTYPE)
            ids, row_idx = np.unique(records["id"], return_inverse=True)
            sized_idx = np.flatnonzero(records["size"])
            sizes = records["size"][sized_idx].astype(np.int64)
            n_shingles = np.zeros_like(ids)
            np.maximum.at(n_shingles, row_idx[sized_idx], sizes)
            n_shared = np.bincount(row_idx, records["shared"])[row_idx[sized_idx]]
            has_min_overlap = n_shared >= extra_prefix_lengths(
                ceil_multiply(sizes, threshold)
            )
            yield [
                ids,
                n_shingles,
                np.bincount(row_idx[sized_idx], has_min_overlap, len(ids)) > 0,
            ]

    counts_schema = "bucket int, tallies binary"
    pre_aggregated = map_batches(
        texts,
        pre_aggregate,
        f"{counts_schema}, asked binary, askers binary, runs binary, common binary",
    )
    shared_counts = map_batches(
        _repartition_by_index(pre_aggregated, n_buckets, "bucket"),
        count_shared,
        counts_schema,
    )
    schema = "id bigint, n_shingles bigint, may_link boolean"
    return checkpoint_and_clean_shuffle(
        map_batches(
            _repartition_by_index(shared_counts, n_buckets, "bucket"),
            flag_candidates,
            schema,
        )
    )


def keep_shared_shingles(sets: DataFrame, n_shingles: int) -> DataFrame:
    """Filter each set's packed ``shingles`` to those also found in another set, rarest first.

    Adds ``counts``, the number of sets containing each shingle. All other columns pass through and
    must include ``id``. ``sets`` is read twice, and ``n_shingles`` is an upper bound on its total
    shingle count.
    """
    parallelism = sets.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(parallelism, ceil(n_shingles / BLOCK_SHINGLES))
    block = pmod(xxhash64("id"), lit(n_blocks)).cast("int")
    passthrough = sets.drop("shingles")
    passthrough_columns = passthrough.columns

    def count_by_block(batches: Batches) -> Iterator[list]:
        for rows in iter_sorted_groups(batches, "block"):
            shingles, counts = np.unique(
                _unpack_values(rows["shingles"]), return_counts=True
            )
            bucket_shingles, bucket_counts = _group_by_bucket(
                n_blocks, shingles, counts.astype(np.int32)
            )
            bucket_ids = np.flatnonzero(bucket_shingles.lengths)
            block_ids = pa.repeat(rows["block"][0], len(bucket_ids))
            yield [
                bucket_ids,
                block_ids,
                bucket_shingles.to_binary().take(bucket_ids),
                bucket_counts.to_binary().take(bucket_ids),
            ]

    def merge_counts(batches: Batches) -> Iterator[list]:
        """Yield global counts for each block's shingles, in the order the block sent them."""
        for rows in iter_sorted_groups(batches, "bucket"):
            totals = _totals_by_shingle(
                _unpack_values(rows["shingles"]),
                _unpack_values(rows["counts"], np.int32),
            )
            totals = np.minimum(totals, np.iinfo(np.int32).max).astype(np.int32)
            totals_by_block = RaggedArray(
                totals, RaggedArray.of_bytes(rows["counts"], np.int32).offsets
            )
            yield [rows["bucket"], rows["block"], totals_by_block.to_binary()]

    def filter_shared(batches: Batches) -> Iterator[list]:
        for rows in iter_sorted_groups(batches, "block"):
            set_rows = rows.filter(rows["bucket"].is_null())
            shingles = RaggedArray.of_bytes(set_rows["shingles"], np.int64)
            distinct, codes = np.unique(shingles.values, return_inverse=True)
            totals = np.empty(len(distinct), np.int32)
            bucket_order = _group_by_bucket(
                n_blocks, distinct, np.arange(len(distinct))
            )[1]
            totals[bucket_order.values] = _unpack_values(rows["totals"], np.int32)

            shared_idx = np.flatnonzero(totals[codes] > 1)
            row_idx, counts = shingles.owners()[shared_idx], totals[codes[shared_idx]]
            order = np.argsort(row_idx << 32 | counts, kind="stable")
            offsets = lengths_to_offsets(np.bincount(row_idx, minlength=len(shingles)))
            filtered = (
                RaggedArray(values[order], offsets)
                for values in (shingles.values[shared_idx], counts)
            )
            yield [
                *set_rows.select(passthrough_columns).columns,
                *map(RaggedArray.to_binary, filtered),
            ]

    sets_with_block = sets.withColumn("block", block)
    partial_counts = map_batches(
        _repartition_by_index(
            sets_with_block.select("block", "shingles"), n_blocks, "block"
        ),
        count_by_block,
        "bucket int, block int, shingles binary, counts binary",
    )
    global_counts = map_batches(
        _repartition_by_index(partial_counts, n_blocks, "bucket"),
        merge_counts,
        "bucket int, block int, totals binary",
    )
    combined = _repartition_by_index(
        sets_with_block.unionByName(global_counts, True), n_blocks, "block", "bucket"
    )
    return map_batches(
        combined,
        filter_shared,
        f"{passthrough.schema.toDDL()}, shingles binary, counts binary",
    )


def fingerprints(sets: RaggedArray) -> list[bytes]:
    return [xxhash.xxh3_128_digest(shingles) for shingles in sets]


def _repartition_by_index(
    df: DataFrame, n_keys: int, key: str, *sort_columns: str
) -> DataFrame:
    """Create one sorted partition per value of a zero-based key, up to ``MAX_TASKS`` partitions."""
    return df.repartitionById(min(n_keys, MAX_TASKS), key).sortWithinPartitions(
        key, *sort_columns
    )


def _concat_into_blocks(
    parts: Iterable[tuple[np.ndarray, ...]],
) -> Iterator[Iterable[np.ndarray]]:
    """Concatenate consecutive array tuples into blocks of about ``BLOCK_SHINGLES`` entries."""
    buffer, size = [], 0
    for part in parts:
        buffer.append(part)
        size += len(part[0]) + len(part[-1])
        if size >= BLOCK_SHINGLES:
            yield map(np.concatenate, zip(*buffer))
            buffer, size = [], 0
    if buffer:
        yield map(np.concatenate, zip(*buffer))


def _group_by_bucket(
    n_buckets: int, hashes: np.ndarray, *arrays: np.ndarray
) -> list[RaggedArray]:
    """Group parallel arrays into one row per hash bucket, preserving order within each bucket."""
    bucket = (hashes % n_buckets).astype(np.min_scalar_type(n_buckets))
    order = np.argsort(bucket, kind="stable")
    offsets = lengths_to_offsets(np.bincount(bucket, minlength=n_buckets))
    return [RaggedArray(values[order], offsets) for values in (hashes, *arrays)]


def _unpack_values(column: pa.Array, dtype: type = np.int64) -> np.ndarray:
    return RaggedArray.of_bytes(column, dtype).values


def _totals_by_shingle(
    shingles: np.ndarray, counts: np.ndarray | None = None
) -> np.ndarray:
    """Return the total frequency of each entry's shingle, weighted by ``counts`` if given."""
    codes = np.unique(shingles, return_inverse=True)[1]
    return np.bincount(codes, counts)[codes]
