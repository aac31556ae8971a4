"""Distributed aggregation over blocks of examples, the core step of iterative training.

A learner sends its small model state to the tasks, and their fixed-size statistics are combined
by tree aggregation. One pass covers all folds and candidates. Blocks are stored as an RDD because
a pass runs hundreds of times, and a DataFrame would incur query planning each time.
"""

from __future__ import annotations

import gc
import math
import operator
import pickle
import sys
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import cache, partial, reduce
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from moodmill.cluster import MAX_TASKS, ship_library
from moodmill.linalg.rows import rows_from_arrow

BLOCK_ROWS = 8192
_BLOCK_VALUES = 8_000_000
_TASK_ROWS = 16 * BLOCK_ROWS
_TASK_VALUES = 3_000_000
_TARGET_PARALLELISM = 8
_FAN_IN = 32
# Sparse rows are small relative to their aggregates, so past this task count, grow tasks first.
_MANY_TASKS = 24
_SPARSE_TASK_ROWS = 8 * _TASK_ROWS


class Block(NamedTuple):
    """A batch of examples from a single fold."""

    fold: int
    row_ids: np.ndarray
    classes: np.ndarray
    features: Any

    @classmethod
    def stack(cls, parts: Sequence[Block]) -> Block:
        folds, row_ids, classes, features = zip(*parts)
        stacked = type(features[0]).stack(features)
        return cls(folds[0], np.concatenate(row_ids), np.concatenate(classes), stacked)


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def map_batches(
    df: DataFrame, work: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Apply ``work``, which returns a dict of output columns, to each non-empty Arrow batch."""
    ship_library(df.sparkSession)
    pa_schema = arrow_schema(schema)
    return df.mapInArrow(
        lambda batches: (
            pa.record_batch(work(batch), schema=pa_schema) for batch in batches if batch
        ),
        schema,
    )


def map_blocks(
    df: DataFrame, work: Callable[[Block], Iterable[dict]], schema: str
) -> DataFrame:
    """Apply ``work``, which yields dicts of output columns, to each block of examples."""
    ship_library(df.sparkSession)
    pa_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        freeze_imports()
        for block in _coalesce_blocks(_batches_to_blocks(batches)):
            for columns in work(block):
                yield pa.record_batch(columns, schema=pa_schema)

    return df.mapInArrow(process_partition, schema)


def _batches_to_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    for batch in filter(len, batches):
        folds = batch["fold"].to_numpy()
        for fold in np.unique(folds).tolist():
            fold_batch = batch.filter(folds == fold)
            classes = fold_batch["class_id"].fill_null(-1).to_numpy().astype(np.int8)
            yield Block(
                fold,
                fold_batch["row_id"].to_numpy(),
                classes,
                rows_from_arrow(fold_batch),
            )


def _coalesce_blocks(parts: Iterable[Block]) -> Iterator[Block]:
    fold_buffers = defaultdict(list)
    for part in parts:
        fold_buffers[part.fold].append(part)
        if _is_full(fold_buffers[part.fold]):
            yield Block.stack(fold_buffers.pop(part.fold))
    yield from map(Block.stack, fold_buffers.values())


def _replicate_to_other_folds(folds: Sequence[int], block: Block) -> Iterator[Block]:
    return (block._replace(fold=fold) for fold in folds if fold != block.fold)


def _is_full(parts: list[Block]) -> bool:
    n_values = sum(part.features.values.size for part in parts)
    return (
        n_values >= _BLOCK_VALUES
        or sum(len(part.row_ids) for part in parts) >= BLOCK_ROWS
    )


class DistributedBlocks:
    """Examples batched into blocks and partitioned across the cluster.

    With ``shared_by``, each block is stored once, under its holdout fold, and that single copy is
    reused to train the models of all other folds.
    """

    def __init__(self, blocks: RDD, shared_by: Sequence[int] = ()):
        self._stored, self._shared_by = blocks, shared_by
        self.rdd = (
            blocks.flatMap(partial(_replicate_to_other_folds, shared_by))
            if shared_by
            else blocks
        )

    @classmethod
    def of(
        cls, df: DataFrame, folds: Sequence[int], fold_size: int, row_size: int
    ) -> DistributedBlocks:
        """Partition the rows of ``folds``, each about ``fold_size`` rows of ``row_size`` values.

        Rows are range-partitioned over the first half of every fold, followed by the second halves.
        Each task therefore covers few folds and returns few statistics, but never has a whole fold.
        Partitioning depends only on the data, not its layout or the cluster, so training is
        reproducible.
        """
        n_tasks = _n_tasks(len(folds) * fold_size, row_size, "indices" in df.columns)
        half = "(xxhash64(row_id) & 1)"
        fold_idx = f"(array_position(array({', '.join(map(str, folds))}), fold) - 1)"
        offset = f"shiftrightunsigned(xxhash64(row_id), 24) / {2.0**40}D"
        partition_id = expr(
            f"int(({half} + ({fold_idx} + {offset}) / {len(folds)}) / 2 * {n_tasks})"
        )
        return cls(_sort_and_pack_blocks(df.repartitionById(n_tasks, partition_id)))

    @classmethod
    def shared(
        cls, df: DataFrame, folds: Sequence[int], fold_size: int, row_size: int
    ) -> DistributedBlocks:
        """Like ``of``, but each input row appears once, with ``fold`` set to its holdout fold."""
        n_tasks = _n_tasks(len(folds) * fold_size, row_size)
        partition_id = expr(f"int(pmod(xxhash64(row_id), {n_tasks}))")
        return cls(
            _sort_and_pack_blocks(df.repartitionById(n_tasks, partition_id)), folds
        )

    @classmethod
    def in_place(cls, df: DataFrame) -> DistributedBlocks:
        """Build blocks without a shuffle, for operations that do not depend on partitioning."""
        return cls(_to_block_rdd(df))

    def evened(
        self, prepare: Callable[[Block], Block], n_rows: int, row_size: int
    ) -> DistributedBlocks:
        """Apply ``prepare`` and repartition round-robin to balance uneven folds across tasks."""
        n_tasks = _n_tasks(n_rows, row_size)
        indexed_rdd = self.rdd.zipWithIndex().map(
            lambda pair: (pair[1], prepare(pair[0]))
        )
        sort_by_key = partial(sorted, key=operator.itemgetter(0))
        return DistributedBlocks(
            indexed_rdd.partitionBy(n_tasks).mapPartitions(sort_by_key).values()
        )

    @contextmanager
    def cached(
        self, prepare: Callable[[Block], Block] | None = None
    ) -> Iterator[DistributedBlocks]:
        """Persist the prepared blocks until exit. Lost partitions are recomputed from lineage."""
        if prepare is None:
            cached_rdd = self._stored.map(lambda block: block)
            shared_by = self._shared_by
        else:
            per_fold_rdd = (
                self.rdd.mapPartitions(_coalesce_blocks)
                if self._shared_by
                else self.rdd
            )
            cached_rdd = per_fold_rdd.map(prepare)
            shared_by = ()
        cached_rdd.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            yield DistributedBlocks(cached_rdd, shared_by)
        finally:
            cached_rdd.unpersist()

    def total(
        self,
        compute_stats: Callable[[Block], Any],
        combine: Callable = operator.add,
        conclude: Callable[[dict], Any] = dict,
        most_fetched: int = _TARGET_PARALLELISM,
    ) -> Any:
        """Aggregate ``compute_stats`` over the blocks of each fold, skipping None results.

        With more than ``most_fetched`` partitions, partial sums are tree-reduced on the executors
        in a deterministic order, and only the result of ``conclude`` is collected to the driver.
        """

        def merge(acc: dict, other: dict) -> dict:
            for fold, stats in other.items():
                acc[fold] = combine(acc[fold], stats) if fold in acc else stats
            return acc

        def aggregate_partition(blocks: Iterable[Block]) -> Iterator[dict]:
            freeze_imports()
            totals = {}
            for block in blocks:
                stats = compute_stats(block)
                if stats is not None:
                    merge(totals, {block.fold: stats})
            yield totals

        sums = self.rdd.mapPartitions(aggregate_partition)
        if (n_sums := sums.getNumPartitions()) <= most_fetched:
            return conclude(reduce(merge, sums.collect(), {}))
        while n_sums > 1:
            n_sums = math.ceil(n_sums / _FAN_IN)
            sums = _gather_task_results(sums, n_sums).map(
                lambda parts: reduce(merge, parts, {})
            )
        return sums.map(conclude).collect()[0]


def _gather_task_results(sums: RDD, n_groups: int) -> RDD:
    """Group the results of every ``_FAN_IN`` tasks (one each) into a list, in partition order."""
    keyed_rdd = sums.mapPartitionsWithIndex(
        lambda index, results: (
            (index // _FAN_IN, (index, result)) for result in results
        )
    )
    grouped_rdd = keyed_rdd.partitionBy(n_groups).values().glom().filter(len)
    return grouped_rdd.map(
        lambda pairs: [v for _, v in sorted(pairs, key=operator.itemgetter(0))]
    )


def _n_tasks(n_rows: int, row_size: int, is_sparse: bool = False) -> int:
    tasks_for_parallelism = min(
        math.ceil(n_rows * row_size / _TASK_VALUES), _TARGET_PARALLELISM
    )
    tasks_for_size = math.ceil(n_rows / _TASK_ROWS)
    if is_sparse:
        tasks_for_size = max(
            min(tasks_for_size, _MANY_TASKS), math.ceil(n_rows / _SPARSE_TASK_ROWS)
        )
    return min(max(2, tasks_for_parallelism, tasks_for_size), MAX_TASKS)


def _sort_and_pack_blocks(partitioned_df: DataFrame) -> RDD:
    return _to_block_rdd(partitioned_df.sortWithinPartitions("fold", "row_id"))


def _to_block_rdd(df: DataFrame) -> RDD:
    pickled_df = map_blocks(
        df, lambda block: [{"block": [pickle.dumps(block)]}], "block binary"
    )
    return pickled_df.rdd.map(lambda row: pickle.loads(row.block))


def freeze_imports() -> None:
    """Exclude loaded modules from the GC that workers run after every task.

    This halves the runtime of a short pass.
    """
    _freeze_once(len(sys.modules))


@cache
def _freeze_once(n_modules: int) -> None:
    gc.freeze()
