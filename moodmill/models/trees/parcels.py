"""Shuffle rows to the leaf partitions of a forest, where each tree needs its own copy.

Each shuffle record holds the binned rows of one block that belong to one leaf partition. Partitions
are processed in waves, and a wave's shuffle files are removed as soon as its results are
checkpointed. Shuffle disk usage therefore does not grow with the number of trees.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast
from pyspark.sql import DataFrame, SparkSession

from moodmill.cluster import checkpointed
from moodmill.linalg.blocks import Block, freeze_imports
from moodmill.models.trees.crowns import TreeGroup
from moodmill.models.trees.fitted import TopTrees, Subtrees
from moodmill.models.trees.grove import ForestBuilder
from moodmill.models.trees.histograms import find_runs, union_cells
from moodmill.models.trees.nodes import (
    NONE,
    DenseColumns,
    NodeAssignments,
    to_columnar,
    make_roots,
)

BUILDER_BATCH_VALUES = 600_000
# Batching sparse trees amortizes their thousands of steps, but each tree indexes all entries.
_BUILDER_BATCH_ENTRIES = 16_000_000
_ENTRIES_PER_SAMPLE = 3


class SharedTopGroups(NamedTuple):
    """Tree groups with identical top trees, and a mask of the leaves still to be split.

    Groups are sorted by ascending minimum leaf size.
    """

    bundles: list[TreeGroup]
    crowns: list[TopTrees]
    unfinished: np.ndarray

    def leaves_of(self, patches: Iterable[int]) -> np.ndarray:
        """Return a mask of these partitions' leaves over the first group's top-tree nodes."""
        top_trees = self.crowns[0]
        return (top_trees.nodes["left"] == NONE) & np.isin(
            top_trees.patches, list(patches)
        )


class SubtreeTask(NamedTuple):
    """One task's leaf partition, with its training and held-out rows (if any) in columnar form."""

    twins: SharedTopGroups
    leaves: np.ndarray
    fitting: Block | None
    held_out: Block | None

    def tree_groups(self) -> list[np.ndarray]:
        """Split the partition's tree indices into batches to keep histograms small."""
        trees = np.unique(self.twins.crowns[0].nodes["tree"][self.leaves])
        rows = self.fitting
        n_held_out = len(self.held_out.row_ids) if self.held_out else 0
        batch_size = BUILDER_BATCH_VALUES // max(n_held_out, 1)
        if rows and isinstance(rows.features, DenseColumns):
            n_values = len(rows.row_ids) * self.twins.bundles[0].rules.n_drawn
            batch_size = min(batch_size, BUILDER_BATCH_VALUES // max(n_values, 1))
        elif rows:
            n_entries = len(rows.features.by_row.indices) + _ENTRIES_PER_SAMPLE * len(
                rows.row_ids
            )
            batch_size = min(batch_size, _BUILDER_BATCH_ENTRIES // n_entries)
        return np.array_split(trees, math.ceil(len(trees) / max(batch_size, 1)))

    def grow(self, trees: np.ndarray) -> Iterator[tuple[TopTrees, Subtrees | None]]:
        """Yield each group's top trees and subtrees.

        A group reuses the previous group's subtrees, refitting only the parts that violate its
        minimum leaf size.
        """
        groups, group_top_trees, is_splittable = self.twins
        nodes = group_top_trees[0].nodes
        rows = self.fitting
        origins = np.flatnonzero(
            self.leaves & is_splittable & np.isin(nodes["tree"], trees)
        )
        if not len(origins):
            yield from ((top_trees, None) for top_trees in group_top_trees)
            return
        origin_nodes = nodes[origins]
        root_fields = (
            origin_nodes["counts"],
            origin_nodes["depth"],
            0,
            origin_nodes["path"],
        )
        roots = make_roots(np.searchsorted(trees, origin_nodes["tree"]), *root_fields)
        builder = ForestBuilder(groups[0].rules, groups[0].trees[trees], roots)
        weights = builder.rules.row_weights(builder.trees, rows.row_ids)
        leaf_ids = group_top_trees[0].leaves(rows.features, len(rows.row_ids), trees)
        root_ids = np.where(
            weights > 0, map_leaves_to_roots(leaf_ids, origins, len(nodes)), NONE
        )
        assignments = NodeAssignments(rows.features, root_ids, 2 * root_ids.size)
        classes = np.tile(rows.classes, len(trees))
        for group, top_trees in zip(groups, group_top_trees):
            if group.rules != builder.rules:
                builder.tighten(group.rules, assignments)
            yield top_trees, Subtrees(
                origins, builder.finish(assignments, classes, weights.ravel())
            )


def map_leaves_to_roots(
    leaves: np.ndarray, origins: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Map each top-tree leaf in ``leaves`` to its subtree root index, or NONE."""
    root_by_leaf = np.full(n_nodes, NONE, np.int32)
    root_by_leaf[origins] = np.arange(len(origins))
    return root_by_leaf[leaves]


def run_subtree_tasks(
    spark: SparkSession,
    coded: RDD,
    twins: dict[int, SharedTopGroups],
    patches: list[tuple[int, int]],
    at_once: int,
    work: Callable[[RDD], RDD],
    schema: str,
) -> DataFrame:
    """Run one task per leaf partition, ``at_once`` per wave, and union the results.

    ``work`` maps an RDD of subtree tasks to an RDD of Arrow batches. ``coded`` holds cached
    ``(is_held_out, binned block)`` pairs; shuffle cleanup stops at that cache. Each entry in
    ``patches`` is a key in ``twins`` and a leaf partition ID.
    """
    groups_bc = spark.sparkContext.broadcast(twins)
    result_dfs = []
    for start in range(0, len(patches), at_once):
        wave = patches[start : start + at_once]
        shuffled = coded.flatMap(
            partial(_route_rows_to_tasks, groups_bc, wave)
        ).partitionBy(len(wave), int)
        tasks = shuffled.values().mapPartitionsWithIndex(
            partial(_build_subtree_task, groups_bc, wave)
        )
        results = work(tasks).map(lambda batch: (_compress_batch(batch),))
        result_dfs.append(checkpointed(spark.createDataFrame(results, "batch binary")))
        results.cleanShuffleDependencies(blocking=True)
    if not result_dfs:
        return spark.createDataFrame([], schema)
    return reduce(DataFrame.unionByName, result_dfs).mapInArrow(
        _decompress_batches, schema
    )


def _route_rows_to_tasks(
    twins: Broadcast, shift: list[tuple[int, int]], source: tuple[bool, Block]
) -> Iterator[tuple[int, tuple[bool, Block]]]:
    (is_held_out, block), tasks, columns = source, defaultdict(dict), None
    for task, (group_id, partition_id) in enumerate(shift):
        if twins.value[group_id].crowns[0].fold == block.fold:
            tasks[group_id][partition_id] = task
    for group_id, task_by_partition in tasks.items():
        groups = twins.value[group_id]
        n_rows = len(block.row_ids)
        group = groups.bundles[0]
        top_trees = groups.crowns[0]
        leaf_mask = groups.leaves_of(task_by_partition)
        if not np.ptp(top_trees.patches):
            yield task_by_partition[top_trees.patches[0]], source
            continue
        columns = columns or to_columnar(block.features, top_trees.width)
        trees = np.unique(top_trees.nodes["tree"][leaf_mask])
        leaf_ids = top_trees.leaves(columns, n_rows, trees)
        is_routed = leaf_mask[leaf_ids]
        if not is_held_out:
            is_routed &= groups.unfinished[leaf_ids]
            is_routed &= group.rules.row_weights(group.trees[trees], block.row_ids) > 0
        routing_keys = union_cells(
            top_trees.patches[leaf_ids[is_routed]] * n_rows + np.nonzero(is_routed)[1]
        )
        for start, length in zip(*find_runs(routing_keys // n_rows)):
            row_idx = routing_keys[start : start + length] % n_rows
            rows = (
                block.row_ids[row_idx],
                block.classes[row_idx],
                block.features.take(row_idx),
            )
            yield task_by_partition[routing_keys[start] // n_rows], (
                is_held_out,
                Block(block.fold, *rows),
            )


def _build_subtree_task(
    twins: Broadcast,
    shift: list[tuple[int, int]],
    task: int,
    parcels: Iterable[tuple[bool, Block]],
) -> Iterator[SubtreeTask]:
    freeze_imports()
    (group_id, partition_id), blocks_by_split = shift[task], defaultdict(list)
    groups = twins.value[group_id]
    for is_held_out, block in parcels:
        blocks_by_split[is_held_out].append(block)

    def build_columnar_block(is_held_out: bool) -> Block | None:
        if is_held_out not in blocks_by_split:
            return None
        rows = Block.stack(blocks_by_split.pop(is_held_out))
        return rows._replace(
            features=to_columnar(rows.features, groups.crowns[0].width)
        )

    yield SubtreeTask(
        groups,
        groups.leaves_of([partition_id]),
        build_columnar_block(False),
        build_columnar_block(True),
    )


def _compress_batch(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _decompress_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for payload in batch["batch"]:
            yield from pa.ipc.open_stream(payload.as_py())
