"""Train trees of any depth on any number of rows, based on PLANET (Panda et al., 2009).

Large nodes are split using histograms aggregated across the cluster. The rows of the small nodes
below them are then shuffled into leaf partitions of bounded size, each completed by one task.
Trees with too many large nodes for a single broadcast are trained and stored in batches.
"""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack
from functools import reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from moodmill.cluster import MAX_TASKS, checkpointed, create_small_df
from moodmill.linalg.blocks import Block, DistributedBlocks, arrow_schema
from moodmill.models.examples import Examples
from moodmill.models.trees.bins import Bins, fit_bins
from moodmill.models.trees.crowns import TreeGroup, TreeBatch, grow_top_trees
from moodmill.models.trees.fitted import (
    MODEL_SCHEMA,
    TASK_ROWS,
    TopTrees,
    LeafPartition,
    Subtrees,
    serialise_arrays,
    send_to_patches,
)
from moodmill.models.trees.grove import ForestBuilder, TreeParams
from moodmill.models.trees.nodes import NONE, DenseColumns, to_columnar, make_roots
from moodmill.models.trees.parcels import (
    BUILDER_BATCH_VALUES,
    SubtreeTask,
    SharedTopGroups,
    run_subtree_tasks,
)
from moodmill.models.trees.peeling import split_large_leaves

_FEWEST_TREES, _MOST_TREES = 25, 50
# Limit on trees times rows per tree group, which bounds the subtrees in one leaf partition.
_MAX_GROUP_SAMPLES = 8_000_000
# Memory budget of a task that grows the subtrees of a forest.
_FOREST_TASK_BYTES = 512 << 20
# Each round of tasks shuffles about this many copies of a fold's binned features, or enough to
# give every core two tasks.
_SHIFT_COPIES = 16


def grow_trees(
    examples: Examples,
    min_leaf_sizes: Sequence[int],
    max_depth: float = math.inf,
    n_trees: int = 1,
    randomised: bool = False,
    task_rows: int | None = None,
) -> DataFrame:
    """Train ``n_trees`` Gini trees per fold and minimum leaf size, and return the model table."""
    trainer = TreeTrainer(
        examples, min_leaf_sizes, max_depth, n_trees, randomised, task_rows
    )
    batch_dfs = []
    for plan in trainer.canopies(most_bundles=n_trees):
        if randomised:
            subtrees_df = trainer.in_shifts(plan, _subtree_batches, MODEL_SCHEMA)
        else:
            subtrees_df = _finish_subtrees(examples, *plan[:-1])
        top_tree_rows = [top_trees.to_row() for top_trees in plan.crowns.values()]
        top_trees_df = create_small_df(examples.spark, top_tree_rows, MODEL_SCHEMA)
        top_trees_df = top_trees_df.coalesce(1).withColumn("is_crown", lit(True))
        batch_df = top_trees_df.unionByName(
            subtrees_df.withColumn("is_crown", lit(False))
        )
        batch_dfs.append(batch_df if plan.is_last else checkpointed(batch_df))
    return reduce(DataFrame.unionByName, batch_dfs)


class SubtreePlan(NamedTuple):
    """One batch's tree groups, top trees and masks of unfinished leaves, keyed by group id."""

    bundles: dict[int, TreeGroup]
    crowns: dict[int, TopTrees]
    unfinished: dict[int, np.ndarray]
    n_patches: int
    is_last: bool


class TreeTrainer:
    """Shared training steps, whether the trees are stored or only used to compute votes."""

    def __init__(
        self,
        examples: Examples,
        min_leaf_sizes: Sequence[int],
        max_depth: float,
        n_trees: int,
        randomised: bool,
        task_rows: int | None,
    ):
        self.examples = examples
        self.min_leaves = sorted(min_leaf_sizes)
        self.n_trees = n_trees
        self.shared_rules = max_depth, randomised, examples.seed
        self.bins = fit_bins(examples, examples.fitting_blocks)
        self.fold_rows = max(map(examples.n_fitting, examples.widths))
        if task_rows is None:
            is_large_forest = randomised and self.fold_rows > TASK_ROWS // 2
            task_rows = _forest_task_rows(examples) if is_large_forest else TASK_ROWS
        # A small forest is parallelised by tree, but a single tree must be parallelised by node.
        self.node_rows = max(1, min(task_rows, n_trees * self.fold_rows // 2))

    def canopies(self, most_bundles: int) -> Iterator[SubtreePlan]:
        """Grow the top trees and yield a subtree plan for each batch.

        Large row counts increase the number of tree groups per fit, up to ``most_bundles``.
        """
        examples = self.examples
        bins = self.bins
        n_trees = self.n_trees
        spark, widths = examples.spark, examples.widths
        groups_per_fit = max(
            math.ceil(n_trees / _MOST_TREES),
            min(
                spark.sparkContext.defaultParallelism // len(widths),
                n_trees // _FEWEST_TREES,
            ),
            min(
                math.ceil(n_trees * self.fold_rows / _MAX_GROUP_SAMPLES),
                most_bundles,
                n_trees,
            ),
        )
        groups = [
            TreeGroup(
                fold,
                TreeParams(
                    widths[fold], bins[fold].levels, min_leaf, *self.shared_rules
                ),
                trees,
                not examples.is_dense,
            )
            for fold in examples.class_sizes
            for min_leaf in self.min_leaves
            for trees in np.array_split(np.arange(n_trees), groups_per_fit)
        ]
        max_nodes = 2 << int(min(self.shared_rules[0], 62))
        expected_nodes = 1 + min(4 * (self.fold_rows // self.node_rows), max_nodes)

        def encode_columnar(block: Block) -> Block:
            codes = bins[block.fold].encode(block).features
            return block._replace(features=to_columnar(codes, widths[block.fold]))

        n_groups = n_partitions = 0
        with examples.fitting_blocks.cached(encode_columnar) as blocks:
            for batch in grow_top_trees(
                spark, blocks, groups, self.node_rows, expected_nodes
            ):
                plan = self._numbered(batch, n_groups, n_partitions)
                yield plan
                n_groups, n_partitions = (
                    n_groups + len(batch.bundles),
                    n_partitions + plan.n_patches,
                )

    def _numbered(
        self, batch: TreeBatch, first_group_id: int, first_partition_id: int
    ) -> SubtreePlan:
        groups = dict(enumerate(batch.bundles, first_group_id))
        top_trees_by_group = {}
        unfinished = {}
        next_partition_id = first_partition_id
        for (group_id, (fold, params, *_)), nodes in zip(groups.items(), batch.nodes):
            is_small = nodes["counts"].sum(axis=1) <= batch.node_rows
            unfinished[group_id] = (
                is_small & (nodes["left"] == NONE) & params.may_split(nodes)
            )
            partition_ids = np.full(len(nodes), next_partition_id)
            bins = self.bins[fold]
            if self.examples.n_fitting(fold) > batch.node_rows:
                partition_ids += _assign_leaf_partitions(
                    nodes, unfinished[group_id], batch.node_rows
                )
            top_trees_by_group[group_id] = TopTrees(
                fold,
                params.min_leaf,
                group_id,
                params.width,
                bins,
                nodes,
                partition_ids,
            )
            next_partition_id = int(partition_ids.max()) + 1
        return SubtreePlan(
            groups,
            top_trees_by_group,
            unfinished,
            next_partition_id - first_partition_id,
            batch.is_last,
        )

    def in_shifts(
        self,
        plan: SubtreePlan,
        work: Callable[[RDD], RDD],
        schema: str,
        with_held_out: bool = False,
    ) -> DataFrame:
        """Apply ``work`` to the plan's subtree tasks in rounds. See :func:`run_subtree_tasks`."""
        examples, bins, (groups, top_trees_by_group, unfinished, *_) = (
            self.examples,
            self.bins,
            plan,
        )
        shared_groups = {
            group_id: SharedTopGroups(
                [*map(groups.get, shared_ids)],
                [*map(top_trees_by_group.get, shared_ids)],
                unfinished[group_id],
            )
            for group_id, shared_ids in _group_by_top_trees(
                groups, top_trees_by_group, unfinished, even_bare=True
            ).items()
        }
        partition_keys = []
        for group_id in shared_groups:
            leaf_mask = (
                top_trees_by_group[group_id].nodes["left"] == NONE
                if with_held_out
                else unfinished[group_id]
            )
            partition_keys += [
                (group_id, partition_id)
                for partition_id in np.unique(
                    top_trees_by_group[group_id].patches[leaf_mask]
                ).tolist()
            ]
        n_cores = examples.spark.sparkContext.defaultParallelism
        target_tasks = _SHIFT_COPIES * math.ceil(self.fold_rows / self.node_rows)
        tasks_per_round = min(
            n_cores * max(2, math.ceil(target_tasks / n_cores)), MAX_TASKS
        )

        def encode(block: Block) -> Block:
            return bins[block.fold].encode(block) if block.fold in bins else block

        with ExitStack() as stack:
            train_blocks = stack.enter_context(examples.fitting_blocks.cached(encode))
            binned_rdd = train_blocks.rdd.map(lambda block: (False, block))
            if with_held_out:
                held_out_blocks = stack.enter_context(
                    DistributedBlocks.in_place(examples.held_out).cached(encode)
                )
                binned_rdd = binned_rdd.union(
                    held_out_blocks.rdd.map(lambda block: (True, block))
                )
            return run_subtree_tasks(
                examples.spark,
                binned_rdd,
                shared_groups,
                partition_keys,
                tasks_per_round,
                work,
                schema,
            )


def _forest_task_rows(examples: Examples) -> int:
    """Estimate how many rows fit in a task's memory budget.

    Each row needs two copies of its bin codes, its histogram cells for one step, and its nodes.
    """
    if examples.is_dense:
        row_bytes = 2 * examples.width + 24 * math.isqrt(examples.width)
    else:
        nnz_by_fold = examples.fitting_blocks.total(
            lambda block: block.features.values.size
        )
        row_bytes = 40 * max(
            count / examples.n_fitting(fold) for fold, count in nnz_by_fold.items()
        )
    return max(TASK_ROWS, int(_FOREST_TASK_BYTES / (row_bytes + 96)))


def _subtree_batches(plots: RDD) -> RDD:
    output_schema = arrow_schema(MODEL_SCHEMA)

    def grow_subtrees(task: SubtreeTask) -> Iterator[pa.RecordBatch]:
        for top_trees, subtrees in chain.from_iterable(
            map(task.grow, task.tree_groups())
        ):
            if subtrees:
                key_values = (
                    top_trees.fold,
                    top_trees.min_leaf,
                    top_trees.bundle,
                    top_trees.patches[subtrees.origins[0]],
                )
                yield pa.record_batch(
                    [
                        [value]
                        for value in (
                            *key_values,
                            serialise_arrays(**subtrees._asdict()),
                        )
                    ],
                    output_schema,
                )

    return plots.flatMap(grow_subtrees)


def _assign_leaf_partitions(
    nodes: np.ndarray, unfinished: np.ndarray, node_rows: int
) -> np.ndarray:
    """Assign unfinished leaves to single-tree partitions of fewer than ``2 * node_rows`` rows.

    All finished leaves share partition 0, so a row is copied once for all trees that end there.
    """
    partition_ids = np.zeros(len(nodes), np.int64)
    next_partition_id = 1
    for tree in np.unique(nodes["tree"][unfinished]):
        tree_leaves = np.flatnonzero(unfinished & (nodes["tree"] == tree))
        partition_ids[tree_leaves] = (
            next_partition_id
            + np.cumsum(nodes["counts"][tree_leaves].sum(axis=1)) // node_rows
        )
        next_partition_id = partition_ids[tree_leaves[-1]] + 1
    return partition_ids


def _finish_subtrees(
    examples: Examples,
    groups: dict[int, TreeGroup],
    top_trees_by_group: dict[int, TopTrees],
    unfinished: dict[int, np.ndarray],
    n_partitions: int,
) -> DataFrame:
    sc = examples.spark.sparkContext
    shared_ids_by_group = _group_by_top_trees(groups, top_trees_by_group, unfinished)
    duplicate_ids = {
        group_id
        for shared_ids in shared_ids_by_group.values()
        for group_id in shared_ids[1:]
    }
    top_trees_by_group, unfinished = sc.broadcast(top_trees_by_group), sc.broadcast(
        unfinished
    )
    output_schema = arrow_schema(MODEL_SCHEMA)

    def should_route(
        top_trees: TopTrees, block: Block, leaves: np.ndarray
    ) -> np.ndarray:
        _, params, trees, _ = groups[top_trees.bundle]
        in_sample = params.row_weights(trees, block.row_ids) > 0
        return in_sample & unfinished.value[top_trees.bundle][leaves]

    def grow_subtrees(rows: pa.Table) -> pa.Table:
        partition = LeafPartition(top_trees_by_group.value, rows)
        records = []
        shared_groups = {
            group_id: groups[group_id]
            for group_id in shared_ids_by_group[partition.crown.bundle]
        }
        for group_id, subtrees in _grow_partition_subtrees(partition, shared_groups):
            top_trees = top_trees_by_group.value[group_id]
            key_values = (
                top_trees.fold,
                top_trees.min_leaf,
                group_id,
                int(top_trees.patches[partition.visited[0]]),
            )
            records.append(
                dict(
                    zip(
                        output_schema.names,
                        [*key_values, serialise_arrays(**subtrees._asdict())],
                    )
                )
            )
        return pa.Table.from_pylist(records, output_schema)

    n_tasks = min(max(n_partitions, 1), MAX_TASKS)
    return (
        send_to_patches(
            examples.fitting, top_trees_by_group, should_route, duplicate_ids
        )
        .withColumn("task", expr(f"int(patch % {n_tasks})"))
        .repartitionById(n_tasks, "task")
        .groupBy("task", "patch")
        .applyInArrow(grow_subtrees, MODEL_SCHEMA)
    )


def _group_by_top_trees(
    groups: dict[int, TreeGroup],
    top_trees_by_group: dict[int, TopTrees],
    unfinished: dict[int, np.ndarray],
    even_bare: bool = False,
) -> dict[int, list[int]]:
    """Return the ids of tree groups with identical top trees, keyed by the first id of each set.

    These groups share the first group's copy of the rows. Matches are common, as the minimum leaf
    size seldom changes a large node. Groups whose top trees are only roots keep their own tasks,
    unless ``even_bare`` is set.
    """
    ids_by_key = defaultdict(list)
    for group_id, (fold, _, trees, _) in groups.items():
        nodes = top_trees_by_group[group_id].nodes
        fingerprint = hashlib.sha256(
            trees.tobytes() + nodes.tobytes() + unfinished[group_id].tobytes()
        )
        ids_by_key[
            fold,
            fingerprint.digest() if even_bare or len(nodes) > len(trees) else group_id,
        ].append(group_id)
    return {group_ids[0]: group_ids for group_ids in ids_by_key.values()}


def _grow_partition_subtrees(
    patch: LeafPartition, shared_groups: dict[int, TreeGroup]
) -> Iterator[tuple[int, Subtrees]]:
    """Grow a leaf partition's subtrees, in batches of trees to keep the histograms small.

    ``shared_groups`` must be in ascending order of minimum leaf size. Each group reuses the
    previous group's trees and regrows only the nodes whose splits violate its own minimum.
    """
    first_group = next(iter(shared_groups.values()))
    params = first_group.rules
    n_rows = len(patch.row_ids)
    leaves = np.flatnonzero(np.bincount(patch.visited))
    leaf_trees = patch.crown.nodes["tree"][leaves]
    trees = np.unique(leaf_trees)
    values_per_row = params.n_drawn if isinstance(patch.columns, DenseColumns) else 1
    batch_size = max(1, BUILDER_BATCH_VALUES // (n_rows * values_per_row))

    for batch_trees in np.array_split(trees, math.ceil(len(trees) / batch_size)):
        origins = leaves[np.isin(leaf_trees, batch_trees)]
        origin_nodes = patch.crown.nodes[origins]
        inherited_fields = (
            origin_nodes["counts"],
            origin_nodes["depth"],
            0,
            origin_nodes["path"],
        )
        roots = make_roots(
            np.searchsorted(batch_trees, origin_nodes["tree"]), *inherited_fields
        )
        assignments, _, _ = patch.start_walk(
            Subtrees(origins, roots), 2 * len(batch_trees) * n_rows
        )
        builder = ForestBuilder(params, first_group.trees[batch_trees], roots)
        classes = np.tile(patch.classes, len(batch_trees))
        weights = params.row_weights(builder.trees, patch.row_ids).ravel()
        for group_id, group in shared_groups.items():
            if group.rules != builder.rules:
                builder.tighten(group.rules, assignments)
            if group.peels:
                split_large_leaves(builder, assignments, classes)
            yield group_id, Subtrees(
                origins, builder.finish(assignments, classes, weights)
            )
