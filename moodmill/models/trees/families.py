"""Decision tree and random forest classifiers.

Candidates that differ only in depth limit or pruning strength share the same fitted trees,
so the 36 tree candidates need three trees per fold and the four forest candidates two forests.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce
from typing import ClassVar, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr

from moodmill.cluster import checkpointed
from moodmill.config import N_CLASSES
from moodmill.functions.draws import splitmix64
from moodmill.linalg.blocks import arrow_schema
from moodmill.linalg.rows import to_list_array
from moodmill.models.examples import Examples
from moodmill.models.family import ClassifierFamily, build_param_grid
from moodmill.models.trees.fitted import (
    TASK_ROWS,
    TopTrees,
    FittedTrees,
    LeafPartition,
    Subtrees,
    map_tree_batches,
)
from moodmill.models.trees.growth import TreeTrainer, grow_trees
from moodmill.models.trees.histograms import find_runs, union_cells
from moodmill.models.trees.nodes import NONE, NodeAssignments, group_inner_nodes
from moodmill.models.trees.parcels import SubtreeTask, map_leaves_to_roots
from moodmill.models.trees.pruning import (
    PruningThresholds,
    split_table,
    survives_pruning,
)

# Class probabilities are summed in fixed point, so that the result is independent of their order.
_VOTE_SCALE = 2.0**40
_VOTES_SCHEMA = (
    "fold int, candidate int, row_id bigint, class_id int, votes array<bigint>"
)
_MAX_BUFFERED_VOTE_BATCHES = 16


def _depth_limit(candidate: dict) -> float:
    return (
        math.inf
        if candidate.get("max_depth") is None
        else float(candidate["max_depth"])
    )


def _get_node_votes(
    nodes: np.ndarray, keep_mask: np.ndarray, root_votes: np.ndarray | None = None
) -> np.ndarray:
    """Return scaled class probabilities per node. Pruned nodes use their nearest kept ancestor."""
    counts = nodes["counts"]
    votes = np.rint(
        counts / np.maximum(counts.sum(axis=1, keepdims=True), 1) * _VOTE_SCALE
    )
    if root_votes is not None:
        votes[: len(root_votes)] = root_votes
    for inner_nodes in [] if keep_mask.all() else group_inner_nodes(nodes, "depth"):
        pruned_splits = inner_nodes[~keep_mask[nodes["left"][inner_nodes]]]
        votes[nodes["left"][pruned_splits]] = votes[
            nodes["left"][pruned_splits] + 1
        ] = votes[pruned_splits]
    return votes


def _count_votes(
    candidates: Sequence[dict],
    lifetimes: PruningThresholds,
    patch: LeafPartition,
    parts: list[Subtrees],
) -> dict:
    """Route a partition's rows to their leaves once, and sum their votes for each candidate."""
    top_trees = patch.crown
    n_rows = len(patch.row_ids)
    leaf_ids = patch.visited.astype(np.int64)
    n_nodes = len(top_trees.nodes)
    for subtrees in parts:
        visit_indices, subtree_leaves = patch.descend(subtrees)
        leaf_ids[visit_indices] = n_nodes + subtree_leaves
        n_nodes += len(subtrees.nodes)

    depths = set(map(_depth_limit, candidates))
    votes_by_candidate = {}
    thresholds_by_depth = {
        depth: [lifetimes.of(top_trees, part, depth) for part in [None, *parts]]
        for depth in depths
    }
    for candidate_idx, candidate in enumerate(candidates):
        if candidate["min_samples_leaf"] == top_trees.min_leaf:
            alpha = candidate.get("ccp_alpha", 0)
            top_mask, *subtree_masks = (
                survives_pruning(thresholds, alpha)
                for thresholds in thresholds_by_depth[_depth_limit(candidate)]
            )
            votes = [_get_node_votes(top_trees.nodes, top_mask)]
            for subtrees, keep_mask in zip(parts, subtree_masks):
                votes.append(
                    _get_node_votes(
                        subtrees.nodes, keep_mask, votes[0][subtrees.origins]
                    )
                )
            votes_by_class = np.vstack(votes).take(leaf_ids, axis=0).T
            votes_by_candidate[candidate_idx] = [
                np.bincount(patch.visitor, class_votes, n_rows)
                for class_votes in votes_by_class
            ]
    return {
        "fold": np.full(len(votes_by_candidate) * n_rows, top_trees.fold),
        "candidate": np.repeat(list(votes_by_candidate), n_rows),
        "row_id": np.tile(patch.row_ids, len(votes_by_candidate)),
        "class_id": np.tile(patch.classes, len(votes_by_candidate)),
        "votes": to_list_array(
            np.hstack(list(votes_by_candidate.values())).T.astype(np.int64)
        ),
    }


class _VoteBatch(NamedTuple):
    """Votes for a batch of rows from one fold, with shape (rows, candidates, classes)."""

    row_ids: np.ndarray
    classes: np.ndarray
    votes: np.ndarray

    @classmethod
    def summed(cls, parts: Sequence[_VoteBatch]) -> _VoteBatch:
        row_ids, classes, votes = map(np.concatenate, zip(*parts))
        order = np.lexsort((classes, row_ids))
        starts = union_cells(find_runs(row_ids[order])[0], find_runs(classes[order])[0])
        first_indices = order[starts]
        return cls(
            row_ids[first_indices],
            classes[first_indices],
            np.add.reduceat(votes[order], starts),
        )


def _grow_and_vote(
    candidates: Sequence[dict], n_boxes: int, plot: SubtreeTask
) -> Iterator[tuple]:
    """Grow a task's trees, discarding each after it votes, and yield votes bucketed by row hash."""
    if not (rows := plot.held_out):
        return
    n_rows = len(rows.row_ids)
    top_trees = plot.twins.crowns[0]
    totals = np.zeros((len(candidates), n_rows, N_CLASSES), np.int64)
    for trees in plot.tree_groups():
        top_leaves = top_trees.leaves(rows.features, n_rows, trees)
        for top_variant, subtrees in plot.grow(trees):
            leaf_ids = top_leaves
            if subtrees:
                roots = map_leaves_to_roots(
                    top_leaves, subtrees.origins, len(top_trees.nodes)
                )
                subtree_leaves = NodeAssignments(
                    rows.features, roots, len(subtrees.nodes)
                ).descend(subtrees.nodes)
                offset_leaves = len(top_trees.nodes) + subtree_leaves.reshape(
                    top_leaves.shape
                )
                leaf_ids = np.where(roots == NONE, top_leaves, offset_leaves)
            for total, candidate in zip(totals, candidates):
                if candidate["min_samples_leaf"] != top_variant.min_leaf:
                    continue
                depth = _depth_limit(candidate)
                votes = (
                    _get_node_votes(top_trees.nodes, top_trees.nodes["depth"] <= depth)
                    * plot.leaves[:, None]
                )
                if subtrees:
                    keep_mask = subtrees.nodes["depth"] <= depth
                    votes = np.vstack(
                        [
                            votes,
                            _get_node_votes(
                                subtrees.nodes, keep_mask, votes[subtrees.origins]
                            ),
                        ]
                    )
                total += votes.astype(np.int64).take(leaf_ids, axis=0).sum(axis=0)

    partition_ids = splitmix64(rows.row_ids) % np.uint64(n_boxes)
    order = np.argsort(partition_ids)
    votes_by_row = totals.swapaxes(0, 1)
    for indices in np.split(order, find_runs(partition_ids[order])[0][1:]):
        batch = _VoteBatch(
            rows.row_ids[indices], rows.classes[indices], votes_by_row[indices]
        )
        yield int(partition_ids[indices[0]]), (rows.fold, batch)


def _merge_vote_partition(
    fields: pa.Schema, box: Iterable[tuple[int, _VoteBatch]]
) -> Iterator[pa.RecordBatch]:
    batches_by_fold = defaultdict(list)
    for fold, batch in box:
        batches_by_fold[fold].append(batch)
        if len(batches_by_fold[fold]) > _MAX_BUFFERED_VOTE_BATCHES:
            batches_by_fold[fold] = [_VoteBatch.summed(batches_by_fold[fold])]
    for fold, batches in batches_by_fold.items():
        row_ids, classes, votes = _VoteBatch.summed(batches)
        for candidate_idx, candidate_votes in enumerate(votes.swapaxes(0, 1)):
            key_columns = np.full(len(candidate_votes), fold), np.full(
                len(candidate_votes), candidate_idx
            )
            yield pa.record_batch(
                [*key_columns, row_ids, classes, to_list_array(candidate_votes)], fields
            )


def _predict_from_votes(votes_df: DataFrame) -> DataFrame:
    key_columns = ["fold", "candidate", "row_id", "class_id"]
    sum_exprs = [f"sum(votes[{c}])" for c in range(N_CLASSES)]
    return (
        votes_df.groupBy(*key_columns)
        .agg(
            expr(f"array({', '.join(sum_exprs)}) AS votes"),
            expr(f"{' + '.join(sum_exprs)} AS n_votes"),
        )
        .selectExpr(
            *key_columns,
            "int(array_position(votes, array_max(votes)) - 1) AS predicted",
            "transform(votes, vote -> vote / greatest(n_votes, 1)) AS probabilities",
        )
    )


class _TreeFamily(ClassifierFamily):
    """Base class for tree classifiers.

    ``task_rows`` is the node size, in rows, at which a single task grows the rest of the subtree.
    By default it is chosen automatically.
    """

    randomised: ClassVar[bool]

    def __init__(self, *candidates: dict, task_rows: int | None = None):
        super().__init__(*candidates)
        self.task_rows = task_rows
        self.max_depths = sorted(set(map(_depth_limit, self.candidates)))

    @property
    def _is_pruned(self) -> bool:
        return any(candidate.get("ccp_alpha") for candidate in self.candidates)

    def _growth_settings(self) -> tuple:
        ensemble_sizes = {
            candidate.get("n_estimators", 1) for candidate in self.candidates
        }
        if len(ensemble_sizes) > 1:
            raise ValueError(
                "Candidates that are fitted together need the same n_estimators"
            )
        min_leaf_sizes = sorted(
            {candidate["min_samples_leaf"] for candidate in self.candidates}
        )
        return (
            min_leaf_sizes,
            self.max_depths[-1],
            ensemble_sizes.pop(),
            self.randomised,
            self.task_rows,
        )

    def fit(self, examples: Examples) -> DataFrame:
        return grow_trees(examples, *self._growth_settings())

    def keep_candidate(self, model: DataFrame, candidate: int) -> DataFrame:
        return model.filter(
            col("min_leaf") == self.candidates[candidate]["min_samples_leaf"]
        )

    def predict(self, model: DataFrame, examples: Examples) -> DataFrame:
        """Predict by averaging the class probabilities of the leaves that each row reaches."""

        def compute_votes(trees: FittedTrees) -> DataFrame:
            thresholds = PruningThresholds(trees, self.max_depths, self._is_pruned)
            count_votes = partial(_count_votes, self.candidates, thresholds)
            return trees.visit(examples, count_votes, _VOTES_SCHEMA)

        return _predict_from_votes(map_tree_batches(model, compute_votes))


class RandomForest(_TreeFamily):
    """Bootstrapped trees that consider ``sqrt(n_features)`` features at each split."""

    name = "RandomForest"
    default_grid = build_param_grid(
        max_depth=(None, 20),
        max_features=("sqrt",),
        min_samples_leaf=(1, 2),
        n_estimators=(200,),
    )
    randomised = True
    refits_alongside = False

    def fit_predict(self, examples: Examples) -> DataFrame:
        """Predict in the tasks that grow the trees, to avoid storing or shuffling the trees."""
        if self._is_pruned:
            return super().fit_predict(examples)
        trainer = TreeTrainer(examples, *self._growth_settings())
        vote_schema = arrow_schema(_VOTES_SCHEMA)
        n_partitions = 1 + examples.held_out.count() // TASK_ROWS
        grow_and_vote = partial(_grow_and_vote, self.candidates, n_partitions)

        def aggregate_votes(tasks: RDD) -> RDD:
            partitioned_votes = (
                tasks.flatMap(grow_and_vote).partitionBy(n_partitions, int).values()
            )
            return partitioned_votes.mapPartitions(
                partial(_merge_vote_partition, vote_schema)
            )

        tree_batches = trainer.canopies(
            most_bundles=examples.spark.sparkContext.defaultParallelism
        )
        compute_votes = partial(
            trainer.in_shifts,
            work=aggregate_votes,
            schema=_VOTES_SCHEMA,
            with_held_out=True,
        )
        return _predict_from_votes(
            reduce(DataFrame.unionByName, map(compute_votes, tree_batches))
        )


class DecisionTree(_TreeFamily):
    """One tree, limited by ``max_depth`` and ``min_samples_leaf`` and pruned at ``ccp_alpha``."""

    name = "DecisionTree"
    default_grid = build_param_grid(
        ccp_alpha=(0.0, 0.001, 0.01),
        max_depth=(None, 10, 20, 30),
        min_samples_leaf=(1, 5, 10),
    )
    randomised = False

    def fit(self, examples: Examples) -> DataFrame:
        return checkpointed(super().fit(examples))

    def mean_nodes(self, model: DataFrame) -> list[float]:
        """Return each candidate's node count, averaged over the folds."""

        def get_splits(trees: FittedTrees) -> DataFrame:
            return split_table(
                trees, PruningThresholds(trees, self.max_depths), self.max_depths
            )

        splits_df = map_tree_batches(model, get_splits)
        split_counts = [
            count_if(
                (col("min_leaf") == candidate["min_samples_leaf"])
                & (col("max_depth") == _depth_limit(candidate))
                & survives_pruning(col("strength"), candidate.get("ccp_alpha", 0))
            )
            for candidate in self.candidates
        ]
        n_folds = model.filter("is_crown").select("fold").distinct().count()
        return [
            1 + 2 * n_splits / max(n_folds, 1)
            for n_splits in splits_df.agg(*split_counts).first()
        ]


def node_table(model: DataFrame) -> DataFrame:
    """Return one row per node of a single tree, keyed by its 'L'/'R' path from the root 'T'."""

    def build_paths(nodes: np.ndarray, root_paths) -> np.ndarray:
        paths = np.empty(len(nodes), object)
        paths[: len(root_paths)] = root_paths
        for inner_nodes in group_inner_nodes(nodes, "depth"):
            left = nodes["left"][inner_nodes]
            paths[left], paths[left + 1] = (
                paths[inner_nodes] + "L",
                paths[inner_nodes] + "R",
            )
        return paths

    def describe_nodes(top_trees: TopTrees, subtrees: Subtrees | None):
        nodes, paths = top_trees.nodes, build_paths(top_trees.nodes, ["T"])
        if subtrees:
            nodes, paths = subtrees.nodes, build_paths(
                subtrees.nodes, paths[subtrees.origins]
            )
        splits = [
            None if node["left"] == NONE else (node["feature"], node["cut"])
            for node in nodes
        ]
        yield {
            "node": paths,
            "depth": nodes["depth"],
            "feature": [split and split[0] for split in splits],
            "threshold": [
                split and top_trees.bins.threshold(*split) for split in splits
            ],
            "counts": to_list_array(nodes["counts"].astype(np.int64)),
            "predicted": nodes["counts"].argmax(axis=1),
        }

    split_schema = "feature int, threshold double"
    nodes_df = FittedTrees(model).map_parts(
        describe_nodes,
        f"node string, depth int, {split_schema}, counts array<bigint>, predicted int",
    )
    # Deduplicate subtree roots: each is also a leaf of the top tree, where it has no split.
    return nodes_df.groupBy("node", "depth", "counts", "predicted").agg(
        F.max("feature").alias("feature"), F.max("threshold").alias("threshold")
    )
