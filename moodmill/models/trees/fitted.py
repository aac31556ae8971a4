"""Fitted trees stored as a DataFrame, and the routing of rows to their leaves.

A *tree group* (the ``bundle`` column) is a set of trees with the same fold and parameters. Its
*top trees* (the ``is_crown`` row) hold at least the nodes with too many rows for one task, and are
small enough to broadcast. The subtrees below are grouped into *leaf partitions* (the ``patch``
column) and stay distributed, as a fully grown tree is about as large as its training data.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Container
from dataclasses import asdict, dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, length

from moodmill.cluster import checkpointed, ship_library
from moodmill.linalg.blocks import Block, arrow_schema, map_blocks
from moodmill.linalg.rows import lengths_to_offsets, rows_from_arrow
from moodmill.models.examples import Examples
from moodmill.models.trees.bins import Bins, UniformBins, QuantileBins
from moodmill.models.trees.crowns import MAX_CROWN_NODES
from moodmill.models.trees.histograms import find_runs
from moodmill.models.trees.nodes import NONE, Columns, NodeAssignments, to_columnar
from moodmill.operators.tiles import CogroupSide, cogroup_in_tiles

MODEL_SCHEMA = "fold int, min_leaf int, bundle int, patch bigint, arrays binary"
TASK_ROWS = 65_536
# Each tile of routed rows needs its own copy of the subtrees, so narrow rows get larger tiles.
_TILE_VALUES = 1 << 24
MAX_CROWN_BYTES = 64 * MAX_CROWN_NODES


def serialise_arrays(**arrays) -> bytes:
    buffer = io.BytesIO()
    np.savez(buffer, **arrays)
    return buffer.getvalue()


def deserialise_arrays(content: bytes) -> dict[str, np.ndarray]:
    return dict(np.load(io.BytesIO(content), allow_pickle=False))


@dataclass(frozen=True)
class TopTrees:
    """The upper nodes of a group's trees. ``patches`` maps each leaf to its leaf partition id."""

    fold: int
    min_leaf: int
    bundle: int
    width: int
    bins: Bins
    nodes: np.ndarray
    patches: np.ndarray

    def to_row(self) -> tuple:
        arrays = serialise_arrays(
            width=self.width,
            nodes=self.nodes,
            patches=self.patches,
            **asdict(self.bins),
        )
        return self.fold, self.min_leaf, self.bundle, None, arrays

    @classmethod
    def from_row(cls, row: Row) -> TopTrees:
        arrays = deserialise_arrays(row.arrays)
        if "edges" in arrays:
            bins = QuantileBins(arrays["edges"], int(arrays["levels"]))
        else:
            bins = UniformBins(int(arrays["levels"]), int(arrays["scale"]))
        tree_fields = int(arrays["width"]), bins, arrays["nodes"], arrays["patches"]
        return cls(row.fold, row.min_leaf, row.bundle, *tree_fields)

    @property
    def n_trees(self) -> int:
        return int(self.nodes["tree"].max()) + 1

    def leaves(
        self, columns: Columns, n_rows: int, trees: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the top-tree leaf of every row in each tree, with shape (trees, rows).

        ``trees`` optionally selects trees by index, and must be in ascending order.
        """
        nodes = self.nodes
        if trees is None:
            trees = np.arange(self.n_trees)
        else:
            nodes = nodes.copy()
            nodes["left"][~np.isin(nodes["tree"], trees)] = NONE
            nodes["tree"] = np.searchsorted(trees, nodes["tree"])
        assignments = NodeAssignments(columns, np.repeat(trees, n_rows), len(nodes))
        return assignments.descend(nodes).reshape(-1, n_rows)


class Subtrees(NamedTuple):
    """A subset of a leaf partition's subtrees.

    The first nodes are the roots, which correspond to the top-tree leaves in ``origins``.
    """

    origins: np.ndarray
    nodes: np.ndarray


class LeafPartition:
    """The rows routed to one leaf partition. A *visit* is a (row, top-tree leaf) pair."""

    def __init__(self, top_trees_by_group: dict[int, TopTrees], rows: pa.Table):
        self.number = rows["patch"][0].as_py()
        self.crown = top_trees_by_group[rows["bundle"][0].as_py()]
        self.row_ids = rows["row_id"].to_numpy()
        self.classes = rows["class_id"].to_numpy()
        self.columns = to_columnar(rows_from_arrow(rows), self.crown.width)
        self.visitor = np.repeat(
            np.arange(len(rows)), pc.list_value_length(rows["leaves"])
        )
        self.visited = pc.list_flatten(rows["leaves"]).to_numpy()

    def start_walk(
        self, subtrees: Subtrees, max_nodes: int
    ) -> tuple[NodeAssignments, np.ndarray, np.ndarray]:
        """Assign rows to the subtree roots.

        Returns the assignments, the indices of the matching visits, and their sample indices.
        """
        leaf_to_root = np.full(len(self.crown.nodes), NONE)
        leaf_to_root[subtrees.origins] = np.arange(len(subtrees.origins))
        visit_idx = np.flatnonzero(leaf_to_root[self.visited] != NONE)
        roots = leaf_to_root[self.visited[visit_idx]]
        root_to_tree = subtrees.nodes["tree"][: len(subtrees.origins)].astype(np.int64)
        sample_idx = root_to_tree[roots] * len(self.row_ids) + self.visitor[visit_idx]
        chains = np.full((root_to_tree.max() + 1) * len(self.row_ids), NONE)
        chains[sample_idx] = roots
        return NodeAssignments(self.columns, chains, max_nodes), visit_idx, sample_idx

    def descend(self, subtrees: Subtrees) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the visits that enter the subtrees, and the leaves they reach."""
        assignments, visit_idx, sample_idx = self.start_walk(
            subtrees, len(subtrees.nodes)
        )
        return visit_idx, assignments.descend(subtrees.nodes)[sample_idx]


def send_to_patches(
    rows: DataFrame,
    top_trees_bc,
    wanted: Callable[[TopTrees, Block, np.ndarray], np.ndarray] | None = None,
    skipped: Container[int] = (),
) -> DataFrame:
    """Bin each example and emit it once per leaf partition it reaches in the broadcast top trees.

    ``wanted`` optionally returns a mask of the (tree, row) pairs to route. Tree groups whose ids
    are in ``skipped`` receive no rows.
    """

    def route_block(block: Block):
        active_top_trees = (
            top_trees
            for group_id, top_trees in top_trees_bc.value.items()
            if group_id not in skipped
        )
        fold_top_trees = [
            top_trees for top_trees in active_top_trees if top_trees.fold == block.fold
        ]
        if not fold_top_trees:
            return
        block, n_rows = fold_top_trees[0].bins.encode(block), len(block.row_ids)
        columns = to_columnar(block.features, fold_top_trees[0].width)
        for top_trees in fold_top_trees:
            leaves = top_trees.leaves(columns, n_rows)
            tree, row = np.nonzero(
                wanted(top_trees, block, leaves) if wanted else leaves != NONE
            )
            routing_keys = top_trees.patches[leaves[tree, row]] * n_rows + row
            order = np.argsort(routing_keys, kind="stable")
            starts, lengths = find_runs(routing_keys[order])
            partition_ids, routed_idx = np.divmod(routing_keys[order[starts]], n_rows)
            yield {
                "bundle": np.full(len(routed_idx), top_trees.bundle),
                "patch": partition_ids,
                "row_id": block.row_ids[routed_idx],
                "class_id": block.classes[routed_idx],
                "leaves": pa.ListArray.from_arrays(
                    lengths_to_offsets(lengths), leaves[tree, row][order]
                ),
                **block.features.take(routed_idx).to_arrow(),
            }

    is_sparse = "indices" in rows.columns
    feature_schema = (
        "indices array<int>, values array<int>"
        if is_sparse
        else "values array<tinyint>"
    )
    routing_schema = (
        "bundle int, patch bigint, row_id bigint, class_id tinyint, leaves array<int>"
    )
    return map_blocks(rows, route_block, f"{routing_schema}, {feature_schema}")


class FittedTrees:
    """Distributed access to one fitted tree, or to one batch from :func:`map_tree_batches`."""

    def __init__(self, model: DataFrame):
        self.spark = model.sparkSession
        self.model = model
        self.crowns = {
            row.bundle: TopTrees.from_row(row)
            for row in model.filter("is_crown").collect()
        }
        ship_library(self.spark)
        self._shared = self.spark.sparkContext.broadcast(self.crowns)

    def map_parts(
        self, map_fn: Callable[[TopTrees, Subtrees | None], list[dict]], schema: str
    ):
        """Apply ``map_fn`` to every model row and return its output columns as a DataFrame.

        For top-tree rows, ``map_fn`` receives None in place of the subtrees.
        """
        top_trees_bc = self._shared
        output_schema = arrow_schema(schema)

        def map_batches(batches):
            for batch in batches:
                for record in batch.to_pylist():
                    subtrees = (
                        None
                        if record["is_crown"]
                        else Subtrees(**deserialise_arrays(record["arrays"]))
                    )
                    for columns in map_fn(
                        top_trees_bc.value[record["bundle"]], subtrees
                    ):
                        yield pa.record_batch(columns, schema=output_schema)

        return self.model.mapInArrow(map_batches, schema)

    def visit(
        self,
        examples: Examples,
        partition_fn: Callable[[LeafPartition, list[Subtrees]], dict],
        schema: str,
    ) -> DataFrame:
        """Cogroup the held-out rows and subtrees by leaf partition, and apply ``partition_fn``."""
        top_trees_bc = self._shared

        def process_partition(rows: pa.Table, subtree_table: pa.Table) -> dict:
            subtrees = [
                Subtrees(**deserialise_arrays(arrays))
                for arrays in subtree_table["arrays"].to_pylist()
            ]
            return partition_fn(LeafPartition(top_trees_bc.value, rows), subtrees)

        routed_df = checkpointed(send_to_patches(examples.held_out, top_trees_bc))
        subtrees_df = self.model.filter("NOT is_crown").select("patch", "arrays")
        values_per_row = max(
            (
                top_trees.width + 2 * top_trees.n_trees
                for top_trees in self.crowns.values()
            ),
            default=1,
        )
        tile_rows = max(TASK_ROWS, _TILE_VALUES // values_per_row)
        return cogroup_in_tiles(
            CogroupSide(routed_df, "row_id", tile_rows),
            CogroupSide(subtrees_df, "patch", None),
            ["patch"],
            process_partition,
            schema,
        )


def map_tree_batches(
    model: DataFrame, work: Callable[[FittedTrees], DataFrame]
) -> DataFrame:
    """Apply ``work`` to batches of tree groups and union the results.

    Batches are sized so that their top trees fit in one broadcast. Each batch's output is
    checkpointed before the next batch's top trees are collected.
    """
    group_sizes = model.filter("is_crown").select("bundle", length("arrays")).collect()
    batches, remaining_bytes = [[]], MAX_CROWN_BYTES
    for group_id, n_bytes in sorted(group_sizes):
        if n_bytes > remaining_bytes and batches[-1]:
            batches.append([])
            remaining_bytes = MAX_CROWN_BYTES
        batches[-1].append(group_id)
        remaining_bytes -= n_bytes
    if len(batches) == 1:
        return work(FittedTrees(model))
    batch_dfs = (model.filter(col("bundle").isin(group_ids)) for group_ids in batches)
    return reduce(
        DataFrame.unionByName,
        (checkpointed(work(FittedTrees(batch_df))) for batch_df in batch_dfs),
    )
