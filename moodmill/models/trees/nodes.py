"""Array-based tree representation and routing of rows to nodes.

A row's position in a tree is stored as a *chain* ID: the last node it entered by going right, or
the root. Rows that go left need no update, so a split on a sparse feature touches only the rows
that have the feature. A *member* is a (tree, row) pair, indexed as ``tree * n_rows + row``.
"""

from __future__ import annotations

from functools import cached_property
from itertools import pairwise

import numpy as np

from moodmill.config import N_CLASSES
from moodmill.linalg.rows import DenseRows, Rows, SparseRows, spans
from moodmill.models.trees.feature_draws import FeatureSampler
from moodmill.models.trees.histograms import find_runs, union_cells

NONE = -1

# Sparse entries are read in batches that fit in the CPU cache.
_BATCH_ENTRIES = 16_000
# Row-wise traversal with ``leap`` costs about as much as this many full scans of the entries.
_LEAP_READS = 8

# ``step`` is the training step at which an inner node was split, or a leaf became eligible to be.
# ``path`` is a hash of the path from the root. The right child is stored directly after the left
# child, and both are stored after their parent.
NODE = np.dtype(
    [
        *[
            (name, np.int32)
            for name in ("tree", "depth", "chain", "step", "left", "feature")
        ],
        ("path", np.uint64),
        ("cut", np.float64),
        ("counts", np.float64, N_CLASSES),
    ]
)


def make_roots(
    tree: np.ndarray, counts: np.ndarray, depth=0, step=0, path=0
) -> np.ndarray:
    roots = np.zeros(len(tree), NODE)
    roots["tree"], roots["counts"], roots["depth"], roots["step"] = (
        tree,
        counts,
        depth,
        step,
    )
    roots["chain"], roots["left"], roots["path"] = np.arange(len(tree)), NONE, path
    return roots


def group_inner_nodes(nodes: np.ndarray, field: str) -> list[np.ndarray]:
    """Group inner node indices by ``depth`` or ``step``, in ascending order."""
    inner = np.flatnonzero(nodes["left"] != NONE)
    inner = inner[np.argsort(nodes[field][inner], kind="stable")]
    return [
        inner[start : start + length]
        for start, length in zip(*find_runs(nodes[field][inner]))
    ]


def _members(chains: np.ndarray, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    slot = slots.take(chains)
    member = np.flatnonzero(slot != NONE)
    return member, slot[member]


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable sort order, downcasting first: NumPy sorts up to 16 bits in linear time."""
    return keys.astype(np.min_scalar_type(keys.max(initial=0))).argsort(kind="stable")


def sort_by_slot(
    member: np.ndarray, slot: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return members and slots sorted by slot, and the offsets of each slot's group."""
    order = stable_argsort(slot)
    slot = slot.take(order).astype(np.int64)
    return member.take(order), slot, np.append(find_runs(slot)[0], len(slot))


def batch_groups(sizes: np.ndarray, batch_size: int) -> list[slice]:
    """Split groups into batches of under ``2 * batch_size`` items, or of one oversized group."""
    ends = np.cumsum(sizes)
    if ends[-1] <= batch_size:
        return [slice(0, len(sizes))]
    is_first = (np.diff((ends - sizes) // batch_size, prepend=-1) > 0) | (
        sizes > batch_size
    )
    return [
        slice(*span)
        for span in pairwise([*np.flatnonzero(is_first).tolist(), len(sizes)])
    ]


def _batches(items: np.ndarray, entries_per_item: float) -> list[np.ndarray]:
    n_batches = min(int(len(items) * entries_per_item / _BATCH_ENTRIES), len(items))
    return np.array_split(items, max(n_batches, 1))


class DenseColumns:
    def __init__(self, rows: DenseRows):
        self.by_feature = np.ascontiguousarray(rows.values.T)

    def drawn_cells(
        self,
        chains: np.ndarray,
        slots: np.ndarray,
        sampler: FeatureSampler,
        levels: int,
    ):
        """Return members whose chain has a slot, and their histogram cells per sampled feature."""
        member, slot = _members(chains, slots)
        n_sampled = sampler.n_drawn
        n_rows = self.by_feature.shape[1]
        fits_32_bits = (int(slot.max(initial=0)) + 1) * n_sampled * levels < 1 << 31
        positions = np.arange(n_sampled, dtype=np.int32 if fits_32_bits else np.int64)
        cells = np.add.outer(
            positions * levels, slot.astype(positions.dtype) * (n_sampled * levels)
        )
        if sampler.takes_all:
            cells += self.by_feature.take(member % n_rows, axis=1)
        else:
            offsets = (
                sampler.features(np.arange(len(sampler.trees))).T - sampler.trees
            ) * n_rows
            cells += self.by_feature.take(offsets.take(slot, axis=1) + member)
        return member, cells

    def going_right(self, chains: np.ndarray, slots: np.ndarray, splits: np.ndarray):
        """Return the members that ``splits[slot]`` routes to the right child, and their slots."""
        member, slot = _members(chains, slots)
        offsets = (splits["feature"] - splits["tree"]) * np.int64(
            self.by_feature.shape[1]
        )
        bins = self.by_feature.take(member + offsets.take(slot))
        goes_right = np.flatnonzero(bins > splits["cut"].take(slot))
        return member[goes_right], slot[goes_right]


class SparseColumns:
    def __init__(self, rows: SparseRows, width: int):
        self.n_rows = len(rows)
        self.width = width
        self.by_row = rows
        self.by_feature = rows.transposed(width)
        self.code_shift = int(width).bit_length()
        self.row_shift = self.code_shift + int(rows.values.max(initial=0)).bit_length()

    @cached_property
    def postings(self) -> np.ndarray | None:
        """Each entry's row, bin and feature packed into an int64, or None if they do not fit."""
        if self.row_shift + self.n_rows.bit_length() > 63:
            return None
        packed = self.by_row.row_of_entry() << self.row_shift
        packed |= self.by_row.values.astype(np.int64) << self.code_shift
        packed |= self.by_row.indices
        return packed

    def drawn_cells(
        self,
        chains: np.ndarray,
        slots: np.ndarray,
        sampler: FeatureSampler,
        levels: int,
    ):
        """Return members whose chain has a slot, and their cells, once per sampled feature present.

        A node whose fraction of the rows exceeds the fraction of features sampled scans its sampled
        columns. All other nodes scan their rows.
        """
        member, slot = _members(chains, slots)
        sizes = np.bincount(slot, minlength=len(sampler.trees))
        is_large = sizes * self.width > sampler.n_drawn * self.n_rows

        large_nodes = np.flatnonzero(is_large)
        in_small_nodes = np.flatnonzero(~is_large.take(slot))
        n_entries = len(self.by_row.indices)
        results = [
            self._in_columns(chains, slots, sampler, batch)
            for batch in _batches(large_nodes, n_entries * sampler.n_drawn / self.width)
        ] + [
            self._in_rows(member[batch], slot[batch], sampler)
            for batch in _batches(in_small_nodes, n_entries / self.n_rows)
        ]
        member, slot, position, bins = map(np.concatenate, zip(*results))
        return (
            member,
            ((slot * np.int64(sampler.n_drawn) + position) * levels + bins)[None],
        )

    def _in_columns(
        self,
        chains: np.ndarray,
        slots: np.ndarray,
        sampler: FeatureSampler,
        nodes: np.ndarray,
    ):
        trees = sampler.trees[nodes].repeat(sampler.n_drawn)
        features = sampler.features(nodes).ravel()
        member, slot, column, bins = self._entries(chains, slots, trees, features)
        in_node = np.flatnonzero(slot == nodes.repeat(sampler.n_drawn).take(column))
        return (
            member[in_node],
            slot[in_node],
            column[in_node] % sampler.n_drawn,
            bins[in_node],
        )

    def _in_rows(self, member: np.ndarray, slot: np.ndarray, sampler: FeatureSampler):
        starts = self.by_row.offsets.take(member % self.n_rows)
        lengths = self.by_row.offsets.take(member % self.n_rows + 1) - starts
        entries = spans(starts, lengths)
        member_idx = np.repeat(np.arange(len(member)), lengths)
        position = sampler.places(
            slot.astype(np.intp).take(member_idx), self.by_row.indices.take(entries)
        )
        sampled = np.flatnonzero(position < sampler.n_drawn)
        member_idx = member_idx[sampled]
        return (
            member[member_idx],
            slot[member_idx],
            position[sampled],
            self.by_row.values[entries[sampled]],
        )

    def going_right(self, chains: np.ndarray, slots: np.ndarray, splits: np.ndarray):
        """Return the members that ``splits[slot]`` routes to the right child, and their slots.

        If a chain has several splits, the shallowest one that routes a member right applies.
        """
        split_keys = union_cells(
            splits["tree"] * np.int64(self.width) + splits["feature"]
        )
        tree, feature = np.divmod(split_keys, self.width)
        member, slot, column, bins = self._entries(chains, slots, tree, feature)
        split_slots = slots[splits["chain"]]
        if np.array_equal(split_slots, np.arange(len(splits))):
            goes_right = (feature[column] == splits["feature"][slot]) & (
                bins > splits["cut"][slot]
            )
            return member[goes_right], slot[goes_right]

        # A feature's thresholds decrease along a chain, so the nearest below a bin applies first.
        levels = int(max(splits["cut"].max(), bins.max(initial=0))) + 1
        cut_keys = (split_slots * np.int64(self.width) + splits["feature"]) * levels
        cut_keys += splits["cut"].astype(np.int64)
        order = np.argsort(cut_keys)
        base_keys = (slot * np.int64(self.width) + feature[column]) * levels
        cut_idx = np.searchsorted(cut_keys[order], base_keys + bins) - 1
        goes_right = (cut_idx >= 0) & (cut_keys[order[cut_idx]] >= base_keys)
        member = member[goes_right]
        slot = order[cut_idx[goes_right]]
        by_depth = np.lexsort((splits["depth"][slot], member))
        shallowest = by_depth[find_runs(member[by_depth])[0]]
        return member[shallowest], slot[shallowest]

    def is_worth_leaping(self, splits: np.ndarray, n_members: int) -> bool:
        """Return whether the split columns have far more entries than the members' rows."""
        n_column_entries = (
            np.diff(self.by_feature.offsets).take(splits["feature"]).sum()
        )
        return n_column_entries > _LEAP_READS * n_members * len(
            self.by_row.indices
        ) / max(self.n_rows, 1)

    def leap(self, chains: np.ndarray, splits: np.ndarray) -> None:
        """Advance members to their final chains in place, skipping splits that route them left.

        Each member looks up its features in its chain's splits, regardless of the chain's length.
        """
        rows = self.by_row
        levels = int(splits["cut"].max()) + 2
        split_keys = splits["chain"] * np.int64(self.width) + splits["feature"]
        cut_keys = split_keys * levels + splits["cut"].astype(np.int64)
        order = np.argsort(cut_keys)
        cut_keys, right_child = cut_keys.take(order), splits["left"].take(order) + 1
        mask = (16 << len(splits).bit_length()) - 1
        sentinel = np.iinfo(np.int32).max
        may_have_split = np.zeros(mask + 1, bool)
        may_have_split[split_keys & mask] = True

        def advance_members(member: np.ndarray) -> np.ndarray:
            starts = rows.offsets.take(member % self.n_rows)
            lengths = rows.offsets[1:].take(member % self.n_rows) - starts
            entries = spans(starts, lengths)
            member_idx = np.arange(len(member)).repeat(lengths)
            lookup_keys = (chains.take(member) * np.int64(self.width)).take(member_idx)
            lookup_keys += rows.indices.take(entries)
            candidates = np.flatnonzero(may_have_split.take(lookup_keys & mask))
            base_keys = lookup_keys.take(candidates) * levels
            bins = np.minimum(
                rows.values.take(entries.take(candidates)), np.int64(levels - 1)
            )
            cut_idx = np.searchsorted(cut_keys, base_keys + bins) - 1
            goes_right = np.flatnonzero(
                (cut_idx >= 0) & (cut_keys.take(cut_idx) >= base_keys)
            )
            next_chain = np.full(len(member), sentinel, np.int32)
            np.minimum.at(
                next_chain,
                member_idx[candidates[goes_right]],
                right_child[cut_idx[goes_right]],
            )
            moved = np.flatnonzero(next_chain != sentinel)
            chains[member[moved]] = next_chain[moved]
            return member[moved]

        active = np.flatnonzero(chains != NONE)
        entries_per_row = len(rows.indices) / self.n_rows
        while len(active):
            active = np.concatenate(
                [*map(advance_members, _batches(active, entries_per_row))]
            )

    def _entries(
        self,
        chains: np.ndarray,
        slots: np.ndarray,
        tree: np.ndarray,
        feature: np.ndarray,
    ):
        starts = self.by_feature.offsets[feature]
        lengths = self.by_feature.offsets[feature + 1] - starts
        entries = spans(starts, lengths)
        column = np.repeat(np.arange(len(feature)), lengths)
        member = (tree * self.n_rows).take(column) + self.by_feature.indices.take(
            entries
        )
        slot = slots.take(chains.take(member))
        active = np.flatnonzero(slot != NONE)
        return (
            member[active],
            slot[active],
            column[active],
            self.by_feature.values[entries[active]],
        )


Columns = DenseColumns | SparseColumns


def to_columnar(binned_rows: Rows, width: int) -> Columns:
    return (
        DenseColumns(binned_rows)
        if isinstance(binned_rows, DenseRows)
        else SparseColumns(binned_rows, width)
    )


class NodeAssignments:
    """The current chain of each member of a block in a set of trees; NONE for excluded members."""

    def __init__(self, columns: Columns, chains: np.ndarray, max_nodes: int):
        self.columns, self.max_nodes = columns, max_nodes
        self.chains = chains.astype(np.int32).ravel()
        # The extra entry at the end is a sentinel for lookups of chain NONE (-1).
        self._slots = np.full(max_nodes + 1, NONE, np.int32)

    def members_on(self, chains: np.ndarray, subset: np.ndarray | None = None):
        """Return the members on ``chains`` and their slots, optionally limited to ``subset``."""
        if subset is None:
            return self._on_chains(chains, _members)
        matched, slot = self._on_chains(
            chains, lambda assigned, slots: _members(assigned.take(subset), slots)
        )
        return subset.take(matched), slot

    def drawn_cells(self, chains: np.ndarray, sampler: FeatureSampler, levels: int):
        """Return the members on ``chains`` and their histogram cells, numbering nodes in order."""
        return self._on_chains(chains, self.columns.drawn_cells, sampler, levels)

    def catch_up(self, nodes: np.ndarray) -> None:
        """Apply the splits in ``nodes`` in training step order."""
        for splits in map(nodes.take, group_inner_nodes(nodes, "step")):
            member, slot = self._on_chains(
                splits["chain"], self.columns.going_right, splits
            )
            self.chains[member] = splits["left"][slot] + 1

    def descend(self, nodes: np.ndarray) -> np.ndarray:
        """Traverse the trees from their roots and return each member's leaf index."""
        columns = self.columns
        splits = nodes.compress(nodes["left"] != NONE)
        n_members = int(np.count_nonzero(self.chains != NONE))
        if isinstance(columns, SparseColumns) and columns.is_worth_leaping(
            splits, n_members
        ):
            columns.leap(self.chains, splits)
        else:
            self.catch_up(splits)
        leaves = np.flatnonzero(nodes["left"] == NONE)
        leaf_by_chain = np.full(len(nodes) + 1, NONE, np.int32)
        leaf_by_chain[nodes["chain"][leaves]] = leaves
        return leaf_by_chain[self.chains]

    def _on_chains(self, chains: np.ndarray, func, *args):
        self._slots[chains] = np.arange(len(chains))
        result = func(self.chains, self._slots, *args)
        self._slots[chains] = NONE
        return result
