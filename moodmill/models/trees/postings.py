"""A per-node inverted index from features to rows, for forests on sparse features.

A row stays on one chain for hundreds of splits, and each split samples only a few features.
Indexing a chain's entries by feature once lets each split read little beyond its sampled features.
A *posting* packs an entry's row, bin and feature into one integer, from high bits to low bits.
"""

from __future__ import annotations

import numpy as np

from moodmill.linalg.rows import spans
from moodmill.models.trees.feature_draws import FeatureSampler
from moodmill.models.trees.nodes import (
    NodeAssignments,
    sort_by_slot,
    stable_argsort,
    batch_groups,
)

# Chains are indexed in batches whose bucket IDs fit in 16 bits.
_FILED_AT_ONCE = 1 << 15
# A chain is reindexed once it has shrunk by this factor.
_SHRINK_FACTOR = 3
# The index is rebuilt once it exceeds this multiple of its initial size.
_ROOM = 2
# Up to this many entries per sampled feature, a full chain scan is faster than feature lookups.
_SHORT_CHAIN = 3


class Postings:
    """An inverted index over the entries of active chains, with one small hash table per chain.

    Members that leave a chain are not deleted; their stale postings are filtered out on read.
    """

    def __init__(self, assignments: NodeAssignments):
        self._walk = assignments
        self._columns = assignments.columns
        self._feature_mask = (1 << assignments.columns.code_shift) - 1
        # Per chain: first bucket, bucket count, and size when last indexed.
        self._first, self._n_buckets, self._size = np.zeros(
            (3, assignments.max_nodes), np.int32
        )
        self._postings = np.zeros(0, np.int64)
        self._edges = np.zeros(1, np.int32)
        self._used_buckets = 0
        self._room = 0
        self._arrived = np.zeros(0, np.int64)

    def note_moves(self, member: np.ndarray) -> None:
        """Record the members that have moved to new chains since the last lookup."""
        self._arrived = member

    def drawn_cells(
        self,
        chains: np.ndarray,
        sizes: np.ndarray,
        sampler: FeatureSampler,
        levels: int,
    ):
        """Return :meth:`NodeAssignments.drawn_cells` for chains of these sizes, in another order."""
        self._update(chains, sizes, sampler)
        is_short = self._n_buckets.take(chains) == 1
        readers = (self._read_whole, is_short.nonzero()[0]), (
            self._look_up,
            (~is_short).nonzero()[0],
        )
        results = [
            read(chains, slots, sampler) for read, slots in readers if len(slots)
        ]
        slot, position, posting = map(np.concatenate, zip(*results))
        member, valid = self._still_on(chains, slot, posting, sampler)
        bins = (
            posting.take(valid) & (1 << self._columns.row_shift) - 1
        ) >> self._columns.code_shift
        return (
            member.take(valid),
            ((slot * sampler.n_drawn + position).take(valid) * levels + bins)[None],
        )

    def _read_whole(
        self, chains: np.ndarray, slots: np.ndarray, sampler: FeatureSampler
    ):
        slot, posting = self._filed(chains, slots)
        position = sampler.places(slot, posting & self._feature_mask)
        sampled = np.flatnonzero(position < sampler.n_drawn)
        return slot.take(sampled), position.take(sampled), posting.take(sampled)

    def _look_up(self, chains: np.ndarray, slots: np.ndarray, sampler: FeatureSampler):
        features = sampler.features(slots)
        chains = chains.take(slots)[:, None]
        buckets = (
            self._first.take(chains) + (features & self._n_buckets.take(chains) - 1)
        ).ravel()
        starts = self._edges.take(buckets)
        lengths = self._edges[1:].take(buckets) - starts
        probe_idx = np.flatnonzero(lengths > 0)
        starts = starts.take(probe_idx)
        lengths = lengths.take(probe_idx)
        posting = self._postings.take(spans(starts, lengths))
        probe_idx = probe_idx.repeat(lengths)
        sampled = np.flatnonzero(
            posting & self._feature_mask == features.take(probe_idx)
        )
        probe_idx = probe_idx.take(sampled)
        node = probe_idx // sampler.n_drawn
        return (
            slots.take(node),
            probe_idx - node * sampler.n_drawn,
            posting.take(sampled),
        )

    def _filed(
        self, chains: np.ndarray, slots: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        chains = chains.take(slots)
        first_bucket = self._first.take(chains)
        starts = self._edges.take(first_bucket)
        lengths = self._edges.take(first_bucket + self._n_buckets.take(chains)) - starts
        return slots.repeat(lengths), self._postings.take(spans(starts, lengths))

    def _still_on(
        self,
        chains: np.ndarray,
        slot: np.ndarray,
        posting: np.ndarray,
        sampler: FeatureSampler,
    ):
        """Return each posting's member, and the indices of the postings that are not stale."""
        member = posting >> self._columns.row_shift
        member += (sampler.trees * self._columns.n_rows).take(slot)
        return member, np.flatnonzero(
            self._walk.chains.take(member) == chains.take(slot)
        )

    def _update(
        self, chains: np.ndarray, sizes: np.ndarray, sampler: FeatureSampler
    ) -> None:
        member, slot = self._walk.members_on(chains, self._arrived)
        self._size[chains.take(slot)] = sizes.take(slot)
        indexed_sizes, self._arrived = self._size.take(chains), member[:0]
        if self._n_stored > self._room or not indexed_sizes.all():
            self._used_buckets, self._size[self._size > 0] = 0, 0
            self._file_members(chains, *self._walk.members_on(chains), sampler)
            self._size[chains], self._room = sizes, max(
                self._room, _ROOM * self._n_stored
            )
            return
        if len(member):
            self._file_members(chains, member, slot, sampler)
        if len(shrunk := np.flatnonzero(sizes * _SHRINK_FACTOR < indexed_sizes)):
            slot, posting = self._filed(chains, shrunk)
            _, valid = self._still_on(chains, slot, posting, sampler)
            counts = np.bincount(slot.take(valid), minlength=len(chains)).take(shrunk)
            self._file(
                chains.take(shrunk),
                _get_bucket_counts(counts, sampler),
                counts,
                posting.take(valid),
            )
            self._size[chains.take(shrunk)] = sizes.take(shrunk)

    @property
    def _n_stored(self) -> int:
        return self._used_buckets + int(self._edges[self._used_buckets])

    def _file_members(
        self,
        chains: np.ndarray,
        member: np.ndarray,
        slot: np.ndarray,
        sampler: FeatureSampler,
    ) -> None:
        (member, slot, bounds), offsets = (
            sort_by_slot(member, slot),
            self._columns.by_row.offsets,
        )
        row = member - (sampler.trees * self._columns.n_rows).take(slot)
        starts = offsets.take(row)
        lengths = offsets[1:].take(row) - starts
        chains = chains.take(slot.take(bounds[:-1]))
        counts = np.add.reduceat(lengths, bounds[:-1])
        n_buckets = _get_bucket_counts(counts, sampler)
        for batch in batch_groups(np.maximum(n_buckets, counts), _FILED_AT_ONCE):
            member_slice = slice(bounds[batch.start], bounds[batch.stop])
            posting = self._columns.postings.take(
                spans(starts[member_slice], lengths[member_slice])
            )
            self._file(chains[batch], n_buckets[batch], counts[batch], posting)

    def _file(
        self,
        chains: np.ndarray,
        n_buckets: np.ndarray,
        counts: np.ndarray,
        posting: np.ndarray,
    ) -> None:
        """Append a hash table per chain; chain ``i`` takes the next ``counts[i]`` postings."""
        ends = n_buckets.cumsum()
        bucket = (n_buckets - 1).repeat(counts)
        bucket &= posting
        bucket += (ends - n_buckets).repeat(counts)

        used_buckets = self._used_buckets
        n_postings = int(self._edges[self._used_buckets])
        offsets = n_postings + np.bincount(bucket, minlength=ends[-1]).cumsum()
        self._postings = _append_to_buffer(
            self._postings, n_postings, posting.take(stable_argsort(bucket))
        )
        self._edges = _append_to_buffer(self._edges, used_buckets + 1, offsets)
        self._first[chains], self._n_buckets[chains] = (
            used_buckets + ends - n_buckets,
            n_buckets,
        )
        self._used_buckets += len(offsets)


def _get_bucket_counts(counts: np.ndarray, sampler: FeatureSampler) -> np.ndarray:
    """Return the number of hash buckets for each chain.

    Short chains get one. Others get the next power of two above their entry count or the highest
    feature index, whichever is smaller.
    """
    bits = np.frexp(np.minimum(counts, sampler.width - 1))[1]
    return np.int64(1) << bits * (counts > _SHORT_CHAIN * sampler.n_drawn)


def _append_to_buffer(
    buffer: np.ndarray, n_used: int, values: np.ndarray
) -> np.ndarray:
    end = n_used + len(values)
    if end > len(buffer):
        buffer, existing = np.empty(3 * end, buffer.dtype), buffer[:n_used]
        buffer[:n_used] = existing
    buffer[n_used:end] = values
    return buffer
