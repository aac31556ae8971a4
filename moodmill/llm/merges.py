"""Byte-pair encoding of words by speculation and verification.

A token sequence is the encoding of its word if and only if every adjacent pair is the encoding of
its own concatenated bytes (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).
Greedy longest matching therefore proposes tokens, all pairs are verified in one batch, and only
words with an invalid pair fall back to step-by-step merging.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import numpy as np

from moodmill.llm.ragged import RaggedArray, lengths_to_offsets, run_starts

NO_MERGE = np.iinfo(np.int32).max

# Words up to this many bytes are processed as a vectorized batch; a longer one would stall it.
_SHORT_WORD_LENGTH = 64

# 2^64 divided by the golden ratio, the multiplier for Fibonacci hashing.
_FIBONACCI_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class PairTable:
    """An open-addressing hash map from pairs of small integers to integers, with batch lookup."""

    def __init__(self, entries: dict[tuple[int, int], int]):
        self._bits = (4 * len(entries) + 1).bit_length()
        keys = np.array([left << 32 | right for left, right in entries], np.int64)
        order = np.argsort(self._homes(keys))
        indices = np.arange(len(keys))
        slots = np.maximum.accumulate(self._homes(keys[order]) - indices) + indices
        self._keys = np.full((1 << self._bits) + len(keys), -1, np.int64)
        self._values = np.full(len(self._keys), NO_MERGE, np.int32)
        self._keys[slots] = keys[order]
        self._values[slots] = np.array(list(entries.values()), np.int32)[order]

    def get(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the value for each pair, or ``NO_MERGE`` if it is missing."""
        keys = left.astype(np.int64) << 32 | right
        slots = self._homes(keys)
        slot_keys = self._keys[slots]
        probing = np.flatnonzero((slot_keys != keys) & (slot_keys >= 0))
        while len(probing):
            slots[probing] += 1
            slot_keys = self._keys[slots[probing]]
            probing = probing[(slot_keys != keys[probing]) & (slot_keys >= 0)]
        return self._values[slots]

    def _homes(self, keys: np.ndarray) -> np.ndarray:
        return (
            keys.view(np.uint64) * _FIBONACCI_HASH_MULTIPLIER >> 64 - self._bits
        ).view(np.int64)


class Merges:
    """A vocabulary's merge rules in rank order, with a trie of the tokens they produce.

    As in any trained vocabulary, each token must come from exactly one merge of earlier tokens.
    """

    def __init__(
        self, token_ids: dict[bytes, int], merges: Sequence[tuple[bytes, bytes]]
    ):
        single_bytes = [bytes([value]) for value in range(256)]
        pairs = [(token_ids[left], token_ids[right]) for left, right in merges]
        self._of_byte = np.array([token_ids[byte] for byte in single_bytes], np.int32)
        self._made = np.array(
            [token_ids[left + right] for left, right in merges], np.int32
        )
        self._parts = np.array(pairs, np.int32).reshape(-1, 2)
        self._ranks = PairTable({pair: rank for rank, pair in enumerate(pairs)})
        self._birth = np.full(max(token_ids.values()) + 1, NO_MERGE, np.int32)
        self._birth[self._of_byte] = -1
        self._birth[self._made] = ranks = np.arange(len(merges))
        if (self._birth[self._made] != ranks).any() or (
            self._birth[self._parts.T] >= ranks
        ).any():
            raise ValueError("Every token must come from one merge of earlier tokens")

        children, token_by_node = {}, {}
        for token in [*single_bytes, *(left + right for left, right in merges)]:
            node = 0
            for byte in token:
                node = children.setdefault((node, byte), len(children) + 1)
            token_by_node[node] = token_ids[token]
        self._children = PairTable(children)
        self._token_at = np.full(len(children) + 1, -1, np.int32)
        self._token_at[list(token_by_node)] = list(token_by_node.values())
        self._token_at[np.isin(self._token_at, self._unreachable())] = -1

    def encode(self, words: RaggedArray) -> RaggedArray:
        """Encode each word's bytes as token ids."""
        proposed = self.propose(words)
        word_idx = proposed.owners()
        pair_starts = np.flatnonzero(word_idx[1:] == word_idx[:-1])
        is_valid = self.compatible(
            proposed.values[pair_starts], proposed.values[pair_starts + 1]
        )
        failed = np.flatnonzero(np.bincount(word_idx[pair_starts[~is_valid]]))
        is_short = words.lengths[failed] <= _SHORT_WORD_LENGTH
        short_idx = failed[is_short]
        long_idx = failed[~is_short]

        short_tokens = self._merge_together(words.take(short_idx))
        long_tokens = RaggedArray.of_rows(
            [self._merge_alone(words[i]) for i in long_idx], np.int32
        )
        encodings = RaggedArray(
            np.concatenate([proposed.values, short_tokens.values, long_tokens.values]),
            lengths_to_offsets(
                np.concatenate(
                    [proposed.lengths, short_tokens.lengths, long_tokens.lengths]
                )
            ),
        )
        selected = np.arange(len(words))
        selected[np.concatenate([short_idx, long_idx])] = np.arange(
            len(words), len(encodings)
        )
        return encodings.take(selected)

    def propose(self, words: RaggedArray) -> RaggedArray:
        """Tokenize each word by greedy longest match, from left to right."""
        token_by_start = np.full(len(words.values), -1, np.int32)
        starts, ends = words.starts, words.ends
        while len(unfinished := np.flatnonzero(starts < ends)):
            starts = starts[unfinished]
            ends = ends[unfinished]
            if (ends - starts).min() > _SHORT_WORD_LENGTH:
                break
            token_by_start[starts], starts = self._longest(words.values, starts, ends)
        # For the few remaining long words, match at every position in one vectorized call.
        for start, end in zip(
            starts[starts < ends].tolist(), ends[starts < ends].tolist()
        ):
            positions = np.arange(start, end)
            tokens, token_ends = self._longest(
                words.values, positions, np.full(len(positions), end)
            )
            pos = start
            while pos < end:
                token_by_start[pos], pos = tokens[pos - start], token_ends[pos - start]
        positions = np.flatnonzero(token_by_start >= 0)
        return RaggedArray(
            token_by_start[positions], np.searchsorted(positions, words.offsets)
        )

    def compatible(
        self,
        left: np.ndarray,
        right: np.ndarray,
        rank_limit: np.ndarray | int = NO_MERGE,
    ) -> np.ndarray:
        """Check that no merge ranked below ``rank_limit`` would cross each pair's token boundary.

        Undo the tokens' merges in reverse order to visit every intermediate pair at the boundary.
        Such a pair would be merged if its rank precedes that of the merge just undone.
        """
        is_compatible = np.ones(len(left), bool)
        pairs = np.arange(len(left))
        while len(pairs):
            crosses_boundary = self._ranks.get(left, right) < rank_limit
            is_compatible[pairs[crosses_boundary]] = False
            left_rank = self._birth[left]
            right_rank = self._birth[right]
            max_rank = np.maximum(left_rank, right_rank)
            active = np.flatnonzero(~crosses_boundary & (max_rank >= 0))
            pairs, max_rank = pairs[active], max_rank[active]
            undo_right = right_rank[active] == max_rank
            left = np.where(undo_right, left[active], self._parts[max_rank, 1])
            right = np.where(undo_right, self._parts[max_rank, 0], right[active])
            # Merges of equal rank are applied from left to right.
            rank_limit = max_rank + undo_right
        return is_compatible

    def _unreachable(self) -> list[int]:
        """Return the tokens that encoding never produces because other merges take precedence."""
        is_compatible = self.compatible(*self._parts.T, np.arange(len(self._made)))
        unreachable = set()
        for token, parts, is_valid in zip(
            self._made.tolist(), self._parts.tolist(), is_compatible.tolist()
        ):
            if not (is_valid and unreachable.isdisjoint(parts)):
                unreachable.add(token)
        return list(unreachable)

    def _longest(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the longest token that is a prefix of each byte range, and its end offset."""
        tokens = np.empty(len(starts), np.int32)
        token_ends = np.empty(len(starts), np.int64)
        active = np.arange(len(starts))
        pos = starts
        nodes = np.zeros(len(starts), np.int32)
        while len(active):
            nodes = self._children.get(nodes, data.take(pos, mode="clip"))
            matched = np.flatnonzero((nodes != NO_MERGE) & (pos < ends[active]))
            active = active[matched]
            pos = pos[matched] + 1
            nodes = nodes[matched]
            node_tokens = self._token_at[nodes]
            terminal = np.flatnonzero(node_tokens >= 0)
            tokens[active[terminal]], token_ends[active[terminal]] = (
                node_tokens[terminal],
                pos[terminal],
            )
        return tokens, token_ends

    def _merge_together(self, words: RaggedArray) -> RaggedArray:
        """Run exact BPE on a batch, applying one merge per unfinished word in each iteration."""
        token_by_start = self._of_byte[words.values]
        positions, word_idx, tokens = (
            np.arange(len(token_by_start)),
            words.owners(),
            token_by_start.copy(),
        )

        def get_pair_ranks(left_idx: np.ndarray) -> np.ndarray:
            right_idx = (left_idx + 1) % len(tokens)
            same_word = (word_idx[left_idx] == word_idx[right_idx]) & (right_idx > 0)
            return np.where(
                same_word,
                self._ranks.get(tokens[left_idx], tokens[right_idx]),
                NO_MERGE,
            )

        ranks = get_pair_ranks(positions)
        while len(positions):
            word_starts = run_starts(word_idx)
            keys = ranks.astype(np.int64) << 32 | np.arange(len(ranks))
            min_ranks, left_idx = np.divmod(
                np.minimum.reduceat(keys, word_starts), 1 << 32
            )
            unfinished = min_ranks != NO_MERGE
            left_idx = left_idx[unfinished]
            token_by_start[positions[left_idx]] = tokens[left_idx] = self._made[
                min_ranks[unfinished]
            ]
            token_by_start[positions[left_idx + 1]] = -1

            is_active = np.repeat(unfinished, np.diff(word_starts, append=len(ranks)))
            is_active[left_idx + 1] = False
            active = np.flatnonzero(is_active)
            positions, word_idx, tokens, ranks = (
                positions[active],
                word_idx[active],
                tokens[active],
                ranks[active],
            )
            left_idx = np.searchsorted(active, left_idx)
            for changed in (left_idx, left_idx - 1):
                ranks[changed] = get_pair_ranks(changed)
        positions = np.flatnonzero(token_by_start >= 0)
        return RaggedArray(
            token_by_start[positions], np.searchsorted(positions, words.offsets)
        )

    def _merge_alone(self, word: np.ndarray) -> np.ndarray:
        """Run exact BPE on one long word, using a heap of ranks and their pending positions."""
        tokens = self._of_byte[word]
        next_idx = np.arange(1, len(word) + 1)
        prev_idx = np.arange(-1, len(word))
        heap, pending = [], {}

        def enqueue_merges(left_idx: np.ndarray) -> None:
            left_idx = left_idx[(left_idx >= 0) & (next_idx[left_idx] < len(word))]
            ranks = self._ranks.get(tokens[left_idx], tokens[next_idx[left_idx]])
            for left, rank in zip(
                left_idx[ranks != NO_MERGE].tolist(), ranks[ranks != NO_MERGE].tolist()
            ):
                if rank not in pending:
                    heapq.heappush(heap, rank)
                pending.setdefault(rank, set()).add(left)

        enqueue_merges(np.arange(len(word)))
        while heap:
            rank, changed = heapq.heappop(heap), []
            left_token, right_token = self._parts[rank]
            for left in sorted(pending.pop(rank)):
                right = next_idx[left]
                if (
                    tokens[left] == left_token
                    and right < len(word)
                    and tokens[right] == right_token
                ):
                    tokens[left], tokens[right] = self._made[rank], -1
                    next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
                    changed += [prev_idx[left], left]
            enqueue_merges(np.array(changed, np.int64))
        return tokens[tokens >= 0]
