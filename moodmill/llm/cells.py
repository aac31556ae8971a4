"""Build and compare cells: size-bounded groups of similar shingle sets used by the Jaccard join.

Near-duplicates share almost all their signatures. Indexing each signature once per cell and
comparing two cells with one matrix product avoids expanding a group of thousands into all its
pairs. The assignment of sets to cells affects only the join's performance, not its result.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, greatest, lit, pmod, xxhash64

from moodmill.llm.components import local_component_roots
from moodmill.llm.frames import (
    Batches,
    map_batches,
    split_batches,
    with_batched_output,
    checkpoint_and_clean_shuffle,
    iter_sorted_groups,
    with_group_totals,
)
from moodmill.llm.ragged import RaggedArray
from moodmill.llm.shingle_counts import ceil_multiply

SETS_PER_CELL = 512
SHINGLES_PER_CELL = 1 << 19

_SHINGLE_BATCH_SIZE = 4096

# Columns needed to compare two cells: their sets, plus a set-membership bitmap per shingle.
CELL_CONTENT_COLUMNS = ("ids", "sizes", "copies", "vocabulary", "bitmaps")

_CELL_SCHEMA = (
    "cell bigint, ids array<bigint>, sizes array<bigint>, copies array<bigint>, "
    "vocabulary binary, bitmaps binary, prefixes array<binary>, prefix_lengths array<bigint>, "
    "scan_costs array<double>"
)


def build_cells(
    sets_df: DataFrame, threshold: Fraction, sets_per_cell: int
) -> DataFrame:
    """Build one checkpointed row per cell from ``id``, ``size``, ``copies`` and shared shingles.

    A set's prefix holds just enough of its rarest shingles that every matching set shares one.
    Shingles unique to one set are not stored, and sets whose prefix has only those are dropped.
    ``prefixes`` includes one extra shingle, so every match shares two. ``scan_costs`` estimates
    the number of inverted-list entries for each prefix.
    """

    def assign_anchors(batches: Batches) -> Iterator[list]:
        """Key each set by its smallest mid-frequency shingle, which is robust to edits."""
        for chunk in split_batches(batches, "shingles"):
            candidates = chunk.filter(_prefix_lengths(chunk, threshold) > 0)
            anchors = []
            for shingles, counts in zip(*_shingles_and_counts(candidates)):
                median = int(counts[len(counts) // 2])
                anchors.append(
                    shingles[(counts > median // 2) & (counts // 2 < median)].min()
                )
            yield [*candidates.columns, anchors]

    def build_cell_rows(batches: Batches) -> Iterator[tuple]:
        for group in iter_sorted_groups(batches, "cell"):
            shingles, counts = _shingles_and_counts(group)
            vocabulary, codes = np.unique(shingles.values, return_inverse=True)
            set_idx = shingles.owners()
            bitmaps = np.zeros((len(vocabulary), -(-len(group) // 8)), np.uint8)
            np.add.at(
                bitmaps, (codes, set_idx // 8), (128 >> set_idx % 8).astype(np.uint8)
            )
            lengths = _prefix_lengths(group, threshold)
            # Assume each shingle is as frequent in other cells as it is in this one.
            cell_counts = np.ceil(counts.values / np.bincount(codes)[codes]).astype(
                np.int64
            )
            yield (
                group["cell"][0].as_py(),
                *(group[name].to_numpy() for name in ("id", "size", "copies")),
                vocabulary.tobytes(),
                bitmaps.tobytes(),
                [prefix.tobytes() for prefix in shingles.heads(lengths + 1)],
                lengths,
                RaggedArray(cell_counts, counts.offsets)
                .heads(lengths)
                .sums()
                .astype(float),
            )

    anchored_df = checkpoint_and_clean_shuffle(
        map_batches(sets_df, assign_anchors, f"{sets_df.schema.toDDL()}, anchor bigint")
    )
    load = greatest(
        expr("length(shingles) div 8"), lit(SHINGLES_PER_CELL // sets_per_cell)
    )
    salt = pmod(xxhash64("id"), ceil(col("load") / SHINGLES_PER_CELL))
    partitioned_df = (
        with_group_totals(anchored_df, "anchor", "id", load=(F.sum, load))
        .withColumn("cell", xxhash64("anchor", salt))
        .repartition("cell")
        .sortWithinPartitions("cell", "id")
    )
    return checkpoint_and_clean_shuffle(
        map_batches(partitioned_df, with_batched_output(build_cell_rows), _CELL_SCHEMA)
    )


def _shingles_and_counts(batch: pa.RecordBatch) -> tuple[RaggedArray, RaggedArray]:
    return RaggedArray.of_bytes(batch["shingles"], np.int64), RaggedArray.of_bytes(
        batch["counts"], np.int32
    )


def _prefix_lengths(batch: pa.RecordBatch, threshold: Fraction) -> np.ndarray:
    n_shared = RaggedArray.of_bytes(batch["shingles"], np.int64).lengths
    return n_shared - ceil_multiply(batch["size"].to_numpy(), threshold) + 1


def compare_cells(
    left: dict, right: dict | None, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Match sets by exact Jaccard similarity across two cells, or within one if ``right`` is None.

    For each matched set, returns its id, the minimum id in its local connected component, and the
    number of documents it matches.
    """
    cells = (left, right or left)
    vocabularies = [np.frombuffer(cell["vocabulary"], np.int64) for cell in cells]
    _, *common_idx = np.intersect1d(
        *vocabularies, assume_unique=True, return_indices=True
    )
    bitmaps = [
        np.frombuffer(cell["bitmaps"], np.uint8).reshape(len(vocabulary), -1)[rows]
        for cell, vocabulary, rows in zip(cells, vocabularies, common_idx)
    ]
    intersection = np.zeros([len(cell["ids"]) for cell in cells], np.int64)
    for start in range(0, len(common_idx[0]), _SHINGLE_BATCH_SIZE):
        left_matrix, right_matrix = (
            np.unpackbits(bits[start : start + _SHINGLE_BATCH_SIZE], 1, n_sets).astype(
                np.float32
            )
            for bits, n_sets in zip(bitmaps, intersection.shape)
        )
        intersection += (left_matrix.T @ right_matrix).astype(np.int64)
    union = np.add.outer(*(cell["sizes"] for cell in cells)) - intersection
    is_match = intersection * threshold.denominator >= union * threshold.numerator

    if right is None:
        np.fill_diagonal(is_match, False)
        ids = left["ids"]
        degrees = is_match @ left["copies"]
    else:
        ids = left["ids"] + right["ids"]
        degrees = np.concatenate(
            [is_match @ right["copies"], left["copies"] @ is_match]
        )
    unique_ids, nodes = np.unique(ids, return_inverse=True)
    rows, columns = np.nonzero(is_match)
    roots = local_component_roots(
        nodes[rows], nodes[columns - is_match.shape[1]], len(unique_ids)
    )
    nodes = nodes[degrees > 0]
    return unique_ids[nodes], unique_ids[roots[nodes]], degrees[degrees > 0]
