import os

import numpy as np
import pytest

from moodmill.cluster import ship_library
from moodmill.linalg.blocks import Block, DistributedBlocks
from moodmill.models.examples import FeatureKind
from tests.helpers import make_examples, word_counts


def _make_indexed_blocks(spark, n_blocks: int, n_partitions: int) -> DistributedBlocks:
    blocks = [
        Block(i % 2, np.array([i]), np.zeros(1, np.int8), None) for i in range(n_blocks)
    ]
    ship_library(spark)
    return DistributedBlocks(spark.sparkContext.parallelize(blocks, n_partitions))


@pytest.mark.parametrize("n_tasks", [3, 7])
def test_aggregation_preserves_order_and_finalizes_on_executor(
    spark, monkeypatch, n_tasks
):
    monkeypatch.setattr("moodmill.linalg.blocks._FAN_IN", 3)
    totals, finalizer_pid = _make_indexed_blocks(spark, 34, n_tasks).total(
        lambda block: block.row_ids.tolist(),
        conclude=lambda sums: (sums, os.getpid()),
        most_fetched=2,
    )
    assert totals == {0: list(range(0, 34, 2)), 1: list(range(1, 34, 2))}
    assert finalizer_pid != os.getpid()


def test_rebalancing_distributes_blocks_round_robin(spark):
    rebalanced = _make_indexed_blocks(spark, 6, 1).evened(
        lambda block: block._replace(fold=7), 6, 1
    )
    partitions = (
        rebalanced.rdd.map(lambda block: (block.fold, int(block.row_ids[0])))
        .glom()
        .collect()
    )
    assert partitions == [[(7, 0), (7, 2), (7, 4)], [(7, 1), (7, 3), (7, 5)]]


def test_sparse_partition_count_grows_sublinearly_with_row_count(spark):
    examples = make_examples(spark, *word_counts(20, 4), FeatureKind.COUNTS)
    small_dataset, large_dataset = (
        DistributedBlocks.of(examples.rows, list(examples.widths), n_rows, 64)
        for n_rows in (5_000_000, 30_000_000)
    )
    assert (
        small_dataset.rdd.getNumPartitions() < large_dataset.rdd.getNumPartitions() < 32
    )
    assert list(large_dataset.total(lambda block: len(block.row_ids)).values()) == [20]
