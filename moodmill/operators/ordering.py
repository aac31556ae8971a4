"""Exact ranks and running totals that never sort a whole group in one task.

Rows are partitioned into ordered buckets. A window function runs within each bucket, and the totals
of the preceding buckets are added from an offset table with one row per bucket.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Hashable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    row_number,
    spark_partition_id,
    substring,
    when,
    zeroifnull,
)

from moodmill.cluster import checkpointed, get_num_partitions

# Length of the hex prefix used to bucket random keys: 4,096 evenly sized buckets per group.
_BUCKET_DIGITS = 3
_KEY_DIGITS = 32
_SORTED_ROWS = 1_000_000

Quotas = dict[Hashable, int]


class _QuotaBoundary(NamedTuple):
    """The bucket where a quota is reached, its size, and the last sampled row's rank within it."""

    bucket: str
    size: int
    place: int


def with_random_rank(
    rows: DataFrame,
    rank_col: str,
    key: Column,
    row_id: str,
    within: Sequence[str] = (),
    first_by: Sequence[str] = (),
) -> DataFrame:
    """Add a zero-based rank ordered by ``first_by``, then a random ``key``, then ``row_id``.

    Ranks are partitioned by ``within``. ``within`` and ``first_by`` must be columns of fixed, low
    cardinality, such as class labels, to bound the size of the broadcast offset table.
    ``rows`` is read twice, so it should be stored or checkpointed.
    """
    bucket_cols = [*within, *first_by, "_bucket"]
    n_partitions = get_num_partitions(rows)
    too_few_buckets = 16**_BUCKET_DIGITS < 4 * n_partitions
    bucketed = rows.withColumn(
        "_bucket", substring(key, 1, _BUCKET_DIGITS + too_few_buckets)
    )
    running_window = Window.partitionBy(*within).orderBy(*first_by, "_bucket")
    offsets = (
        bucketed.groupBy(*bucket_cols)
        .count()
        .select(
            *bucket_cols,
            (F.sum("count").over(running_window) - col("count")).alias("_offset"),
        )
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy(*bucket_cols).orderBy(key, row_id)
    )
    return (
        bucketed.repartition(n_partitions, *bucket_cols)
        .withColumn(rank_col, rank_in_bucket)
        .join(broadcast(offsets), bucket_cols)
        .select(*rows.columns, (col("_offset") + col(rank_col) - 1).alias(rank_col))
    )


def build_sample_filter(
    rows: DataFrame,
    group: Column,
    key: Column,
    compute_quotas: Callable[[Quotas], Quotas],
) -> Column:
    """Build a predicate that selects the rows with the lowest random keys in each group.

    ``compute_quotas`` maps group sizes to sample sizes; ``group`` must have low cardinality. The
    bucket where a quota is reached is subdivided until it is small, and only then sorted to find
    the cutoff key. The input rows themselves are never shuffled.
    """
    keys = rows.select(group.alias("group"), key.alias("key"))
    prefix_length = _BUCKET_DIGITS
    buckets = _bucket_sizes(keys, prefix_length)
    quotas = compute_quotas(
        {value: sum(sizes.values()) for value, sizes in buckets.items()}
    )
    boundaries = {
        value: _find_quota_boundary(quota, buckets[value])
        for value, quota in quotas.items()
        if quota
    }
    while prefix_length < _KEY_DIGITS and any(
        boundary.size > _SORTED_ROWS for boundary in boundaries.values()
    ):
        prefix_length += _BUCKET_DIGITS
        buckets = _bucket_sizes(
            _filter_boundary_buckets(keys, boundaries), prefix_length
        )
        boundaries = {
            value: _find_quota_boundary(boundary.place, buckets[value])
            for value, boundary in boundaries.items()
        }

    rank = row_number().over(Window.partitionBy("group").orderBy("key"))
    cutoffs = (
        _filter_boundary_buckets(keys, boundaries)
        .withColumn("place", rank)
        .filter("place = last_place")
    )
    cutoff_key = lit("")
    for row in cutoffs.collect():
        cutoff_key = when(group == row.group, row.key).otherwise(cutoff_key)
    return key <= cutoff_key


def _bucket_sizes(
    keys: DataFrame, prefix_length: int
) -> dict[Hashable, dict[str, int]]:
    """Count rows per group and key prefix, sorted by prefix."""
    counts = keys.groupBy("group", substring("key", 1, prefix_length)).count()
    sizes = defaultdict(dict)
    for value, bucket, size in sorted(counts.collect()):
        sizes[value][bucket] = size
    return sizes


def _find_quota_boundary(rank: int, sizes: dict[str, int]) -> _QuotaBoundary:
    for bucket, size in sizes.items():
        if rank <= size:
            return _QuotaBoundary(bucket, size, rank)
        rank -= size
    raise ValueError("A quota exceeds the size of its group")


def _filter_boundary_buckets(
    keys: DataFrame, boundaries: dict[Hashable, _QuotaBoundary]
) -> DataFrame:
    cutoff_rank = lit(None).cast("bigint")
    for value, boundary in boundaries.items():
        in_bucket = (col("group") == value) & col("key").startswith(boundary.bucket)
        cutoff_rank = when(in_bucket, boundary.place).otherwise(cutoff_rank)
    return keys.withColumn("last_place", cutoff_rank).filter("last_place IS NOT NULL")


def with_range_partition(
    rows: DataFrame, within: Sequence[str], order: Column
) -> DataFrame:
    """Split rows into similarly sized range partitions and add the partition ID as ``range_no``."""
    partitioned = rows.repartitionByRange(*within, order)
    return checkpointed(partitioned.withColumn("range_no", spark_partition_id()))


def with_running_totals(
    rows: DataFrame, within: Sequence[str], order: Column, value_cols: Sequence[str]
) -> DataFrame:
    """Add ``running_<column>``, including the current row, and the group's ``total_<column>``.

    The ``within`` columns must not be null, and ``order`` must have no ties within a group.
    """
    partition_cols = [*within, "range_no"]
    partitioned = with_range_partition(rows, within, order)
    group_window = Window.partitionBy(*within)
    preceding_window = group_window.orderBy("range_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned.groupBy(*partition_cols)
        .agg(*[F.sum(column).alias(column) for column in value_cols])
        .select(
            *partition_cols,
            *[
                F.sum(column).over(preceding_window).alias(f"_before_{column}")
                for column in value_cols
            ],
            *[
                F.sum(column).over(group_window).alias(f"total_{column}")
                for column in value_cols
            ],
        )
    )
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_cols = {
        f"running_{column}": F.sum(column).over(running_window)
        + zeroifnull(f"_before_{column}")
        for column in value_cols
    }
    total_cols = [f"total_{column}" for column in value_cols]
    return (
        partitioned.join(offsets, partition_cols)
        .withColumns(running_cols)
        .select(*rows.columns, *running_cols, *total_cols)
    )
