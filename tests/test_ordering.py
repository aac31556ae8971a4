from hashlib import md5

import pytest
from pyspark.sql.functions import expr

from moodmill.functions.draws import random_key
from moodmill.operators import ordering

IDS_IN_HASH_ORDER = sorted(
    range(30_000), key=lambda i: md5(f"42:draw:{i}".encode()).hexdigest()
)


@pytest.mark.parametrize("sorted_rows", [1, 1_000_000])
def test_sample_filter_meets_quotas_at_any_bucket_granularity(
    spark, monkeypatch, sorted_rows
):
    monkeypatch.setattr(ordering, "_SORTED_ROWS", sorted_rows)
    df = spark.range(len(IDS_IN_HASH_ORDER))
    quotas = {0: 0, 1: 10, 2: 12_345}
    predicate = ordering.build_sample_filter(
        df,
        expr("least(id div 10, 2)"),
        random_key("draw", "id"),
        lambda group_sizes: quotas,
    )
    large_group_ids = [i for i in IDS_IN_HASH_ORDER if i >= 20][: quotas[2]]
    assert {row.id for row in df.filter(predicate).collect()} == {
        *range(10, 20),
        *large_group_ids,
    }


def test_random_ranks_do_not_depend_on_bucket_or_partition_count(spark, monkeypatch):
    monkeypatch.setattr(ordering, "_BUCKET_DIGITS", 1)
    for n_partitions in (2, 9):
        df = spark.range(len(IDS_IN_HASH_ORDER), numPartitions=n_partitions)
        ranked_df = ordering.with_random_rank(
            df, "place", random_key("draw", "id"), "id"
        )
        assert dict(ranked_df.select("place", "id").collect()) == dict(
            enumerate(IDS_IN_HASH_ORDER)
        )
