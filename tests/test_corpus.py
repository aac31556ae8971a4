import shutil
from collections import Counter
from hashlib import md5
from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import desc

from moodmill import cluster
from moodmill.cluster import create_small_df
from moodmill.config import CLASSES, TEST_FOLD
from moodmill.operators.corpus import first_of_each_text, rated_texts, filter_new_texts
from moodmill.operators.ordering import with_running_totals
from moodmill.operators.splits import (
    with_shuffle_position,
    train_quotas,
    with_fold,
    with_split,
)
from moodmill.plans.corpus import build_labelled_corpus
from tests.helpers import collect_sorted_rows

REVIEWS_SCHEMA = "row_id bigint, content string, score int"


def test_deduplication_keeps_first_occurrence_and_its_label(spark):
    reviews_df = create_small_df(
        spark,
        [
            (2, " good ", 1),
            (1, "good", 5),
            (3, "Good", 3),
            (0, "good", 6),
            (4, None, 1),
            (5, " ", 2),
        ],
        REVIEWS_SCHEMA,
    )
    assert collect_sorted_rows(first_of_each_text(rated_texts(reviews_df))) == [
        (1, "good", "positive"),
        (3, "Good", "neutral"),
    ]
    untrimmed_df = rated_texts(reviews_df, trim=False, null_text="nan")
    assert [text for _, text, _ in collect_sorted_rows(untrimmed_df)] == [
        "good",
        " good ",
        "Good",
        "nan",
        " ",
    ]


def test_error_lists_missing_columns(spark):
    with pytest.raises(ValueError, match="lacks the columns.*score"):
        rated_texts(create_small_df(spark, [], "row_id bigint, content string"))


def test_train_quotas_use_largest_remainder_method():
    class_counts = {"negative": 1857, "neutral": 265, "positive": 3801}
    assert train_quotas(class_counts) == {
        "negative": 1485,
        "neutral": 212,
        "positive": 3041,
    }
    assert train_quotas(dict.fromkeys(CLASSES, 1)) == {
        "negative": 1,
        "neutral": 1,
        "positive": 0,
    }


@given(st.dictionaries(st.sampled_from(CLASSES), st.integers(1, 10**13)))
def test_train_quotas_sum_to_train_size_and_are_proportional_within_one_row(sizes):
    n_rows = sum(sizes.values())
    quotas = train_quotas(sizes)
    n_train = n_rows - (n_rows + 4) // 5
    assert sum(quotas.values()) == n_train
    assert all(
        abs(quotas[label] * n_rows - n_train * sizes[label]) < n_rows for label in sizes
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_split_and_folds_match_in_memory_sort(spark, partitions):
    labels = {
        row_id: CLASSES[(row_id % 10 > 2) + (row_id % 10 > 3)]
        for row_id in range(-50, 20_000)
    }

    def sort_by_label_and_hash(row_ids, salt):
        return sorted(
            row_ids,
            key=lambda row_id: (
                labels[row_id],
                md5(f"42:{salt}:{row_id}".encode()).hexdigest(),
            ),
        )

    quotas = train_quotas(Counter(labels.values()))
    ids_by_label = {
        label: [row_id for row_id in labels if labels[row_id] == label]
        for label in CLASSES
    }
    train_ids = [
        row_id
        for label in CLASSES
        for row_id in sort_by_label_and_hash(ids_by_label[label], "split")[
            : quotas[label]
        ]
    ]
    expected = dict.fromkeys(labels, TEST_FOLD) | {
        row_id: i % 5
        for i, row_id in enumerate(sort_by_label_and_hash(train_ids, "fold"))
    }

    df = create_small_df(
        spark, labels.items(), "row_id bigint, label string"
    ).repartition(partitions)
    assert (
        dict(collect_sorted_rows(with_fold(with_split(df)), "row_id", "fold"))
        == expected
    )


def test_shuffle_order_depends_only_on_seed(spark):
    df = spark.range(300).toDF("row_id")
    order = collect_sorted_rows(with_shuffle_position(df))
    assert sorted(position for _, position in order) == list(range(300))
    assert (
        order
        == collect_sorted_rows(with_shuffle_position(df.repartition(5)))
        != collect_sorted_rows(with_shuffle_position(df, seed=1))
    )


def test_running_totals_accumulate_across_range_partitions(spark, uncoalesced):
    df = create_small_df(
        spark,
        [("busy" if i % 9 else "quiet", i, i % 7) for i in range(400)],
        "name string, no int, n int",
    )
    totals_df = with_running_totals(df, ["name"], desc("no"), ["n"]).filter(
        "name = 'busy'"
    )
    actual = sorted(totals_df.collect(), key=lambda row: -row.no)
    assert [row.running_n for row in actual] == list(
        accumulate(row.n for row in actual)
    )
    assert {row.total_n for row in actual} == {actual[-1].running_n}


@pytest.mark.parametrize("limit", [0, cluster.BROADCAST_BYTES])
def test_filter_new_texts_with_and_without_hash_filter(spark, monkeypatch, limit):
    monkeypatch.setattr(cluster, "BROADCAST_BYTES", limit)
    incoming_df, existing_df = (
        create_small_df(spark, zip(texts), "text string")
        for texts in (["a", "A", "b"], ["a", "c"])
    )
    assert collect_sorted_rows(filter_new_texts(incoming_df, existing_df)) == [
        ("A",),
        ("b",),
    ]


def test_stored_corpus_is_reused_until_its_input_changes(spark, odd_dir, tmp_path):
    data_dir = shutil.copytree(odd_dir, tmp_path / "data")
    work_dir = str(tmp_path / "work")
    files = build_labelled_corpus(spark, data_dir, work_dir).inputFiles()
    assert build_labelled_corpus(spark, data_dir, work_dir).inputFiles() == files

    pq.write_table(
        pq.read_table(data_dir / "reviews.parquet").slice(0, 3),
        data_dir / "reviews.parquet",
    )
    assert build_labelled_corpus(spark, data_dir, work_dir).count() <= 3
