"""Tests for running jobs on a cluster: shared storage, fault tolerance and scalable query plans."""

import numpy as np
import pytest

from moodmill import cluster
from moodmill.cluster import BROADCAST_BYTES, Lookup, checkpointed
from moodmill.models.examples import FeatureKind
from moodmill.plans import corpus, evaluation, features, text
from tests.helpers import clusters, make_examples, collect_sorted_rows


def test_checkpoints_use_session_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    assert checkpointed(session.range(5)).count() == 5
    assert list(tmp_path.glob("*/rdd-*/part-*"))


def test_unpersisted_blocks_are_recomputed_exactly(spark):
    points, classes = clusters(200, 3)
    with make_examples(
        spark, points, classes, FeatureKind.DENSE
    ).blocks().cached() as blocks:
        (before,) = blocks.total(
            lambda block: [block.features.values.sum(axis=0)]
        ).values()
        blocks.rdd.unpersist(blocking=True)
        (after,) = blocks.total(
            lambda block: [block.features.values.sum(axis=0)]
        ).values()
    assert len(before) > 1
    np.testing.assert_array_equal(before, after)
    np.testing.assert_allclose(sum(after), points.sum(axis=0))


def test_skew_join_matches_plain_join_and_spreads_hot_key_across_partitions(
    spark, monkeypatch
):
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    no_broadcast_session.conf.set(
        "spark.sql.adaptive.coalescePartitions.enabled", "false"
    )
    monkeypatch.setattr(cluster, "ROWS_PER_JOIN_KEY", 20)
    skewed_df = no_broadcast_session.range(900).selectExpr(
        "id", "if(id % 3 = 0, 'hot', string(id % 50)) AS key"
    )
    lookup_df = (
        skewed_df.select("key").distinct().selectExpr("key", "length(key) AS value")
    )
    joined_df = Lookup(lookup_df, BROADCAST_BYTES + 1).join_spreading_hot_keys(
        skewed_df, ["key"], "id"
    )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key")
    )
    key_partitions = collect_sorted_rows(
        joined_df.selectExpr("key", "spark_partition_id() AS task")
    )
    assert (
        len({partition_id for key, partition_id in key_partitions if key == "hot"}) > 1
    )


@pytest.fixture
def plan_of(spark, odd_dir, capsys):
    def explain(job) -> str:
        job(spark, odd_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job, n_shuffles",
    [
        (text.clean_review_text, 0),
        (text.kept_tokens, 0),
        (text.preprocess_reviews, 0),
        (corpus.repeated_text_report, 1),
        (features.ngram_counts, 1),
        (features.tfidf_features, 0),
    ],
)
def test_text_jobs_shuffle_at_most_once_and_avoid_python_udfs(plan_of, job, n_shuffles):
    plan = plan_of(job)
    assert plan.count(") Exchange") == n_shuffles
    assert "Python" not in plan and "Arrow" not in plan and "user_name" not in plan


def test_word_rules_are_not_copied_into_rows(plan_of):
    assert "_buckets" not in plan_of(text.preprocess_reviews)


def test_prediction_log_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of(evaluation.model_leaderboard)
    assert "EqualTo(split,test)" in plan and "probs" not in plan
