from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import asc_nulls_first, expr, to_date

from moodmill.functions.labels import is_valid_label
from moodmill.operators.vocabulary import term_counts
from moodmill.plans.evaluation import model_leaderboard
from moodmill.plans.workspace import Workspace
from moodmill.sources.store import KeyedTable, StoredTable
from moodmill.streaming import jobs
from moodmill.streaming.feed import Feed
from tests.helpers import collect_sorted_rows


@pytest.fixture
def workspace(spark, odd_dir):
    return Workspace(spark, odd_dir)


@pytest.fixture
def run_with_a_crash(odd_dir, tmp_path):
    """Stream half a table, delete the checkpoint commit to force a batch replay, then stream the rest."""

    def run(table_name: str, job):
        table = pq.read_table(Path(odd_dir, f"{table_name}.parquet"))
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()
        feed = Feed(str(input_dir), files_per_batch=1)
        pq.write_table(table.slice(len(table) // 2), input_dir / "first.parquet")
        job(feed, str(tmp_path))
        for name in ("0", ".0.crc"):
            (tmp_path / "progress" / "commits" / name).unlink()
        pq.write_table(table.slice(0, len(table) // 2), input_dir / "second.parquet")
        return job(feed, str(tmp_path))

    return run


def test_streaming_corpus_matches_batch_corpus(spark, workspace, run_with_a_crash):
    corpus_df = run_with_a_crash(
        "reviews",
        lambda feed, output_dir: jobs.maintain_labelled_corpus(spark, feed, output_dir),
    )
    assert collect_sorted_rows(corpus_df) == collect_sorted_rows(
        workspace.labelled_corpus
    )


def test_late_arriving_versions_do_not_overwrite_newer_records(
    spark, workspace, run_with_a_crash, tmp_path
):
    current_df = run_with_a_crash(
        "reviews",
        lambda feed, output_dir: jobs.maintain_current_reviews(spark, feed, output_dir),
    )
    reviews = (
        workspace.read("reviews")
        .orderBy(asc_nulls_first("posted_at"), "row_id")
        .collect()
    )
    assert dict(collect_sorted_rows(current_df, "review_id", "row_id")) == {
        row.review_id: row.row_id for row in reviews if row.review_id
    }
    quarantined_df = StoredTable(spark, tmp_path / "quarantine").read()
    assert quarantined_df.count() == sum(row.review_id is None for row in reviews)


def test_daily_counts_are_exactly_once_and_use_utc(spark, workspace, run_with_a_crash):
    dated_df = workspace.read("reviews").dropna(subset=["app_id", "posted_at"])
    expected = collect_sorted_rows(
        dated_df.groupBy("app_id", to_date("posted_at")).count()
    )
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        daily_df = run_with_a_crash(
            "reviews",
            lambda feed, output_dir: jobs.count_daily_classes(spark, feed, output_dir),
        )
        assert (
            collect_sorted_rows(
                daily_df.selectExpr(
                    "app_id",
                    "posted_on",
                    "n_negative + n_neutral + n_positive + n_unrated AS n",
                )
            )
            == expected
        )
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_streaming_term_counts_match_batch_counts(spark, workspace, run_with_a_crash):
    counts_df = run_with_a_crash(
        "labelled_issues",
        lambda feed, output_dir: jobs.count_terms(
            spark, feed, workspace.normaliser, output_dir
        ),
    )
    issues_df = workspace.read("labelled_issues").filter(is_valid_label("label"))
    expected_df = term_counts(
        workspace.normaliser.apply(issues_df, "text", ["issue_id", "label"])
    )
    assert sorted(
        counts_df.groupBy("term").sum("n_issues", "n_total").collect()
    ) == sorted(collect_sorted_rows(expected_df, "term", "n_reviews", "n_total"))


def test_redelivered_entries_are_deduplicated(
    spark, odd_dir, run_with_a_crash, tmp_path
):
    monthly_df = run_with_a_crash(
        "prediction_log",
        lambda feed, output_dir: jobs.monitor_classifiers(spark, feed, output_dir),
    )
    log_df = Workspace(spark, odd_dir).read("prediction_log")
    undated_df = log_df.filter(
        expr("split = 'test' AND logged_at IS NULL")
        & is_valid_label("label")
        & is_valid_label("predicted")
    )
    n_cases = sum(row.n_cases for row in model_leaderboard(spark, odd_dir).collect())
    assert (
        sum(row.n_cases for row in monthly_df.collect())
        == n_cases - undated_df.select("entry_id").distinct().count()
    )
    assert any(tmp_path.glob("progress/state/**/*.changelog"))


def test_compaction_limits_part_count_across_batches_and_restart(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(jobs, "KeyedTable", partial(KeyedTable, max_parts=3))
    reviews = pq.read_table(Path(odd_dir, "reviews.parquet"))[:24]
    input_dir = tmp_path / "inbox"
    review_ids = pa.array([f"r{i}" if i % 2 else None for i in range(24)])
    reviews = reviews.drop_columns("review_id").append_column("review_id", review_ids)
    input_dir.mkdir()
    for offsets in (range(0, 14, 2), range(14, 24, 2)):
        for offset in offsets:
            pq.write_table(reviews.slice(offset, 2), input_dir / f"{offset}.parquet")
        current_df = jobs.maintain_current_reviews(
            spark, Feed(str(input_dir), 1), str(tmp_path)
        )
    quarantine = StoredTable(spark, tmp_path / "quarantine")
    assert current_df.count() == quarantine.read().count() == 12
    assert len(quarantine.current_folders()) <= 3
