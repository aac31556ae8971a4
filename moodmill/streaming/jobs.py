"""Streaming jobs. Each needs its own ``work_dir`` and returns its output table on completion.

Late data is never dropped, so there are no watermarks. Running aggregates are kept in stored
tables rather than in streaming state, which avoids unbounded state growth on the executors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, try_divide

from moodmill.config import CLASSES
from moodmill.functions.labels import (
    class_id,
    counts_per_class,
    is_valid_label,
    rating_to_label,
)
from moodmill.functions.metrics import confusion, sum_confusion_matrices, metrics
from moodmill.functions.times import utc_day, utc_month_start
from moodmill.models.classifier import TextClassifier
from moodmill.operators.corpus import current_versions, first_of_each_text, rated_texts
from moodmill.operators.normaliser import Normaliser
from moodmill.operators.vocabulary import term_occurrences
from moodmill.sources.review_csv import parse_records
from moodmill.sources.store import KeyedTable, StoredTable
from moodmill.streaming.feed import Feed


def _make_sum_combiner(*keys: str) -> Callable[[DataFrame], DataFrame]:
    def combine(rows: DataFrame) -> DataFrame:
        sum_exprs = [
            F.sum(column).alias(column) for column in rows.columns if column not in keys
        ]
        return rows.groupBy(*keys).agg(*sum_exprs)

    return combine


def _append_only_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return an append-only table. Small batches are compacted as in any other keyed table."""
    return KeyedTable(spark, folder, lambda rows: rows)


@contextmanager
def _persisted(rows: DataFrame) -> Iterator[DataFrame]:
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def maintain_labelled_corpus(
    spark: SparkSession, reviews: Feed, work_dir: str
) -> DataFrame:
    """Deduplicate labelled rows by text, keeping the lowest ``row_id`` even if it arrives late."""
    corpus = KeyedTable(spark, f"{work_dir}/labelled_corpus", first_of_each_text)
    reviews.drain(rated_texts(reviews.read(spark, "reviews")), corpus.upsert, work_dir)
    return corpus.read()


def maintain_current_reviews(
    spark: SparkSession, reviews: Feed, work_dir: str
) -> DataFrame:
    """Keep each review's latest version regardless of arrival order; quarantine null-key rows."""
    current = KeyedTable(spark, f"{work_dir}/current_reviews", current_versions)
    quarantine = _append_only_table(spark, f"{work_dir}/quarantine")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine.upsert(batch_df.filter("review_id IS NULL"), batch_id)
        versions = batch_df.filter("review_id IS NOT NULL").select(
            "review_id",
            "row_id",
            "posted_at",
            "content",
            rating_to_label("score").alias("label"),
        )
        current.upsert(versions, batch_id)

    reviews.drain(reviews.read(spark, "reviews"), write_batch, work_dir)
    return current.read()


def count_daily_classes(spark: SparkSession, reviews: Feed, work_dir: str) -> DataFrame:
    """Maintain class counts per app and UTC day, with the negative share of rated reviews."""
    counts = KeyedTable(
        spark,
        f"{work_dir}/daily_class_counts",
        _make_sum_combiner("app_id", "posted_on"),
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_counts = (
            batch_df.dropna(subset=["app_id", "posted_at"])
            .withColumn("label", rating_to_label("score"))
            .groupBy("app_id", utc_day("posted_at").alias("posted_on"))
            .agg(*counts_per_class(), expr("count_if(label IS NULL) AS n_unrated"))
        )
        counts.upsert(batch_counts, batch_id)

    reviews.drain(
        reviews.read(spark, "reviews").select("app_id", "posted_at", "score"),
        write_batch,
        work_dir,
    )
    n_rated = sum(col(f"n_{name}") for name in CLASSES)
    return counts.read().withColumn("negative_share", try_divide("n_negative", n_rated))


def count_terms(
    spark: SparkSession, issues: Feed, normaliser: Normaliser, work_dir: str
) -> DataFrame:
    """Maintain document frequency and total occurrences per class and term in labelled texts."""
    counts = KeyedTable(
        spark, f"{work_dir}/term_counts", _make_sum_combiner("label", "term")
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        texts = normaliser.apply(batch_df, "text", ["issue_id", "label"])
        batch_counts = (
            term_occurrences(texts, "label")
            .groupBy("label", "term")
            .agg(count_if("is_first").alias("n_issues"), count("*").alias("n_total"))
        )
        counts.upsert(batch_counts, batch_id)

    labelled = issues.read(spark, "labelled_issues").filter(is_valid_label("label"))
    issues.drain(labelled.select("issue_id", "text", "label"), write_batch, work_dir)
    return counts.read()


def score_records(
    spark: SparkSession, lines: Feed, model_dir: str, work_dir: str
) -> DataFrame:
    """Score incoming CSV reviews, rated or not, with a saved model; quarantine invalid records."""
    classifier = TextClassifier.load(spark, model_dir)
    predictions = _append_only_table(spark, f"{work_dir}/predictions")
    quarantine = _append_only_table(spark, f"{work_dir}/quarantine")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with _persisted(parse_records(batch_df)) as records:
            rejected = records.filter("status IN ('malformed', 'no_text')")
            quarantine.upsert(
                rejected.selectExpr(*batch_df.columns, "status AS reason"), batch_id
            )
            accepted = records.filter("status IN ('ok', 'bad_score')")
            labels = accepted.select("line_id", rating_to_label("score").alias("label"))
            scored = classifier.score(accepted, "line_id", "content")
            predictions.upsert(labels.join(scored, "line_id"), batch_id)

    lines.drain(lines.read(spark, "review_lines"), write_batch, work_dir)
    return predictions.read()


def monitor_classifiers(spark: SparkSession, log: Feed, work_dir: str) -> DataFrame:
    """Maintain each classifier's test accuracy and macro-F1 per UTC month.

    Duplicates can arrive arbitrarily late, so deduplication retains every ``entry_id``. This is
    the only streaming state here, and :meth:`Feed.drain` stores it off-heap in RocksDB.
    """
    keys = ("vectorizer", "model", "month_start")
    matrices = KeyedTable(
        spark,
        f"{work_dir}/monthly_confusion",
        lambda rows: rows.groupBy(*keys).agg(sum_confusion_matrices()),
    )
    monthly = StoredTable(spark, f"{work_dir}/monthly_metrics")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with _persisted(batch_df.groupBy(*keys).agg(confusion())) as batch_matrices:
            # Consume the whole batch, even on replay; otherwise its state is not committed.
            batch_matrices.count()
            matrices.upsert(batch_matrices, batch_id)
        monthly.replace(
            matrices.read().select(*keys, *metrics("n_cases", "accuracy", "f1_macro"))
        )

    entries = (
        log.read(spark, "prediction_log")
        .filter(
            expr("split = 'test' AND logged_at IS NOT NULL")
            & is_valid_label("label")
            & is_valid_label("predicted")
        )
        .select(
            "entry_id",
            "vectorizer",
            "model",
            utc_month_start("logged_at").alias("month_start"),
            class_id("label").alias("class_id"),
            class_id("predicted").alias("predicted"),
        )
    )
    log.drain(entries.dropDuplicates(["entry_id"]), write_batch, work_dir)
    return monthly.read()
