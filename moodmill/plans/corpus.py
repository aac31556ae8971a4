"""Jobs that build, split and profile the corpus of labelled reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnotnull, lit

from moodmill.cluster import checkpointed, create_small_df
from moodmill.config import SEED
from moodmill.functions.labels import rating_to_label
from moodmill.functions.text import trim_whitespace
from moodmill.operators import corpus, profiles
from moodmill.operators.splits import with_shuffle_position
from moodmill.plans.workspace import Workspace

_DROP_REASONS = (
    "no_label",
    "null_text",
    "blank_text",
    "repeated_text",
    "empty_after_cleaning",
)


def build_labelled_corpus(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Label reviews by rating, keep the first row per text and persist for downstream jobs."""
    return Workspace(spark, data_dir, work_dir).labelled_corpus


def prepare_corpus(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Clean and lemmatise the corpus, then persist a stratified 80/20 split for all studies."""
    return Workspace(spark, data_dir, work_dir).prepared.drop("fold")


def stratified_folds(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Assign training rows to the five folds shared by all hyperparameter searches."""
    return Workspace(spark, data_dir, work_dir).train.select("row_id", "label", "fold")


def split_class_counts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the class distribution of each split and fold to check stratification."""
    return profiles.subset_class_counts(Workspace(spark, data_dir, work_dir).prepared)


def shuffle_corpus(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Number the labelled corpus in a reproducible random order that interleaves the classes."""
    labelled = Workspace(spark, data_dir, work_dir).labelled_corpus
    return with_shuffle_position(labelled, seed=seed).select(
        "row_id", "place", "text", "label"
    )


def explore_corpus(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Profile class balance and token counts, with one example per class.

    Texts that are empty after cleaning are included.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    texts = workspace.labelled_corpus
    normalised = workspace.normaliser.apply(texts, "text", ["row_id", "label"])
    profile = checkpointed(profiles.class_profile(texts, normalised))
    class_stats = profile.filter(col("label") != profiles.ALL)
    workspace.reports.write_chart(
        "labelled_class_counts", class_stats, "label", "n_reviews"
    )
    workspace.reports.write_chart(
        "labelled_mean_tokens", class_stats, "label", "mean_tokens"
    )
    return profile


def corpus_funnel(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count the raw reviews dropped at each stage of corpus preparation."""
    workspace = Workspace(spark, data_dir, work_dir)
    is_rated = rating_to_label("score").isNotNull()
    filters = [
        lit(True),
        is_rated,
        is_rated & isnotnull("content"),
        is_rated & (trim_whitespace("content") != ""),
    ]
    counts = (
        workspace.read("reviews", "content", "score")
        .agg(*map(count_if, filters))
        .first()
    )
    remaining = [
        *counts,
        workspace.labelled_corpus.count(),
        workspace.prepared.count(),
        0,
    ]
    outcomes = [
        (outcome, before - after, (before - after) / max(remaining[0], 1))
        for outcome, before, after in zip(
            [*_DROP_REASONS, "kept"], remaining, remaining[1:]
        )
    ]
    return create_small_df(
        spark, outcomes, "outcome string, n_rows bigint, share double"
    )


def repeated_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate texts with their label counts and the label kept by deduplication."""
    return corpus.find_duplicate_texts(Workspace(spark, data_dir).rated_texts())


def dedupe_on_clean_text(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate on cleaned text and flag texts that appear in both train and test."""
    return corpus.deduplicate_clean_texts(Workspace(spark, data_dir, work_dir).prepared)


def approx_corpus_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct text and word counts and length quantiles of a raw export in one scan."""
    return profiles.sketch_profile(Workspace(spark, data_dir).rated_texts())
