"""Build a deduplicated corpus from raw rated or labelled texts.

Deduplication always uses aggregation rather than a window to handle skew: even a text that makes up
a third of the input is reduced to one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    min_by,
    struct,
    xxhash64,
)

from moodmill.cluster import Lookup, checkpointed
from moodmill.config import CLASSES, StudySettings
from moodmill.functions.labels import (
    class_id,
    class_name,
    counts_per_class,
    is_valid_label,
    rating_to_label,
)
from moodmill.functions.text import trim_whitespace
from moodmill.operators.normaliser import Normaliser
from moodmill.operators.splits import with_fold, with_split
from moodmill.sources.tables import require_columns


def rated_texts(
    reviews: DataFrame,
    id_col: str = "row_id",
    trim: bool = True,
    null_text: str | None = None,
) -> DataFrame:
    """Return ``row_id, text, label`` for reviews with non-empty text and one to five stars.

    Rows with null content are dropped unless ``null_text`` provides a replacement.
    """
    require_columns(reviews.columns, [id_col, "content", "score"], "The review table")
    text = col("content") if null_text is None else coalesce("content", lit(null_text))
    rated = reviews.select(
        id_col, text.alias("text"), rating_to_label("score").alias("label")
    )
    return labelled_texts(rated, id_col, trim=trim)


def labelled_texts(
    df: DataFrame,
    id_col: str,
    text_col: str = "text",
    label_col: str = "label",
    trim: bool = True,
) -> DataFrame:
    """Return ``row_id, text, label`` for rows with non-empty text and a valid class label."""
    require_columns(df.columns, [id_col, text_col, label_col], "The labelled table")
    return (
        df.filter(is_valid_label(label_col))
        .select(id_col, trim_whitespace(text_col) if trim else text_col, label_col)
        .toDF("row_id", "text", "label")
        .filter("text != ''")
    )


def _aggregate_first_occurrence(
    texts: DataFrame, text_col: str, *extra_aggs: Column
) -> DataFrame:
    """Aggregate each text's first occurrence. Numeric labels let Spark hash instead of sort."""
    first_aggs = F.min("row_id").alias("row_id"), min_by(
        class_id("label"), "row_id"
    ).alias("label")
    return (
        texts.groupBy(text_col)
        .agg(*first_aggs, *extra_aggs)
        .withColumn("label", class_name("label"))
    )


def first_of_each_text(texts: DataFrame) -> DataFrame:
    """Deduplicate by text, keeping the row with the lowest ``row_id`` and its label."""
    return _aggregate_first_occurrence(texts, "text").select("row_id", "text", "label")


def find_duplicate_texts(texts: DataFrame) -> DataFrame:
    """Return each duplicated text with its label counts and the row that deduplication keeps."""
    count_cols = [f"n_{name}" for name in CLASSES]
    return (
        _aggregate_first_occurrence(
            texts, "text", count("*").alias("n_rows"), *counts_per_class()
        )
        .filter("n_rows > 1")
        .select(
            "text",
            "n_rows",
            *count_cols,
            col("row_id").alias("kept_row_id"),
            col("label").alias("kept_label"),
            (greatest(*count_cols) < col("n_rows")).alias("conflicting"),
        )
    )


def deduplicate_clean_texts(prepared: DataFrame) -> DataFrame:
    """Deduplicate by normalised text, flagging variants that leak across the train/test split."""
    return _aggregate_first_occurrence(
        prepared,
        "clean",
        count("*").alias("n_variants"),
        expr("bool_or(split = 'train') AND bool_or(split = 'test') AS in_both_splits"),
    ).select("row_id", "clean", "label", "n_variants", "in_both_splits")


def filter_new_texts(incoming: DataFrame, corpus: DataFrame) -> DataFrame:
    """Return the incoming rows whose text is not already in the corpus.

    An incoming batch is usually far smaller than the corpus. In that case its hashes are broadcast
    to prefilter the corpus scan, so only likely matches are shuffled for the exact anti join.
    """
    incoming = checkpointed(incoming)
    existing = corpus.select("text")
    hashes = Lookup.measure(incoming.select(xxhash64("text").alias("hash")), lit(8))
    if hashes.fits_broadcast:
        existing = existing.join(
            broadcast(hashes.table), xxhash64("text") == col("hash"), "semi"
        )
    return incoming.join(existing, "text", "anti").select(*incoming.columns)


def current_versions(versions: DataFrame) -> DataFrame:
    """Return the latest row per ``review_id``. Null timestamps are oldest; ``row_id`` breaks ties."""
    order_cols = ["posted_at", "row_id"]
    other_cols = [
        column
        for column in versions.columns
        if column not in ["review_id", *order_cols]
    ]
    latest_struct = F.max(struct(*order_cols, *other_cols)).alias("newest")
    latest = versions.groupBy("review_id").agg(latest_struct)
    return latest.select("review_id", "newest.*").select(*versions.columns)


def prepare(
    corpus: DataFrame, normaliser: Normaliser, settings: StudySettings = StudySettings()
) -> DataFrame:
    """Normalise a labelled corpus, drop texts with no tokens, and assign split and fold."""
    normalised = normaliser.apply(corpus, "text", ["row_id", "label"])
    non_empty = checkpointed(
        normalised.filter("n_tokens > 0").select("row_id", "clean", "label")
    )
    split_corpus = with_split(
        non_empty, test_share=settings.test_share, seed=settings.seed
    )
    return with_fold(split_corpus, seed=settings.seed, n_folds=settings.n_folds)
