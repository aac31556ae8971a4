"""Jobs for each stage of text normalisation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, posexplode

from moodmill.functions.text import letters_only
from moodmill.operators.normaliser import MIN_WORD_LENGTH, Normaliser, word_rules
from moodmill.plans.workspace import Workspace


def clean_review_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each review and strip URLs, tags, digits and symbols."""
    reviews = Workspace(spark, data_dir).read("reviews", "row_id", "content")
    return reviews.select("row_id", letters_only("content").alias("cleaned"))


def kept_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenise each review, dropping short tokens and stop words but keeping negations."""
    workspace = Workspace(spark, data_dir)
    reviews = workspace.read("reviews", "row_id", "content")
    tokenised = Normaliser(word_rules(workspace.read("stop_words"))).tokens(
        reviews, "content", ["row_id"]
    )
    return tokenised.select("row_id", posexplode("tokens").alias("token_no", "token"))


def lemma_table(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Map each retained review token to its lemma."""
    workspace = Workspace(spark, data_dir, work_dir)
    return workspace.normaliser.lemmas(workspace.read("reviews", "content"), "content")


def preprocess_reviews(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Normalise every review regardless of rating: clean, drop stop words and lemmatise."""
    workspace = Workspace(spark, data_dir, work_dir)
    reviews = workspace.read("reviews", "row_id", "content")
    return workspace.normaliser.apply(reviews, "content", ["row_id"])


def preprocess_long_documents(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, min_length: int = 3
) -> DataFrame:
    """Normalise documents and raw HTML pages like reviews, with a higher minimum token length."""
    workspace = Workspace(spark, data_dir, work_dir)

    def read_texts(table: str, id_column: str, text_column: str) -> DataFrame:
        return (
            workspace.read(table, id_column, text_column)
            .toDF("source_id", "text")
            .withColumn("source", lit(table))
        )

    df = read_texts("documents", "doc_id", "text").unionByName(
        read_texts("pages", "page_id", "html")
    )
    return Normaliser(workspace.word_rules, min_length).apply(
        df, "text", ["source", "source_id"]
    )


def preprocess_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    id_column: str,
    text_column: str,
    work_dir: str | None = None,
    min_length: int = MIN_WORD_LENGTH,
) -> DataFrame:
    """Normalise a text column of any table in the same data directory as the word lists."""
    workspace = Workspace(spark, data_dir, work_dir)
    texts = workspace.read(table, id_column, text_column)
    return Normaliser(workspace.word_rules, min_length).apply(
        texts, text_column, [id_column]
    )
