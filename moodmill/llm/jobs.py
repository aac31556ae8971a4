"""Jobs that run the operators on full tables in a data directory, using production settings."""

from __future__ import annotations

import os
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat_ws,
    crc32,
    octet_length,
    sha2,
    struct,
    to_json,
    transform,
)

from moodmill.cluster import Lookup, checkpointed, new_temp_path
from moodmill.llm.bpe import BytePairTokenizer
from moodmill.llm.chat import rotate_perspectives
from moodmill.llm.hash_forest import HashForest
from moodmill.llm.impact_search import ImpactIndex
from moodmill.llm.jaccard_join import jaccard_components
from moodmill.llm.mentions import BASE_KINDS
from moodmill.llm.mixing import MixPlan, plan_mix
from moodmill.llm.personal_data import find_personal_data
from moodmill.llm.quality import QualityClassifier
from moodmill.llm.toxicity import ToxicityClassifier
from moodmill.llm.web_archive import WebArchive, parse_page_id
from moodmill.llm.words import word_count
from moodmill.sources.tables import read_table

# Weights assigned cyclically to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)

TOKENIZER_FILE = "byte_bpe_50k.json"


def standard_mix(docs: DataFrame, size: Column) -> MixPlan:
    """Plan a mix by ``source`` targeting the input word count, with at most 3 uses per document."""
    return plan_mix(
        docs,
        array("source"),
        size,
        lambda names: dict(zip(names, cycle(SOURCE_WEIGHTS))),
    )


def standard_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> BytePairTokenizer:
    """Load the byte-level tokenizer from ``tokenizer_dir`` (default: local ``$TOKENIZER_DIR``)."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    location = (
        directory
        if tokenizer_dir or ":" in directory
        else f"file:{os.path.abspath(directory)}"
    )
    return BytePairTokenizer.from_file(spark, f"{location}/{TOKENIZER_FILE}")


def standard_quality_classifier(spark: SparkSession, sf_dir: str) -> QualityClassifier:
    """Fit a quality classifier on the labelled documents in ``sf_dir``, holding out one third."""
    labels = read_table(spark, sf_dir, "labels", "doc_id", "quality")
    return QualityClassifier.fit(
        _texts(spark, sf_dir), labels.filter(~_is_quality_holdout())
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's word count, its source's total and target, and its sampled words."""
    docs = read_table(spark, sf_dir, "documents", "doc_id", "source", "text")
    doc_sizes = checkpointed(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    plan = standard_mix(doc_sizes, col("size"))
    quotas, assignments = (
        df.withColumn("source", struct("source"))
        for df in (plan.quotas, plan.assign(doc_sizes))
    )
    return (
        Lookup.measure(quotas, octet_length(to_json("source")))
        .join(assignments, ["source"], "inner", ["doc_id"])
        .selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * repeats AS taken",
            "repeats",
        )
    )


def chat_perspectives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Render each conversation as one training text per speaker, with loss masks."""
    return rotate_perspectives(read_table(spark, sf_dir, "conversations"))


def top_inner_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the exact top 5 other vectors by integer inner product for every 50th vector."""
    vectors = read_table(spark, sf_dir, "embeddings", "vec_id", "embedding")
    return ImpactIndex.build(vectors).search(vectors.filter("vec_id % 50 = 0"), k=5)


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document a near-duplicate group (5-word shingles, Jaccard threshold 0.8)."""
    return jaccard_components(_texts(spark, sf_dir))


def token_digests(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    tokenizer = standard_tokenizer(spark, tokenizer_dir)
    return tokenizer.round_trip(_texts(spark, sf_dir), keep=["doc_id"]).select(
        "doc_id",
        "n_tokens",
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the known-format spans."""

    def format_spans(spans_column: str) -> Column:
        formatted = transform(
            spans_column, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("base", lambda span: span.kind == kind)).cast("long")

    doc_spans = find_personal_data(_texts(spark, sf_dir)).spans()
    return doc_spans.withColumn(
        "base", F.filter("spans", lambda span: ~span.learned)
    ).select(
        "doc_id",
        *[count_spans(kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        sha2(format_spans("base"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
        (F.size("spans") - F.size("base")).cast("long").alias("n_learned"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity and classify it at both 0.5 and its language's threshold."""
    docs = read_table(spark, sf_dir, "documents", "doc_id", "text", "lang")
    is_holdout = _id_checksum() % 5 == 0
    labels = read_table(spark, sf_dir, "labels", "doc_id", "toxic").filter(~is_holdout)
    flagged = ToxicityClassifier.fit(docs, labels).flag(docs)
    return flagged.select(*_prediction_columns(is_holdout), "threshold", "flagged")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it is at least 0.5."""
    scored = standard_quality_classifier(spark, sf_dir).score(
        _texts(spark, sf_dir), ["doc_id"]
    )
    return scored.select(_prediction_columns(_is_quality_holdout()))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find 10 approximate nearest neighbors for every 100th vector using a hash forest."""
    vectors = read_table(spark, sf_dir, "embeddings", "vec_id", "embedding")
    return HashForest.build(vectors).search(vectors.filter("vec_id % 100 = 0"), k=10)


def archived_pages(
    spark: SparkSession, sf_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Archive all pages, read the records back, and return their types and payload metadata."""
    archive = WebArchive(spark, archive_dir or new_temp_path(spark, "web-archive"))
    pages = read_table(spark, sf_dir, "pages", "page_id", "url", "html")
    records = archive.write_pages(pages).catalogue()
    return records.select(
        parse_page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        parse_page_id("refers_to").alias("refers_to"),
    )


def _texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "documents", "doc_id", "text")


def _id_checksum() -> Column:
    return crc32(col("doc_id").cast("string"))


def _is_quality_holdout() -> Column:
    return _id_checksum() % 3 == 1


def _prediction_columns(is_holdout: Column) -> list[Column | str]:
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return ["doc_id", is_holdout.alias("held_out"), "score", predicted]
