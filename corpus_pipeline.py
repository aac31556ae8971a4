"""Training data pipeline: filter, deduplicate, redact, resample and tokenise raw documents.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All but the last preserve their input columns. Edge cases are handled as documented by the
operators in ``moodmill.llm``, and every stage accepts an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from moodmill.cluster import new_temp_path
from moodmill.llm.jaccard_join import drop_near_duplicates
from moodmill.llm.jobs import (
    standard_mix,
    standard_quality_classifier,
    standard_tokenizer,
)
from moodmill.llm.personal_data import find_personal_data
from moodmill.llm.words import word_count
from moodmill.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the labels in ``sf_dir``."""
    return standard_quality_classifier(spark, sf_dir).accepted(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data (PII) with its type name and recompute ``n_chars``."""
    redacted_df = find_personal_data(docs).redact(docs)
    return redacted_df.withColumn("n_chars", length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the total word count."""
    return standard_mix(docs, word_count("text")).apply(docs)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the ``text`` column with ``token_ids`` and ``n_tokens``."""
    encoded_df = standard_tokenizer(spark).encode(docs, keep=docs.drop("text").columns)
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("personal_data", redact),
    ("source_mix", mix),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    output_dir = new_temp_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
