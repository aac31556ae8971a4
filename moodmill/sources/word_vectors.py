"""Load pre-trained word vectors from a table or from the word2vec text format."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, min_by, when

from moodmill.cluster import checkpointed, repartition_by_keys
from moodmill.config import PRETRAINED_DIMENSIONS, PRETRAINED_WORD_LIMIT
from moodmill.functions.vectors import vector_invalid_reason
from moodmill.sources.positions import with_record_no


def deduplicate_words(df: DataFrame, rank_col: str) -> DataFrame:
    agg_exprs = F.min(rank_col).alias(rank_col), min_by("embedding", rank_col).alias(
        "embedding"
    )
    return df.groupBy("word").agg(*agg_exprs)


def usable_word_vectors(
    df: DataFrame,
    limit: int = PRETRAINED_WORD_LIMIT,
    dimensions: int = PRETRAINED_DIMENSIONS,
) -> DataFrame:
    """Return ``word, word_rank, embedding`` with the first valid vector for each word.

    Only entries with a frequency rank of at most ``limit`` are considered.
    """
    top_words_df = df.filter((col("word_rank") <= limit) & (col("word") != ""))
    valid_df = top_words_df.filter(
        vector_invalid_reason("embedding", dimensions).isNull()
    )
    return deduplicate_words(valid_df, "word_rank")


def read_vector_text(
    spark: SparkSession, path: str, limit: int = PRETRAINED_WORD_LIMIT
) -> DataFrame:
    """Read the first ``limit`` entries from word2vec text files, in file name order.

    The header line gives the entry count and vector dimension. Each remaining line has a word and
    its vector components, separated by single spaces. Returns a one-based ``line_no``, ``word``
    and ``embedding``, plus ``defect`` and ``raw_line`` for invalid entries.
    """
    raw_df = spark.read.text(path).toDF("raw_line")
    lines_df = checkpointed(with_record_no(raw_df, "line_no", below=limit + 1))
    header = lines_df.filter("line_no = 0").first()
    header_match = header and re.fullmatch(r"\d+ (\d+)\s*", header.raw_line)
    if not header_match:
        raise ValueError(
            f"{path} does not start with the number of entries and their dimension"
        )

    # Spark would also parse '1f' or '0x1p3' as numbers; only plain decimal notation is valid.
    is_decimal = col("raw_line").rlike(r"\A[^ ]++[ 0-9eE.+-]*+\z")
    invalid_reason = coalesce(
        vector_invalid_reason("embedding", int(header_match[1])),
        when(~is_decimal, "malformed"),
    )
    return (
        repartition_by_keys(lines_df.filter("line_no > 0"), "line_no")
        .selectExpr("*", "split(raw_line, ' ') AS fields")
        .selectExpr(
            "line_no",
            "raw_line",
            "fields[0] AS word",
            "try_cast(slice(fields, 2, size(fields)) AS array<float>) AS embedding",
        )
        .withColumn("defect", invalid_reason)
        .withColumn("raw_line", expr("if(defect IS NULL, NULL, raw_line)"))
    )
