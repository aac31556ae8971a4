"""Unigram and bigram vocabularies, and the sparse count and TF-IDF vectors built from them."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import pyarrow.compute as pc
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    expr,
    inline,
    row_number,
    sort_array,
    unwrap_udt,
)

from moodmill.cluster import checkpointed
from moodmill.config import ALL_FOLDS, MAX_TERMS, MIN_REVIEWS_PER_TERM, TEST_FOLD
from moodmill.functions.labels import counts_per_class
from moodmill.functions.text import terms


def term_occurrences(
    df: DataFrame, *keep_cols: str, lengths: Sequence[int] = (1, 2)
) -> DataFrame:
    """Explode ``clean`` to one row per ``term`` occurrence, flagging the first in each text.

    Counting the ``is_first`` flags gives document frequency without a distinct aggregation.
    """
    flagged_terms = expr("""transform(_terms, (term, i) -> named_struct(
            'term', term, 'is_first', i = 0 OR get(_terms, i - 1) != term
        ))""")
    sorted_terms = df.select(
        *keep_cols, sort_array(terms("clean", lengths)).alias("_terms")
    )
    return sorted_terms.select(*keep_cols, inline(flagged_terms))


def term_counts(corpus: DataFrame) -> DataFrame:
    """Compute each term's total count, document frequency and per-class counts."""
    return (
        term_occurrences(corpus, "label")
        .groupBy("term")
        .agg(
            expr("if(contains(term, ' '), 2, 1) AS n_words"),
            count_if("is_first").alias("n_reviews"),
            count("*").alias("n_total"),
            *counts_per_class(),
        )
    )


def learn_vocabularies(
    corpus: DataFrame,
    folds: Sequence[int] = ALL_FOLDS,
    max_terms: int = MAX_TERMS,
    min_reviews: int = MIN_REVIEWS_PER_TERM,
    lengths: Sequence[int] = (1, 2),
) -> DataFrame:
    """Return the most frequent terms in the train rows outside each fold, with term ids and IDF.

    Each term gets one pair of counters per fold, so all vocabularies share one scan and one
    shuffle. The test fold's vocabulary is built from all train rows.
    """
    train = corpus.filter(col("fold") != TEST_FOLD)
    fold_sizes = dict(train.groupBy("fold").count().collect())
    out_of_fold_aggs = [
        expr(f"""struct(count_if(is_first AND fold != {fold}) AS n_reviews,
                count_if(fold != {fold}) AS n_total) AS outside_{fold}""")
        for fold in folds
    ]
    is_frequent = " OR ".join(
        f"outside_{fold}.n_reviews >= {min_reviews}" for fold in folds
    )
    occurrences = term_occurrences(train, "fold", lengths=lengths)
    counts = checkpointed(
        occurrences.groupBy("term").agg(*out_of_fold_aggs).filter(is_frequent)
    )

    def select_top_terms(fold: int) -> DataFrame:
        n_train = sum(fold_sizes.values()) - fold_sizes.get(fold, 0)
        return (
            counts.selectExpr(f"{fold} AS fold", "term", f"outside_{fold}.*")
            .filter(col("n_reviews") >= min_reviews)
            .orderBy(desc("n_total"), "term")
            .limit(max_terms)
            .withColumn("idf", expr(f"ln({1 + n_train} / (1 + n_reviews)) + 1"))
        )

    term_id = row_number().over(Window.partitionBy("fold").orderBy("term")) - 1
    return reduce(DataFrame.unionByName, map(select_top_terms, folds)).select(
        "fold", "term", term_id.alias("term_id"), "n_reviews", "n_total", "idf"
    )


def with_terms(df: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add ``term`` by looking up ``feature`` in a single vocabulary, or null if unmatched."""
    return df.join(
        broadcast(vocabulary.selectExpr("term_id AS feature", "term")),
        "feature",
        "left",
    )


def term_vectors(
    df: DataFrame,
    keep_cols: Sequence[str],
    vocabularies: DataFrame,
    folds: Sequence[int],
) -> tuple[DataFrame, dict[int, int]]:
    """Return a sparse vector per text and fold, along with each fold's vocabulary size.

    The output has ``keep_cols``, ``fold``, ascending ``term_ids``, their ``counts``, and their
    L2-normalised TF-IDF ``weights``: ``(1 + ln count) * idf``. A text with no in-vocabulary terms
    gets empty arrays. Vocabularies are capped at a fixed size, so they are broadcast to avoid
    shuffling the texts.
    """
    vocab = vocabularies.filter(col("fold").isin(*folds)).toArrow().sort_by("term_id")
    lengths = sorted({1 + term.count(" ") for term in vocab["term"].to_pylist()}) or [1]
    vectors = df.select(*keep_cols, terms("clean", lengths).alias("_terms"))
    vocab_sizes = {}
    for fold in folds:
        fold_vocab = vocab.filter(pc.field("fold") == fold)
        vocab_sizes[fold] = len(fold_vocab)
        # MLlib rejects an empty vocabulary, so append a placeholder term that no text contains.
        vectorizer = CountVectorizerModel.from_vocabulary(
            [*fold_vocab["term"].to_pylist(), "-"], "_terms", f"counts_{fold}"
        )
        idf_scaler = ElementwiseProduct(
            scalingVec=Vectors.dense([*fold_vocab["idf"].to_pylist(), 0]),
            inputCol=f"counts_{fold}",
            outputCol=f"scaled_{fold}",
        )
        vectors = idf_scaler.transform(vectorizer.transform(vectors))

    stack_args = ", ".join(f"{fold}, counts_{fold}, scaled_{fold}" for fold in folds)
    stacked = vectors.selectExpr(
        *keep_cols, f"stack({len(folds)}, {stack_args}) AS (fold, counts, scaled)"
    )
    tfidf_expr = "zip_with(counts.values, scaled.values, (n, scaled) -> (1 + ln(n)) * (scaled / n)) AS raw"
    normalised_expr = """aggregate(
        raw, 0D, (squares, weight) -> squares + weight * weight,
        squares -> transform(raw, weight -> weight / sqrt(squares))
    ) AS weights"""
    return (
        stacked.withColumns({name: unwrap_udt(name) for name in ("counts", "scaled")})
        .selectExpr(
            *keep_cols,
            "fold",
            "counts.indices AS term_ids",
            "counts.values AS counts",
            tfidf_expr,
        )
        .selectExpr(*keep_cols, "fold", "term_ids", "counts", normalised_expr)
    ), vocab_sizes
