"""Jobs that build vocabularies, sparse features and dense vectors from the prepared corpus."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from moodmill.cluster import create_small_df, unpack_files
from moodmill.config import (
    CV_FOLDS,
    PRETRAINED_DIMENSIONS,
    SVD_MAX_COMPONENTS,
    SVD_PROJECTION_COMPONENTS,
)
from moodmill.functions.labels import class_name
from moodmill.functions.text import terms, words
from moodmill.linalg.rows import to_list_array
from moodmill.models.representations import TFIDF
from moodmill.models.svd import truncated_svd
from moodmill.models.word2vec import WordEmbedder
from moodmill.operators import profiles
from moodmill.operators.contextual import (
    MODEL_FILES,
    WINDOW_TOKENS,
    contextual_vectors_of_copies,
)
from moodmill.operators.embeddings import mean_vectors, word_counts
from moodmill.operators.vocabulary import term_counts, with_terms
from moodmill.plans.workspace import Workspace

_SPLIT = "if(held_out, 'test', 'train') AS split"


def ngram_counts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count unigrams and bigrams overall and per class, with no minimum frequency."""
    return term_counts(Workspace(spark, data_dir, work_dir).prepared)


def train_vocabulary(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fit a vocabulary of the 5,000 most frequent training terms, with their IDF weights."""
    return Workspace(spark, data_dir, work_dir).train_vocabulary


def fold_vocabularies(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fit and persist one vocabulary per fold to avoid leakage from held-out rows."""
    return Workspace(spark, data_dir, work_dir).vocabularies.filter(
        col("fold").isin(*CV_FOLDS)
    )


def approx_vocabulary(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Estimate the 5,000 most frequent training terms in fixed memory at any cardinality."""
    return profiles.sketch_top_terms(Workspace(spark, data_dir, work_dir).train)


def _explode_features(workspace: Workspace, values: str, value: str) -> DataFrame:
    exploded = workspace.term_features().rows.selectExpr(
        "row_id", _SPLIT, f"inline(arrays_zip(term_ids, {values})) AS (feature, value)"
    )
    features = with_terms(exploded, workspace.train_vocabulary)
    return features.selectExpr("row_id", "split", "term", "feature AS term_id", value)


def bow_features(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return bag-of-words term frequencies for each train and test review."""
    return _explode_features(
        Workspace(spark, data_dir, work_dir), "counts", "int(value) AS tf"
    )


def tfidf_features(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return each review's L2-normalised TF-IDF weights, using sublinear term frequency."""
    return _explode_features(
        Workspace(spark, data_dir, work_dir), "weights", "value AS weight"
    )


def feature_coverage(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Report vocabulary coverage and the number of all-zero review vectors per representation."""
    workspace = Workspace(spark, data_dir, work_dir)
    trained_vocab = word_counts(workspace.train).filter(
        col("n_total") >= WordEmbedder.min_count
    )
    return profiles.coverage(
        workspace.prepared,
        {
            "vocabulary": (terms("clean"), workspace.train_vocabulary.select("term")),
            "pretrained": (words("clean"), workspace.word_vectors.select("word")),
            "trained": (words("clean"), trained_vocab.select("word")),
        },
    )


def pretrained_document_vectors(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Embed each review as the mean pre-trained vector of its in-vocabulary words."""
    workspace = Workspace(spark, data_dir, work_dir)
    texts = workspace.prepared.select("row_id", "split", "clean")
    return mean_vectors(texts, workspace.word_vectors, PRETRAINED_DIMENSIONS)


def train_word_embeddings(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fit 100-dimensional word2vec embeddings on the training set."""
    vectors = WordEmbedder().fit(Workspace(spark, data_dir, work_dir).prepared)
    return vectors.select("word", "n_total", "embedding")


def trained_document_vectors(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Embed each review as the mean of word vectors fitted on the training set."""
    workspace = Workspace(spark, data_dir, work_dir)
    embedder = WordEmbedder()
    texts = workspace.prepared.select("row_id", "label", "split", "clean")
    return mean_vectors(texts, embedder.fit(workspace.prepared), embedder.dimensions)


def contextual_document_vectors(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    window: int = WINDOW_TOKENS,
) -> DataFrame:
    """Embed each raw review by mean-pooling a transformer's contextual token vectors.

    Loads ``model.onnx`` and ``tokenizer.json`` from ``model_dir`` if given, otherwise from the
    ``encoder_files`` table. Texts are not cleaned because the model uses stop words and
    punctuation. Returns ``row_id, n_tokens, embedding``.
    """
    workspace = Workspace(spark, data_dir)
    model_dir = model_dir or unpack_files(workspace.read("encoder_files"), MODEL_FILES)
    reviews = workspace.read("reviews", "row_id", "content")
    return contextual_vectors_of_copies(reviews, "row_id", "content", model_dir, window)


def svd_explained_variance(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Report the TF-IDF variance explained by the top 300 SVD components."""
    svd = truncated_svd(
        Workspace(spark, data_dir, work_dir).final_examples(TFIDF), SVD_MAX_COMPONENTS
    )
    components = zip(svd.singular_values, svd.variance_ratios, svd.cumulative_variance)
    return create_small_df(
        spark,
        [(index, *values) for index, values in enumerate(components, 1)],
        "component int, singular_value double, variance_ratio double, cumulative_variance double",
    )


def svd_components(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the term loadings of the top 100 SVD components fitted on the training set."""
    workspace = Workspace(spark, data_dir, work_dir)
    matrix = truncated_svd(
        workspace.final_examples(TFIDF), SVD_PROJECTION_COMPONENTS
    ).directions.T
    loadings = pa.table(
        {"feature": np.arange(len(matrix)), "loadings": to_list_array(matrix)}
    )
    return (
        with_terms(spark.createDataFrame(loadings), workspace.train_vocabulary)
        .selectExpr("term", "posexplode(loadings) AS (place, loading)")
        .selectExpr("place + 1 AS component", "term", "loading")
    )


def svd_projection(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Project each review's TF-IDF vector onto 100 SVD components fitted on the training set."""
    examples = Workspace(spark, data_dir, work_dir).final_examples(TFIDF)
    projected = (
        truncated_svd(examples, SVD_PROJECTION_COMPONENTS).project(examples).rows
    )
    return projected.withColumn("label", class_name("class_id")).selectExpr(
        "row_id", "label", _SPLIT, "values AS coordinates"
    )
