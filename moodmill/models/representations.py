"""Vectorizers that convert normalised text to features, each backed by a fitted or loaded table.

They take a corpus with ``row_id``, ``clean``, ``label`` and ``fold``, and return examples with
each requested fold held out in turn.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from moodmill.cluster import checkpointed, run_concurrently
from moodmill.config import PRETRAINED_DIMENSIONS
from moodmill.functions.labels import class_id
from moodmill.models.examples import Examples, FeatureKind
from moodmill.models.word2vec import WordEmbedder
from moodmill.operators.embeddings import mean_vectors
from moodmill.operators.splits import with_held_out
from moodmill.operators.vocabulary import term_vectors

BOW = "BoW"
TFIDF = "TF-IDF"
TRAINED = "Word2Vec"
PRETRAINED = "Word2Vec-pretrained"


def dense_examples(
    vectors: DataFrame, dimensions: int, folds: Sequence[int]
) -> Examples:
    """Build examples from fold-independent vectors with ``row_id, label, fold, embedding``."""
    rows = vectors.select(
        "row_id",
        "fold",
        class_id("label").alias("class_id"),
        col("embedding").cast("array<double>").alias("values"),
    )
    return Examples.in_rotation(
        rows, dict.fromkeys(folds, dimensions), FeatureKind.DENSE
    )


@dataclass(frozen=True)
class TermFeatures:
    """Term counts and TF-IDF weights, computed together in a single pass over the texts."""

    rows: DataFrame
    widths: dict[int, int]

    @classmethod
    def of(
        cls, corpus: DataFrame, vocabularies: DataFrame, folds: Sequence[int]
    ) -> TermFeatures:
        texts = corpus.select(
            "row_id",
            "clean",
            class_id("label").alias("class_id"),
            col("fold").alias("own_fold"),
        )
        rows, widths = term_vectors(
            texts, ["row_id", "class_id", "own_fold"], vocabularies, folds
        )
        return cls(with_held_out(rows), widths)

    def checkpointed(self) -> TermFeatures:
        return replace(self, rows=checkpointed(self.rows))

    def examples(self, vectorizer: str) -> Examples:
        values_col, kind = {
            BOW: ("counts", FeatureKind.COUNTS),
            TFIDF: ("weights", FeatureKind.WEIGHTS),
        }[vectorizer]
        keep_cols = ["fold", "held_out", "row_id", "class_id"]
        return Examples(
            self.rows.selectExpr(
                *keep_cols, "term_ids AS indices", f"{values_col} AS values"
            ),
            self.widths,
            kind,
        )


@dataclass(frozen=True)
class Representation:
    """A named vectorizer with its vocabularies or word vectors.

    ``table`` has a ``fold`` column unless it was trained externally, as pre-trained vectors are.
    """

    name: str
    table: DataFrame
    dimensions: int | None = None

    @classmethod
    def pretrained(cls, vectors: DataFrame, dimensions: int = PRETRAINED_DIMENSIONS):
        return cls(PRETRAINED, vectors.select("word", "embedding"), dimensions)

    @classmethod
    def trained(
        cls,
        corpus: DataFrame,
        folds: Sequence[int],
        embedder: WordEmbedder = WordEmbedder(),
    ):
        """Train word vectors for each fold on the training rows outside that fold."""
        return cls(TRAINED, embedder.fit(corpus, folds), embedder.dimensions)

    def table_of(self, fold: int) -> DataFrame:
        return (
            self.table
            if self.name == PRETRAINED
            else self.table.filter(col("fold") == fold)
        )

    def examples(
        self, corpus: DataFrame, folds: Sequence[int], reused: bool = False
    ) -> Examples:
        """Vectorize the corpus. If ``reused``, checkpoint the features to avoid recomputation."""
        maybe_checkpoint = checkpointed if reused else lambda df: df
        if self.name in (BOW, TFIDF):
            examples = TermFeatures.of(corpus, self.table, folds).examples(self.name)
            return examples.checkpointed() if reused else examples
        texts = corpus.select("row_id", "label", "fold", "clean")
        if self.name == PRETRAINED:
            vectors = maybe_checkpoint(mean_vectors(texts, self.table, self.dimensions))
            return dense_examples(vectors, self.dimensions, folds)

        def embed_fold(fold: int) -> DataFrame:
            vectors = mean_vectors(texts, self.table_of(fold), self.dimensions)
            return dense_examples(vectors, self.dimensions, [fold]).rows

        rows = reduce(
            DataFrame.unionByName,
            run_concurrently(corpus.sparkSession, embed_fold, folds),
        )
        if len(folds) > 1:
            rows = rows.coalesce(max(corpus.rdd.getNumPartitions(), len(folds)))
        return Examples(
            maybe_checkpoint(rows),
            dict.fromkeys(folds, self.dimensions),
            FeatureKind.DENSE,
        )
