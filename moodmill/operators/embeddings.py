"""Text embeddings computed by mean pooling word vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, count, desc, explode

from moodmill.cluster import BROADCAST_BYTES, checkpointed
from moodmill.functions.text import words
from moodmill.linalg.blocks import map_batches
from moodmill.linalg.rows import SparseRows, to_list_array, lengths_to_offsets


def word_counts(df: DataFrame) -> DataFrame:
    """Count the words in the ``clean`` column, returning ``word, n_total``."""
    occurrences = df.select(explode(words("clean")).alias("word"))
    return occurrences.groupBy("word").agg(count("*").alias("n_total"))


def vector_sum(vector_col: str) -> Column:
    """Aggregate equal-length arrays into their element-wise sum."""
    return vector_to_array(Summarizer.sum(array_to_vector(vector_col)))


def mean_vectors(
    df: DataFrame,
    vectors: DataFrame,
    dimensions: int,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Replace ``clean`` with ``n_known`` and ``embedding``, the mean in-vocabulary word vector.

    A text with no in-vocabulary words gets a zero vector. ``row_id`` must be unique, and ``vectors``
    must have ``word`` and ``embedding``. Up to ``broadcast_bytes`` of vectors are broadcast and
    summed map-side. If they do not all fit, the most frequent words are broadcast and the rest are
    joined, so frequent words never become skewed shuffle keys.
    """
    max_broadcast_words = max(1, broadcast_bytes // (4 * dimensions))
    passthrough_fields = [field for field in df.schema if field.name != "clean"]
    common_vectors = vectors.select("word", "embedding")
    if common_vectors.count() > max_broadcast_words:
        common_vectors, df = _sum_rare_words(df, common_vectors, max_broadcast_words)
    table = common_vectors.toArrow()
    by_dimension = (
        pc.list_flatten(table["embedding"]).to_numpy().reshape(-1, dimensions).T.copy()
    )
    broadcast_vectors = df.sparkSession.sparkContext.broadcast(
        (table["word"].combine_chunks(), by_dimension)
    )

    def embed_batch(batch: pa.RecordBatch) -> dict:
        vocab, components = broadcast_vectors.value
        tokens = pc.split_pattern(batch["clean"], " ")
        word_idx = pc.index_in(pc.list_flatten(tokens), value_set=vocab)
        row_idx = pc.list_parent_indices(tokens).filter(word_idx.is_valid()).to_numpy()
        n_known = np.bincount(row_idx, minlength=len(batch))
        bag_of_words = SparseRows(
            lengths_to_offsets(n_known),
            word_idx.drop_null().to_numpy(),
            np.ones(len(row_idx)),
        )
        sums = bag_of_words.project(components).T
        if "rare_sum" in batch.column_names:
            n_rare = batch["n_rare"].fill_null(0).to_numpy()
            rare_sums = pc.list_flatten(batch["rare_sum"]).to_numpy()
            sums[n_rare > 0] += rare_sums.reshape(-1, dimensions)
            n_known += n_rare
        means = to_list_array(sums / np.maximum(n_known, 1)[:, None])
        passthrough_cols = {
            field.name: batch[field.name] for field in passthrough_fields
        }
        return passthrough_cols | {"n_known": n_known, "embedding": means}

    schema = ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in passthrough_fields
    )
    return map_batches(
        df, embed_batch, f"{schema}, n_known int, embedding array<double>"
    )


def _sum_rare_words(
    df: DataFrame, vectors: DataFrame, max_broadcast_words: int
) -> tuple[DataFrame, DataFrame]:
    """Return the most frequent words' vectors, and ``df`` with per-row sums of the other vectors."""
    used_vectors = checkpointed(vectors.join(word_counts(df), "word"))
    top_words = checkpointed(
        used_vectors.select("word", "n_total")
        .orderBy(desc("n_total"), "word")
        .limit(max_broadcast_words)
    )
    common_words = broadcast(top_words.select("word"))
    if top_words.count() < max_broadcast_words:
        return used_vectors, df
    rare_sums = (
        df.select("row_id", explode(words("clean")).alias("word"))
        .join(common_words, "word", "anti")
        .join(used_vectors, "word")
        .groupBy("row_id")
        .agg(count("*").alias("n_rare"), vector_sum("embedding").alias("rare_sum"))
    )
    return used_vectors.join(common_words, "word", "semi"), df.join(
        rare_sums, "row_id", "left"
    )
