"""Size-limited sampling of labelled texts for classifier training."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    length,
    lit,
    xxhash64,
)

from moodmill.cluster import checkpointed
from moodmill.llm.frames import named
from moodmill.llm.ragged import RaggedArray


def binary_labels(labels: DataFrame, id_column: str, label_column: str) -> DataFrame:
    """Return one ``label`` per ``id``, dropping nulls, non-binary labels and ids with conflicts."""
    normalized = labels.select(
        named(id_column).alias("id"), named(label_column).try_cast("int").alias("label")
    )
    return (
        normalized.filter(col("id").isNotNull() & col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .drop("highest")
    )


@dataclass(frozen=True)
class LabelledSample:
    """Untruncated texts and labels. ``positive_share`` covers all labels, not just the sample."""

    ids: DataFrame
    texts: RaggedArray
    labels: np.ndarray
    positive_share: float

    @classmethod
    def draw(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        id_column: str,
        text_column: str,
        rows_per_class: int,
        bytes_per_class: int,
        seed: int,
    ) -> LabelledSample:
        """Sample each ``binary_labels`` class in seeded order, within the row and byte limits."""
        labels = checkpointed(labels.withColumn("draw", xxhash64(lit(seed), "id")))
        n_labels, n_positive = labels.agg(
            count("*"), count_if(col("label") == 1)
        ).first()
        negative, positive = (
            labels.filter(col("label") == label)
            .orderBy("draw", "id")
            .limit(rows_per_class)
            for label in (0, 1)
        )
        text = coalesce(named(text_column), lit("")).cast("binary").alias("text")
        candidates = checkpointed(
            docs.select(named(id_column).alias("id"), text)
            .join(broadcast(negative.unionByName(positive)), "id")
            .groupBy("id", "label", "draw")
            .agg(F.min("text").alias("text"))
        )

        remaining_bytes = [bytes_per_class] * 2
        selected_hashes = []
        for id_hash, label, size in sorted(
            candidates.select("draw", "label", length("text")).collect()
        ):
            if size <= remaining_bytes[label]:
                remaining_bytes[label] -= size
                selected_hashes.append(id_hash)
        sampled = candidates.filter(
            f"draw IN ({', '.join(map(str, selected_hashes)) or 'NULL'})"
        )
        table = sampled.select("draw", "label", "text").toArrow().sort_by("draw")
        return cls(
            sampled.select("id"),
            RaggedArray.of_bytes(table["text"].combine_chunks()),
            table["label"].to_numpy(),
            (n_positive + 1) / (n_labels + 2),
        )

    @property
    def prior_logit(self) -> float:
        return float(np.log(self.positive_share / (1 - self.positive_share)))

    @property
    def has_both_classes(self) -> bool:
        return 0 < self.labels.sum() < len(self.labels)

    def batch(
        self, rng: np.random.Generator, batch_size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return mini-batch rows and importance weights that estimate the mean loss on all labels.

        Both classes are equally likely. Short texts are oversampled because they are cheaper.
        """
        probabilities = 1 / np.sqrt(self.texts.lengths + 64)
        probabilities /= 2 * np.bincount(self.labels, probabilities)[self.labels]
        rows = rng.choice(len(probabilities), batch_size, p=probabilities)
        class_weights = np.array(
            [1 - self.positive_share, self.positive_share]
        ) / np.bincount(self.labels)
        return rows, class_weights[self.labels[rows]] / probabilities[rows] / batch_size
