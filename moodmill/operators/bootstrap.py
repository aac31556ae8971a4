"""Confusion matrices for multiple classifiers over shared bootstrap resamples."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from moodmill.cluster import ship_library
from moodmill.config import N_CLASSES, SEED
from moodmill.functions.draws import bootstrap_weights
from moodmill.functions.metrics import sum_confusion_matrices
from moodmill.linalg.blocks import arrow_schema
from moodmill.linalg.rows import to_list_array

# This many resamples estimate a standard deviation to within about 2%.
RESAMPLES = 2000

_ENTRIES_PER_BATCH = 2048
_N_CELLS = N_CLASSES**2


def resampled_confusions(
    predictions: DataFrame,
    classifier_cols: Sequence[str],
    n_resamples: int = RESAMPLES,
    seed: int = SEED,
) -> DataFrame:
    """Compute the ``confusion`` matrix for each classifier and ``resample``.

    ``predictions`` must have ``case_id``, ``class_id`` and ``predicted``. A case's weight in a
    resample is derived from a hash of both, so all classifiers share the same resamples and no rows
    are replicated. Each task emits one matrix per classifier and resample, regardless of input size.
    """
    key_cols = list(classifier_cols)
    schema = f"{predictions.select(key_cols).schema.toDDL()}, resample int, confusion array<bigint>"
    batch_schema = arrow_schema(schema)

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(int)
        for batch in batches:
            for start in range(0, len(batch), _ENTRIES_PER_BATCH):
                chunk = batch.slice(start, _ENTRIES_PER_BATCH).to_pandas()
                case_ids, case_idx = np.unique(chunk["case_id"], return_inverse=True)
                weights = bootstrap_weights(
                    seed, np.arange(n_resamples), case_ids
                ).astype(float)
                bins = case_idx * _N_CELLS + chunk["cell"].values
                frequencies = chunk["count"].values
                for idx in chunk.groupby(key_cols, dropna=False).indices.values():
                    counts = np.bincount(
                        bins[idx], frequencies[idx], len(case_ids) * _N_CELLS
                    )
                    key = tuple(chunk[name].iat[idx[0]] for name in key_cols)
                    totals[key] += weights @ counts.reshape(-1, _N_CELLS)
        for key, matrices in totals.items():
            key_arrays = [[value] * n_resamples for value in key]
            confusion = to_list_array(matrices.astype(np.int64))
            yield pa.record_batch(
                [*key_arrays, np.arange(n_resamples), confusion], schema=batch_schema
            )

    ship_library(predictions.sparkSession)
    cell = (col("class_id") * N_CLASSES + col("predicted")).alias("cell")
    case_counts = (
        predictions.groupBy("case_id", *key_cols, cell).count().repartition("case_id")
    )
    partial_sums = case_counts.sortWithinPartitions("case_id").mapInArrow(
        aggregate_partition, schema
    )
    return partial_sums.groupBy(*key_cols, "resample").agg(sum_confusion_matrices())
