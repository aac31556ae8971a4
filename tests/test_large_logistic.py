import numpy as np
import pytest

from moodmill.linalg.blocks import DistributedBlocks
from moodmill.linalg.rows import SparseRows, lengths_to_offsets
from moodmill.linalg.slabs import SlabRows
from moodmill.models import logistic
from moodmill.models.examples import FeatureKind
from tests.helpers import (
    make_examples,
    collect_sorted_rows,
    l2_normalise_rows,
    word_counts,
)


def test_slab_rows_products_match_dense_matrix_products():
    rng = np.random.default_rng(0)
    matrix = rng.random((700, 90)) * (rng.random((700, 90)) < rng.random((700, 1)) ** 2)
    matrix[:, [3, 89]] = 0
    rows = SparseRows(
        lengths_to_offsets((matrix > 0).sum(axis=1)),
        matrix.nonzero()[1],
        matrix[matrix > 0],
    )
    slab_rows = SlabRows(rows, 90)
    directions = rng.random((4, 90))
    weights = rng.random((4, 700))
    np.testing.assert_allclose(
        slab_rows.project(directions), directions @ matrix.T, rtol=1e-5
    )
    for power in (1, 2):
        actual = slab_rows.weighted_sums(weights, 90, power)
        np.testing.assert_allclose(actual, weights @ matrix**power, rtol=1e-5)


@pytest.mark.parametrize("merged_class", [1, 2], ids=["three classes", "two classes"])
def test_curvature_estimation_converges_to_same_coefficients(
    spark, monkeypatch, merged_class
):
    (counts, classes), pass_counts, original_total = (
        word_counts(600, 12),
        [],
        DistributedBlocks.total,
    )
    classes[classes == 1] = merged_class
    examples = make_examples(
        spark, l2_normalise_rows(counts), classes, FeatureKind.WEIGHTS
    )

    def spy_total(blocks: DistributedBlocks, measure) -> dict:
        pass_counts[-1] += 1
        return original_total(blocks, measure)

    def fit_coefficients() -> list[tuple]:
        pass_counts.append(0)
        model = logistic.LogisticRegression({"C": 0.1}, {"C": 1.0}).fit(examples)
        return sorted(
            collect_sorted_rows(
                model, "candidate", "class_id", "feature", "coefficient"
            )
        )

    monkeypatch.setattr(DistributedBlocks, "total", spy_total)
    expected = fit_coefficients()
    monkeypatch.setattr(logistic, "_LARGE_FIT_ROWS", 100)
    np.testing.assert_allclose(fit_coefficients(), expected, atol=2e-3)
    assert logistic._CURVATURE_PASSES[0] < pass_counts[1] <= pass_counts[0]
