import numpy as np
import pytest
from moodmill.models.trees.histograms import sums_by_cell


@pytest.mark.parametrize("n_amounts", [1, 2, 3])
def test_paired_histogram_sums_match_separate_bincounts(n_amounts):
    rng = np.random.default_rng(0)
    columns = rng.integers(0, 20, (5, 900), np.uint8)
    weight_arrays = rng.normal(size=(n_amounts, 900)) * 10.0 ** rng.integers(-9, 9, 900)
    expected = [
        [np.bincount(column, weights, 32) for weights in weight_arrays]
        for column in columns
    ]
    np.testing.assert_array_equal(sums_by_cell(columns, weight_arrays, 32), expected)
