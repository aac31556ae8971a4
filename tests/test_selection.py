import json

from moodmill.models.selection import FoldScores, ValidationResult, best_candidate_index


def test_best_candidate_index_returns_first_on_tie():
    scores = [0.4, 0.5, 0.5 + 1e-12, 0.3]
    assert (
        best_candidate_index(
            [ValidationResult({}, [FoldScores(f1_macro=score)]) for score in scores]
        )
        == 1
    )
