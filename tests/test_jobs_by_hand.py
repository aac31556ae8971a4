"""Check jobs against hand-computed results on small tables.

Each class has ten synthetic reviews that differ only in punctuation, so eight are training rows.
"""

from hashlib import md5
from math import hypot, log

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pytest import approx

from moodmill.config import CLASSES
from moodmill.linalg.blocks import arrow_schema
from moodmill.plans import corpus, evaluation, features
from moodmill.sources.tables import SCHEMAS

TEXTS = {"negative": "Crashes", "neutral": "the okay app", "positive": "Great app fun"}
VARIANTS = [(label, text + "!" * n) for label, text in TEXTS.items() for n in range(10)]
RATING_BY_LABEL = dict(zip(CLASSES, (1, 3, 5)))
DROPPED_REVIEWS = [("fine", 9), (None, 1), (" ", 1), ("Crashes ", 5), ("The!", 5)]
FOLD_SIZES = {
    "negative": (2, 2, 2, 1, 1),
    "neutral": (2, 1, 1, 2, 2),
    "positive": (1, 2, 2, 2, 1),
}

# (split, true class, predicted class, class probabilities) for a single classifier.
PREDICTION_LOG = [
    ("train", 0, 0, (0.8, 0.1, 0.1)),
    ("train", 2, 2, (0.1, 0.1, 0.8)),
    ("validation", 0, 0, (0.7, 0.2, 0.1)),
    ("validation", 1, 2, (0.2, 0.3, 0.5)),
    ("validation", 2, 2, (0.1, 0.1, 0.8)),
    ("test", 0, 0, (0.5, 0.4, 0.1)),
    ("test", 1, 2, (0.1, 0.4, 0.5)),
    ("test", 2, 2, (0.1, 0.1, 0.8)),
    ("test", 2, 2, (0.0, 0.2, 0.8)),
]

WORD_LIST_FILES = {
    "stopwords/english": ["the\r", "", " not", "two words", "the"],
    "stopwords/README": ["ignored"],
    "dictionary/index.verb": [
        "  1 notice v",
        "run\tv 1 0 1 0 17",
        "cat n 1 0 1 0 17",
        "cut v 1",
    ],
    "dictionary/adv.exc": ["best well", "best good well", "alone"],
}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("by-hand")

    def write_table(name: str, columns: str, rows) -> None:
        records = [dict(zip(columns.split(), (i, *row))) for i, row in enumerate(rows)]
        table = pa.Table.from_pylist(records, arrow_schema(SCHEMAS[name]))
        pq.write_table(table, input_dir / f"{name}.parquet")

    valid_reviews = [(text, RATING_BY_LABEL[label]) for label, text in VARIANTS]
    write_table("reviews", "row_id content score", valid_reviews + DROPPED_REVIEWS)
    issues = [
        *VARIANTS,
        ("neutral", None),
        ("positive", "Crashes"),
        ("Negative", "bad"),
    ]
    write_table("labelled_issues", "issue_id label text", issues)
    write_table("stop_words", "no word lang", [("the", "english")])
    write_table("lexicon", "no lemma pos", [("crash", "v")])
    write_table("irregular_forms", "no", [])
    write_table(
        "word_vectors", "word_rank word embedding", [("x", None), ("app", [1.0] * 300)]
    )
    vectors = [("negative", [0.0] * 32)] * 5 + [
        ("negative", [1.0]),
        ("bad", [0.0] * 32),
    ]
    write_table("encoded_reviews", "vec_id label embedding", vectors)
    entries = [
        (split, CLASSES[a], CLASSES[b], probs, "BoW", "M")
        for split, a, b, probs in PREDICTION_LOG
    ]
    write_table(
        "prediction_log",
        "entry_id split label predicted probs vectorizer model",
        entries,
    )
    lines = [
        (name, line)
        for name, file_lines in WORD_LIST_FILES.items()
        for line in file_lines
    ]
    write_table("word_list_lines", "line_id file_name raw_line", lines)
    return lambda job, *args: sorted(
        map(tuple, job(spark, str(input_dir), *args).collect())
    )


def test_corpus_funnel_accounts_for_every_review(run):
    drop_reasons = (
        "blank_text",
        "empty_after_cleaning",
        "no_label",
        "null_text",
        "repeated_text",
    )
    expected = [
        ("kept", 30, 30 / 35),
        *((reason, 1, 1 / 35) for reason in drop_reasons),
    ]
    assert run(corpus.corpus_funnel) == sorted(expected)


def test_explore_corpus_includes_texts_empty_after_cleaning(run):
    assert run(corpus.explore_corpus) == [
        ("all", 31, 1.0, 0, 3, 60 / 31, "Crashes"),
        ("negative", 10, 10 / 31, 1, 1, 1.0, "Crashes"),
        ("neutral", 10, 10 / 31, 2, 2, 2.0, "the okay app"),
        ("positive", 11, 11 / 31, 0, 3, 30 / 11, "Great app fun"),
    ]


def test_deduplicates_on_clean_text(run):
    assert run(corpus.dedupe_on_clean_text) == [
        (0, "crash", "negative", 10, True),
        (10, "okay app", "neutral", 10, True),
        (20, "great app fun", "positive", 10, True),
    ]


def test_folds_are_assigned_round_robin_in_class_order(run):
    split_sizes = ("train", 8), ("test", 2)
    expected = [
        (split, label, n, 1 / 3) for split, n in split_sizes for label in CLASSES
    ]
    for label, sizes in FOLD_SIZES.items():
        expected += [
            (f"fold_{i}", label, n, n / (5 - i // 4)) for i, n in enumerate(sizes)
        ]
    assert run(corpus.split_class_counts) == sorted(expected)


def test_feature_coverage_counts_terms_and_empty_reviews(run):
    expected = []
    for split, n in (("test", 2), ("train", 8)):
        expected += [
            (split, "pretrained", 6 * n, 2 * n, 1 / 3, 4, n),
            (split, "trained", 6 * n, 6 * n, 1.0, 0, 0),
            (split, "vocabulary", 9 * n, 9 * n, 1.0, 0, 0),
        ]
    assert run(features.feature_coverage) == expected


def class_weight(n_exclusive_terms: int, n_shared_terms: int) -> float:
    """Sum the TF-IDF weights of a class's 8 training rows. Shared terms occur in 16 rows."""
    idfs = [1 + log(25 / 9)] * n_exclusive_terms + [1 + log(25 / 17)] * n_shared_terms
    return 8 * sum(idfs) / hypot(*idfs)


def test_metric_pivot_and_generalisation_gap_for_single_classifier(run):
    f1 = (1 + 0 + 0.8) / 3
    assert run(evaluation.metric_pivot) == [
        ("accuracy", "M", 0.75, None, None, None, "BoW"),
        ("f1_macro", "M", f1, None, None, None, "BoW"),
    ]
    assert run(evaluation.generalisation_gap) == [
        ("BoW", "M", 2, 4, 1, 0.75, 0.25, 1, f1, 1 - f1)
    ]


def test_tied_probabilities_share_one_precision_recall_point(run):
    neutral = [
        row[3:]
        for row in run(evaluation.precision_recall_curves)
        if row[2] == "neutral"
    ]
    assert neutral == [
        (0.1, 4, 1, 1 / 4, 1.0),
        (0.2, 3, 1, 1 / 3, 1.0),
        (0.4, 2, 1, 1 / 2, 1.0),
    ]


def test_neutral_threshold_is_tuned_on_validation_split(run):
    assert run(evaluation.neutral_threshold_tuning) == [
        ("BoW", "M", 0.3, 1.0, approx(5 / 9), 1.0)
    ]
