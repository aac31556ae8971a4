import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from moodmill.cluster import create_small_df
from moodmill.llm.convolution import FilterBank, max_pool_by_text
from moodmill.llm.jobs import quality_scores, toxicity_scores
from moodmill.llm.labelled_sample import LabelledSample, binary_labels
from moodmill.llm.quality import ByteNetwork, QualityClassifier, QualitySettings
from moodmill.llm.ragged import RaggedArray
from moodmill.llm.toxicity import (
    ToxicityClassifier,
    ToxicitySettings,
    WordNetwork,
    word_buckets,
)

SMALL_WORD_NETWORK = ToxicitySettings(buckets=4096, steps=150)
SMALL_BYTE_NETWORK = QualitySettings(steps=150, chunk_bytes=32)

# Marks the positive class in the synthetic test texts.
POSITIVE_MARKER = "zork %%%%"


def make_labelled_texts(n: int, seed: int = 0) -> tuple[list[str], np.ndarray]:
    rng = np.random.default_rng(seed)
    texts, targets = [], np.arange(n) % 3 == 0
    for is_positive in targets:
        words = [f"w{i}" for i in rng.integers(50, size=rng.integers(1, 200))]
        words.insert(rng.integers(len(words)), POSITIVE_MARKER if is_positive else "w0")
        texts.append(" ".join(words))
    return texts, targets.astype(int)


def test_chunked_max_pooling_matches_full_text_convolution():
    rng = np.random.default_rng(0)
    bank = FilterBank.random(rng, rng.normal(size=(9, 3)), np.array([1, 2, 4, 4]))
    texts = RaggedArray.of_rows(
        [rng.integers(9, size=n) for n in (0, 1, 7, 8, 9, 3000)], np.int32
    )
    chunks = bank.chunks(texts, stride=8)
    for text, pooled in zip(
        texts, max_pool_by_text(bank.forward(chunks.values)[0], chunks)
    ):
        n_windows = max(8, -(-len(text) // 8) * 8)
        embedded = bank.embeddings[np.pad(text, (0, 11), constant_values=9)]
        responses = [
            bank.filters @ embedded[i : i + 4].ravel() for i in range(n_windows)
        ]
        np.testing.assert_allclose(pooled, np.max(responses, 0), atol=1e-5)


def test_filter_stride_aligns_with_multi_symbol_items():
    rng = np.random.default_rng(0)
    bank = FilterBank.random(rng, rng.normal(size=(9, 3)), np.array([1, 2, 2]), parts=3)
    texts = RaggedArray.of_rows(
        [rng.integers(9, size=3 * n) for n in (4, 8, 400)], np.int32
    )
    chunks = bank.chunks(texts, stride=4)
    for text, pooled in zip(
        texts, max_pool_by_text(bank.forward(chunks.values)[0], chunks)
    ):
        embedded = bank.embeddings[np.pad(text, (0, 3), constant_values=9)]
        responses = [
            bank.filters @ embedded[i : i + 6].ravel() for i in range(0, len(text), 3)
        ]
        np.testing.assert_allclose(pooled, np.max(responses, 0), atol=1e-5)


def test_generalises_to_unseen_inflections():
    texts, targets = make_labelled_texts(300)
    inflected = [
        text.replace(POSITIVE_MARKER, f"zorkling{i}") for i, text in enumerate(texts)
    ]
    sample = LabelledSample(
        None, RaggedArray.of_bytes(pa.array(inflected)), targets, targets.mean()
    )
    unseen = RaggedArray.of_bytes(
        pa.array(["w1 w2 Zorklingest w3", "w1 w2 marklingest w3"])
    )
    related_score, unrelated_score = WordNetwork.fit(sample, SMALL_WORD_NETWORK).scores(
        unseen
    )
    assert unrelated_score < 0.5 < related_score


@pytest.mark.parametrize("kind", [WordNetwork, ByteNetwork])
def test_gradients_match_finite_differences(kind):
    raw_texts, labels = make_labelled_texts(12)
    texts = RaggedArray.of_bytes(pa.array(raw_texts))
    settings = SMALL_BYTE_NETWORK
    inputs = texts
    if kind is WordNetwork:
        settings = SMALL_WORD_NETWORK
        inputs = word_buckets(texts, SMALL_WORD_NETWORK.buckets)
    network = kind.fit(
        LabelledSample(None, texts, labels, 0.3), replace(settings, steps=5)
    )

    def perturbed_loss(parameters: np.ndarray, rows, delta: np.ndarray) -> float:
        original = parameters.copy()
        parameters[rows] += delta
        scores, parameters[:] = network.scores(texts), original
        return -np.log(np.where(labels, scores, 1 - scores)).sum()

    for parameters, rows, gradient in network.gradients(inputs, labels, np.ones(12)):
        step = 2e-4 * gradient / np.linalg.norm(gradient)
        loss_diff = perturbed_loss(parameters, rows, step) - perturbed_loss(
            parameters, rows, -step
        )
        assert loss_diff / 4e-4 == pytest.approx(np.linalg.norm(gradient), rel=0.02)


@pytest.mark.parametrize(
    ("job", "column", "folds", "held"),
    [(quality_scores, "quality", 3, 1), (toxicity_scores, "toxic", 5, 0)],
)
def test_held_out_documents_are_classified(
    spark, medium_dir, labels, job, column, folds, held
):
    rows = job(spark, medium_dir).collect()
    correct = ([], [])
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == held)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        if row.held_out and row.doc_id in labels:
            label = labels[row.doc_id][column]
            correct[label].append(row.predicted == label)
    assert len(rows) == len({row.doc_id for row in rows}) == 1000
    assert np.mean(correct[0] + correct[1]) > 0.92 and min(map(np.mean, correct)) >= 0.5


@pytest.mark.parametrize(
    ("kind", "settings"),
    [(ToxicityClassifier, SMALL_WORD_NETWORK), (QualityClassifier, SMALL_BYTE_NETWORK)],
)
def test_edge_case_scores_depend_only_on_full_text(spark, kind, settings):
    texts, targets = make_labelled_texts(300)
    schema = "doc_id bigint, text string, Score string"
    labels = create_small_df(
        spark, enumerate(targets.tolist()), "doc_id bigint, mark int"
    )
    docs = create_small_df(spark, enumerate(texts), schema)
    classifier = kind.fit(docs, labels, "mark", settings=settings)

    long_text = " ".join(texts[1::3] * 20)
    rows = [
        (1, None),
        (2, ""),
        (None, texts[0]),
        (3, texts[0]),
        (3, texts[0]),
        (4, long_text),
    ]
    scored = classifier.score(
        create_small_df(
            spark, [*rows, (5, f"{long_text} {POSITIVE_MARKER} w1")], schema
        )
    )
    assert scored.columns == ["doc_id", "text", "score"]
    null, empty, *duplicates, clean, marked_at_end = (
        row.score for row in scored.collect()
    )
    assert null == pytest.approx(empty) and duplicates == pytest.approx(
        [duplicates[0]] * 3
    )
    assert clean < 0.5 < min(duplicates[0], marked_at_end)


def test_sample_is_bounded_and_skips_invalid_or_conflicting_labels(spark):
    texts = ["x" * (999 if i == 9 else 10) for i in range(60)]
    docs = create_small_df(spark, enumerate(texts), "id int, t string")
    edge_cases = [(None, 1), (50, None), (51, 7), (52, 0), (52, 1), (3, 1)]
    labels = create_small_df(
        spark, [(i, int(i < 10)) for i in range(50)] + edge_cases, "id int, y int"
    )
    sample = LabelledSample.draw(
        docs, binary_labels(labels, "id", "y"), "id", "t", 20, 150, seed=1
    )
    assert np.bincount(sample.labels).tolist() == [15, 9]
    assert (
        sample.positive_share == 11 / 52
        and max(row.id for row in sample.ids.collect()) < 50
    )


def test_each_language_gets_its_own_threshold(spark):
    scores = {
        "low": (0.05, 0.2),
        "high": (0.7, 0.9),
        None: (0.1, 0.9),
        "rare": (0.1, 0.2),
    }
    cases = [
        (language, label, pair[label])
        for language, pair in scores.items()
        for label in [0, 1] * (3 if language == "rare" else 12)
    ]
    rows = [(i, *case) for i, case in enumerate(cases)]
    scored = create_small_df(
        spark, rows, "id int, lang string, label int, score double"
    )
    classifier = ToxicityClassifier(None, scored.select("id", "label"), "id", "text")
    assert dict(classifier.thresholds(scored).collect()) == {
        "low": 0.2,
        "high": 0.701,
        None: 0.5,
    }
