import math
import random
from collections import Counter

import numpy as np
import pytest

from moodmill.cluster import create_small_df
from moodmill.config import TEST_FOLD
from moodmill.models.word2vec import WordEmbedder
from moodmill.operators.embeddings import mean_vectors
from moodmill.operators.profiles import sketch_top_terms, sketch_profile
from moodmill.operators.vocabulary import learn_vocabularies, term_vectors
from tests.helpers import collect_column, collect_sorted_rows, l2_normalise_rows


def make_corpus(spark, train: list[str], test: tuple[str, ...] = ()):
    rows = [
        (i, text, i % 5 if i < len(train) else TEST_FOLD)
        for i, text in enumerate([*train, *test])
    ]
    return create_small_df(spark, rows, "row_id bigint, clean string, fold int")


def test_tfidf_uses_sublinear_tf_and_l2_normalisation(spark):
    corpus = make_corpus(spark, ["aa aa bb", "bb cc"], ("unseen", ""))
    vocabulary = learn_vocabularies(corpus, [TEST_FOLD], max_terms=2, min_reviews=1)
    idf = math.log(3 / 2) + 1
    assert collect_sorted_rows(vocabulary, "term", "term_id", "idf") == [
        ("aa", 0, pytest.approx(idf)),
        ("bb", 1, 1.0),
    ]
    vectors = sorted(
        term_vectors(corpus, ["row_id"], vocabulary, [TEST_FOLD])[0].collect()
    )
    assert [row.counts for row in vectors] == [[2, 1], [1], [], []]
    assert vectors[0].weights == pytest.approx(
        l2_normalise_rows(np.array([[(1 + math.log(2)) * idf, 1]]))[0]
    )


def test_vocabulary_filters_rare_terms_before_limit_and_excludes_held_out_rows(spark):
    corpus = make_corpus(spark, ["aa", "aa", "bb", "bb", "zz zz zz"], ("zz", "zz"))
    vocabularies = learn_vocabularies(corpus, [0, TEST_FOLD], max_terms=1)
    assert collect_sorted_rows(vocabularies, "fold", "term") == [
        (0, "bb"),
        (TEST_FOLD, "aa"),
    ]


@pytest.mark.parametrize("broadcast_bytes", [8, 24, 1000])
def test_mean_vectors_ignore_unknown_words(spark, broadcast_bytes):
    embeddings = [("a", [1, 0]), ("b", [0, 1]), ("unused", [5, 5]), ("A", [9, 9])]
    vectors_df = create_small_df(
        spark, embeddings, "word string, embedding array<float>"
    )
    means_df = mean_vectors(
        make_corpus(spark, ["a a b zz", "zz", "", "b", "a"]),
        vectors_df,
        2,
        broadcast_bytes,
    )
    assert collect_column(means_df, "n_known").tolist() == [3, 0, 0, 1, 1]
    np.testing.assert_allclose(
        collect_column(means_df, "embedding"),
        [[2 / 3, 1 / 3], [0, 0], [0, 0], [0, 1], [1, 0]],
    )


@pytest.mark.parametrize("shard_words, tile_pairs", [(1000, 10_000), (5, 100)])
def test_words_in_similar_contexts_have_similar_vectors(
    spark, monkeypatch, shard_words, tile_pairs
):
    monkeypatch.setattr("moodmill.models.word2vec._SHARD_WORDS", shard_words)
    monkeypatch.setattr("moodmill.models.word2vec._TILE_PAIRS", tile_pairs)
    rng = random.Random(0)
    topics = [[f"{letter}{i}" for i in range(12)] for letter in "abc"]
    texts = [" ".join(rng.choices(rng.choice(topics), k=8)) for _ in range(1500)]
    corpus = make_corpus(spark, [*texts, "once", "alone", "alone"], ("once test test",))
    embedder = WordEmbedder(dimensions=16)
    vectors = dict(collect_sorted_rows(embedder.fit(corpus), "word", "embedding"))
    assert set(vectors) == {*sum(topics, []), "alone"} and np.any(vectors["alone"])

    normalised = l2_normalise_rows(
        np.array([vectors[word] for topic in topics for word in topic])
    )
    same_topic = np.kron(np.eye(3), np.ones((12, 12))) > 0
    similarities = normalised @ normalised.T
    assert similarities[same_topic].min() > similarities[~same_topic].max()


def test_rare_words_in_large_vocabulary_are_trained(spark):
    """Rare words that co-occur only with each other must be learned without frequent context words."""
    texts = [f"a{i} b{i}" for i in range(30_000)] * 2
    embeddings = (
        WordEmbedder(dimensions=16, passes=12).fit(make_corpus(spark, texts)).toArrow()
    )
    assert len(embeddings) == 60_000
    vectors = np.array(embeddings.sort_by("word")["embedding"].to_pylist())
    a_vectors, b_vectors = np.split(l2_normalise_rows(vectors), 2)
    assert np.quantile((a_vectors * b_vectors).sum(axis=1), 0.01) > 0.8
    assert abs((a_vectors * np.roll(b_vectors, 1, axis=0)).sum(axis=1).mean()) < 0.1


def test_word_vectors_do_not_depend_on_partitioning(spark):
    corpus = make_corpus(spark, ["a b c a", "c b d", "d a"] * 9)
    embedder = WordEmbedder(dimensions=4, passes=3)
    assert collect_sorted_rows(embedder.fit(corpus, [0, 1])) == collect_sorted_rows(
        embedder.fit(corpus.repartition(3), [0, 1])
    )


@pytest.mark.parametrize("tracked", [100, 10_000])
def test_sketch_top_terms_stays_within_error_bound(spark, tracked):
    rng = random.Random(0)
    texts = [f"w{int(rng.paretovariate(0.4))}" for _ in range(5000)]
    exact_counts = Counter(texts)
    error_bound = len(texts) * 3.5 / tracked
    top_terms = sketch_top_terms(make_corpus(spark, texts), 60, tracked).collect()
    assert sorted(row.place for row in top_terms) == list(range(1, 61))
    assert all(row.estimated_total == exact_counts[row.term] > 0 for row in top_terms)
    min_top_count = min(exact_counts.pop(row.term) for row in top_terms)
    assert max(exact_counts.values()) <= min_top_count + 2 * error_bound


def test_sketch_top_terms_counts_padding_terms(spark):
    texts = [f"w{i}" for i in range(1000)] * 3 + ["common"] * 900
    top_terms_df = sketch_top_terms(make_corpus(spark, texts), 20, tracked=20)
    assert sorted(collect_sorted_rows(top_terms_df, "estimated_total")) == [
        (3,)
    ] * 19 + [(900,)]


def test_vocabulary_supports_custom_ngram_range(spark):
    corpus = make_corpus(spark, ["aa bb x cc", "aa"])
    vocabulary = learn_vocabularies(corpus, [TEST_FOLD], min_reviews=1, lengths=(2, 3))
    assert sorted(collect_sorted_rows(vocabulary, "term")) == [
        ("aa bb",),
        ("aa bb cc",),
        ("bb cc",),
    ]
    vectors_df = term_vectors(corpus, ["row_id"], vocabulary, [TEST_FOLD])[0]
    assert collect_sorted_rows(vectors_df, "row_id", "counts") == [
        (0, [1, 1, 1]),
        (1, []),
    ]


def test_sketch_profile_approximates_exact_statistics(spark):
    rng = random.Random(0)
    words = ["".join(rng.choices("abcdefg", k=5)) for _ in range(9000)]
    texts = [
        " ".join(rng.choices(words, k=rng.randint(0, 9))) + "!" for _ in range(5000)
    ]
    df = create_small_df(
        spark, [(text, "neutral") for text in texts], "text string, label string"
    )
    overall, neutral = sorted(sketch_profile(df).collect())
    assert overall[1:] == neutral[1:] and overall[:2] == ("all", 5000)
    assert overall.distinct_texts == pytest.approx(len(set(texts)), rel=0.03)
    assert overall.distinct_words == pytest.approx(
        len(set(" ".join(texts).replace("!", "").split())), rel=0.03
    )
    assert overall.length_p50 in (4, 5) and overall.length_p99 == 9
