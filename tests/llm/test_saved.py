import pytest

from moodmill.cluster import create_small_df
from moodmill.llm.hash_forest import HashForest
from moodmill.llm.impact_search import ImpactIndex
from moodmill.llm.quality import QualityClassifier
from moodmill.llm.saved import load, save
from moodmill.llm.toxicity import ToxicityClassifier
from moodmill.sources.tables import read_table
from tests.helpers import collect_sorted_rows
from tests.llm.test_classifiers import (
    SMALL_BYTE_NETWORK,
    SMALL_WORD_NETWORK,
    make_labelled_texts,
)


@pytest.fixture(scope="module")
def marked_docs(spark):
    texts, labels = make_labelled_texts(120)
    rows = zip(range(120), texts, labels.tolist(), ["en", None] * 60)
    return create_small_df(
        spark, rows, "doc_id bigint, text string, mark int, lang string"
    )


@pytest.mark.parametrize("kind", [HashForest, ImpactIndex])
def test_loaded_index_returns_same_results(spark, data_dir, tmp_path, kind):
    vectors_df = read_table(spark, data_dir, "embeddings")
    index = kind.build(vectors_df, shard_rows=100)
    queries_df = vectors_df.filter("vec_id % 50 = 0")
    save(spark, index, str(tmp_path))
    actual = collect_sorted_rows(load(spark, kind, str(tmp_path)).search(queries_df, 3))
    assert actual and actual == collect_sorted_rows(index.search(queries_df, 3))


def test_quality_classifier_round_trips_and_rejects_overwrite_or_wrong_type(
    spark, marked_docs, tmp_path
):
    fitted = QualityClassifier.fit(
        marked_docs, marked_docs, "mark", settings=SMALL_BYTE_NETWORK
    )
    with pytest.raises(FileNotFoundError):
        load(spark, QualityClassifier, str(tmp_path))
    save(spark, fitted, str(tmp_path))
    loaded = load(spark, QualityClassifier, str(tmp_path))
    assert collect_sorted_rows(loaded.score(marked_docs)) == collect_sorted_rows(
        fitted.score(marked_docs)
    )
    with pytest.raises(FileExistsError):
        save(spark, fitted, str(tmp_path))
    with pytest.raises(ValueError, match="no ToxicityClassifier"):
        load(spark, ToxicityClassifier, str(tmp_path))


def test_loaded_classifier_flags_new_data_with_custom_thresholds(
    spark, marked_docs, tmp_path
):
    fitted = ToxicityClassifier.fit(
        marked_docs, marked_docs, "mark", settings=SMALL_WORD_NETWORK
    )
    save(spark, fitted, str(tmp_path))
    new_docs_df = marked_docs.selectExpr("doc_id + 1 AS doc_id", "text", "lang")
    thresholds_df = create_small_df(
        spark, [(None, 0.0)], "language string, threshold double"
    )
    flagged_df = load(spark, ToxicityClassifier, str(tmp_path)).flag(
        new_docs_df, thresholds=thresholds_df
    )
    assert collect_sorted_rows(flagged_df, "doc_id", "score") == collect_sorted_rows(
        fitted.score(new_docs_df, ["doc_id"])
    )
    assert all(
        row.flagged == (row.lang is None or row.score >= 0.5)
        for row in flagged_df.collect()
    )
