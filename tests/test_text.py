import pytest
from pyspark.ml import Pipeline, PipelineModel

from moodmill import cluster
from moodmill.cluster import create_small_df
from moodmill.functions.text import letters_only, terms, trim_whitespace
from moodmill.operators.normaliser import Normaliser, word_rules
from moodmill.operators.stage import NormalisingStage
from moodmill.plans.workspace import Workspace
from moodmill.sources.store import StoredTable


def make_text_df(spark, texts):
    return create_small_df(spark, enumerate(texts), "row_id bigint, text string")


def evaluate(spark, expression, texts) -> list:
    return [row[0] for row in make_text_df(spark, texts).select(expression).collect()]


def normalise(spark, normaliser: Normaliser, texts) -> list[str]:
    return [
        row.clean
        for row in sorted(
            normaliser.apply(make_text_df(spark, texts), "text", ["row_id"]).collect()
        )
    ]


@pytest.fixture(scope="module")
def workspace(spark, odd_dir):
    return Workspace(spark, odd_dir)


def test_cleaning_keeps_only_lower_case_letters(spark):
    cases = {
        "Critical issue, the app keeps crashing!!!": "critical issue the app keeps crashing",
        "Don't work! http://x.y/z <b>BAD</b>": "don t work bad",
        "déjà vu": "d j vu",
        "👍👍 5/5": "",
        "WWW.foo.com nice": "nice",
        "seehttps://a.b http www. end": "see http www end",
        "a < b and c > d": "a d",
        "x <> y <i\n> z < open": "x y z open",
        "İs K": "i s k",
        None: "",
    }
    assert evaluate(spark, letters_only("text"), cases) == list(cases.values())
    assert evaluate(spark, letters_only("text"), cases.values()) == list(cases.values())


def test_cleaning_handles_many_unclosed_tags(spark):
    assert evaluate(spark, letters_only("text"), ["<a " * 300_000]) == [
        " ".join("a" * 300_000)
    ]


def test_trimming_handles_unicode_whitespace(spark):
    texts = ["　\x1c a  b\u0085\n", "​a﻿", " "]
    assert evaluate(spark, trim_whitespace("text"), texts) == [
        text.strip() for text in texts
    ]


def test_bigrams_span_dropped_single_letter_tokens(spark):
    actual = evaluate(spark, terms("text"), ["go a go go", "one", "a", ""])
    assert actual == [["go", "go", "go", "go go", "go go"], ["one"], [], []]


NORMALISATION_CASES = {
    "Critical issue, the app keeps crashing!!!": "critical issue app keep crash",
    "I cannot login, never again, not 100%": "cannot login never not",
    "Don't work": "work",
    "does as": "do a",
    "froze leaves axes": "freeze leave ax",
    "features phones updates": "features phone updates",
    "the good slow": "good slow",
    "the": "",
    None: "",
}


def test_normaliser_removes_stop_words_before_lemmatising(spark, workspace):
    assert normalise(spark, workspace.normaliser, NORMALISATION_CASES) == list(
        NORMALISATION_CASES.values()
    )


def test_normaliser_output_is_unchanged_when_rules_exceed_broadcast_limit(
    spark, workspace, monkeypatch
):
    monkeypatch.setattr(cluster, "BROADCAST_BYTES", 0)
    assert not workspace.normaliser.rules.fits_broadcast
    assert normalise(spark, workspace.normaliser, NORMALISATION_CASES) == list(
        NORMALISATION_CASES.values()
    )


def test_minimum_length_and_negations_are_configurable(spark, workspace):
    assert normalise(spark, Normaliser(workspace.word_rules, 3), ["ok ads"]) == ["ad"]
    without_negations = Normaliser(
        word_rules(workspace.read("stop_words"), keep_negations=False)
    )
    assert normalise(spark, without_negations, ["not working"]) == ["working"]


def test_stage_supports_ml_pipeline_save_and_load(spark, workspace, tmp_path):
    StoredTable(spark, f"{tmp_path}/rules").replace(workspace.word_rules)
    text_df = make_text_df(spark, ["The apps crashed", None])
    stage = NormalisingStage(
        inputCol="text", outputCol="lemmas", rulesFolder=f"{tmp_path}/rules"
    )
    Pipeline(stages=[stage]).fit(text_df).save(f"{tmp_path}/model")
    result_df = PipelineModel.load(f"{tmp_path}/model").transform(text_df)
    assert [row.lemmas for row in sorted(result_df.collect())] == [["app", "crash"], []]
