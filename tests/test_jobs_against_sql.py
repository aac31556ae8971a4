"""Check jobs that have a SQL equivalent against DuckDB on the sample and edge-case tables."""

import pytest

from moodmill.plans import (
    balancing,
    balancing_sql,
    classifiers,
    classifiers_sql,
    corpus,
    corpus_sql,
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    text,
    text_sql,
)
from tests.sql_check import assert_same_rows, run_sql

SQL_BY_JOB = {
    corpus.build_labelled_corpus: corpus_sql.LABELLED_CORPUS,
    corpus.prepare_corpus: corpus_sql.PREPARED_CORPUS,
    corpus.explore_corpus: corpus_sql.CLASS_PROFILE,
    corpus.corpus_funnel: corpus_sql.CORPUS_FUNNEL,
    corpus.repeated_text_report: corpus_sql.DUPLICATE_TEXTS,
    corpus.dedupe_on_clean_text: corpus_sql.DISTINCT_CLEAN_TEXTS,
    corpus.shuffle_corpus: corpus_sql.SHUFFLED_CORPUS,
    corpus.stratified_folds: corpus_sql.STRATIFIED_FOLDS,
    corpus.split_class_counts: corpus_sql.SUBSET_CLASS_COUNTS,
    text.clean_review_text: text_sql.CLEANED_REVIEWS,
    text.kept_tokens: text_sql.FILTERED_TOKENS,
    text.lemma_table: text_sql.LEMMA_TABLE,
    text.preprocess_reviews: text_sql.NORMALISED_REVIEWS,
    text.preprocess_long_documents: text_sql.NORMALISED_LONG_DOCUMENTS,
    features.ngram_counts: features_sql.TERM_COUNTS,
    features.train_vocabulary: features_sql.TRAIN_VOCABULARY,
    features.fold_vocabularies: features_sql.FOLD_VOCABULARIES,
    features.bow_features: features_sql.COUNT_FEATURES,
    features.tfidf_features: features_sql.TFIDF_FEATURES,
    features.feature_coverage: features_sql.FEATURE_COVERAGE,
    features.pretrained_document_vectors: features_sql.MEAN_PRETRAINED_VECTORS,
    balancing.undersample_train: balancing_sql.UNDERSAMPLED_TRAIN,
    balancing.class_neighbours: balancing_sql.MINORITY_NEIGHBOURS,
    classifiers.naive_bayes_model: classifiers_sql.BAYES_PARAMETERS,
    classifiers.naive_bayes_predictions: classifiers_sql.BAYES_TEST_PREDICTIONS,
    classifiers.gaussian_nb_predictions: classifiers_sql.GAUSSIAN_TEST_PREDICTIONS,
    evaluation.confusion_matrices: evaluation_sql.CONFUSION_CELLS,
    evaluation.per_class_metrics: evaluation_sql.CLASS_METRICS,
    evaluation.model_leaderboard: evaluation_sql.LEADERBOARD,
    evaluation.metric_pivot: evaluation_sql.METRIC_PIVOT,
    evaluation.ignored_class_audit: evaluation_sql.IGNORED_CLASSES,
    evaluation.generalisation_gap: evaluation_sql.GENERALISATION_GAPS,
    evaluation.precision_recall_curves: evaluation_sql.PRECISION_RECALL_CURVES,
    evaluation.neutral_threshold_tuning: evaluation_sql.NEUTRAL_THRESHOLDS,
    evaluation.calibrate_probabilities: evaluation_sql.ISOTONIC_CALIBRATION,
}


@pytest.mark.parametrize("job", SQL_BY_JOB)
@pytest.mark.parametrize("tables", ["odd_dir", "data_dir"])
def test_job_matches_reference_sql(spark, request, tables, job):
    input_dir = request.getfixturevalue(tables)
    assert_same_rows(
        job(spark, input_dir).toArrow(), run_sql(SQL_BY_JOB[job], input_dir)
    )
