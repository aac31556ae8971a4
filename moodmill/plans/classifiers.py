"""Jobs that fit one classifier with fixed hyperparameters and return its model or predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit

from moodmill.config import CLASSES, ENCODED_DIMENSIONS, TEST_FOLD
from moodmill.functions.labels import class_name
from moodmill.functions.metrics import metric
from moodmill.models.classifier import named_predictions
from moodmill.models.examples import INTERCEPT, Examples
from moodmill.models.family import ClassifierFamily
from moodmill.models.logistic import LogisticRegression
from moodmill.models.naive_bayes import GaussianNaiveBayes, MultinomialNaiveBayes
from moodmill.models.representations import BOW, TFIDF, dense_examples
from moodmill.models.trees.adaboost import AdaBoost
from moodmill.models.trees.families import DecisionTree, RandomForest, node_table
from moodmill.models.trees.gradient_boosting import GradientBoosting
from moodmill.models.trees.pruning import pruning_path
from moodmill.operators.vocabulary import with_terms
from moodmill.plans.ingest import prepare_encoded_reviews
from moodmill.plans.workspace import Workspace

# The default scoring model, the experiment baseline, and a tree shallow enough to interpret.
STANDARD_BAYES = MultinomialNaiveBayes({"alpha": 0.5})
BASELINE = LogisticRegression({"C": 1.0})
SHALLOW_TREE = DecisionTree({"max_depth": 10, "min_samples_leaf": 5})


def _test_predictions(estimator: ClassifierFamily, examples: Examples) -> DataFrame:
    predictions = estimator.predict(estimator.fit(examples), examples)
    return predictions.select(
        "row_id", class_name("class_id").alias("label"), *named_predictions()
    )


def naive_bayes_model(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fit multinomial naive Bayes on TF-IDF and return its log priors and term log-likelihoods."""
    workspace = Workspace(spark, data_dir, work_dir)
    model = STANDARD_BAYES.fit(workspace.term_features().examples(TFIDF))
    log_prior = f"max(if(feature = {INTERCEPT}, coefficient, NULL)) OVER (PARTITION BY class_id)"
    return (
        with_terms(model, workspace.train_vocabulary)
        .withColumns({"label": class_name("class_id"), "log_prior": expr(log_prior)})
        .filter(col("feature") != INTERCEPT)
        .selectExpr(
            "label", "term", "weight_sum", "coefficient AS log_likelihood", "log_prior"
        )
    )


def naive_bayes_predictions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Classify the test reviews with multinomial naive Bayes on TF-IDF."""
    return _test_predictions(
        STANDARD_BAYES, Workspace(spark, data_dir, work_dir).final_examples(TFIDF)
    )


def gaussian_nb_predictions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Classify the test reviews with Gaussian naive Bayes on mean pre-trained word vectors."""
    workspace = Workspace(spark, data_dir, work_dir)
    estimator = GaussianNaiveBayes({"var_smoothing": 1e-9})
    examples = workspace.pretrained.examples(workspace.prepared, [TEST_FOLD])
    return estimator.predict(estimator.fit(examples), examples).select(
        "row_id",
        class_name("class_id").alias("label"),
        class_name("predicted").alias("predicted"),
        col("score").alias("log_score"),
    )


def logistic_predictions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Classify the test reviews with L2-regularised logistic regression on TF-IDF."""
    return _test_predictions(
        BASELINE, Workspace(spark, data_dir, work_dir).final_examples(TFIDF)
    )


def class_weighted_predictions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Classify the test reviews with logistic regression using balanced class weights."""
    estimator = LogisticRegression({"C": 1.0, "class_weight": "balanced"})
    return _test_predictions(
        estimator, Workspace(spark, data_dir, work_dir).final_examples(TFIDF)
    )


def logistic_coefficients(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return each term's coefficients at three regularisation strengths for comparison."""
    workspace = Workspace(spark, data_dir, work_dir)
    estimator = LogisticRegression()
    c_values = lit([candidate["C"] for candidate in estimator.candidates])
    model = estimator.fit(workspace.final_examples(TFIDF))
    return with_terms(model, workspace.train_vocabulary).select(
        c_values[col("candidate")].alias("c"),
        class_name("class_id").alias("label"),
        coalesce("term", lit("(intercept)")).alias("term"),
        "coefficient",
    )


def decision_tree_nodes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fit a depth-10 decision tree on word counts and return its nodes in readable form."""
    workspace = Workspace(spark, data_dir, work_dir)
    nodes = node_table(SHALLOW_TREE.fit(workspace.final_examples(BOW)))
    return with_terms(nodes, workspace.train_vocabulary).select(
        "node",
        "depth",
        "term",
        "threshold",
        *[col("counts")[i].alias(f"n_{name}") for i, name in enumerate(CLASSES)],
        class_name("predicted").alias("predicted"),
    )


def cost_complexity_path(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the depth-10 tree's size and accuracy at each cost-complexity pruning step."""
    examples = Workspace(spark, data_dir, work_dir).final_examples(BOW)
    path = pruning_path(SHALLOW_TREE.fit(examples), examples)
    return path.drop("last_step").withColumn("n_nodes", col("n_nodes").cast("int"))


def random_forest_predictions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Classify the test reviews with a random forest of 200 trees on TF-IDF."""
    estimator = RandomForest(
        {"n_estimators": 200, "max_depth": 20, "min_samples_leaf": 2}
    )
    return _test_predictions(
        estimator, Workspace(spark, data_dir, work_dir).final_examples(TFIDF)
    )


def adaboost_rounds(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fit 200 AdaBoost stumps on word counts; return the split, weight and test accuracy per round."""
    workspace = Workspace(spark, data_dir, work_dir)
    estimator = AdaBoost({"learning_rate": 1.0, "n_estimators": 200})
    stumps = estimator.round_table(workspace.final_examples(BOW))
    return with_terms(stumps, workspace.train_vocabulary).select(
        "round_no",
        "term",
        "threshold",
        *[
            class_name(col_name).alias(col_name)
            for col_name in ("left_class", "right_class")
        ],
        "error",
        "vote",
        "test_accuracy",
    )


def boosting_staged_curve(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fit gradient boosting on review embeddings with early stopping; return learning curves."""
    vectors = prepare_encoded_reviews(spark, data_dir, work_dir).selectExpr(
        "vec_id AS row_id",
        "label",
        "embedding",
        f"if(split = 'test', {TEST_FOLD}, 0) AS fold",
    )
    examples = dense_examples(vectors, ENCODED_DIMENSIONS, [TEST_FOLD])
    return (
        GradientBoosting()
        .fit(examples)
        .learning_curve(examples)
        .select(
            "round_no",
            "train_loss",
            "validation_loss",
            metric("accuracy").alias("test_accuracy"),
        )
    )
