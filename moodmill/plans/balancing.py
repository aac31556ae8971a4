"""Jobs that balance the classes of the train set. Test rows are never resampled."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from moodmill.cluster import checkpointed
from moodmill.functions.labels import class_id, class_name
from moodmill.models.representations import TFIDF
from moodmill.operators.neighbours import nearest_neighbours
from moodmill.operators.resampling import minority_sizes, smote, undersample
from moodmill.plans.ingest import prepare_encoded_reviews
from moodmill.plans.workspace import Workspace

_LINEAGE_COLUMNS = ("label", "synthetic_no", "base_id", "neighbour_id", "gap")


def undersample_train(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Reproducibly undersample every class in the train set to the size of the smallest."""
    train = Workspace(spark, data_dir, work_dir).train.withColumn(
        "class_id", class_id("label")
    )
    return undersample(train).select("row_id", "label", "clean")


def _encoded_train_points(
    spark: SparkSession, data_dir: str, work_dir: str | None
) -> DataFrame:
    train = prepare_encoded_reviews(spark, data_dir, work_dir).filter("split = 'train'")
    return train.select(
        col("vec_id").alias("row_id"),
        class_id("label").alias("class_id"),
        col("embedding").cast("array<double>").alias("values"),
    )


def _minority_neighbours(points: DataFrame, exact: bool) -> DataFrame:
    minority = points.filter(col("class_id").isin(*minority_sizes(points)[0]))
    return (
        nearest_neighbours(checkpointed(minority), exact=exact)
        .withColumn("label", class_name("class_id"))
        .selectExpr("row_id AS vec_id", "place", "neighbour_id", "distance", "label")
    )


def class_neighbours(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Find the five exact nearest same-class neighbours of each encoded minority-class review."""
    return _minority_neighbours(
        _encoded_train_points(spark, data_dir, work_dir), exact=True
    )


def approx_class_neighbours(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Find five approximate nearest neighbours using fixed-size cells, for very large classes."""
    return _minority_neighbours(
        _encoded_train_points(spark, data_dir, work_dir), exact=False
    )


def smote_dense(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Generate review embeddings with SMOTE until minority classes match the majority class."""
    synthetic = smote(_encoded_train_points(spark, data_dir, work_dir))
    return synthetic.withColumn("label", class_name("class_id")).selectExpr(
        *_LINEAGE_COLUMNS, "values AS embedding"
    )


def _sparse_smote(workspace: Workspace, exact: bool) -> DataFrame:
    synthetic = smote(workspace.final_examples(TFIDF).fitting, exact=exact)
    return synthetic.withColumn("label", class_name("class_id")).selectExpr(
        *_LINEAGE_COLUMNS, "indices AS term_ids", "values AS weights"
    )


def smote_tfidf(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Generate sparse TF-IDF rows with SMOTE until minority classes match the majority class."""
    return _sparse_smote(Workspace(spark, data_dir, work_dir), exact=True)


def approx_smote_tfidf(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run SMOTE on TF-IDF rows with approximate nearest neighbours, for very large classes."""
    return _sparse_smote(Workspace(spark, data_dir, work_dir), exact=False)
