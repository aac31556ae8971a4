"""A job's output directory: result tables, chart data, quarantined rows and models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

from moodmill.sources.store import StoredTable


class Reports:
    """Writes each output as a stored table under ``output_dir``, which is created as needed."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.folder = str(output_dir).rstrip("/")

    def data(self, name: str) -> StoredTable:
        """Return a Parquet table for output of any size."""
        return StoredTable(self.spark, f"{self.folder}/data/{name}")

    def quarantine(self, name: str) -> StoredTable:
        """Return a Parquet table for rejected rows."""
        return StoredTable(self.spark, f"{self.folder}/quarantine/{name}")

    def table(self, name: str) -> StoredTable:
        """Return a CSV table with a header."""
        return StoredTable(self.spark, f"{self.folder}/tables/{name}", "csv")

    def chart(self, name: str) -> StoredTable:
        """Return a CSV table for one chart's points, with columns ``series``, ``x`` and ``y``."""
        return StoredTable(self.spark, f"{self.folder}/charts/{name}", "csv")

    def document(self, name: str) -> StoredTable:
        """Return a table for a JSON document."""
        return StoredTable(self.spark, f"{self.folder}/documents/{name}", "json")

    def model_folder(self, name: str) -> str:
        return f"{self.folder}/models/{name}"

    def write_table(self, name: str, summary_df: DataFrame) -> None:
        """Write a small summary to ``tables/<name>.csv``, preserving row order."""
        self.table(name).publish(summary_df)

    def write_chart(
        self,
        name: str,
        summary_df: DataFrame,
        x_col: str,
        *y_cols: str,
        series: str | None = None,
    ) -> None:
        """Write one series per column in ``y_cols``, or per value of the ``series`` column."""
        self.chart(name).publish(
            chart_points(summary_df, x_col, *y_cols, series=series)
        )


def chart_points(
    df: DataFrame, x_col: str, *y_cols: str, series: str | None = None
) -> DataFrame:
    points = [
        struct(
            (col(series) if series else lit(y_col)).alias("series"),
            col(x_col).alias("x"),
            col(y_col).cast("double").alias("y"),
        )
        for y_col in y_cols
    ]
    return df.select(inline(array(*points)))
