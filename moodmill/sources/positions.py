"""Sequential record numbering for order-sensitive file formats."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
)

from moodmill.cluster import Lookup, checkpointed


def with_record_no(
    df: DataFrame, output_col: str, below: int | None = None
) -> DataFrame:
    """Add a zero-based record number to a file scan, ordered by file path and position.

    Each input split is numbered independently and offset by the row count of the preceding splits.
    If ``below`` is set, only lower-numbered records are kept and later splits are not shuffled.
    """
    split_keys = ["_file", "_start"]
    metadata_df = df.select(
        "*",
        col("_metadata.file_path").alias("_file"),
        col("_metadata.file_block_start").alias("_start"),
        monotonically_increasing_id().alias("_order"),
    )
    offsets = (
        metadata_df.groupBy(*split_keys)
        .count()
        .select(
            *split_keys,
            (F.sum("count").over(Window.orderBy(*split_keys)) - col("count")).alias(
                output_col
            ),
        )
    )
    within_limit = lit(True) if below is None else col(output_col) < below
    offsets = Lookup.measure(
        checkpointed(offsets.filter(within_limit)), octet_length("_file")
    )
    index_in_split = (
        row_number().over(Window.partitionBy(*split_keys).orderBy("_order")) - 1
    )
    return (
        offsets.join(metadata_df, split_keys, "inner", ["_order"])
        .select(
            *[f"`{column}`" for column in df.columns],
            (col(output_col) + index_in_split).alias(output_col),
        )
        .filter(within_limit)
    )
