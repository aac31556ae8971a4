"""A tiled cogroup that bounds group size regardless of key skew."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from moodmill.cluster import MAX_TASKS, Lookup, checkpointed, ship_library
from moodmill.linalg.blocks import arrow_schema

_TILES_PER_TASK = 16
_GRID_ROW_BYTES = 80


class CogroupSide(NamedTuple):
    """A cogroup input, the column hashed to assign its tiles, and the target rows per tile.

    ``tile_rows`` is None for a right side known to have few rows per key. ``keys_only`` is an
    optional key-only projection of the same rows, for when that is cheaper to count.
    """

    rows: DataFrame
    spread_by: str
    tile_rows: int | None
    keys_only: DataFrame | None = None

    @property
    def counted(self) -> DataFrame:
        return self.rows if self.keys_only is None else self.keys_only


def cogroup_in_tiles(
    left: CogroupSide,
    right: CogroupSide,
    keys: Sequence[str],
    work: Callable[[pa.Table, pa.Table], dict | None],
    schema: str,
) -> DataFrame:
    """Apply ``work`` to tiles so that each left/right row pair sharing a key is seen exactly once.

    For each key, both sides are split into tiles by row count, and each pair of tiles forms one
    group. ``work`` always receives left rows, but the right table may be empty. A tiled side is
    read more than once, so it should be stored or checkpointed, or provide ``keys_only``.
    """
    spark = left.rows.sparkSession
    tile_counts = _tile_counts(left, right, keys)
    n_keys, n_tiles = tile_counts.selectExpr(
        "count(*)", "nvl(sum(_asking_tiles * _answering_tiles), 0)"
    ).first()
    left_df, right_df, group_keys = left.rows, right.rows, list(keys)
    if n_tiles > n_keys:
        tile_lookup = Lookup(checkpointed(tile_counts), n_keys * _GRID_ROW_BYTES)
        left_df = _with_tiles(left, tile_lookup, keys, "_asking", "_answering")
        right_df = _with_tiles(right, tile_lookup, keys, "_answering", "_asking")
        group_keys += ["_asking", "_answering"]

    output_schema = arrow_schema(schema)

    def process_tile_pair(left_table: pa.Table, right_table: pa.Table) -> pa.Table:
        columns = work(left_table, right_table) if len(left_table) else None
        return (
            pa.table(columns, schema=output_schema)
            if columns
            else output_schema.empty_table()
        )

    ship_library(spark)
    n_tasks = max(
        spark.sparkContext.defaultParallelism,
        min(n_tiles // _TILES_PER_TASK, MAX_TASKS),
    )
    left_grouped, right_grouped = (
        df.repartition(n_tasks, *group_keys).groupBy(*group_keys)
        for df in (left_df, right_df)
    )
    return left_grouped.cogroup(right_grouped).applyInArrow(process_tile_pair, schema)


def _tile_counts(
    left: CogroupSide, right: CogroupSide, keys: Sequence[str]
) -> DataFrame:
    tagged_keys = left.counted.selectExpr(*keys, "true AS asks")
    if right.tile_rows:
        tagged_keys = tagged_keys.unionByName(
            right.counted.selectExpr(*keys, "false AS asks")
        )
    left_expr = f"ceil(count_if(asks) / {left.tile_rows})"
    right_expr = f"greatest(ceil(count_if(NOT asks) / {right.tile_rows or 1}), 1)"
    return (
        tagged_keys.groupBy(*keys)
        .agg(
            expr(f"{left_expr} AS _asking_tiles"),
            expr(f"{right_expr} AS _answering_tiles"),
        )
        .filter("_asking_tiles > 0")
    )


def _with_tiles(
    side: CogroupSide,
    tile_lookup: Lookup,
    keys: Sequence[str],
    tile_col: str,
    other_tile_col: str,
) -> DataFrame:
    """Hash each row into one tile on its own side and replicate it for each tile on the other."""
    return (
        tile_lookup.join(side.rows, list(keys), "inner", [side.spread_by])
        .withColumn(
            tile_col, expr(f"pmod(xxhash64({side.spread_by}), {tile_col}_tiles)")
        )
        .withColumn(
            other_tile_col, expr(f"explode(sequence(0, {other_tile_col}_tiles - 1))")
        )
        .drop(f"{tile_col}_tiles", f"{other_tile_col}_tiles")
    )
