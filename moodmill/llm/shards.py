"""Vector indexes stored as size-bounded shards, with batched top-k search across all shards."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    forall,
    lit,
    pmod,
    row_number,
    size,
    xxhash64,
)

from moodmill.cluster import MAX_TASKS, checkpointed
from moodmill.llm.frames import Batches, map_batches, named, iter_sorted_groups
from moodmill.llm.ragged import RaggedArray, concat_ranges

# Approximate limits on rows per shard, values per shard and values per query block.
SHARD_ROWS = 8192
SHARD_VALUES = 1 << 20
BLOCK_NUMBERS = 1 << 22
SHARDS_PER_TASK = 64

Arrays = dict[str, np.ndarray]


def filter_finite_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Select ``id`` and ``vector`` (as doubles), dropping rows with any null or non-finite value."""
    vectors = df.select(
        named(id_column).cast("long").alias("id"),
        named(vector_column).cast("array<double>").alias("vector"),
    )
    is_finite = forall("vector", lambda x: F.abs(x) < float("inf"))
    return vectors.filter(col("id").isNotNull() & is_finite)


def to_padded_matrix(vectors: RaggedArray, width: int) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padded to ``width``."""
    matrix = np.zeros((len(vectors), width), vectors.values.dtype)
    matrix[vectors.owners(), concat_ranges(0, vectors.lengths)] = vectors.values
    return matrix


@dataclass(frozen=True)
class VectorTable:
    """A checkpointed DataFrame of ``id`` and ``vector``, with its row count and maximum dimension."""

    table: DataFrame
    n_rows: int
    width: int

    @classmethod
    def of(cls, vectors: DataFrame) -> VectorTable:
        """Build a table deduplicated by id, keeping the lexicographically smallest vector."""
        table = checkpointed(vectors.groupBy("id").agg(F.min("vector").alias("vector")))
        n_rows, width = table.agg(F.count("*"), F.max(size("vector"))).first()
        return cls(table, n_rows, width or 1)

    def in_shards(
        self,
        build_index: Callable[[np.ndarray], Sequence[np.ndarray]] = lambda matrix: (),
        schema: Sequence[str] = (),
        shard_rows: int = SHARD_ROWS,
        shard_numbers: int = SHARD_VALUES,
    ) -> Shards:
        """Hash-partition rows by id and add the arrays ``build_index`` returns for each shard."""
        width = self.width
        n_shards = max(
            1, ceil(self.n_rows / shard_rows), ceil(self.n_rows * width / shard_numbers)
        )

        def pack_shards(batches: Batches) -> Iterator[list]:
            for rows in iter_sorted_groups(batches, "shard"):
                matrix = to_padded_matrix(RaggedArray.of_lists(rows["vector"]), width)
                arrays = [rows["id"].to_numpy(), matrix.ravel(), *build_index(matrix)]
                list_arrays = [
                    pa.ListArray.from_arrays([0, len(array)], array) for array in arrays
                ]
                yield [rows["shard"][:1], *list_arrays]

        partitioned = (
            self.table.withColumn(
                "shard", pmod(xxhash64("id"), lit(n_shards)).cast("int")
            )
            .repartitionById(min(n_shards, MAX_TASKS), "shard")
            .sortWithinPartitions("shard", "id")
        )
        vector_type = self.table.schema["vector"].dataType.simpleString()
        output_schema = ", ".join(
            ["shard int, ids array<bigint>", f"vectors {vector_type}", *schema]
        )
        return Shards(map_batches(partitioned, pack_shards, output_schema), n_shards)


@dataclass(frozen=True)
class Shards:
    """One row per shard: ``shard``, ``ids``, flattened ``vectors`` and any index arrays."""

    table: DataFrame
    count: int

    def stored(self) -> Shards:
        return Shards(checkpointed(self.table), self.count)

    def search(
        self,
        queries: VectorTable,
        k: int,
        probe: Callable[[Arrays, Arrays, Arrays | None], Arrays],
        schema: str,
    ) -> DataFrame:
        """Return each query's ``k`` lowest-``cost`` hits and their ``rank``, breaking ties by lower id.

        ``probe(shard, block, top_k)`` returns hits as the arrays ``query`` (a row index into the
        block), ``vec_id`` and the fields of ``schema``, which must start with ``cost``. ``top_k``
        holds the best hits so far. A task keeps one query block in memory while iterating over a
        subset of the shards.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        blocks = queries.in_shards(
            shard_rows=BLOCK_NUMBERS // k, shard_numbers=BLOCK_NUMBERS
        )
        parallelism = self.table.sparkSession.sparkContext.defaultParallelism
        n_shard_groups = min(
            self.count,
            max(ceil(parallelism / blocks.count), ceil(self.count / SHARDS_PER_TASK)),
        )

        def replicate_to_tiles(
            shards: Shards, n_replicas: int, tile: Column, is_shard: bool
        ) -> DataFrame:
            replicated = shards.table.withColumn(
                "no", explode(expr(f"sequence(0L, {n_replicas - 1})"))
            )
            return replicated.withColumns(
                {"tile": tile, "is_shard": lit(is_shard)}
            ).drop("no")

        replica_id = col("no")
        shard_id = col("shard").cast("long")
        n_partitions = min(n_shard_groups * blocks.count, MAX_TASKS)
        tiles = (
            replicate_to_tiles(
                self,
                blocks.count,
                replica_id * n_shard_groups + shard_id % n_shard_groups,
                True,
            )
            .unionByName(
                replicate_to_tiles(
                    blocks,
                    n_shard_groups,
                    shard_id * n_shard_groups + replica_id,
                    False,
                ),
                allowMissingColumns=True,
            )
            .repartitionById(n_partitions, (col("tile") % n_partitions).cast("int"))
            .sortWithinPartitions("tile", "is_shard", "shard")
        )

        def search_tiles(batches: Batches) -> Iterator[list]:
            for _, rows in groupby(_unpack_shards(batches), lambda row: row["tile"]):
                block, top_k = next(rows), None
                if block["is_shard"]:
                    continue
                for shard in rows:
                    top_k = merge_top_k(
                        [probe(shard, block, top_k), *filter(None, [top_k])], k
                    )
                if top_k:
                    yield [block["ids"][top_k.pop("query")], *top_k.values()]

        hits = map_batches(
            tiles, search_tiles, f"query_id bigint, vec_id bigint, {schema}"
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy("cost", "vec_id")
        )
        return hits.withColumn("rank", rank).filter(col("rank") <= k)


def _unpack_shards(batches: Batches) -> Iterator[Arrays]:
    for batch in batches:
        for scalars in zip(*batch.columns):
            row = {
                name: (
                    scalar.values.to_numpy()
                    if isinstance(scalar, pa.ListScalar)
                    else scalar.as_py()
                )
                for name, scalar in zip(batch.column_names, scalars)
                if scalar.is_valid
            }
            yield row | {"vectors": row["vectors"].reshape(len(row["ids"]), -1)}


def places(query_indices: np.ndarray) -> np.ndarray:
    """Return each hit's zero-based rank within its query. Hits must be sorted by query."""
    return np.arange(len(query_indices)) - np.searchsorted(query_indices, query_indices)


def merge_top_k(results: Sequence[Arrays], k: int) -> Arrays:
    """Merge partial results into the sorted top ``k`` hits for each query."""
    hits = {
        name: np.concatenate([result[name] for result in results])
        for name in results[0]
    }
    order = np.lexsort((hits["vec_id"], hits["cost"], hits["query"]))
    top_k_indices = order[places(hits["query"][order]) < k]
    return {name: values[top_k_indices] for name, values in hits.items()}
