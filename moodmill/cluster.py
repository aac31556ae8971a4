"""Cluster utilities: shared storage, size-checked broadcast joins and concurrent jobs."""

from __future__ import annotations

import io
import sys
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cache
from pathlib import Path
from typing import TypeVar

import pyarrow as pa
from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from moodmill.sources.files import SharedPath

BROADCAST_BYTES = 64 << 20
JOIN_SALTS = 64
MAX_TASKS = 200_000
ROWS_PER_JOIN_KEY = 1_000_000

Item = TypeVar("Item")
Result = TypeVar("Result")

_setup_lock = threading.RLock()
_shipped_app_ids: set[str] = set()


def get_application_dir(spark: SparkSession) -> str:
    """This application's own folder under ``spark.checkpoint.dir``, which all executors reach.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    with _setup_lock:
        return _init_checkpoint_dir(
            spark.sparkContext, spark.conf.get("spark.checkpoint.dir", None)
        )


@cache
def _init_checkpoint_dir(context: SparkContext, shared: str | None) -> str:
    if shared:
        context.setCheckpointDir(shared)
    elif context.getCheckpointDir() is None:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="moodmill-"))
    return context.getCheckpointDir()


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique temporary path in shared storage."""
    return f"{get_application_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the result survives executor loss."""
    get_application_dir(rows.sparkSession)
    return rows.checkpoint()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers."""
    context = spark.sparkContext
    with _setup_lock:
        if context.applicationId in _shipped_app_ids:
            return
        package = Path(__file__).resolve().parent
        if package.is_dir():
            buffer = io.BytesIO()
            with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
                for source in package.rglob("*.py"):
                    archive.writestr(
                        str(source.relative_to(package.parent)), source.read_bytes()
                    )
            zip_path = SharedPath(spark, f"{new_temp_path(spark, package.name)}.zip")
            zip_path.create(buffer.getvalue())
            context.addPyFile(zip_path.uri())
        _shipped_app_ids.add(context.applicationId)


def ship_file(spark: SparkSession, location: str) -> str:
    """Distribute a file to every executor and return its name for ``SparkFiles.get``.

    Spark identifies these files by name only, so the file is first copied to a unique name.
    """
    staged_path = SharedPath(spark, new_temp_path(spark, "shipped"))
    SharedPath(spark, location).copy_to(staged_path)
    spark.sparkContext.addFile(staged_path.uri())
    return staged_path.location.rpartition("/")[2]


def unpack_files(files_df: DataFrame, file_names: Sequence[str]) -> str:
    """Extract the named files from ``file_name``/``content`` rows to a new shared directory."""
    spark = files_df.sparkSession
    output_dir = new_temp_path(spark, "unpacked")
    for row in files_df.where(col("file_name").isin(*file_names)).toLocalIterator():
        SharedPath(spark, f"{output_dir}/{row.file_name}").create(bytes(row.content))
    return output_dir


def get_num_partitions(rows: DataFrame) -> int:
    """Return the input's partition count, capped at ``MAX_TASKS`` but at least one per core."""
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(n_cores, min(rows.rdd.getNumPartitions(), MAX_TASKS))


def repartition_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition a scanned table by its row key, with at least one partition per core.

    Downstream explode and group-by steps on that key then need no further shuffle.
    """
    return rows.repartition(get_num_partitions(rows), *keys)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence | dict], schema: str
) -> DataFrame:
    """Create a small DataFrame of settings or results via Arrow, avoiding Python workers.

    For dict rows, keys outside the schema are ignored and missing columns are null.
    """
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently(
    spark: SparkSession,
    work: Callable[[Item], Result],
    items: Iterable[Item],
    threads: int = 8,
) -> list[Result]:
    """Submit the Spark jobs of each ``work(item)`` concurrently; return results in input order."""
    with ThreadPoolExecutor(threads) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(work), item) for item in items
        ]
        return [future.result() for future in futures]


@dataclass(frozen=True)
class Lookup:
    """A lookup table and its estimated size, for joins whose keys may be heavily skewed."""

    table: DataFrame
    n_bytes: int

    @classmethod
    def measure(cls, table: DataFrame, payload_bytes: Column) -> Lookup:
        row_overhead = 48
        return cls(
            table, table.agg(F.sum(payload_bytes + row_overhead)).first()[0] or 0
        )

    @classmethod
    def too_large(cls, table: DataFrame) -> Lookup:
        """Create a lookup table that is never broadcast, regardless of its actual size."""
        return cls(table, sys.maxsize)

    @property
    def fits_broadcast(self) -> bool:
        return self.n_bytes <= BROADCAST_BYTES

    def join(
        self, rows: DataFrame, on: list[str], how: str, salt_by: Sequence[str]
    ) -> DataFrame:
        """Use a broadcast join if the table is small enough, otherwise a salted join."""
        if self.fits_broadcast:
            return rows.join(broadcast(self.table), on, how)
        salts = explode(sequence(lit(0), lit(JOIN_SALTS - 1)))
        salted_df = rows.withColumn("_salt", pmod(F.hash(*salt_by), lit(JOIN_SALTS)))
        return salted_df.join(
            self.table.withColumn("_salt", salts), [*on, "_salt"], how
        ).drop("_salt")

    def join_spreading_hot_keys(
        self,
        rows: DataFrame,
        on: list[str],
        salt_by: str,
        rows_per_key: int | None = None,
        how: str = "inner",
    ) -> DataFrame:
        """Skew join for a lookup table that grows with the input and cannot be fully replicated.

        Unless the table can be broadcast, ``rows`` is scanned twice: hot keys are detected first,
        and only those are salted, each with as many buckets as it needs. ``salt_by`` is a
        comma-separated list of the columns that distinguish rows with the same join key.
        """
        if self.fits_broadcast:
            return rows.join(broadcast(self.table), on, how)
        key_hash = xxhash64(*on).alias("_key")
        n_salts = ceil(count("*") / (rows_per_key or ROWS_PER_JOIN_KEY))
        salt_counts_df = rows.groupBy(key_hash).agg(n_salts.alias("_parts"))
        hot_keys = Lookup.measure(
            checkpointed(salt_counts_df.where("_parts > 1")), lit(16)
        )

        def add_salt(df: DataFrame, salt_cols: str, salt_expr: str) -> DataFrame:
            joined_df = hot_keys.join(
                df.select("*", key_hash), ["_key"], "left", salt_cols.split(", ")
            )
            return joined_df.fillna(1, ["_parts"]).select(
                *df.columns, expr(salt_expr).alias("_part")
            )

        salted_df = add_salt(rows, salt_by, f"pmod(xxhash64({salt_by}), _parts)")
        replicated_df = add_salt(self.table, "_key", "explode(sequence(0, _parts - 1))")
        return salted_df.join(replicated_df, [*on, "_part"], how).drop("_part")
