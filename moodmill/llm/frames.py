"""DataFrame steps that the operators share: batch mapping, sized joins and salted aggregates."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence, Sized
from contextlib import contextmanager
from functools import wraps

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import broadcast, col, lit, make_valid_utf8, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructType

from moodmill.cluster import Lookup, checkpointed, ship_library
from moodmill.llm.ragged import bounded_slices

CHUNK_SIZE = 1 << 19

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Batches = Iterator[pa.RecordBatch]


def named(name: str) -> Column:
    """The column of exactly this name, even if it holds dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Lists, NumPy arrays or Arrow arrays as a batch of the given types."""
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def map_batches(
    rows: DataFrame,
    work: Callable[[Batches], Iterable[Sequence]],
    schema: str | StructType,
) -> DataFrame:
    """Run ``work`` on the batches of each partition; it yields the columns of output batches.

    A batch is held several times over on its way to Python. Unless the session has its own limit,
    batches are therefore kept well below Spark's default size.
    """
    spark = rows.sparkSession
    spark.conf.set(_MAX_BATCH_BYTES_CONF, spark.conf.get(_MAX_BATCH_BYTES_CONF, "4m"))
    ship_library(spark)
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    types = to_arrow_schema(fields)

    def run(batches: Batches) -> Batches:
        return (to_record_batch(columns, types) for columns in work(batches))

    run.__name__ = work.__name__
    return rows.mapInArrow(run, fields)


def split_batches(
    batches: Batches, column: int | str, size: int = CHUNK_SIZE
) -> Batches:
    """Cut batches into pieces of about ``size`` bytes or list items of one column.

    This bounds a task's working memory whatever Spark's batch size is. Rows are never cut.
    """
    for batch in batches:
        values = batch.column(column)
        measure = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        for rows in bounded_slices(measure(values).fill_null(0).to_numpy() + 1, size):
            yield batch[rows]


def map_column(
    rows: DataFrame,
    column: str,
    compute: Callable[[pa.Array], Sequence],
    schema: str,
    keep: Sequence[str] | None = None,
    piece_size: int = CHUNK_SIZE,
) -> DataFrame:
    """The columns ``keep`` (by default all), then those that ``compute`` makes of ``column``.

    A computed column replaces a kept one of its name. Malformed UTF-8 in ``column`` becomes U+FFFD.
    """
    added = StructType.fromDDL(schema)
    wanted = rows.columns if keep is None else keep
    kept = [name for name in wanted if name.lower() not in added.names]
    sent = kept if column in kept else [*kept, column]
    source = sent.index(column)
    columns = [named(name) for name in sent]
    if isinstance(rows.schema[column].dataType, StringType):
        columns[source] = make_valid_utf8(columns[source]).alias(column)

    def extend(batches: Batches) -> Iterator[list]:
        for piece in split_batches(batches, source, piece_size):
            yield [*piece.columns[: len(kept)], *compute(piece.column(source))]

    selected = rows.select(columns)
    return map_batches(
        selected, extend, StructType([*selected.schema[: len(kept)], *added])
    )


def iter_sorted_groups(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Regroup the batches of a partition that is sorted by the integer ``key``, one per value."""
    held, current = [], None
    for batch in batches:
        runs = pc.run_end_encode(batch.column(key))
        start = 0
        for value, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
            if held and value != current:
                yield pa.concat_batches(held)
                held = []
            held.append(batch[start:end])
            current, start = value, end
    if held:
        yield pa.concat_batches(held)


def with_batched_output(
    work: Callable[[Batches], Iterable[tuple]],
) -> Callable[[Batches], Iterator[list]]:
    """Adapt a step that yields single rows, small or large, to ``map_batches``."""

    @wraps(work)
    def in_batches(batches: Batches) -> Iterator[list]:
        held, size = [], 0
        for row in work(batches):
            held.append(row)
            size += (
                sum(len(value) if isinstance(value, Sized) else 1 for value in row) + 64
            )
            if size >= CHUNK_SIZE:
                yield list(zip(*held))
                held, size = [], 0
        if held:
            yield list(zip(*held))

    return in_batches


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark free the shuffle files of each enclosed write as soon as it ends."""
    before = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, before)


def checkpoint_and_clean_shuffle(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage and free the shuffle files that led to them."""
    with releasing_shuffles(rows.sparkSession):
        return checkpointed(rows.select("*"))


def broadcast_if_small(table: DataFrame, row_bytes: Column) -> DataFrame:
    """Measure a checkpointed table, and mark it for a broadcast join only if it fits one."""
    fits = Lookup.measure(table, row_bytes).fits_broadcast
    return broadcast(table) if fits else table.hint("merge")


def with_group_totals(
    rows: DataFrame,
    key: str,
    spread_by: str,
    **totals: tuple[Callable[..., Column], Column | str],
) -> DataFrame:
    """Add to each row totals of its group, given as ``name=(F.min | F.max | F.sum, value)``.

    Unlike a window, this never brings a group together: ``spread_by`` deals its rows over as many
    salts as a shuffle has partitions, and only one subtotal per salt meets the others. ``key`` must
    not be null. ``rows`` is read twice.
    """
    salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = rows.withColumn("_salt", pmod(xxhash64(spread_by), lit(salts)))
    subtotals = salted.groupBy(key, "_salt").agg(
        *[total(value).alias(name) for name, (total, value) in totals.items()]
    )
    group = Window.partitionBy(key)
    overall = {name: total(name).over(group) for name, (total, _) in totals.items()}
    joined = salted.join(subtotals.withColumns(overall), [key, "_salt"])
    return joined.select(*rows.columns, *totals)
