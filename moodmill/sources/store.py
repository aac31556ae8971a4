"""Tables with atomic commits, so jobs can be safely interrupted and restarted.

Each write goes to a new numbered subdirectory (a part) and is committed by creating a marker file.
Readers therefore never see a partial write, and parts are never overwritten or deleted. A table
supports only one writer at a time.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from moodmill.sources.files import SharedPath

# Use RFC 4180 quoting and preserve field contents exactly.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_FORMAT_OPTIONS = {
    "parquet": {},
    "csv": CSV_OPTIONS,
    "json": {"ignoreNullFields": "false"},
}
_COMMIT_MARKER = "_COMPLETE"
_PART_NAME = re.compile(r"\d{8}-(full|added(-.+)?|after-\d{8})")


class StoredTable:
    """A table consisting of its latest full snapshot and the batches appended since."""

    def __init__(self, spark: SparkSession, path: str, file_format: str = "parquet"):
        self.spark = spark
        self.folder = SharedPath(spark, path)
        self.file_format = file_format

    def exists(self) -> bool:
        return bool(self.current_folders())

    def current_folders(self) -> list[str]:
        """Return the paths of the parts in the current table version, oldest first."""
        part_paths, max_sequence_no = [], math.inf
        for name in reversed(self._parts()):
            sequence_no, part_type, *suffix = name.split("-")
            if int(sequence_no) <= max_sequence_no and self._is_complete(name):
                part_paths.append(f"{self.folder.location}/{name}")
                if part_type != "added":
                    max_sequence_no = int(suffix[0]) if part_type == "after" else 0
        return part_paths[::-1]

    def read(
        self, schema: StructType | str | None = None, skipped: int = 0
    ) -> DataFrame:
        """Read the current rows with ``schema``, defaulting to the schema of the latest write.

        ``skipped`` is the number of oldest parts to exclude.
        """
        part_paths = self.current_folders()[skipped:]
        if not part_paths:
            raise FileNotFoundError(f"No complete table in {self.folder.location}")
        if schema is None:
            marker = SharedPath(self.spark, f"{part_paths[-1]}/{_COMMIT_MARKER}")
            schema = StructType.fromJson(json.loads(marker.read_bytes()))
        options = _FORMAT_OPTIONS[self.file_format]
        return self.spark.read.load(part_paths, self.file_format, schema, **options)

    def replace(self, rows: DataFrame, n_retained: int = 0) -> StoredTable:
        """Replace the table's contents with ``rows``, keeping its ``n_retained`` oldest parts.

        Readers see the previous version until the write is committed.
        """
        part_type = "full"
        if n_retained:
            last_retained = self.current_folders()[n_retained - 1].rpartition("/")[2]
            part_type = f"after-{last_retained.partition('-')[0]}"
        self._write(rows, part_type)
        return self

    def add(self, rows: DataFrame, batch_id: int | None = None) -> StoredTable:
        """Append ``rows``, unless ``batch_id`` has already been committed."""
        part_type = "added" if batch_id is None else f"added-{batch_id}"
        already_committed = batch_id is not None and any(
            name.endswith(f"-{part_type}") and self._is_complete(name)
            for name in self._parts()
        )
        if not already_committed:
            self._write(rows, part_type)
        return self

    def read_or_build(self, build: Callable[[], DataFrame]) -> DataFrame:
        """Read the table, first materialising it with ``build`` if no committed version exists."""
        return self.read() if self.exists() else self.replace(build()).read()

    def publish(self, summary_df: DataFrame) -> None:
        """Write a small DataFrame as one file and copy it to the fixed path ``<folder>.<format>``.

        External readers can use that file directly. It is the only file that is ever overwritten.
        """
        (part_path,) = self.replace(summary_df.coalesce(1)).current_folders()
        part_dir = SharedPath(self.spark, part_path)
        (name,) = (name for name in part_dir.names() if name.startswith("part-"))
        (part_dir / name).copy_to(
            SharedPath(self.spark, self.published_path), overwrite=True
        )

    @property
    def published_path(self) -> str:
        return f"{self.folder.location}.{self.file_format}"

    def read_published(self, schema: StructType | str | None = None) -> DataFrame:
        schema = schema or self.read().schema
        options = _FORMAT_OPTIONS[self.file_format]
        return self.spark.read.load(
            self.published_path, self.file_format, schema, **options
        )

    def _parts(self) -> list[str]:
        return [name for name in self.folder.names() if _PART_NAME.fullmatch(name)]

    def _is_complete(self, part_name: str) -> bool:
        return (self.folder / f"{part_name}/{_COMMIT_MARKER}").exists()

    def _write(self, rows: DataFrame, part_type: str) -> None:
        sequence_no = (
            max((int(name.split("-")[0]) for name in self._parts()), default=0) + 1
        )
        part_dir = self.folder / f"{sequence_no:08d}-{part_type}"
        rows.write.save(
            part_dir.location, self.file_format, **_FORMAT_OPTIONS[self.file_format]
        )
        (part_dir / _COMMIT_MARKER).create(rows.schema.json().encode())


class KeyedTable:
    """A merge-on-read table with one row per key, whose upsert cost scales with the batch size.

    ``combine`` reduces rows with the same key to one, and its result must not depend on how rows
    were batched. Each batch is reduced and stored separately, then merged on read. When there are
    more than ``max_parts`` parts, the newer ones are compacted. A part over twice the total size of
    all newer parts is left untouched, so small batches never trigger a rewrite of a large table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        combine: Callable[[DataFrame], DataFrame],
        max_parts: int = 16,
    ):
        self.stored = StoredTable(spark, path)
        self.combine = combine
        self.max_parts = max_parts

    def read(self) -> DataFrame:
        rows = self.stored.read()
        return rows if len(self.stored.current_folders()) == 1 else self.combine(rows)

    def upsert(self, batch_df: DataFrame, batch_id: int | None = None) -> KeyedTable:
        """Merge ``batch_df`` into the table. Pass ``batch_id`` to make retries idempotent."""
        self.stored.add(self.combine(batch_df), batch_id)
        part_paths = self.stored.current_folders()
        if len(part_paths) > self.max_parts:
            sizes = [SharedPath(self.stored.spark, path).size() for path in part_paths]
            n_retained = 0
            while n_retained < self.max_parts - 1 and sizes[n_retained] > 2 * sum(
                sizes[n_retained + 1 :]
            ):
                n_retained += 1
            self.stored.replace(
                self.combine(self.stored.read(skipped=n_retained)), n_retained
            )
        return self
