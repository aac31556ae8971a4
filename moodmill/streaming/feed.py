"""Streaming file source for a directory of incoming Parquet files."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from moodmill.sources.tables import SCHEMAS

# Keep state in RocksDB on executor disks, with changelog checkpointing. Values already set on the
# session take precedence.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Feed:
    """A streaming Parquet source and its trigger settings.

    With a trigger ``interval`` such as '1 minute', the query runs indefinitely. Otherwise it
    processes all available files and stops.
    """

    folder: str
    files_per_batch: int = 1000
    interval: str | None = None

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Return a streaming DataFrame with the declared schema of ``table``."""
        reader = spark.readStream.schema(SCHEMAS[table])
        return reader.option("maxFilesPerTrigger", self.files_per_batch).parquet(
            self.folder
        )

    def drain(
        self,
        stream_df: DataFrame,
        write_batch: Callable[[DataFrame, int], object],
        work_dir: str,
    ) -> None:
        """Run the streaming query, passing each micro-batch and its id to ``write_batch``.

        The query resumes from the checkpoint in ``work_dir``. After a restart, Spark may replay the
        last batch with the same id. Stored tables skip batch ids that are already committed, which
        gives exactly-once semantics.
        """
        for key, value in _STATE_SETTINGS.items():
            stream_df.sparkSession.conf.set(
                key, stream_df.sparkSession.conf.get(key, value)
            )
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.foreachBatch(write_batch).trigger(**trigger)
        writer.option(
            "checkpointLocation", f"{work_dir}/progress"
        ).start().awaitTermination()
