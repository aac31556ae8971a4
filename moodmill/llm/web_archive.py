"""A content-addressed web archive.

The ``payloads`` table stores deduplicated payloads keyed by SHA-256 digest. The ``heads`` table
stores each record's exact header bytes and its payload digest. Joining the two reconstructs the
original WARC records byte for byte.
"""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    first,
    length,
    lit,
    raise_error,
    regexp_extract,
    sha1,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from moodmill.cluster import Lookup, create_small_df
from moodmill.llm.frames import (
    named,
    releasing_shuffles,
    checkpoint_and_clean_shuffle,
    with_group_totals,
)
from moodmill.llm.warc_records import (
    RECORD_END,
    header_field,
    build_record_head,
    warc_header,
)

# Approximate limit on the number of records joined to one payload in a single task.
_RECORDS_PER_KEY = 10_000


def _content_address(payload: Column | str) -> Column:
    return unhex(sha2(payload, 256))


def _value_or_raise(value: Column, condition: Column, message: str) -> Column:
    return when(condition, value).otherwise(
        raise_error(concat(lit(message), F.hex("address")))
    )


@dataclass(frozen=True)
class WebArchive:
    """An archive in a directory accessible to all executors. Tables are never overwritten."""

    spark: SparkSession
    folder: str

    def write_records(self, records: DataFrame) -> WebArchive:
        """Write rows of ``file``, ``position``, ``head`` and ``payload`` (null means empty)."""
        payload = coalesce("payload", lit(b"")).alias("payload")
        heads = records.select(
            "file", "position", "head", _content_address(payload).alias("address")
        )
        return self._write(heads, records.select(payload))

    def write_pages(
        self,
        pages: DataFrame,
        id_column: str = "page_id",
        url_column: str = "url",
        html_column: str = "html",
        crawl: str = "pages",
        date: str = "1970-01-01T00:00:00Z",
        min_revisit_bytes: int = 1000,
    ) -> WebArchive:
        """Write one record per page, using the integer page id as its ``position`` in ``crawl``.

        Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the
        largest id becomes the response and the rest become revisits of it, with no payload. Pages
        with smaller payloads are all responses, but their payloads are still deduplicated.

        Null HTML becomes an empty payload, and a null or empty URL becomes ``about:blank``.
        Whitespace in URLs is percent-encoded to prevent header injection. Duplicate rows produce
        duplicate records, and a row with a null id is always a response. Other columns are ignored.
        Empty input produces an empty archive.
        """
        payload = coalesce(named(html_column), lit("")).cast("binary").alias("payload")
        page_digests = pages.select(
            named(id_column).cast("long").alias("position"),
            named(url_column).alias("url"),
            _content_address(payload).alias("address"),
            sha1(payload).alias("sha1"),
            length(payload).alias("n_bytes"),
        )

        def build_record_id(page_id_column: str) -> Column:
            return concat_ws(
                "", lit(f"<urn:x-crawl:{quote(crawl)}:"), page_id_column, lit(">")
            )

        is_revisit = expr(f"n_bytes >= {min_revisit_bytes} AND position < response")
        refers_to = when(is_revisit, build_record_id("response"))
        head = build_record_head(
            build_record_id("position"),
            col("url"),
            date,
            col("n_bytes"),
            col("sha1"),
            refers_to,
        )
        payload_address = (
            when(is_revisit, _content_address(lit(b"")))
            .otherwise(col("address"))
            .alias("address")
        )
        heads = with_group_totals(
            checkpoint_and_clean_shuffle(page_digests),
            "address",
            "position",
            response=(F.max, "position"),
        ).select(
            lit(crawl).alias("file"), "position", head.alias("head"), payload_address
        )
        revisit_payload = create_small_df(self.spark, [[b""]], "payload binary")
        return self._write(heads, pages.select(payload).union(revisit_payload))

    def records(self) -> DataFrame:
        """Return ``file``, ``position``, ``payload`` and the full ``record`` for every record.

        Each payload is verified against its digest on read, and a mismatch raises an error.
        Concatenating a ``file``'s records in ``position`` order reproduces that WARC file;
        ``write_warc_files`` writes them in that format.
        """
        stored_payloads = self.spark.read.parquet(f"{self.folder}/payloads")
        digest_matches = _content_address("payload") == col("address")
        payload = _value_or_raise(
            col("payload"),
            digest_matches,
            "A stored payload does not match its address ",
        )
        payloads = Lookup.too_large(
            stored_payloads.select("address", payload.alias("payload"))
        )
        heads = self.spark.read.parquet(f"{self.folder}/heads")
        joined = payloads.join_spreading_hot_keys(
            heads, ["address"], "file, position", _RECORDS_PER_KEY, "left"
        )
        required_payload = _value_or_raise(
            col("payload"), col("payload").isNotNull(), "No payload is stored at "
        )
        record = concat("head", "payload", lit(RECORD_END)).alias("record")
        return joined.withColumn("payload", required_payload).select(
            "file", "position", "payload", record
        )

    def catalogue(self) -> DataFrame:
        """Return one row of header and payload metadata per reconstructed record.

        The columns are ``record_id``, ``record_type``, ``target_uri``, ``refers_to``, and the
        ``payload_bytes`` and SHA-1 ``payload_digest`` computed on read. For a revisit, the last two
        come from the referenced record, and are null if that record is not in the archive.
        """
        payload_stats = struct(
            length("payload").cast("long").alias("payload_bytes"),
            sha1("payload").alias("payload_digest"),
        )
        parsed = self.records().select(
            warc_header(col("record")).alias("header"), payload_stats.alias("own")
        )
        fields = {
            "record_id": "WARC-Record-ID",
            "record_type": "WARC-Type",
            "target_uri": "WARC-Target-URI",
            "refers_to": "WARC-Refers-To",
        }
        is_revisit = col("record_type").eqNullSafe("revisit")
        original_record_key = struct(
            when(is_revisit, col("refers_to")).otherwise(col("record_id")).alias("id"),
            header_field(col("header"), "WARC-Payload-Digest").alias("digest"),
        )
        metadata = parsed.withColumns(
            {
                column: header_field(col("header"), name)
                for column, name in fields.items()
            }
        ).select(
            *fields,
            original_record_key.alias("holder"),
            when(~is_revisit, col("own")).alias("own"),
        )
        resolved = with_group_totals(
            checkpoint_and_clean_shuffle(metadata),
            "holder",
            "record_id",
            held=(F.max, "own"),
        )
        enriched = resolved.withColumn("full", coalesce("own", "held"))
        return enriched.select(*fields, "full.*")

    def _write(self, heads: DataFrame, payloads: DataFrame) -> WebArchive:
        """Deduplicate the payloads and write both tables.

        Duplicates are dropped map-side first. A second, independent hash detects digest collisions.
        """
        checksum = xxhash64("payload")
        deduplicated = payloads.groupBy(
            _content_address("payload").alias("address")
        ).agg(
            first("payload").alias("payload"),
            (F.min(checksum) == F.max(checksum)).alias("agree"),
        )
        payload = _value_or_raise(
            col("payload"), col("agree"), "Different payloads have the address "
        )
        validated_payloads = deduplicated.select(
            "address",
            length("payload").cast("long").alias("n_bytes"),
            payload.alias("payload"),
        )
        # Write payloads first so that readers never see a head without its payload.
        with releasing_shuffles(self.spark):
            validated_payloads.write.parquet(
                f"{self.folder}/payloads", compression="zstd"
            )
            heads.write.parquet(f"{self.folder}/heads", compression="zstd")
        return self


def parse_page_id(record_id: Column | str) -> Column:
    """Extract the page id from a record id generated by ``write_pages``."""
    return regexp_extract(record_id, r":(-?[0-9]+)>$", 1).try_cast("long")
