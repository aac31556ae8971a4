"""Build and parse WARC 1.1 record headers, and read and write WARC files.

A record consists of a ``head`` (the WARC header and any HTTP header), a ``payload`` and two CRLFs.
"""

from __future__ import annotations

import gzip
import io
import math
import re
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    replace,
    substring,
    substring_index,
    when,
)

from moodmill.cluster import run_concurrently
from moodmill.llm.frames import (
    Batches,
    map_batches,
    with_batched_output,
    checkpoint_and_clean_shuffle,
)
from moodmill.sources.files import SharedPath

RECORD_END = b"\r\n\r\n"

# Standard WARC profile for a revisit whose payload is identical to the referenced record's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_CONTENT_LENGTH = re.compile(
    rb"^content-length:[ \t]*(\d+)", re.IGNORECASE | re.MULTILINE
)
_HTTP_CONTENT_TYPE = re.compile(
    rb"^content-type:[ \t]*application/http", re.IGNORECASE | re.MULTILINE
)


def build_record_head(
    record_id: Column,
    url: Column,
    date: str,
    n_bytes: Column,
    sha1: Column,
    refers_to: Column,
) -> Column:
    """Build the headers for an HTML response, or for a revisit if ``refers_to`` is not null."""
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": lit("text/html; charset=utf-8"), "Content-Length": n_bytes},
    )
    is_revisit = refers_to.isNotNull()
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": record_id,
        "WARC-Date": lit(date),
        "WARC-Target-URI": _sanitize_url(
            coalesce(nullif(url, lit("")), lit("about:blank"))
        ),
        "WARC-Payload-Digest": concat(lit("sha1:"), sha1),
        "WARC-Refers-To": refers_to,
        "WARC-Profile": when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http_header)
        + when(is_revisit, 0).otherwise(n_bytes),
    }
    return concat(_format_header("WARC/1.1", fields), http_header).cast("binary")


def _format_header(start_line: str, fields: dict[str, Column]) -> Column:
    """Format a header with its terminating blank line, omitting null fields."""
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    return concat_ws("\r\n", lit(start_line), *lines, lit("\r\n"))


def _sanitize_url(url: Column) -> Column:
    for char in "\t\n\r ":
        url = replace(url, lit(char), lit(f"%{ord(char):02X}"))
    return url


def warc_header(record: Column) -> Column:
    """Extract a record's WARC header as a string, without the terminating blank line."""
    return substring_index(record.cast("string"), RECORD_END.decode(), 1)


def header_field(header: Column, name: str) -> Column:
    """Return the value of a header field, or null if it is missing or empty."""
    return nullif(
        regexp_extract(header, rf"(?i)\r\n{name}:[ \t]*([^\r\n]*)", 1), lit("")
    )


def write_warc_files(
    records: DataFrame, output_dir: str, file_bytes: int = 1 << 30
) -> list[str]:
    """Write the ``record`` column to ``00000.warc`` etc. in a new directory and return the paths.

    Records are sorted by ``file`` and ``position`` across the output files. Each file is written by
    its own task, and the average file size is at most ``file_bytes``. Null records are dropped and
    duplicates are preserved. Empty input produces one empty file.
    """
    spark = records.sparkSession
    valid_records = checkpoint_and_clean_shuffle(
        records.select("file", "position", "record").dropna(subset="record")
    )
    n_bytes = valid_records.agg(F.sum(length("record"))).first()[0] or 1
    # The text writer preserves arbitrary bytes and restores each record's terminator via lineSep.
    stripped_record = substring("record", 1, length("record") - len(RECORD_END)).cast(
        "string"
    )
    (
        valid_records.repartitionByRange(
            math.ceil(n_bytes / file_bytes), "file", "position"
        )
        .sortWithinPartitions("file", "position")
        .select(stripped_record)
        .write.text(output_dir, compression="none", lineSep=RECORD_END.decode())
    )
    output_path = SharedPath(spark, output_dir)
    parts = [name for name in output_path.names() if name.startswith("part-")]
    parts.sort(key=lambda name: int(name.split("-")[1]))
    files = {part: output_path / f"{i:05d}.warc" for i, part in enumerate(parts)}
    run_concurrently(
        spark, lambda part: (output_path / part).rename(files[part]), parts
    )
    return [file.location for file in files.values()]


def read_warc_files(spark: SparkSession, location: str) -> DataFrame:
    """Read plain or gzipped WARC records as ``file``, ``position``, ``head`` and ``payload``.

    A task loads a whole raw file into memory, which Spark limits to 2 GB, and decompresses it as a
    stream. Truncated or malformed files raise an error so that records are never lost silently.
    """

    def parse_files(batches: Batches) -> Iterator[tuple]:
        for batch in batches:
            for path, content in zip(*batch.columns):
                stream = io.BytesIO(content.as_py())
                is_gzip = stream.getvalue().startswith(b"\x1f\x8b")
                records = _parse_records(
                    gzip.open(stream) if is_gzip else stream, path.as_py()
                )
                yield from (
                    (path.as_py(), position, *record)
                    for position, record in enumerate(records)
                )

    files = spark.read.format("binaryFile").load(location).select("path", "content")
    schema = "file string, position bigint, head binary, payload binary"
    return map_batches(files, with_batched_output(parse_files), schema)


def _parse_records(stream: BinaryIO, path: str) -> Iterator[tuple[bytes, bytes]]:
    while header := stream.readline():
        while not header.endswith(RECORD_END) and (line := stream.readline()):
            header += line
        length_match = _CONTENT_LENGTH.search(header)
        block = stream.read(int(length_match[1])) if length_match else b""
        if not (
            header.startswith(b"WARC/")
            and length_match
            and stream.read(4) == RECORD_END
        ):
            raise ValueError(
                f"{path} has a malformed record before byte {stream.tell()}"
            )
        http_header_end = (
            block.find(RECORD_END) if _HTTP_CONTENT_TYPE.search(header) else -1
        )
        payload_start = http_header_end + len(RECORD_END) if http_header_end >= 0 else 0
        yield header + block[:payload_start], block[payload_start:]
