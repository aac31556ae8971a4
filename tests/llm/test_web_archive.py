import gzip
from hashlib import sha1
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from moodmill.llm import jobs_sql
from moodmill.llm.jobs import archived_pages
from moodmill.llm.warc_records import read_warc_files, write_warc_files
from moodmill.llm.web_archive import WebArchive
from tests.helpers import collect_sorted_rows
from tests.sql_check import assert_same_rows, run_sql

# Synthetic pages and records. Some deliberately resemble fragments of other WARC records.
FAKE_WARC_RECORD = "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nContent-Length: 0\r\n\r\n"
HTML_PAYLOADS = [
    None,
    "",
    FAKE_WARC_RECORD,
    "x" * 999,
    "x" * 999,
    "long " * 400_000,
    *["é" * 500] * 30,
]
THIRD_PARTY_WARC = (
    b"WARC/1.0\r\nwarc-type:  resource\r\nX-Note: \xff\r\n folded\r\ncontent-length: 6\r\n\r\n"
    b"\x00\r\n\r\n\xfe\r\n\r\n"
)


@pytest.fixture
def pages_dir(tmp_path) -> str:
    urls = [
        None,
        "",
        f"http://a.example/{FAKE_WARC_RECORD}",
        *["http://a.example/é b"] * (len(HTML_PAYLOADS) - 3),
    ]
    pages = pa.table(
        {
            "page_id": range(-2, len(HTML_PAYLOADS) - 2),
            "url": urls,
            "html": HTML_PAYLOADS,
            "head": urls,
        }
    )
    pq.write_table(pa.concat_tables([pages, pages[-2:]]), tmp_path / "pages.parquet")
    return str(tmp_path)


def test_archived_pages_match_reference_sql(spark, data_dir):
    expected = run_sql(jobs_sql.ARCHIVED_PAGES, data_dir)
    assert_same_rows(archived_pages(spark, data_dir).toArrow(), expected)


def test_edge_case_pages_round_trip_through_archive_and_warc_files(
    spark, pages_dir, tmp_path, monkeypatch, no_broadcasts
):
    monkeypatch.setattr("moodmill.llm.web_archive._RECORDS_PER_KEY", 4)
    actual = archived_pages(spark, pages_dir, f"{tmp_path}/first").toArrow()
    assert_same_rows(actual, run_sql(jobs_sql.ARCHIVED_PAGES, pages_dir))
    assert actual["record_type"].to_pylist().count("revisit") == 30
    stored_payloads = pq.read_table(tmp_path / "first" / "payloads")[
        "payload"
    ].to_pylist()
    assert sorted(stored_payloads) == sorted(
        {(html or "").encode() for html in HTML_PAYLOADS}
    )

    records = sorted(WebArchive(spark, f"{tmp_path}/first").records().collect())
    assert (
        f"sha1:{sha1(FAKE_WARC_RECORD.encode()).hexdigest()}".encode()
        in records[2].record
    )
    records_by_file = {
        "pages.warc.gz": [row.record for row in records],
        "foreign.warc": [THIRD_PARTY_WARC] * 2,
    }
    (tmp_path / "files").mkdir()
    for name, file_records in records_by_file.items():
        members = (
            map(gzip.compress, file_records) if name.endswith(".gz") else file_records
        )
        (tmp_path / "files" / name).write_bytes(b"".join(members))
    second_archive = WebArchive(spark, f"{tmp_path}/second")
    reimported_df = second_archive.write_records(
        read_warc_files(spark, f"{tmp_path}/files")
    ).records()
    reimported_rows = sorted(
        collect_sorted_rows(reimported_df, "file", "position", "record")
    )
    assert [row[2] for row in reimported_rows] == records_by_file[
        "foreign.warc"
    ] + records_by_file["pages.warc.gz"]


def test_export_preserves_imported_bytes(spark, tmp_path):
    original = b"".join(
        THIRD_PARTY_WARC.replace(b"\xfe", bytes([i % 256])) for i in range(300)
    )
    (tmp_path / "crawl.warc").write_bytes(original)
    imported_df = read_warc_files(spark, f"{tmp_path}/crawl.warc")
    records_df = (
        WebArchive(spark, f"{tmp_path}/archive").write_records(imported_df).records()
    )

    paths = write_warc_files(
        records_df, f"{tmp_path}/export", file_bytes=len(original) // 3
    )
    assert [Path(path).name for path in paths] == [
        "00000.warc",
        "00001.warc",
        "00002.warc",
    ]
    assert b"".join(Path(path).read_bytes() for path in paths) == original
    assert read_warc_files(spark, f"{tmp_path}/export").count() == 300
    with pytest.raises(PySparkException, match="already exists"):
        write_warc_files(records_df, f"{tmp_path}/export")
    (empty_file,) = write_warc_files(
        records_df.filter("position < 0"), f"{tmp_path}/nothing"
    )
    assert Path(empty_file).read_bytes() == b""


def test_corrupt_archive_or_truncated_file_raises(spark, pages_dir, tmp_path):
    pages_df = spark.read.parquet(f"{pages_dir}/pages.parquet")
    WebArchive(spark, f"{tmp_path}/whole").write_pages(pages_df)
    headers, payloads = (
        pq.read_table(tmp_path / "whole" / name) for name in ("heads", "payloads")
    )
    mismatched_payloads = payloads.set_column(2, "payload", payloads["payload"][::-1])
    for error_message, corrupt_payloads in {
        "does not match": mismatched_payloads,
        "No payload": payloads[1:],
    }.items():
        archive_dir = tmp_path / error_message.replace(" ", "-")
        pq.write_to_dataset(headers, archive_dir / "heads")
        pq.write_to_dataset(corrupt_payloads, archive_dir / "payloads")
        with pytest.raises(PySparkException, match=error_message):
            WebArchive(spark, str(archive_dir)).records().collect()

    (tmp_path / "cut.warc").write_bytes(THIRD_PARTY_WARC[:-6])
    with pytest.raises(PySparkException, match="malformed"):
        read_warc_files(spark, f"{tmp_path}/cut.warc").collect()
