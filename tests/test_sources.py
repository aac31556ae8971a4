import csv
import random
import re

import pytest
from py4j.protocol import Py4JJavaError

from moodmill.cluster import create_small_df
from moodmill.sources.review_csv import parse_records, read_review_csv
from moodmill.sources.word_vectors import read_vector_text
from tests.odd_tables import EDGE_CASE_TEXTS


def parse_csv_record_strict(record: str) -> list[str] | None:
    """Parse a CSV record character by character, returning None if it is malformed."""
    fields, state = [""], "start"
    for character in record:
        if state == "quoted":
            state = "closed" if character == '"' else state
            fields[-1] += character.strip('"')
        elif character == ",":
            fields.append("")
            state = "start"
        elif character == '"' and state != "plain":
            fields[-1] += '"' * (state == "closed")
            state = "quoted"
        elif character == '"' or state == "closed":
            return None
        else:
            fields[-1] += character
            state = "plain"
    return None if state == "quoted" or len(fields) != 5 else fields


def test_parse_records_matches_strict_reference_parser(spark):
    # Generate random records, most of them intentionally malformed.
    rng = random.Random(1)
    fragments = ['"', '"', '""', ",", "a", " ", "\n", "\\"]
    scores = ["5", '"3.0"', " 1 ", "4\n", "6", ""]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 6))) for _ in range(4000)]
    records = [
        f"r,1,{text},{rng.choice(scores)},t"
        for text in [*texts, '"' + 'long "" ' * 50_000 + '"']
    ]
    for row in parse_records(
        create_small_df(spark, zip(records), "raw_line string")
    ).collect():
        fields = parse_csv_record_strict(row.raw_line)
        if fields is None:
            assert row.status == "malformed", row
        elif not re.fullmatch(r"[1-5](\.0)?", fields[3].strip(" ")):
            assert (row.status, row.content) == ("bad_score", fields[2])
        else:
            status = "ok" if fields[2].strip() else "no_text"
            assert (row.status, row.content, row.score) == (
                status,
                fields[2],
                float(fields[3]),
            )


def write_csv(path, rows, line_end: str = "\n") -> None:
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=line_end).writerows(rows)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_round_trip_preserves_all_characters(spark, tmp_path, line_end):
    texts = [
        *filter(None, EDGE_CASE_TEXTS),
        "#hash",
        '"',
        '""',
        "back\\",
        "nul\x00",
        "stars",
    ]
    for name, chunk in (("a.csv", texts[:5]), ("b.csv", texts[5:])):
        write_csv(
            tmp_path / name,
            [("the.text", "stars"), *((text, 4) for text in chunk)],
            line_end,
        )
    df = read_review_csv(spark, str(tmp_path), "the.text", "stars", id_column=None)
    assert sorted(map(tuple, df.collect())) == [
        (i, text, 4) for i, text in enumerate(texts)
    ]


def test_csv_headers_are_validated_in_every_file(spark, tmp_path):
    write_csv(
        tmp_path / "a.csv",
        [("row_id", "content", "score"), (1, "a longer first file", 5)],
    )
    with pytest.raises(ValueError, match="lacks the columns.*stars"):
        read_review_csv(spark, str(tmp_path), score_column="stars")
    write_csv(tmp_path / "b.csv", [("row_id", "body", "score"), (2, "b", 5)])
    with pytest.raises(
        (ValueError, Py4JJavaError), match="lacks the columns|header does not conform"
    ):
        read_review_csv(spark, str(tmp_path)).collect()


def test_vector_lines_are_numbered_across_files_and_partitions(spark, tmp_path):
    (tmp_path / "a").write_text(
        "900 2\n" + "".join(f"w{i} {i} -1e-1\n" for i in range(1, 100))
    )
    (tmp_path / "b").write_text("".join(f"w{i} {i} 0.5\n" for i in range(100, 901)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", 2000)
    try:
        rows = read_vector_text(spark, str(tmp_path), limit=700).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    actual = sorted((row.line_no, row.word, row.embedding[0]) for row in rows)
    assert actual == [(i, f"w{i}", i) for i in range(1, 701)]
