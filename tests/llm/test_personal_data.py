import random
import re
from hashlib import sha256

from moodmill.cluster import create_small_df
from moodmill.llm.jobs import personal_data_spans
from moodmill.llm.mentions import BASE_KINDS, find_base_spans, find_mentions
from moodmill.llm.personal_data import find_personal_data
from tests.helpers import collect_sorted_rows

# All addresses and numbers in this file are synthetic test data.

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+){3}",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def is_valid_match(kind: str, value: str) -> bool:
    digits = [int(char) for char in reversed(value) if char.isdigit()]
    luhn = (
        sum(map(int, "".join(str(digit << i % 2) for i, digit in enumerate(digits))))
        % 10
        == 0
    )
    if kind == "ip":
        return max(map(int, value.split("."))) <= 255
    if kind == "card":
        return 12 <= len(digits) <= 19 and luhn
    return kind == "email" or 9 <= len(digits) <= 15


def find_reference_spans(text: str) -> list[tuple]:
    spans = [
        (*match.span(), kind)
        for kind, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid_match(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[0])


def test_base_spans_match_reference_regexes():
    parts = [*"@@...  --+()_aé😀07", "b.c", "255", "256", "0001", "1.2.", "+1"]
    parts += ["4242", "424242424242"]
    rng, kinds = random.Random(0), set()
    for _ in range(30_000):
        text = "".join(rng.choices(parts, k=rng.randrange(16)))
        assert sorted(find_base_spans(text)) == sorted(find_reference_spans(text)), text
        kinds.update(mention.kind for mention in find_mentions(text))
    assert kinds == {*BASE_KINDS, None}


def test_scans_long_repetitive_text_in_linear_time():
    for text in (
        "a" * 10**6,
        "7" * 10**6,
        "a@" * 10**5,
        "+1" + " " * 10**6,
        "0." * 10**5 + "@x",
    ):
        assert all(mention.kind in (None, "ip") for mention in find_mentions(text))


def test_patterns_discover_identifiers_over_several_iterations(spark, no_broadcasts):
    local_numbers = [f"0171 555 01{i:02}" for i in range(12)]
    texts = [f"Please call me at +49 171 555 9{i:03} today" for i in range(30)]
    texts += [f"so call me at {number}." for number in local_numbers]
    texts += [
        f"old fax line {number} works" for number in [*local_numbers, "(030) 555-7788"]
    ]
    texts += [f"staff badge EMP-10{i:02} ok" for i in range(11)]
    non_pii = [f"the total was {i}00.50 today" for i in range(100, 160)]
    non_pii += [None, "", "call me at home", "Version 2.0. " * 50_000]
    texts += [*non_pii, "naïve 😀 0171 555 0103, a@b.example 10.0.0.1"]
    texts += ["+4242424242424242@x.example"]
    rows = [(i, text, "kept") for i, text in enumerate(texts)]
    rows += [rows[0], (None, "a@b.example", "kept"), (0, "same id", "kept")]
    docs = create_small_df(spark, rows, "doc_id bigint, text string, spans string")
    badges = [(f"EMP-10{i:02}", "badge") for i in range(10)]
    seeds = create_small_df(spark, badges, "value string, kind string")
    findings = find_personal_data(docs, seeds=seeds)

    expected = ["Please call me at [PHONE] today"] * 30 + [
        "so call me at [PHONE]."
    ] * 12
    expected += (
        ["old fax line [PHONE] works"] * 13 + ["staff badge [BADGE] ok"] * 11 + non_pii
    )
    expected += [
        "naïve 😀 [PHONE], [EMAIL] [IP]",
        "[EMAIL]",
        expected[0],
        "[EMAIL]",
        "same id",
    ]
    redacted = [
        (key, text, extra) for (key, _, extra), text in zip(rows, expected, strict=True)
    ]
    assert collect_sorted_rows(findings.redact(docs)) == sorted(redacted, key=repr)
    spans = findings.spans().collect()
    assert len(spans) == len(rows)
    assert dict(spans)[30] == [(14, 27, "phone", True)]
    assert "fax line <>" in {row.pattern for row in findings.patterns.collect()}


def test_finds_base_spans_without_false_positives(spark, medium_dir, documents):
    actual = {
        row[0]: row[1:] for row in personal_data_spans(spark, medium_dir).collect()
    }
    assert len(actual) == len(documents)
    for doc in documents:
        spans = find_reference_spans(doc["text"])
        span_str = ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)
        counts = [sum(span[2] == kind for span in spans) for kind in BASE_KINDS]
        assert actual[doc["doc_id"]] == (
            *counts,
            sha256(span_str.encode()).hexdigest(),
            span_str,
            0,
        )
