"""Detect identifiers in a text: known-format matches, and candidates with their context patterns."""

from __future__ import annotations

import re
import string
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")

# Patterns for the base kinds. An email is a domain match plus the preceding local-part characters.
_EMAIL_LOCAL_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Prefilter: every IP address and card number lies within a match of this pattern.
_NUMERIC = re.compile(r"[0-9][0-9 .-]{6,}+")

# A candidate is a word containing a digit or "@", plus any digit groups that follow it.
_CANDIDATE_START = _EMAIL_LOCAL_CHARS + "/#("
_CANDIDATE_REST = re.compile(
    r"[0-9@][\w@.%+/#()-]*+(?:(?<=[0-9)]) \(?[0-9][0-9()/-]*+)*+"
)
_MIN_CANDIDATE_LENGTH = 6

_CONTEXT_TOKEN = re.compile(r"\w+|[^\w\s]")
_CONTEXT_WINDOW_CHARS = 64
_DIGITS_TO_ZERO = str.maketrans("123456789", "0" * 9)


class Mention(NamedTuple):
    """A span in code points; ``kind`` is None for a candidate that has no known format."""

    start: int
    end: int
    kind: str | None
    value: str
    patterns: list[str]


def find_mentions(text: str) -> list[Mention]:
    """Return all base spans and the candidates that do not overlap them, in linear time."""
    base_spans = sorted(find_base_spans(text))
    starts = [start for start, _, _ in base_spans]
    max_ends = [0, *accumulate((end for _, end, _ in base_spans), max)]
    candidates = [
        (start, end, None)
        for start, end in _find_candidate_spans(text)
        if max_ends[bisect_left(starts, end)] <= start
    ]
    return [
        Mention(
            start,
            end,
            kind,
            text[start:end],
            _extract_context_patterns(text, start, end),
        )
        for start, end, kind in base_spans + candidates
    ]


def find_base_spans(text: str) -> Iterator[tuple[int, int, str]]:
    """Yield each kind's leftmost non-overlapping matches, skipping those that fail validation."""
    for start, match in _extend_matches_left(
        _DOMAIN, text, _EMAIL_LOCAL_CHARS, required=True
    ):
        yield start, match.end(), "email"
    for numeric_run in _NUMERIC.finditer(text):
        for match in _IP.finditer(text, *numeric_run.span()):
            if all(
                int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match[0].split(".")
            ):
                yield *match.span(), "ip"
        for match in _CARD.finditer(text, *numeric_run.span()):
            if 12 <= len(digits := _extract_digits(match[0])) <= 19 and _passes_luhn(
                digits
            ):
                yield *match.span(), "card"
    for match in _PHONE.finditer(text):
        if 9 <= len(_extract_digits(match[0])) <= 15:
            yield *match.span(), "phone"


def _extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char.isdigit()]


def _passes_luhn(digits: list[int]) -> bool:
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def _extend_matches_left(
    anchor: re.Pattern, text: str, prefix_chars: str, required: bool
) -> Iterator[tuple[int, re.Match]]:
    """Yield ``(start, match)`` per ``anchor`` match, extending ``start`` left over ``prefix_chars``.

    Searching for the rare anchor is much cheaper than trying the full pattern at every word.
    """
    min_start = 0
    for match in anchor.finditer(text):
        start = min_start + len(text[min_start : match.start()].rstrip(prefix_chars))
        if required and start == match.start():
            min_start = start + 1
        else:
            min_start = match.end()
            yield start, match


def _find_candidate_spans(text: str) -> Iterator[tuple[int, int]]:
    for start, match in _extend_matches_left(
        _CANDIDATE_REST, text, _CANDIDATE_START, required=False
    ):
        word = text[start : match.end()].rstrip("._%+/#()-")
        end = start + len(word)
        word = word.lstrip("._%/-" if ")" in word else "._%/-(")
        if len(word) >= _MIN_CANDIDATE_LENGTH:
            yield end - len(word), end


def _extract_context_patterns(text: str, start: int, end: int) -> list[str]:
    """Return the span's contexts: one or two tokens before, one on each side, and two after."""
    before, after = (
        _CONTEXT_TOKEN.findall(context.lower().translate(_DIGITS_TO_ZERO))
        for context in (
            text[max(0, start - _CONTEXT_WINDOW_CHARS) : start],
            text[end : end + _CONTEXT_WINDOW_CHARS],
        )
    )
    windows = (
        [before[-1:], []],
        [before[-2:], []],
        [before[-1:], after[:1]],
        [[], after[:2]],
    )
    patterns = [
        " ".join([*left, "<>", *right])
        for left, right in windows
        if any(token[0].isalpha() for token in left + right)
    ]
    return sorted(set(patterns))
