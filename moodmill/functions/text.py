"""Text trimming, cleaning and tokenisation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    btrim,
    coalesce,
    expr,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
)

# The Unicode White_Space characters and the separators U+001C to U+001F; U+3000 is the highest.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
WHITE_SPACE_CLASS = r"\p{IsWhite_Space}\x1c-\x1f"

_URL = rf"(?:http|www\.)[^{WHITE_SPACE_CLASS}]+"
# The second alternative captures everything after an unclosed '<', and the replacement restores
# it. Otherwise each unclosed '<' would rescan to the end of the text.
_TAG = r"<(?:[^>]++>|([^>]*+)\z)"


def trim_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def extract_words(text: Column | str, min_length: int = 1) -> Column:
    """Lowercase the text, strip URLs and tags, and extract a-z words; null gives an empty array.

    Apostrophes and accented letters act as delimiters, so "don't" gives ``don`` and ``t``.
    """
    without_urls = regexp_replace(lower(coalesce(text, lit(""))), _URL, " ")
    without_tags = regexp_replace(without_urls, _TAG, " $1")
    return regexp_extract_all(without_tags, lit(f"[a-z]{{{max(min_length, 1)},}}"), 0)


def letters_only(text: Column | str) -> Column:
    """Join the output of :func:`extract_words` with single spaces."""
    return array_join(extract_words(text), " ")


def words(text_col: str) -> Column:
    """Split already normalised text into words; empty text gives an empty array."""
    return array_remove(split(text_col, " "), "")


def terms(text_col: str, ngram_sizes: Sequence[int] = (1, 2)) -> Column:
    """Return word n-grams of the given sizes from normalised text, skipping one-letter words."""
    ngram_exprs = [
        (
            f"transform(slice(kept, {n}, size(kept)), (word, i) -> concat_ws(' ', {prefix}, word))"
            if (prefix := ", ".join(f"kept[i + {offset}]" for offset in range(n - 1)))
            else "kept"
        )
        for n in ngram_sizes
    ]
    # The one-element array binds the filtered words to a variable, so they are computed only once.
    return expr(f"""transform(
            array(filter(split({text_col}, ' '), word -> length(word) > 1)),
            kept -> concat({", ".join(ngram_exprs)})
        )[0]""")
