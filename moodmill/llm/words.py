"""Vectorised tokenisation and hashing of words and shingles over batches of text."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_count, zeroifnull

from moodmill.functions.draws import splitmix64
from moodmill.llm.ragged import (
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
)

# ASCII whitespace characters that separate words.
ASCII_WHITE_SPACE = b" \t\n\x0b\x0c\r"


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return zeroifnull(regexp_count(text, lit(r"[^\x20\x09-\x0D]+"))).cast("long")


def hash_words(
    texts: RaggedArray,
    separators: bytes = ASCII_WHITE_SPACE,
    stem_lengths: Sequence[int] = (),
) -> RaggedArray:
    """Lowercase ASCII letters, split on ``separators`` and return a 64-bit hash of each word.

    Each word's hash is followed by one prefix hash for each byte length in ``stem_lengths``.
    """
    data = texts.values.tobytes().lower()
    in_word = np.frombuffer(
        data.translate(bytes(b not in separators for b in range(256))), bool
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = in_word[1:] != in_word[:-1]
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_idx = np.flatnonzero(in_word[boundaries[:-1]])
    starts = boundaries[word_idx]
    ends = boundaries[word_idx + 1]
    hashes = _hash_spans(data, starts, ends - starts)
    if stem_lengths:
        stem_hashes = [
            _hash_spans(data, starts, np.minimum(ends - starts, size))
            for size in stem_lengths
        ]
        hashes = np.column_stack([hashes, *stem_hashes]).ravel()
    return RaggedArray(
        hashes, np.searchsorted(starts, texts.offsets) * (1 + len(stem_lengths))
    )


def _hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash byte spans in 8-byte chunks. Most words fit in a single chunk."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))

    def hash_chunks(offsets: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        chunks = uint64_view[offsets] << (
            8 * np.maximum(8 - remaining_bytes, 0)
        ).astype(np.uint64)
        return splitmix64(splitmix64(chunks) + remaining_bytes.astype(np.uint64))

    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        n_tail_chunks = (lengths[long_spans] - 1) // 8
        span_idx = np.repeat(long_spans, n_tail_chunks)
        chunk_offsets = 8 * concat_ranges(1, n_tail_chunks)
        tail_hashes = hash_chunks(
            starts[span_idx] + chunk_offsets, lengths[span_idx] - chunk_offsets
        )
        hashes[long_spans] += np.add.reduceat(
            tail_hashes, lengths_to_offsets(n_tail_chunks)[:-1]
        )
    return hashes


def shingle_sets(texts: RaggedArray, width: int) -> RaggedArray:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles.

    A text shorter than ``width`` words yields a single shingle, or none if it has no words.
    """
    words = hash_words(texts)
    ngram_hashes = words.values
    short_text_hashes = np.zeros(len(words), np.uint64)
    for length in range(1, width):
        length_mask = words.lengths == length
        short_text_hashes[length_mask] = ngram_hashes[words.starts[length_mask]]
        ngram_hashes = splitmix64(ngram_hashes[:-1]) + words.values[length:]
    ngram_hashes = ngram_hashes.view(np.int64)
    short_text_hashes = short_text_hashes.view(np.int64)
    sets = []
    for row, (start, end) in enumerate(zip(words.starts.tolist(), words.ends.tolist())):
        if end - start < width:
            sets.append(short_text_hashes[row : row + (end > start)])
        else:
            sorted_hashes = np.sort(ngram_hashes[start : end - width + 1])
            sets.append(sorted_hashes[run_starts(sorted_hashes)])
    return RaggedArray.of_rows(sets, np.int64)
