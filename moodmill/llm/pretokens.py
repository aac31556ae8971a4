"""Vectorized pre-tokenization of a batch of texts for byte-level BPE.

Word boundaries follow the standard split pattern, which matches a contraction; a run of letters,
numbers or other symbols with an optional leading space; or a run of whitespace, excluding its last
character when a word follows.
"""

from __future__ import annotations

import numpy as np
from tokenizers import Regex
from tokenizers.normalizers import Replace

# Suffixes that form a single pre-token with the preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Maps each character class to a representative character from that class.
_CHAR_CLASSES = {r"\p{L}": "a", r"\p{N}": "0", r"[^\s\p{L}\p{N}]": ".", r"\s": " "}
_WHITE_SPACE = ord(" ")


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Map each code point to the representative character of its class.

    Distinct code points are classified by the tokenizers library to match its Unicode version.
    """
    unique_code_points = np.union1d(np.arange(128), code_points[code_points >= 128])
    characters = "".join(map(chr, unique_code_points))
    for pattern, replacement in _CHAR_CLASSES.items():
        characters = Replace(Regex(pattern), replacement).normalize_str(characters)
    class_lookup = np.zeros(unique_code_points[-1] + 1, np.uint8)
    class_lookup[unique_code_points] = np.frombuffer(characters.encode(), np.uint8)
    return class_lookup.take(code_points)


def find_word_boundaries(data: bytes, forced_boundaries: np.ndarray) -> np.ndarray:
    """Return a word boundary mask over the byte offsets of UTF-8 ``data``, including its end.

    Words never cross ``forced_boundaries``, which must include 0 and ``len(data)``.
    """
    code_points = np.frombuffer((data.decode() + "\0\0").encode("utf-32-le"), "<u4")
    is_first_byte = np.frombuffer(data + b"\0", np.int8) >= -64
    byte_mask = np.zeros(len(data) + 1, bool)
    byte_mask[forced_boundaries] = True
    is_forced = byte_mask[is_first_byte]
    classes = _classify_code_points(code_points[:-1])

    char_mask = is_forced.copy()
    char_mask[1:] |= classes[1:] != classes[:-1]
    precedes_word = (
        (classes[:-1] == _WHITE_SPACE) & (classes[1:] != _WHITE_SPACE) & ~is_forced[1:]
    )
    char_mask[:-1] |= precedes_word
    char_mask[1:] &= ~(precedes_word & (code_points[:-2] == ord(" ")))

    apostrophes = np.flatnonzero(char_mask & (code_points[:-1] == ord("'")))
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[
                (code_points[matches + offset] == ord(letter))
                & ~is_forced[matches + offset]
            ]
        char_mask[matches + 1] = False
        char_mask[matches + 1 + len(suffix)] = True

    byte_mask[is_first_byte] = char_mask
    return byte_mask
