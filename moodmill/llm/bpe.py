"""Encode and decode DataFrame text columns with a byte-level BPE tokenizer."""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from moodmill.llm.frames import map_column
from moodmill.llm.merges import Merges
from moodmill.llm.pretokens import find_word_boundaries
from moodmill.llm.ragged import RaggedArray, lengths_to_offsets, concat_ranges
from moodmill.sources.files import SharedPath

# Each distinct word is encoded once per chunk, so larger chunks reduce repeated work.
_CHUNK_BYTES = 2 << 20

# Bytes that map to themselves in a vocabulary file; the rest are remapped starting at U+0100.
_VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


class Vocabulary:
    """The content of a byte-level ``tokenizer.json``, in arrays."""

    def __init__(self, description: dict):
        _validate_byte_level_bpe(description)
        remapped_bytes = [byte for byte in range(256) if byte not in _VISIBLE_BYTES]
        byte_decoder = dict(enumerate(remapped_bytes, 0x100))

        def to_bytes(token: str) -> bytes:
            return token.translate(byte_decoder).encode("latin-1")

        model = description["model"]
        added = {
            token["content"]: token["id"]
            for token in description.get("added_tokens", [])
        }
        ids = {
            to_bytes(token): idx
            for token, idx in model["vocab"].items()
            if token not in added
        }
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self.merges = Merges(
            ids, [(to_bytes(left), to_bytes(right)) for left, right in pairs]
        )
        self._special = {
            token.encode(): added[token] for token in sorted(added, key=len)[::-1]
        }
        id_to_token = {idx: token for token, idx in (ids | self._special).items()}
        self._spellings = pa.array(
            [id_to_token.get(idx, b"") for idx in range(max(id_to_token) + 2)]
        )

    def encode(self, texts: RaggedArray, match_special: bool = True) -> RaggedArray:
        """Encode UTF-8 texts as token ids."""
        data = texts.values.tobytes()
        starts, ends, special_ids = self._special_spans(data, texts, match_special)
        is_boundary = find_word_boundaries(
            data, np.concatenate([texts.offsets, starts, ends])
        )
        is_boundary[concat_ranges(starts + 1, ends - starts - 1)] = False
        boundaries = np.flatnonzero(is_boundary)

        words = RaggedArray(texts.values, boundaries).to_binary().dictionary_encode()
        word_encodings = self.merges.encode(RaggedArray.of_bytes(words.dictionary))
        encodings = RaggedArray(
            np.append(word_encodings.values, special_ids.astype(np.int32)),
            lengths_to_offsets(
                np.append(word_encodings.lengths, np.ones_like(special_ids))
            ),
        )
        indices = words.indices.to_numpy().astype(np.intp)
        indices[np.searchsorted(boundaries, starts)] = np.arange(
            len(word_encodings), len(encodings)
        )
        tokens = encodings.to_lists().take(indices)
        offsets = tokens.offsets.to_numpy()[np.searchsorted(boundaries, texts.offsets)]
        return RaggedArray(tokens.values.to_numpy(), offsets.astype(np.int64))

    def decode(self, ids: RaggedArray) -> list[str]:
        """Decode lists of token ids. Unknown ids are skipped and invalid UTF-8 becomes U+FFFD."""
        unknown_id = len(self._spellings) - 1
        lookup_ids = np.where(
            (ids.values >= 0) & (ids.values < unknown_id), ids.values, unknown_id
        )
        token_bytes = RaggedArray.of_bytes(
            self._spellings.take(lookup_ids.astype(np.int32))
        )
        texts = RaggedArray(token_bytes.values, token_bytes.offsets[ids.offsets])
        return [str(text, "utf-8", "replace") for text in texts]

    def _special_spans(
        self, data: bytes, texts: RaggedArray, wanted: bool
    ) -> np.ndarray:
        """Return the start offsets, end offsets and ids of special tokens found in the texts."""
        present_tokens = [token for token in self._special if wanted and token in data]
        pattern = re.compile(b"|".join(map(re.escape, present_tokens)))
        spans = [
            (*match.span(), self._special[match[0]])
            for start, end in (zip(texts.starts, texts.ends) if present_tokens else ())
            for match in pattern.finditer(data, start, end)
        ]
        return np.array(spans, np.int64).reshape(-1, 3).T


def _validate_byte_level_bpe(description: dict) -> None:
    model = description["model"]
    pre_tokenizer = description.get("pre_tokenizer") or {}
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or description.get("normalizer")
        or any(map(model.get, unsupported))
        or any(
            token.get(option)
            for token in description.get("added_tokens", [])
            for option in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError(
            "Only byte-level BPE without normalisation or other options is supported"
        )


@dataclass(frozen=True)
class BytePairTokenizer:
    """BPE tokenizer matching the tokenizers library, without truncation, padding or BOS/EOS tokens.

    Null texts and null id lists are treated as empty. Rows are not deduplicated. Each transform
    returns the ``keep`` columns (all by default) plus its output columns, which replace any of the
    same name. Empty input returns no rows. There is no shuffle; only the vocabulary is broadcast.

    With ``match_special``, special tokens in the input map to their ids instead of being encoded
    as ordinary text.
    """

    vocabulary: Broadcast
    match_special: bool

    @classmethod
    def from_file(
        cls, spark: SparkSession, path: str, match_special: bool = True
    ) -> BytePairTokenizer:
        vocabulary = Vocabulary(json.loads(SharedPath(spark, path).read_bytes()))
        return cls(spark.sparkContext.broadcast(vocabulary), match_special)

    def encode(
        self,
        df: DataFrame,
        text_column: str = "text",
        keep: Sequence[str] | None = None,
    ) -> DataFrame:
        """Add a ``token_ids`` array column."""

        def encode_batch(texts: pa.Array) -> list:
            return [self._ids(texts).to_lists()]

        return map_column(
            df, text_column, encode_batch, "token_ids array<int>", keep, _CHUNK_BYTES
        )

    def decode(
        self,
        df: DataFrame,
        ids_column: str = "token_ids",
        keep: Sequence[str] | None = None,
    ) -> DataFrame:
        """Add ``decoded``. Null and unknown ids are skipped and invalid UTF-8 becomes U+FFFD."""

        def decode_batch(ids: pa.Array) -> list:
            return [self.vocabulary.value.decode(RaggedArray.of_lists(ids))]

        return map_column(df, ids_column, decode_batch, "decoded string", keep)

    def round_trip(
        self,
        df: DataFrame,
        text_column: str = "text",
        keep: Sequence[str] | None = None,
    ) -> DataFrame:
        """Encode and decode in one pass, adding ``packed_ids``, ``decoded`` and ``n_tokens``.

        Ids are packed as little-endian uint32, the format that training jobs memory-map.
        """

        def round_trip_batch(texts: pa.Array) -> list:
            ids = self._ids(texts)
            packed = RaggedArray(ids.values.astype("<u4"), ids.offsets).to_binary()
            return [packed, self.vocabulary.value.decode(ids)]

        schema = "packed_ids binary, decoded string"
        result_df = map_column(
            df, text_column, round_trip_batch, schema, keep, _CHUNK_BYTES
        )
        return result_df.withColumn("n_tokens", expr("length(packed_ids) div 4"))

    def _ids(self, texts: pa.Array) -> RaggedArray:
        return self.vocabulary.value.encode(
            RaggedArray.of_bytes(texts), self.match_special
        )
