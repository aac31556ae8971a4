import json
import os
import random
import string
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from moodmill.cluster import create_small_df
from moodmill.llm.bpe import Vocabulary
from moodmill.llm.jobs import TOKENIZER_FILE, standard_tokenizer, token_digests
from moodmill.llm.ragged import RaggedArray

FRAGMENTS = [*"'stdmlSaé1٣!=😀中\0 \n\t\xa0\u3000\x1c\x85", "re", "ve", "  "]
FRAGMENTS += ["<|endoftext|>", "<|"]


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


@pytest.fixture(scope="module")
def vocabulary(library) -> Vocabulary:
    return Vocabulary(json.loads(library.to_str()))


def to_lists(ids: RaggedArray) -> list[list[int]]:
    return [row.tolist() for row in ids]


def make_edge_case_texts() -> list[str]:
    rng = random.Random(0)
    mixed = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(14))) for _ in range(5000)]
    scripts = [
        f"a{chr(code)}1{chr(code)} "
        for code in range(0, 0x20000, 7)
        if code >> 11 != 27
    ]
    runs = [char * length for char in "a0= " for length in (*range(1, 70), 20_001)]
    return [
        *mixed,
        *scripts,
        *runs,
        "".join(rng.choices(string.ascii_letters, k=30_000)),
    ]


@pytest.mark.parametrize("match_special", [True, False])
def test_edge_case_encoding_matches_reference(
    library, vocabulary, monkeypatch, match_special
):
    monkeypatch.setattr(library, "encode_special_tokens", not match_special)
    texts = make_edge_case_texts()
    ids = vocabulary.encode(RaggedArray.of_bytes(pa.array(texts)), match_special)
    assert to_lists(ids) == [
        encoding.ids for encoding in library.encode_batch(texts, False, False)
    ]
    assert vocabulary.decode(ids) == texts


def test_compatibility_check_identifies_correct_proposals(
    library, vocabulary, documents
):
    unique_words = {word for doc in documents[:50] for word in doc["text"].split()}
    words = sorted(filter(str.isalpha, unique_words))
    proposals = vocabulary.merges.propose(RaggedArray.of_bytes(pa.array(words)))
    accepted = [
        vocabulary.merges.compatible(ids[:-1], ids[1:]).all() for ids in proposals
    ]
    correct = [
        ids == library.encode(word).ids for ids, word in zip(to_lists(proposals), words)
    ]
    assert accepted == correct and any(correct) and not all(correct)


def test_encodes_and_decodes_dataframes(spark, library):
    texts = [
        None,
        "",
        "same",
        "same",
        "<|endoftext|> naïve 😀",
        "many words " * 200_000,
    ]
    docs = create_small_df(
        spark, [(text, "old") for text in texts], "text string, TOKEN_IDS string"
    )
    tokenizer = standard_tokenizer(spark)
    result = tokenizer.decode(tokenizer.encode(docs))
    assert result.columns == ["text", "token_ids", "decoded"]
    assert result.collect() == [
        (text, library.encode(text or "").ids, text or "") for text in texts
    ]

    rng = random.Random(1)
    invalid = [rng.choices([*range(90, 256), 50256, 60000], k=8) for _ in range(300)]
    df = create_small_df(
        spark, [[ids] for ids in [*invalid, None, [None, 64, -1]]], "ids array<int>"
    )
    actual = [row.decoded for row in tokenizer.decode(df, "ids").collect()]
    assert actual == [
        *library.decode_batch(invalid, skip_special_tokens=False),
        "",
        "a",
    ]


def test_token_digests_match_reference(spark, medium_dir, documents, library):
    actual = {row[0]: row[1:] for row in token_digests(spark, medium_dir).collect()}
    assert len(actual) == len(documents)
    for doc in documents:
        ids = library.encode(doc["text"], add_special_tokens=False).ids
        contents = np.array(ids, "<u4").tobytes(), library.decode(ids, False).encode()
        assert actual[doc["doc_id"]] == (
            len(ids),
            *(sha256(data).hexdigest() for data in contents),
        )


def test_rejects_non_byte_level_tokenizer():
    tokenizer_path = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary(json.loads(tokenizer_path.read_bytes()))
