import shutil

import numpy as np
import pytest
from moodmill.plans.features import contextual_document_vectors
from moodmill.sources.tables import read_table
from tests.tiny_transformer import apply_attention, build_model_files

WORDS = ["good", "bad", "not", "app", "crash", "##es"]
VECTORS = np.random.default_rng(0).normal(size=(len(WORDS), 8))

# Synthetic texts and their expected tokens; "?" represents an out-of-vocabulary token.
TOKENS_BY_TEXT = {
    None: [],
    "": [],
    " \t\n": [],
    "good": ["good"],
    "NOT good": ["not", "good"],
    "app crashes 😡": ["app", "crash", "##es", "?"],
    "good app " * 700 + "bad": ["good", "app"] * 700 + ["bad"],
}


@pytest.fixture(scope="module")
def model_dir(tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("transformer")
    for name, content in build_model_files(WORDS, VECTORS).items():
        (output_dir / name).write_bytes(content)
    return str(output_dir)


def compute_mean_embedding(tokens: list[str], window_size: int) -> np.ndarray:
    total, embeddings = np.zeros(8), dict(zip(WORDS, VECTORS))
    for start in range(0, len(tokens), window_size - 2):
        window_tokens = ["[CLS]", *tokens[start : start + window_size - 2], "[SEP]"]
        total += apply_attention(
            np.array([embeddings.get(token, 0 * total) for token in window_tokens])
        )[1:-1].sum(0)
    return total / max(len(tokens), 1)


def test_missing_model_fails_fast(spark, odd_dir, tmp_path):
    with pytest.raises(FileNotFoundError, match="model.onnx"):
        contextual_document_vectors(spark, odd_dir, str(tmp_path))
