"""A minimal test encoder in the real model file format: word embeddings and one self-attention layer."""

import numpy as np
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers, processors

SPECIAL_TOKENS = ("[UNK]", "[CLS]", "[SEP]")

# ONNX TensorProto.DataType values for the two element types used.
_FLOAT, _INT64 = 1, 7


def build_model_files(words: list[str], vectors: np.ndarray) -> dict[str, bytes]:
    """Return the encoder's files keyed by name. Special tokens precede ``words`` and have zero vectors."""
    embeddings = np.vstack([np.zeros((len(SPECIAL_TOKENS), vectors.shape[1])), vectors])
    return {
        "model.onnx": _build_onnx_model(embeddings),
        "tokenizer.json": _build_tokenizer(words).to_str().encode(),
    }


def apply_attention(vectors: np.ndarray) -> np.ndarray:
    """Compute the model's expected output (self-attention plus residual) for one window of word vectors."""
    scores = vectors @ vectors.T / np.sqrt(vectors.shape[1])
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return vectors + exp_scores / exp_scores.sum(axis=1, keepdims=True) @ vectors


def _build_tokenizer(words: list[str]) -> Tokenizer:
    vocab = {word: i for i, word in enumerate([*SPECIAL_TOKENS, *words])}
    tokenizer = Tokenizer(models.WordPiece(vocab, unk_token="[UNK]"))
    tokenizer.normalizer = normalizers.BertNormalizer()
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    tokenizer.post_processor = processors.BertProcessing(("[SEP]", 2), ("[CLS]", 1))
    # Exported tokenizers often enable truncation and padding, which the library must disable.
    tokenizer.enable_truncation(16)
    tokenizer.enable_padding(length=16)
    return tokenizer


def _build_onnx_model(embeddings: np.ndarray) -> bytes:
    """Serialise an ONNX model by hand, using the field numbers from the ONNX protobuf schema."""
    perm_attribute = _encode_message((1, "perm"), (8, 0), (8, 2), (8, 1), (20, 7))
    nodes = [
        _encode_node("Gather", ["table", "input_ids"], "vectors"),
        _encode_node("Transpose", ["vectors"], "keys")
        + _encode_message((5, perm_attribute)),
        _encode_node("MatMul", ["vectors", "keys"], "products"),
        _encode_node("Mul", ["products", "scale"], "scores"),
        _encode_node("Softmax", ["scores"], "attention"),
        _encode_node("MatMul", ["attention", "vectors"], "context"),
        _encode_node("Add", ["vectors", "context"], "last_hidden_state"),
    ]
    graph = _encode_message(
        *[(1, node) for node in nodes],
        (2, "encoder"),
        (5, _encode_tensor("table", embeddings)),
        (5, _encode_tensor("scale", np.array([embeddings.shape[1] ** -0.5]))),
        (11, _encode_value_info("input_ids", _INT64)),
        (11, _encode_value_info("attention_mask", _INT64)),
        (12, _encode_value_info("last_hidden_state", _FLOAT)),
    )
    ir_version, opset = 8, _encode_message((2, 17))
    return _encode_message((1, ir_version), (7, graph), (8, opset))


def _encode_node(op_type: str, inputs: list[str], output: str) -> bytes:
    return _encode_message(*[(1, name) for name in inputs], (2, output), (4, op_type))


def _encode_tensor(name: str, values: np.ndarray) -> bytes:
    shape = [(1, size) for size in values.shape]
    return _encode_message(
        *shape, (2, _FLOAT), (8, name), (9, values.astype("<f4").tobytes())
    )


def _encode_value_info(name: str, element_type: int) -> bytes:
    return _encode_message(
        (1, name), (2, _encode_message((1, _encode_message((1, element_type)))))
    )


def _encode_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    parts = []
    for field_number, value in fields:
        if isinstance(value, int):
            parts += [_encode_varint(field_number << 3), _encode_varint(value)]
        else:
            payload = value.encode() if isinstance(value, str) else value
            parts += [
                _encode_varint(field_number << 3 | 2),
                _encode_varint(len(payload)),
                payload,
            ]
    return b"".join(parts)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
