"""A tiny ONNX model, made up for the tests: each token's state is the one-hot vector of its word."""

from pathlib import Path

import numpy as np

FLOAT, INT64 = 1, 7


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value % 128 + 128]) + _encode_varint(value // 128)
    )


def _encode_message(*fields: tuple[int, int | bytes]) -> bytes:
    """Encode (field number, value) pairs as a Protocol Buffers message."""
    return b"".join(
        (
            _encode_varint(8 * field_number) + _encode_varint(value)
            if isinstance(value, int)
            else _encode_varint(8 * field_number + 2)
            + _encode_varint(len(value))
            + value
        )
        for field_number, value in fields
    )


def _encode_value_info(name: bytes, element_type: int) -> bytes:
    return _encode_message(
        (1, name), (2, _encode_message((1, _encode_message((1, element_type)))))
    )


def write_tiny_model(model_dir: Path, vocab: list[str]) -> None:
    """Write the model and tokenizer. ``vocab[0]`` is the unknown token and ``vocab[1]`` the start-of-sequence token."""
    from tokenizers import Tokenizer, models, pre_tokenizers, processors

    tokenizer = Tokenizer(
        models.WordLevel(
            {token: token_id for token_id, token in enumerate(vocab)}, vocab[0]
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.post_processor = processors.TemplateProcessing(
        single=f"{vocab[1]} $A", special_tokens=[(vocab[1], 1)]
    )
    tokenizer.save(str(model_dir / "tokenizer.json"))

    size = len(vocab)
    one_hot = _encode_message(
        (1, size),
        (1, size),
        (2, FLOAT),
        (8, b"one_hot"),
        (9, np.eye(size, dtype="<f4").tobytes()),
    )
    gather_node = _encode_message(
        (1, b"one_hot"), (1, b"input_ids"), (2, b"states"), (4, b"Gather")
    )
    io_fields = (11, _encode_value_info(b"input_ids", INT64)), (
        12,
        _encode_value_info(b"states", FLOAT),
    )
    graph = _encode_message((1, gather_node), (2, b"tiny"), (5, one_hot), *io_fields)
    (model_dir / "model.onnx").write_bytes(
        _encode_message((1, 8), (7, graph), (8, _encode_message((2, 13))))
    )
