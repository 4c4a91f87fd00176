"""Batch pre-tokenization for byte-level BPE tokenizers."""

import json
import re
import sys

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from nextread.llm.batches import TokenizedTexts

UNSEEN, LETTER, NUMBER, SYMBOL, SPACE = range(5)
# English contraction suffixes, which byte-level tokenizers keep attached to the apostrophe.
CONTRACTION_PATTERN = re.compile("'(?:s|t|re|ve|m|ll|d)")


def _classify_character(character: str) -> int:
    """Return a character's class by probing ``tokenizers``, since Unicode versions differ on what is a letter."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    examples = {LETTER: "a", NUMBER: "1", SYMBOL: "!"}
    return next(
        (
            char_class
            for char_class, prefix in examples.items()
            if len(pre_tokenizer.pre_tokenize_str(prefix + character)) == 1
        ),
        SPACE,
    )


class PreTokenizer:
    """Vectorised pre-tokenizer that reproduces the ``tokenizers`` library's boundaries for a whole batch.

    A pre-token is a special token, a contraction, or a run of letters, numbers, symbols or whitespace. When
    whitespace precedes other text, its last character is split off and, if it is a space, prefixed to that text.
    """

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        pre_tokenizer_config = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        is_regex_byte_level = pre_tokenizer_config.get(
            "type"
        ) == "ByteLevel" and pre_tokenizer_config.get("use_regex", True)
        has_token_options = any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        )
        if (
            not is_regex_byte_level
            or pre_tokenizer_config["add_prefix_space"]
            or config["normalizer"]
            or has_token_options
        ):
            raise ValueError(
                "only byte-level tokenizers that leave the text unchanged are supported"
            )
        special_tokens = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self._special = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        self._kinds = np.full(sys.maxunicode + 1, UNSEEN, np.uint8)

    def split(self, texts: pa.Array) -> TokenizedTexts:
        """Split each text into pre-tokens."""
        segments_by_text = [self._special.split(text) for text in texts.to_pylist()]
        segment_offsets = np.cumsum(
            [
                0,
                *(
                    len(segment)
                    for segments in segments_by_text
                    for segment in segments
                ),
            ]
        )
        joined_text = "".join(
            segment for segments in segments_by_text for segment in segments
        )
        is_boundary = self._cuts(joined_text, segment_offsets)
        for special_idx in np.flatnonzero(
            [i % 2 for segments in segments_by_text for i in range(len(segments))]
        ):
            is_boundary[
                segment_offsets[special_idx] + 1 : segment_offsets[special_idx + 1]
            ] = False

        # Append a NUL sentinel so that the last pre-token has an end offset.
        boundaries = np.flatnonzero(is_boundary)
        utf8_bytes = f"{joined_text}\0".encode()
        byte_offsets = np.flatnonzero(
            np.frombuffer(utf8_bytes, np.uint8) & 0xC0 != 0x80
        )[boundaries]
        pre_tokens = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(byte_offsets), pa.py_buffer(utf8_bytes)
        )
        encoded = pre_tokens.dictionary_encode()
        text_offsets = segment_offsets[np.cumsum([0, *map(len, segments_by_text)])]
        return TokenizedTexts(
            np.asarray(encoded.indices),
            encoded.dictionary,
            np.diff(np.searchsorted(boundaries, text_offsets)),
        )

    def _cuts(self, joined_text: str, segment_offsets: np.ndarray) -> np.ndarray:
        """Return a mask of pre-token boundaries, including the end of the text. Pre-tokens never span segments."""
        code_points = np.frombuffer(joined_text.encode("utf-32-le"), np.uint32)
        char_classes = self._kinds.take(code_points)
        if not char_classes.all():
            for code_point in np.unique(code_points[char_classes == UNSEEN]):
                self._kinds[code_point] = _classify_character(chr(code_point))
            char_classes = self._kinds.take(code_points)
        is_segment_boundary = np.zeros(len(code_points) + 1, bool)
        is_segment_boundary[segment_offsets] = True
        is_boundary = is_segment_boundary.copy()
        is_boundary[1:-1] |= char_classes[1:] != char_classes[:-1]
        is_last_space = (
            (char_classes[:-1] == SPACE)
            & (char_classes[1:] != SPACE)
            & ~is_segment_boundary[1:-1]
        )
        is_boundary[:-2] |= is_last_space
        is_boundary[1:-1] &= ~(is_last_space & (code_points[:-1] == ord(" ")))
        for start, end in map(re.Match.span, CONTRACTION_PATTERN.finditer(joined_text)):
            if is_boundary[start] and not is_segment_boundary[start + 1 : end].any():
                is_boundary[start + 1], is_boundary[end] = False, True
        return is_boundary
