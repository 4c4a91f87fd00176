"""Tests comparing token counts with per-document encoding by the tokenizers library."""

import os
import sys
from collections import Counter
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from nextread.llm import queries
from nextread.llm.pre_tokens import PreTokenizer
from nextread.llm.token_counts import count_tokens
from tests.llm.corpus import collect_multiset, documents, make_edge_case_rows

TOKENIZER_FILE = Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
TOKENIZER = Tokenizer.from_file(str(TOKENIZER_FILE))
PRE_TOKENIZER = PreTokenizer(TOKENIZER_FILE.read_text(encoding="utf-8"))
SPACES = [" ", "  ", "\n", "\r\n", "\t", "\x1c", "\x85", "\u00a0"]
FRAGMENTS = [
    *SPACES,
    "'s",
    "'re",
    "'LL",
    "'",
    "<|endoftext|>",
    "<|",
    "word",
    "s",
    "42",
    "é",
    "🙂",
]


def encoded_length(text):
    return len(TOKENIZER.encode(text or "", add_special_tokens=False))


def pre_tokenize(texts):
    codes, dictionary, lengths = PRE_TOKENIZER.split(pa.array(texts))
    return [
        list(tokens)
        for tokens in np.split(
            dictionary.to_numpy(zero_copy_only=False)[codes], np.cumsum(lengths)[:-1]
        )
    ]


def test_sample_corpus_counts_match_tokenizer(spark, sample_corpus):
    docs = pq.read_table(f"{sample_corpus}/documents.parquet").to_pylist()
    counts = [
        (doc["doc_id"], len(doc["text"].encode()), encoded_length(doc["text"]))
        for doc in docs
    ]
    assert collect_multiset(queries.token_counts(spark, sample_corpus)) == Counter(
        (*row, row[2] > 512) for row in counts
    )


@pytest.mark.parametrize("broadcast_entries", [1, 1_000, 1_000_000])
def test_edge_case_counts_are_independent_of_broadcast_size(
    spark, odd_docs, broadcast_entries
):
    extra_rows = [
        (50, "a <|endoftext|>\n\n<|endoftext|> it's"),
        (51, "x" * 50_000),
        (52, "".join(FRAGMENTS)),
    ]
    docs = odd_docs.unionByName(documents(spark, extra_rows), allowMissingColumns=True)
    texts = [
        (doc_id, text or "") for doc_id, text, *_ in make_edge_case_rows() + extra_rows
    ]
    expected = Counter(
        (doc_id, len(text.encode()), encoded_length(text)) for doc_id, text in texts
    )
    assert (
        collect_multiset(count_tokens(docs, TOKENIZER_FILE, broadcast_entries))
        == expected
    )


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=12).map(
            "".join
        ),
        min_size=1,
    )
)
def test_pre_token_counts_sum_to_full_text_count(texts):
    assert [sum(map(encoded_length, tokens)) for tokens in pre_tokenize(texts)] == list(
        map(encoded_length, texts)
    )


def test_pre_tokenization_matches_library_across_unicode():
    characters = [
        chr(codepoint)
        for codepoint in range(sys.maxunicode + 1)
        if codepoint < 0x3100 or chr(codepoint).isprintable()
    ]
    texts = [f"a{character}1{character} !{character}" for character in characters]
    texts += map("".join, product(["'", "s", "re", "l", " ", "\n", "!", "1"], repeat=5))
    for text, actual in zip(texts, pre_tokenize(texts), strict=True):
        assert actual == [
            text[start:end]
            for _, (start, end) in TOKENIZER.pre_tokenizer.pre_tokenize_str(text)
        ]


def test_handles_empty_input_and_rejects_unsupported_tokenizer(no_docs):
    assert count_tokens(no_docs, TOKENIZER_FILE).collect() == []
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(no_docs, TOKENIZER_FILE.with_name("word_bpe_49k.json"))
