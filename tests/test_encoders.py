"""Tests for text embedding encoders."""

import math
import re
import sys

import numpy as np
import pytest
from pyspark.sql import functions as F

from nextread.operators.catalog import build_book_texts
from nextread.operators.encoders import HashingEncoder
from nextread.operators.sentence_models import (
    OnnxEncoder,
    SentenceModelEncoder,
    load_sentence_transformer,
)
from nextread.plans import models
from tests.brute_force import hash_text_features
from tests.shop import ID, LISTING, table
from tests.tiny_model import write_tiny_model


def encode(spark, encoder, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return [row[0] for row in df.select(encoder.encode(F.col("text"))).collect()]


def make_word_count_model_loader(window):
    """A loader of a stand-in for a sentence model, made up for the test. It cuts texts at its window."""

    class FakeTokenizer:
        def num_special_tokens_to_add(self):
            return 2

        def __call__(self, texts, **kwargs):
            return {
                "offset_mapping": [
                    [word.span() for word in re.finditer(r"\S+", text)]
                    for text in texts
                ]
            }

    class FakeModel:
        max_seq_length = window + 2
        tokenizer = FakeTokenizer()

        def encode(self, texts, **kwargs):
            return np.array(
                [
                    [text.split()[:window].count(word) for word in ("a", "b")]
                    for text in texts
                ],
                float,
            )

    return lambda name: FakeModel()


@pytest.mark.parametrize("width", [7, 384])
def test_hashing_encoder_matches_reference_implementation(spark, width):
    texts = [
        "",
        "?!",
        "a A a",
        "İstanbul ΟΔΟΣ Straße",
        "Café café ½ Ⅷ x_y 𝒜1",
        "word " * 30_000 + "last",
    ]
    assert encode(spark, HashingEncoder(width), texts) == [
        hash_text_features(text, width) for text in texts
    ]


def test_sentence_encoder_does_not_truncate_long_text(spark):
    encoder = SentenceModelEncoder(
        "counting", 2, make_word_count_model_loader(window=3)
    )
    assert encode(spark, encoder, ["", "a b a", "a a a b"]) == [
        [0, 0],
        [2, 1],
        [3 * 0.75, 1 * 0.25],
    ]


def test_sentence_encoder_rejects_dimension_mismatch(spark):
    with pytest.raises(Exception, match="gives 2 elements per vector, not 5"):
        encode(
            spark,
            SentenceModelEncoder("counting", 5, make_word_count_model_loader(window=3)),
            ["a"],
        )


def test_onnx_encoder_mean_pools_tokens_across_all_windows(spark, tmp_path):
    pytest.importorskip("onnxruntime")
    write_tiny_model(tmp_path, ["<unknown>", "<start>", "a", "b"])
    token_counts = {
        "": [0, 1, 0, 0],
        "a b x": [1, 1, 1, 1],
        "a " * 300 + "b": [0, 101, 300, 1],
        "b": [0, 1, 0, 1],
    }
    vectors = encode(spark, OnnxEncoder(str(tmp_path), width=4, window=4), token_counts)
    np.testing.assert_allclose(
        vectors,
        [np.divide(counts, sum(counts)) for counts in token_counts.values()],
        rtol=1e-6,
    )


def test_missing_model_package_raises_import_error_without_fallback(monkeypatch):
    monkeypatch.setitem(sys.modules, "sentence_transformers", None)
    with pytest.raises(ImportError, match="sentence-transformers"):
        load_sentence_transformer("any")


def test_stored_idf_weights_encode_unseen_books(spark, open_workspace):
    workspace = open_workspace()
    models.fit_and_encode_with_idf(workspace)
    listings = [(1, "", *[None] * 6), (2, "unheardof", *[None] * 6)]
    new_books = spark.createDataFrame(table({"book_id": ID, **LISTING}, listings))
    vectors = dict(models.encode_with_idf(workspace, new_books).collect())
    max_idf = math.log(build_book_texts(workspace.table("dim_books")).count() + 1)
    difference = np.subtract(vectors[2], vectors[1])
    np.testing.assert_allclose(
        difference, np.multiply(hash_text_features("unheardof"), max_idf), atol=1e-6
    )
