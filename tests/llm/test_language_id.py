"""Test language identification accuracy on held-out data, and its kernel against a set-based reference."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from nextread.llm import queries
from nextread.llm.columns import is_held_out
from nextread.llm.language_id import (
    LanguageSettings,
    SpectrumKernel,
    extract_distinct_ngrams,
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from tests.llm.corpus import (
    SYLLABLES,
    collect_multiset,
    documents,
    make_edge_case_rows,
    prose,
)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, prose(seed, 1 + seed, language), language)
        for language in SYLLABLES
        for seed in range(60)
    ]
    return fit_language_model(
        documents(spark, rows), LanguageSettings(landmarks=48, stratum_rows=15)
    )


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_corpus, tmp_path
):
    docs = queries.read_table(spark, sample_corpus, "documents")
    masked_lang = F.when(is_held_out(queries.LANGUAGE_FOLDS), "hidden").otherwise(
        F.col("lang")
    )
    docs.withColumn("lang", masked_lang).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = (
        queries.document_languages(spark, tmp_path)
        .join(docs.select("doc_id", "lang"), "doc_id")
        .collect()
    )
    assert len(rows) == docs.count() and all(0 <= row.score <= 1 for row in rows)
    assert np.mean([row.held_out for row in rows]) == pytest.approx(1 / 3, abs=0.05)
    assert np.mean([row.lang == row.lang_pred for row in rows if row.held_out]) > 0.98


def test_kernel_and_folded_weights_match_ngram_overlap():
    def char_ngrams(text):
        return {
            f" {text} "[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(text) + 3 - n)
        }

    landmarks = ["abab", "banana split", "ñandú"]
    texts = ["ban", "abba and ñu", "z"]
    spectrum = SpectrumKernel(
        [extract_distinct_ngrams(pa.array([text]), 3)[1] for text in landmarks], 3
    )
    expected = [
        [
            len(char_ngrams(a) & char_ngrams(b))
            / np.sqrt(len(char_ngrams(a)) * len(char_ngrams(b)))
            for b in landmarks
        ]
        for a in texts
    ]
    np.testing.assert_allclose(spectrum.kernel(pa.array(texts)), expected)
    np.testing.assert_allclose(
        spectrum.landmark_kernel(), spectrum.kernel(pa.array(landmarks))
    )
    coefficients = np.arange(6.0).reshape(3, 2)
    outputs = spectrum.product(pa.array(texts), spectrum.fold(coefficients))
    np.testing.assert_allclose(outputs, expected @ coefficients, rtol=1e-6)


def test_windowed_extraction_preserves_all_ngrams(monkeypatch):
    texts = pa.array([prose(1), "", prose(2)])
    expected = extract_distinct_ngrams(texts, 4)
    monkeypatch.setattr("nextread.llm.language_id.WINDOW_CHARS", 7)
    np.testing.assert_array_equal(extract_distinct_ngrams(texts, 4), expected)


def test_prediction_uses_full_text(spark, model):
    padded_text = "1234 " * 100_000 + prose(1000, 50, "east")
    assert (
        identify_languages(documents(spark, [(1, padded_text)]), model)
        .first()
        .lang_pred
        == "east"
    )


def test_filters_out_unknown_languages(spark, model):
    rows = [
        (1, prose(1000, 3, "south")),
        (2, "漢字だけの文章です"),
        (3, "1234 !"),
        (4, None),
    ]
    assert [
        row.doc_id
        for row in filter_by_language_score(documents(spark, rows), model).collect()
    ] == [1]


def test_fits_and_predicts_on_edge_case_rows(odd_docs):
    predictions_df = identify_languages(odd_docs, fit_language_model(odd_docs)).filter(
        "doc_id IS DISTINCT FROM 13"
    )
    labelled_rows = [row[:3] for row in make_edge_case_rows() if row[0] != 13]
    expected = [
        (doc_id, lang if any(map(str.isalpha, text or "")) else "und")
        for doc_id, text, lang in labelled_rows
    ]
    rows = predictions_df.collect()
    assert sorted((row[:2] for row in rows), key=repr) == sorted(expected, key=repr)
    assert {row.score for row in rows if row.lang_pred == "und"} == {0}


def test_empty_model_predicts_undetermined_and_keeps_texts_with_letters(
    odd_docs, no_docs, model
):
    empty_model = fit_language_model(no_docs)
    assert collect_multiset(
        identify_languages(odd_docs, empty_model).drop("doc_id")
    ) == {("und", 0): len(make_edge_case_rows())}
    assert (
        filter_by_language_score(odd_docs, empty_model).count()
        == len(make_edge_case_rows()) - 5
    )
    assert identify_languages(no_docs, model).collect() == []


def test_conflicting_labels_give_equal_probabilities(spark):
    docs = documents(spark, [(1, "same", "b"), (2, "same", "a")])
    scores = [
        row.score
        for row in identify_languages(docs, fit_language_model(docs)).collect()
    ]
    assert scores == pytest.approx([0.5, 0.5])
    with pytest.raises(ValueError, match="landmarks"):
        fit_language_model(docs, LanguageSettings(landmarks=1))
