"""Test source mixing against hand-computed targets and check its sampling properties."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from nextread.llm import queries
from nextread.llm.mixing import (
    MixSettings,
    assign_cyclic_weights,
    mix_sources,
    plan_mix,
)
from tests.llm.corpus import (
    collect_multiset,
    documents,
    make_edge_case_rows,
    tokenize_words,
)

WEIGHTS_SCHEMA = "source string, weight double"


def make_sized_documents(spark, sizes_by_source):
    rows = [
        (size, source) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    return documents(
        spark,
        [
            (doc_id, "w " * size, None, source)
            for doc_id, (size, source) in enumerate(rows)
        ],
    )


def test_redistributes_excess_budget_until_no_source_exceeds_its_cap(spark):
    docs = make_sized_documents(
        spark, {"Z": [10], "a": [40, 40], "é": [10] * 41, None: [10] * 50}
    )
    rows = plan_mix(docs, assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS)).collect()
    assert {row.source: row.target for row in rows} == pytest.approx(
        {"Z": 30, "a": 240, "é": 730 / 6, None: 3650 / 6}
    )
    sampled_sizes = Counter()
    for row in rows:
        sampled_sizes[row.source] += row.size * row.copies
    assert sampled_sizes == {"Z": 30, "a": 240, "é": 120, None: 610}


def test_sample_corpus_mix_is_within_tolerance_of_targets(spark, sample_corpus):
    rows_by_source = defaultdict(list)
    for row in queries.source_mix(spark, sample_corpus).collect():
        rows_by_source[row.source].append(row)
        assert (
            row.taken <= 3 * row.size
            and abs(row.copies - row.target / row.source_size) < 1
        )
    assert sum(
        rows[0].target - rows[0].source_size for rows in rows_by_source.values()
    ) == pytest.approx(0, abs=1e-6)
    for rows in rows_by_source.values():
        assert sum(row.size for row in rows) == rows[0].source_size
        assert sum(row.taken for row in rows) == pytest.approx(rows[0].target, rel=0.05)


def test_sample_has_fixed_size_and_unequal_inclusion_probabilities(spark):
    docs = make_sized_documents(spark, {"hot": [4] * 2000 + [16] * 1000})
    weights_df = spark.createDataFrame([("hot", 1.0)], WEIGHTS_SCHEMA)
    baseline, repartitioned, reseeded = (
        collect_multiset(
            plan_mix(df, weights_df, MixSettings(budget=0.5, seed=seed))
            .filter("copies = 1")
            .select("doc_id", "size")
        )
        for df, seed in ((docs, 0), (docs.repartition(5), 0), (docs, 1))
    )
    assert baseline == repartitioned != reseeded
    for sample in (baseline, reseeded):
        assert Counter(size for _, size in sample) == {4: 600, 16: 600}
        assert np.mean(
            [doc_id for doc_id, size in sample if size == 4]
        ) == pytest.approx(1000, abs=80)


def test_edge_case_rows_are_replicated_according_to_plan(odd_docs):
    weights_df = assign_cyclic_weights(odd_docs, queries.SOURCE_WEIGHTS)
    plan_rows = plan_mix(odd_docs, weights_df).collect()
    expected_sizes = Counter(
        (doc_id, source, len(tokenize_words(text)))
        for doc_id, text, _, source in make_edge_case_rows()
    )
    assert Counter(row[:3] for row in plan_rows) == expected_sizes
    assert {row.copies for row in plan_rows if not row.size} == {0}
    mixed_df = mix_sources(odd_docs, weights_df)
    assert mixed_df.columns == odd_docs.columns
    actual = Counter(
        (row.doc_id, row.source, len(tokenize_words(row.text)))
        for row in mixed_df.collect()
    )
    assert actual == Counter(row[:3] for row in plan_rows for _ in range(row.copies))


def test_sources_without_weight_or_words_are_not_sampled(spark, no_docs):
    docs = make_sized_documents(
        spark, {"kept": [5], "unlisted": [5], "zero": [5], "blank": [0]}
    )
    weights_df = spark.createDataFrame(
        [("kept", 1.0), ("zero", 0.0), ("blank", 9.0), ("absent", 1.0)], WEIGHTS_SCHEMA
    )
    plan_df = plan_mix(docs, weights_df).select("source", "target", "copies")
    assert sorted(plan_df.collect()) == [
        ("blank", 0, 0),
        ("kept", 15, 3),
        ("unlisted", 0, 0),
        ("zero", 0, 0),
    ]
    assert plan_mix(no_docs, weights_df).collect() == []
