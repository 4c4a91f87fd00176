"""Test benchmark overlap detection against a brute-force search."""

import re
from collections import Counter

import pytest

from nextread.llm import queries
from nextread.llm.decontamination import (
    OverlapSettings,
    drop_contaminated,
    find_overlaps,
)
from tests.comparison import assert_matches_sql
from tests.llm.corpus import (
    collect_multiset,
    documents,
    make_edge_case_rows,
    tokenize_words,
    prose,
    with_conflicting_columns,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BENCHMARK_WORDS = [f"item{i}" for i in range(14)]
BENCHMARK_ITEMS = [
    (9, " ".join(BENCHMARK_WORDS)),
    (9, " ".join(BENCHMARK_WORDS)),
    (10, ", ".join(BENCHMARK_WORDS[2:12]).upper()),
    (11, "Two Words"),
    (12, "Éa"),
    (13, "la " * 12),
    (14, None),
    (15, "?!"),
    (None, "an item without an id"),
    (16, " ".join(prose(14, 120_000).split()[-12:])),
    (17, " ".join(prose(16).split()[5:15])),
]
OVERLAP_CASES = [
    (100, f"Before: {'-'.join(BENCHMARK_WORDS)}, after"),
    (101, " ".join(BENCHMARK_WORDS[:9])),
    (102, " ".join(reversed(BENCHMARK_WORDS))),
    (103, "two words two\nWORDS twowords"),
    (104, "la " * 30),
    (105, "An item without an id"),
    (None, " ".join(BENCHMARK_WORDS[4:])),
]


@pytest.fixture
def benchmark(spark):
    return with_conflicting_columns(
        spark.createDataFrame(BENCHMARK_ITEMS, "item_id long, text string")
    )


def expected_overlap(doc_id, text):
    words = tokenize_words(text, WORD_PATTERN)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_words in (
        (item_id, tokenize_words(item_text, WORD_PATTERN))
        for item_id, item_text in BENCHMARK_ITEMS
    ):
        n = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[start : start + n])
            for start in range(len(item_words) - n + 1)
        } - {()}
        for start in (
            start
            for start in range(len(words))
            if tuple(words[start : start + n]) in ngrams
        ):
            matched_positions.update(range(start, start + n))
            matched_item_ids.add(item_id)
    return (
        doc_id,
        len(words),
        len(matched_positions),
        tuple(sorted(matched_item_ids - {None})),
    )


def test_sample_corpus_matches_reference_sql(spark, sample_corpus):
    overlap_df = queries.benchmark_overlap(spark, sample_corpus)
    assert_matches_sql(overlap_df, queries.BENCHMARK_OVERLAP_SQL, sample_corpus)
    assert not overlap_df.where("contaminated").isEmpty()


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_overlaps_match_brute_force_with_and_without_broadcast(
    spark, odd_docs, benchmark, broadcast_bytes
):
    docs = odd_docs.unionByName(
        documents(spark, OVERLAP_CASES), allowMissingColumns=True
    )
    overlaps = find_overlaps(
        docs, benchmark, OverlapSettings(broadcast_bytes=broadcast_bytes)
    ).collect()
    expected = Counter(
        expected_overlap(*row[:2]) for row in make_edge_case_rows() + OVERLAP_CASES
    )
    assert Counter((*row[:3], tuple(row.item_ids)) for row in overlaps) == expected
    assert [row.spans for row in overlaps if row.doc_id == 103] == [[(0, 2), (2, 4)]]


def test_lower_threshold_tolerates_one_changed_word(spark, benchmark):
    edited_text = " ".join(BENCHMARK_WORDS[:10]).replace("item4", "x")
    rows = [(1, edited_text), (2, edited_text.replace("item8", "x"))]
    overlap_df = find_overlaps(
        documents(spark, rows), benchmark, OverlapSettings(min_percent=60)
    )
    assert dict(overlap_df.select("doc_id", "n_hit").collect()) == {1: 10, 2: 0}


def test_drops_only_contaminated_rows(odd_docs, benchmark):
    clean_rows = Counter(
        {
            row: count
            for row, count in collect_multiset(odd_docs).items()
            if not expected_overlap(*row[:2])[2]
        }
    )
    assert collect_multiset(drop_contaminated(odd_docs, benchmark)) == clean_rows
    assert clean_rows.total() == len(make_edge_case_rows()) - 3


def test_tokenizes_once_per_scan_without_python_udfs_or_text_shuffles(
    odd_docs, benchmark, plans
):
    find_overlaps(odd_docs, benchmark).collect()
    document_plans = [plan for plan in plans if "odd_docs" in plan]
    assert [plan.count("regexp_extract_all") for plan in document_plans] == [1, 1, 1]
    assert not re.search("EvalPython|InArrow|InPandas", "".join(plans))
    assert not re.search(
        r"\) Exchange\nInput .*\b(text|words)#", "".join(document_plans)
    )


def test_handles_empty_corpus_or_benchmark(odd_docs, no_docs, benchmark):
    assert find_overlaps(no_docs, benchmark).collect() == []
    assert collect_multiset(
        find_overlaps(odd_docs, benchmark.limit(0)).select("n_hit")
    ) == {(0,): len(make_edge_case_rows())}
