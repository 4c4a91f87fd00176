"""Test near-duplicate grouping against a brute-force pairwise comparison."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from nextread.llm import near_duplicates, queries
from nextread.llm.components import connected_components
from nextread.llm.minhash import CirculantMinHash, MinHashSettings, find_component_links
from nextread.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from nextread.runtime import empty_frame
from tests.comparison import assert_matches_sql
from tests.llm.corpus import (
    collect_multiset,
    documents,
    make_edge_case_rows,
    tokenize_words,
    prose,
)


def expected_shingles(text, width):
    words = tokenize_words(text)
    return (
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
        }
        if words
        else set()
    )


def min_label_components(nodes, links):
    labels = {node: node for node in nodes}
    for left_id, right_id in links:
        low, high = sorted((labels[left_id], labels[right_id]))
        labels = {
            node: low if label == high else label for node, label in labels.items()
        }
    return labels


def expected_groups(rows, width=5):
    shingle_sets = [(row[0], expected_shingles(row[1], width)) for row in rows]
    candidates = [
        (doc_id, shingles)
        for doc_id, shingles in shingle_sets
        if doc_id is not None and shingles
    ]
    pairs = combinations(candidates, 2)
    links = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in pairs
        if 5 * len(left & right) >= 4 * len(left | right)
    ]
    labels = min_label_components([doc_id for doc_id, _ in shingle_sets], links)
    return Counter(
        (doc_id, len(shingles), labels[doc_id], doc_id == labels[doc_id])
        for doc_id, shingles in shingle_sets
    )


def make_near_duplicate_texts():
    """Generate a large near-duplicate cluster with outliers, a long chain, exact duplicates and texts sharing a passage."""
    rng = Random(0)
    source_words = prose(1, 150).split()
    chain_words = prose(2, 400).split()
    texts = [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    for i in range(120):
        edit_positions = set(rng.sample(range(150), i % 6))
        texts.append(
            " ".join(
                f"edit{i}" if pos in edit_positions else word
                for pos, word in enumerate(source_words)
            )
        )
    texts += [f"{prose(3, 80)} {prose(100 + i, 6 + i % 30)}" for i in range(90)]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_sample_corpus_matches_reference_sql(spark, sample_corpus):
    groups_df = queries.near_duplicate_groups(spark, sample_corpus)
    assert_matches_sql(groups_df, queries.NEAR_DUPLICATE_GROUPS_SQL, sample_corpus)


@pytest.mark.parametrize("block_shingles", [500_000, 1_500])
def test_groups_match_brute_force_regardless_of_block_size(spark, block_shingles):
    rows = make_near_duplicate_texts()
    groups_df = group_near_duplicates(
        documents(spark, rows), MinHashSettings(block_shingles=block_shingles)
    )
    assert collect_multiset(groups_df) == expected_groups(rows)


def test_variants_similar_only_to_their_source_need_one_comparison_each(
    spark, monkeypatch
):
    def make_variant(doc_id):
        edit_positions = Random(doc_id).sample(range(120), 2) if doc_id != 200 else ()
        return " ".join(
            f"edit{doc_id}" if pos in edit_positions else f"word{pos}"
            for pos in range(120)
        )

    monkeypatch.setattr(
        near_duplicates,
        "_remaining_links",
        lambda *_: empty_frame(spark, "left long, right long"),
    )
    groups_df = group_near_duplicates(
        documents(spark, [(doc_id, make_variant(doc_id)) for doc_id in range(400)])
    )
    assert max(collect_multiset(groups_df.select("component_id")).values()) > 380


def test_jaccard_threshold_is_inclusive_and_short_texts_have_one_shingle(spark):
    words = [f"w{i}" for i in range(104)]
    rows = enumerate(
        [*map(" ".join, (words, words[:84], words[21:])), "A  b", "a\nB", "a b c"], 1
    )
    groups_df = group_near_duplicates(documents(spark, rows)).drop("kept")
    assert sorted(groups_df.collect()) == [
        (1, 100, 1),
        (2, 80, 1),
        (3, 79, 3),
        (4, 1, 4),
        (5, 1, 4),
        (6, 1, 6),
    ]


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    assert collect_multiset(group_near_duplicates(odd_docs)) == expected_groups(
        make_edge_case_rows()
    )
    assert group_near_duplicates(no_docs).collect() == []


def test_repeated_id_links_through_all_its_texts_and_is_deduplicated(spark):
    rows = [
        (1, prose(1), "b"),
        (1, prose(1), "a"),
        (2, prose(2)),
        (3, prose(1)),
        (3, prose(2)),
        (None, prose(1)),
    ]
    deduplicated_df = drop_near_duplicates(documents(spark, rows))
    assert collect_multiset(deduplicated_df.select("doc_id", "lang")) == Counter(
        [(1, "a"), (None, None)]
    )


def test_signature_is_minimum_under_each_circular_shift():
    minhash = CirculantMinHash(MinHashSettings(universe_bits=10))
    members = np.arange(0, 1024, 97)
    expected = [
        np.roll(minhash.shifted, -shift)[minhash.scatter[members]].min()
        for shift in range(160)
    ]
    assert minhash.signature(members).tolist() == expected


def test_signature_agreement_estimates_jaccard_similarity():
    minhash = CirculantMinHash(MinHashSettings())
    rng = np.random.default_rng(0)
    unions = [rng.integers(-(2**63), 2**63, 1000) for _ in range(50)]
    agreement = np.mean(
        [
            minhash.signature(union[:900]) == minhash.signature(union[100:])
            for union in unions
        ]
    )
    assert agreement == pytest.approx(0.8, abs=0.02)


def test_block_of_duplicates_yields_no_redundant_links():
    shingle_sets = pa.array([list(range(20))] * 300)
    assert (
        len(list(find_component_links(np.arange(300), shingle_sets, MinHashSettings())))
        == 299
    )


def test_connected_components_of_shuffled_chain_and_star_graph(spark):
    chain = Random(0).sample(range(40), 40)
    links = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 400)),
        (7, 7),
        (None, 900),
    ]
    labels = dict(
        connected_components(
            spark.createDataFrame(links, "one long, other long")
        ).collect()
    )
    assert labels == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 400), 500], 100
    )
