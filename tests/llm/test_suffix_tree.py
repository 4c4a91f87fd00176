"""Test the suffix tree against a dict-based reference model and check its held-out likelihood."""

import math
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import product

import pytest

from nextread.llm import queries, sequences
from nextread.llm.suffix_tree import TreeSettings, fit_suffix_tree, score_texts
from tests.llm.corpus import (
    read_values_by_id,
    documents,
    make_edge_case_rows,
    tokenize_words,
)


def tokens_of(text):
    return (*tokenize_words(text), None)


def build_reference_model(texts, settings=TreeSettings()):
    """Fit a reference model and return a function mapping a text to ``(n_tokens, n_known, base_score, score)``."""
    lengths = range(1, settings.max_depth + 2)
    counts = Counter()
    for tokens, length in product(map(tokens_of, texts), lengths):
        counts.update(
            tokens[pos : pos + length] for pos in range(len(tokens) - length + 1)
        )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    denominator = sum(unigram_counts) + 0.5 * (len(unigram_counts) + 1)
    continuations = defaultdict(set)
    for ngram in (
        ngram
        for ngram, count in counts.items()
        if len(ngram) > 1 and count >= settings.min_count
    ):
        continuations[ngram[:-1]].add(ngram[-1])

    @cache
    def residual_mass(context, continuation_context):
        return 1 - sum(
            probability(context, token) for token in continuations[continuation_context]
        )

    def probability(context, token):
        if not context:
            return (counts[token,] + 0.5) / denominator
        backoff_prob = probability(context[1:], token)
        if token in continuations[context]:
            return (counts[*context, token] + settings.smoothing * backoff_prob) / (
                counts[context] + settings.smoothing
            )
        return (
            backoff_prob
            * residual_mass(context, context)
            / residual_mass(context[1:], context)
        )

    def gain_exceeds_penalty(context):
        pairs = [
            (probability(context, token), probability(context[1:], token))
            for token in continuations[context]
        ]
        kl_divergence = sum(
            p * math.log(p / q)
            for p, q in [
                *pairs,
                (residual_mass(context, context), residual_mass(context[1:], context)),
            ]
        )
        return counts[context] * kl_divergence > settings.penalty * math.log(
            denominator
        ) * len(pairs)

    nodes = {
        context[start:]
        for context in list(continuations)
        if gain_exceeds_penalty(context)
        for start in range(len(context))
    } | {()}

    def score(text):
        tokens = tokens_of(text)
        histories = [
            tokens[max(pos - settings.max_depth, 0) : pos] for pos in range(len(tokens))
        ]
        states = [
            next(
                history[start:]
                for start in range(len(history) + 1)
                if history[start:] in nodes
            )
            for history in histories
        ]
        base_score, tree_score = (
            sum(map(math.log10, map(probability, contexts, tokens)))
            for contexts in ([()] * len(tokens), states)
        )
        return (
            len(tokens),
            sum((token,) in counts for token in tokens),
            base_score,
            tree_score,
        )

    return score


def assert_close(actual, expected):
    def sort_key(row):
        return str(row[0]), row[1]

    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert actual_row[:3] == expected_row[:3] and actual_row[3:] == pytest.approx(
            expected_row[3:], rel=1e-9
        )


def test_sample_corpus_model_is_fit_on_training_split_only(spark, sample_shop):
    texts = read_values_by_id(sample_shop, "documents")
    train_texts = [
        text
        for doc_id, text in texts.items()
        if zlib.crc32(str(doc_id).encode()) % 5 != 1
    ]
    scores_df = queries.language_model_scores(spark, sample_shop)
    reference_score = build_reference_model(train_texts)
    expected = [(doc_id, *reference_score(text)) for doc_id, text in texts.items()]
    assert_close(scores_df.drop("held_out", "train_tokens").collect(), expected)
    held_out = scores_df.filter("held_out").collect()
    assert len(held_out) == len(texts) - len(train_texts)
    assert {row.train_tokens for row in held_out} == {
        sum(len(tokens_of(text)) for text in train_texts)
    }
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)


@pytest.mark.parametrize(
    "settings",
    [
        TreeSettings(min_count=3, broadcast_rows=40),
        TreeSettings(1, min_count=1, broadcast_rows=0),
        TreeSettings(0),
    ],
)
def test_edge_case_scores_match_reference_model(odd_docs, settings):
    reference_score = build_reference_model(
        [row[1] for row in make_edge_case_rows()], settings
    )
    scores_df = score_texts(odd_docs, fit_suffix_tree(odd_docs, settings))
    assert_close(
        scores_df.collect(),
        [(row[0], *reference_score(row[1])) for row in make_edge_case_rows()],
    )


def test_saturated_bitset_does_not_change_scores(spark, sample_shop, monkeypatch):
    monkeypatch.setattr(sequences, "MAX_CELLS", 1)
    texts = read_values_by_id(sample_shop, "documents")
    settings = TreeSettings(min_count=3, broadcast_rows=50)
    docs = queries.read_table(spark, sample_shop, "documents")
    reference_score = build_reference_model(texts.values(), settings)
    tree = fit_suffix_tree(docs, settings)
    assert (
        max(len(level.directory.keys) for level in tree.sequences)
        <= 50
        < tree.nodes[0].count()
    )
    assert_close(
        score_texts(docs, tree).collect(),
        [(doc_id, *reference_score(text)) for doc_id, text in texts.items()],
    )


def test_learns_rare_phrase_in_large_corpus(spark):
    filler_df = spark.range(40).selectExpr(
        "id AS doc_id", "repeat('la ', 500000) AS text"
    )
    phrases_df = spark.range(40, 56).selectExpr(
        "id AS doc_id", "'quiet harbour' AS text"
    )
    tree = fit_suffix_tree(filler_df.union(phrases_df), TreeSettings(max_depth=1))
    (row,) = score_texts(phrases_df.limit(1), tree).collect()
    assert tree.train_tokens > 20_000_000 and row.score > row.base_score + 10


def test_prunes_uninformative_contexts(spark):
    texts = ["a x b", "c x d", "e y f", "g y f"] * 200
    tree = fit_suffix_tree(documents(spark, enumerate(texts)), TreeSettings(penalty=1))
    assert [nodes.count() for nodes in tree.nodes] == [9, 2, 0]
    scores_df = score_texts(documents(spark, enumerate(["a x b", "a x d"])), tree)
    scores = dict(scores_df.select("doc_id", "score").collect())
    assert scores[0] > scores[1] + 1


def test_text_probabilities_sum_to_one(spark):
    tree = fit_suffix_tree(
        documents(spark, enumerate(["", "", "", "a", "a b", "b"] * 50))
    )
    all_texts = [
        " ".join(words)
        for length in range(8)
        for words in product(["a", "b", "unseen"], repeat=length)
    ]
    scores = score_texts(documents(spark, enumerate(all_texts)), tree).collect()
    assert sum(10**row.score for row in scores) == pytest.approx(1, abs=1e-6)


def test_empty_tables(odd_docs, no_docs):
    tree = fit_suffix_tree(no_docs)
    assert score_texts(no_docs, tree).collect() == []
    assert {row[2:] for row in score_texts(odd_docs, tree).collect()} == {(0, 0, 0)}
