"""Text scoring with a word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996).

The root is the smoothed unigram distribution. Every other node is a context of preceding words whose
next-token distribution differs from that of its suffix (the same context without its first word). A token is
scored using the longest suffix of its history that is a node. The tree grows with the corpus, so it is stored
as DataFrames.

A lift is the log10 ratio of a token's probability at a node to its probability at the node's suffix, so a
token's score is its root score plus the lifts on the path to its node. Each lift is keyed by the sequence
whose occurrence adds it to the score.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextread.llm.batches import TokenizedTexts, split_batches_by_size
from nextread.llm.columns import text_or_empty
from nextread.llm.sequences import (
    ABSENT,
    FrequentSequences,
    mine_frequent_sequences,
    lookup_sequence_ids,
    is_common,
    join_by_sequence_id,
    tokenize_with_end_marker,
)
from nextread.llm.shipping import broadcast_model
from nextread.llm.tables import BROADCAST_ROWS, materialize
from nextread.llm.terms import (
    add_rare_terms,
    frequency_list_type,
    rare_term_frequencies,
    term_frequencies,
    aggregate_term_counts,
)

# Additive smoothing for every unigram count, including that of the unknown token.
PSEUDO_COUNT = 0.5
PARTIAL_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, known double, lift double, "
    f"rare_words {frequency_list_type('string')}, rare_sequences {frequency_list_type('long')}"
)


@dataclass(frozen=True)
class TreeSettings:
    """Parameters for fitting a suffix tree.

    A context has up to ``max_depth`` words. A continuation that follows it at least ``min_count`` times,
    regardless of corpus size, is smoothed towards the suffix's distribution with ``smoothing`` pseudo-counts.
    Other continuations back off to that distribution and share the remaining probability mass in proportion
    to it, which preserves their relative probabilities.

    A context passes the divergence test if its count times its Kullback-Leibler divergence from the suffix
    exceeds ``penalty`` times the log of the corpus size times the number of frequent continuations; 0.5
    corresponds to the Bayesian information criterion.

    Up to ``broadcast_rows`` of the most frequent sequences of each length are broadcast, and the rest use a
    shuffle join. This setting does not affect scores.
    """

    max_depth: int = 3
    min_count: int = 16
    smoothing: float = 8.0
    penalty: float = 0.1
    broadcast_rows: int = BROADCAST_ROWS

    def __post_init__(self) -> None:
        if (
            min(self.max_depth, self.broadcast_rows) < 0
            or self.min_count < 1
            or self.smoothing <= 0
        ):
            raise ValueError(
                "max_depth and broadcast_rows must be 0 or more, and min_count and smoothing positive"
            )


@dataclass(frozen=True)
class SuffixTree:
    """A fitted probabilistic suffix tree.

    ``vocabulary`` holds ``(term, count)`` for every training token, ``nodes`` holds the ``id`` of the retained
    contexts at each depth from 1, and ``lifts`` holds each sequence's score contribution, keyed by ``(length, id)``.
    """

    vocabulary: DataFrame
    train_tokens: int
    denominator: float
    sequences: list[FrequentSequences]
    nodes: list[DataFrame]
    lifts: DataFrame


def fit_suffix_tree(
    docs: DataFrame, settings: TreeSettings = TreeSettings()
) -> SuffixTree:
    """Fit a suffix tree on all tokens in ``docs``, with one pass per sequence length. Rows are not deduplicated."""
    texts = docs.select(text_or_empty().alias("text"))
    vocabulary = materialize(
        aggregate_term_counts(
            texts, lambda batch: tokenize_with_end_marker(batch).tally()
        )
    )
    total_tokens, vocab_size = vocabulary.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
    ).first()
    denominator = total_tokens + PSEUDO_COUNT * (vocab_size + 1)
    max_length = settings.max_depth + 1
    sequences = mine_frequent_sequences(
        texts, vocabulary, max_length, settings.min_count, settings.broadcast_rows
    )

    smoothed = [
        materialize(
            sequences[0].table.withColumn(
                "probability", (F.col("count") + PSEUDO_COUNT) / denominator
            )
        )
    ]
    for level in sequences[1:]:
        smoothed.append(
            materialize(
                _add_smoothed_probabilities(
                    level.table, smoothed[-1], settings.smoothing
                )
            )
        )
    nodes = _nodes(smoothed, denominator, settings)
    return SuffixTree(
        vocabulary,
        total_tokens,
        denominator,
        sequences,
        nodes,
        materialize(_compute_lifts(smoothed, nodes)),
    )


def score_texts(docs: DataFrame, tree: SuffixTree) -> DataFrame:
    """Score each row, returning ``(doc_id, n_tokens, n_known, base_score, score)``.

    The full text is split on ASCII whitespace, A to Z are lowercased, and an end token is appended.
    ``score`` is the log10 probability of the tokens under the tree, ``base_score`` uses only the root
    distribution, and ``n_known`` counts the tokens seen in training. Null or empty text has only the end
    token. Rows are scored independently, even with null or duplicate ids. A tree fitted on no rows scores
    every text as 0, and empty input returns no rows.
    """
    indexes = [level.shared for level in tree.sequences]
    common_counts = tree.sequences[0].directory.counts
    weights_bc = broadcast_model(
        docs.sparkSession,
        (np.log10(common_counts / PSEUDO_COUNT + 1), _collect_common_lifts(tree)),
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            tokens = tokenize_with_end_marker(batch["text"])
            partial_scores = _compute_partial_scores(
                tokens, lookup_sequence_ids(tokens, indexes), *weights_bc.value
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], **partial_scores})

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    rare_vocab = (
        tree.vocabulary.filter(F.col("count") < int(common_counts.min()))
        if len(common_counts)
        else tree.vocabulary
    )
    unigram_weight = F.log10(F.col("count") / PSEUDO_COUNT + 1)
    lookups = {
        "rare_words": rare_vocab.select(
            "term", F.lit(1).alias("n_known"), unigram_weight.alias("known")
        ),
        "rare_sequences": tree.lifts.filter(~is_common("id")).select(
            F.col("id").alias("term"), "lift"
        ),
    }
    base_score = F.col("known") + F.col("n_tokens") * math.log10(
        PSEUDO_COUNT / tree.denominator
    )
    score_cols = base_score.alias("base_score"), (base_score + F.col("lift")).alias(
        "score"
    )
    totals = add_rare_terms(
        texts.mapInArrow(score_partition, PARTIAL_SCORES_SCHEMA), lookups
    )
    return totals.select("doc_id", "n_tokens", "n_known", *score_cols)


def _add_smoothed_probabilities(
    sequences: DataFrame, lower_order: DataFrame, smoothing: float
) -> DataFrame:
    """Add the last token's ``probability``, its backoff probability (``inherited``) and the context count (``seen``)."""
    with_context = join_by_sequence_id(
        sequences, "context", lower_order.select("id", F.col("count").alias("seen"))
    )
    with_backoff = join_by_sequence_id(
        with_context,
        "suffix",
        lower_order.select("id", F.col("probability").alias("inherited")),
    )
    probability = (F.col("count") + smoothing * F.col("inherited")) / (
        F.col("seen") + smoothing
    )
    return with_backoff.withColumn("probability", probability)


def _evaluate_contexts(
    continuations: DataFrame, denominator: float, settings: TreeSettings
) -> DataFrame:
    """Run the divergence test on each context, returning ``(id, other_lift, passed)``.

    ``other_lift`` is the log10 backoff weight, which applies to every token except the frequent continuations.
    It is derived from counts because the remaining mass is lost to rounding when a probability is close to 1.
    """
    context_count = F.max("seen")
    backoff_mass = 1 - F.sum("inherited")
    other_count = context_count - F.sum("count")
    scaled_other_count = F.when(other_count > 0, other_count / backoff_mass).otherwise(
        0
    )
    backoff_weight = (scaled_other_count + settings.smoothing) / (
        context_count + settings.smoothing
    )
    frequent_divergence = F.sum(
        F.col("probability") * F.log10(F.col("probability") / F.col("inherited"))
    )
    divergence = frequent_divergence + backoff_mass * backoff_weight * F.log10(
        backoff_weight
    )
    passed = context_count * divergence > settings.penalty * math.log10(
        denominator
    ) * F.count("*")
    contexts = continuations.groupBy(F.col("context").alias("id"))
    return contexts.agg(
        F.log10(backoff_weight).alias("other_lift"), passed.alias("passed")
    )


def _nodes(
    smoothed: list[DataFrame], denominator: float, settings: TreeSettings
) -> list[DataFrame]:
    """Return ``(id, other_lift)`` per depth for contexts that pass the divergence test or are a deeper node's suffix."""
    nodes: list[DataFrame] = []
    for continuations in reversed(smoothed[1:]):
        contexts = _evaluate_contexts(continuations, denominator, settings)
        if nodes:
            children = continuations.join(nodes[0], "id", "left_semi")
            parent_ids = children.select(
                F.col("suffix").alias("id"), F.lit(True).alias("needed")
            ).distinct()
            contexts = contexts.join(parent_ids, "id", "left").withColumn(
                "passed", F.coalesce("needed", "passed")
            )
        nodes.insert(
            0, materialize(contexts.filter("passed").select("id", "other_lift"))
        )
    return nodes


def _compute_lifts(smoothed: list[DataFrame], nodes: list[DataFrame]) -> DataFrame:
    """Compute the total lift of each sequence, keyed by ``(length, id)``.

    A node's context contributes ``other_lift``, and each frequent continuation its own lift minus ``other_lift``.
    """
    parts = [
        smoothed[0]
        .limit(0)
        .select(F.lit(1).alias("length"), "id", F.lit(0.0).alias("lift"))
    ]
    lift_delta = F.log10(F.col("probability") / F.col("inherited")) - F.col(
        "other_lift"
    )
    for depth, contexts in enumerate(nodes, start=1):
        parts.append(contexts.select(F.lit(depth), "id", "other_lift"))
        parts.append(
            join_by_sequence_id(smoothed[depth], "context", contexts).select(
                F.lit(depth + 1), "id", lift_delta
            )
        )
    return (
        reduce(DataFrame.union, parts)
        .groupBy("length", "id")
        .agg(F.sum("lift").alias("lift"))
    )


def _collect_common_lifts(tree: SuffixTree) -> np.ndarray:
    """Collect the lifts of the common sequences into a matrix with one row per length and one column per rank."""
    lifts = np.zeros(
        (
            len(tree.sequences),
            max(len(level.directory.keys) for level in tree.sequences),
        )
    )
    common = tree.lifts.filter(is_common("id")).toArrow()
    lifts[common["length"].to_numpy() - 1, common["id"].to_numpy()] = common[
        "lift"
    ].to_numpy()
    return lifts


def _compute_partial_scores(
    tokens: TokenizedTexts,
    ids_by_length: list[np.ndarray],
    unigram_weights: np.ndarray,
    lifts: np.ndarray,
) -> dict[str, np.ndarray | pa.Array]:
    """Return each text's partial sums over common sequences, plus the rare words and sequences still to be joined."""
    rows, n_texts = tokens.rows, len(tokens.lengths)

    def sum_common_weights(ids: np.ndarray, weights: np.ndarray) -> np.ndarray:
        common_positions = np.flatnonzero(ids > ABSENT)
        return np.bincount(
            rows[common_positions], weights[ids[common_positions]], n_texts
        ).astype(float)

    is_common_word = ids_by_length[0] > ABSENT
    rare_positions = [np.flatnonzero(ids < ABSENT) for ids in ids_by_length]
    rare_ids, codes = np.unique(
        np.concatenate([ids[ends] for ids, ends in zip(ids_by_length, rare_positions)]),
        return_inverse=True,
    )
    return {
        "n_tokens": tokens.lengths,
        "n_known": np.bincount(rows[is_common_word], minlength=n_texts),
        "known": sum_common_weights(ids_by_length[0], unigram_weights),
        "lift": sum(map(sum_common_weights, ids_by_length, lifts)),
        "rare_words": rare_term_frequencies(tokens, ~is_common_word),
        "rare_sequences": term_frequencies(
            rows[np.concatenate(rare_positions)], codes, pa.array(rare_ids), n_texts
        ),
    }
