"""Apriori-style mining of frequent token sequences (n-grams), one length per pass.

A sequence can be frequent only if both its context (all but the last token) and its suffix (all but the
first) are frequent. Each pass therefore counts only candidates formed from two such overlapping sequences.

The results grow with the corpus, so they remain DataFrames, and only a bounded-size index per length is
broadcast. The index holds the common sequences: the most frequent ones, which would be hot keys in a join.
Their id is their rank. All others use a negative hash as their id and are resolved by a shuffle join, with a
bitset filtering out most infrequent sequences before the shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextread.llm.batches import TokenizedTexts, split_words
from nextread.llm.hashing import combine_hashes, hash_words
from nextread.llm.shipping import broadcast_model
from nextread.llm.tables import materialize
from nextread.llm.terms import aggregate_term_counts

# End-of-text token. It cannot collide with a word, because words are never empty.
END = ""
# Sentinel id for a sequence known to be infrequent. Rank ids are greater and hash ids are smaller.
ABSENT = -1
CLASSES_PER_DOUBLING = 8
# A bitset has one 64-bit cell per sequence, up to this cap. More sequences only raise the false positive rate.
MAX_CELLS = 1 << 21


@dataclass(frozen=True)
class SequenceIndex:
    """Keys and counts of the common sequences of one length, plus a bitset of the remaining frequent ones."""

    keys: pd.Index
    counts: np.ndarray
    cells: np.ndarray

    def ids(self, keys: np.ndarray) -> np.ndarray:
        """Map each key to its rank if common, to itself if possibly frequent, and to ``ABSENT`` otherwise."""
        ranks = self.keys.get_indexer(keys)
        may_be_frequent = (
            self.cells[(keys >> 6) % len(self.cells)] >> (keys & 63)
        ) & 1 == 1
        return np.where((ranks == ABSENT) & may_be_frequent, keys, ranks)


class FrequentSequences(NamedTuple):
    """The frequent sequences of one length: ``(id, count)``, plus ``(context, suffix)`` for lengths above 1."""

    table: DataFrame
    directory: SequenceIndex
    shared: Broadcast


def tokenize_with_end_marker(texts: pa.Array) -> TokenizedTexts:
    """Split each text into words and append the ``END`` token."""
    codes, distinct, lengths = split_words(texts)
    vocabulary = pa.concat_arrays([distinct.cast(pa.string()), pa.array([END])])
    return TokenizedTexts(
        np.insert(codes, np.cumsum(lengths), len(distinct)), vocabulary, lengths + 1
    )


def mine_frequent_sequences(
    texts: DataFrame,
    vocabulary: DataFrame,
    max_length: int,
    min_count: int,
    broadcast_rows: int,
) -> list[FrequentSequences]:
    """Find the sequences that occur at least ``min_count`` times in ``text``, for each length from 1 to ``max_length``.

    ``vocabulary`` holds ``(term, count)`` for every token. At most ``broadcast_rows`` sequences per length are common.
    """
    levels: list[FrequentSequences] = []
    while len(levels) < max_length:
        counts = (
            _count_candidate_sequences(texts, [level.shared for level in levels])
            if levels
            else _key_token_counts(vocabulary)
        )
        levels.append(
            _assign_sequence_ids(
                materialize(counts.where(F.col("count") >= min_count)), broadcast_rows
            )
        )
    return levels


def lookup_sequence_ids(
    tokens: TokenizedTexts, indexes: Sequence[Broadcast]
) -> list[np.ndarray]:
    """Return one array per length, holding the id of the sequence that ends at each token position."""
    ids_by_length = [
        indexes[0].value.ids(_hashes_to_keys(hash_words(tokens.distinct)))[tokens.codes]
    ]
    for length, index in enumerate(indexes[1:], start=2):
        ends, contexts, suffixes = _find_candidate_extensions(ids_by_length[-1], tokens)
        ids = np.full(len(tokens.codes), ABSENT)
        ids[ends] = index.value.ids(_pair_keys(length, contexts, suffixes))
        ids_by_length.append(ids)
    return ids_by_length


def is_common(id_column: str) -> Column:
    """Return whether the id belongs to a common sequence, i.e. is a rank."""
    return F.col(id_column) > ABSENT


def join_by_sequence_id(
    rows: DataFrame, id_column: str, lookup: DataFrame
) -> DataFrame:
    """Inner join ``rows`` on ``id_column`` to ``lookup``, which has one row per sequence ``id`` of a single length.

    Common sequences are few enough for a broadcast join. The rest are too rare to skew a shuffle join.
    """
    keyed_lookup = lookup.withColumnRenamed("id", id_column)
    has_common_id = is_common(id_column)
    broadcast_joined = rows.where(has_common_id).join(
        F.broadcast(keyed_lookup.where(has_common_id)), id_column
    )
    return broadcast_joined.unionByName(
        rows.where(~has_common_id).join(keyed_lookup.where(~has_common_id), id_column)
    )


def _hashes_to_keys(hashes: np.ndarray) -> np.ndarray:
    return (hashes | np.uint64(1 << 63)).view(np.int64)


def _pair_keys(length: int, contexts: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    seed = np.uint64(length << 32)
    return _hashes_to_keys(
        combine_hashes(
            combine_hashes(seed, contexts.view(np.uint64)), suffixes.view(np.uint64)
        )
    )


def _find_candidate_extensions(
    ids: np.ndarray, tokens: TokenizedTexts
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the end positions, context ids and suffix ids of the candidate sequences that are one token longer."""
    prev_ids = np.roll(ids, 1)
    prev_ids[np.cumsum(tokens.lengths) - tokens.lengths] = ABSENT
    ends = np.flatnonzero((prev_ids != ABSENT) & (ids != ABSENT))
    return ends, prev_ids[ends], ids[ends]


def _key_token_counts(vocabulary: DataFrame) -> DataFrame:
    @F.arrow_udf("long")
    def compute_key(terms: pa.Array) -> pa.Array:
        return pa.array(_hashes_to_keys(hash_words(terms)))

    return vocabulary.select(compute_key("term").alias("key"), "count")


def _count_candidate_sequences(texts: DataFrame, indexes: list[Broadcast]) -> DataFrame:
    """Count the candidate sequences of the next length, returning ``(context, suffix, count, key)``."""
    length = len(indexes) + 1

    def emit_candidates(batch: pa.Array) -> tuple[np.ndarray, ...]:
        tokens = tokenize_with_end_marker(batch)
        _, contexts, suffixes = _find_candidate_extensions(
            lookup_sequence_ids(tokens, indexes)[-1], tokens
        )
        return contexts, suffixes, np.ones_like(contexts)

    @F.arrow_udf("long")
    def compute_key(contexts: pa.Array, suffixes: pa.Array) -> pa.Array:
        return pa.array(_pair_keys(length, np.asarray(contexts), np.asarray(suffixes)))

    return aggregate_term_counts(
        texts, emit_candidates, "context long, suffix long"
    ).withColumn("key", compute_key("context", "suffix"))


def _assign_sequence_ids(counts: DataFrame, broadcast_rows: int) -> FrequentSequences:
    """Replace each ``key`` with an ``id``.

    Sequences are bucketed by log count. Whole buckets are marked common, highest first, up to ``broadcast_rows`` rows.
    """
    count_bucket = F.floor(CLASSES_PER_DOUBLING * F.log2("count"))
    bucket_sizes = dict(counts.groupBy(count_bucket).agg(F.count("*")).collect())
    buckets = sorted(bucket_sizes, reverse=True)
    n_common_buckets = np.searchsorted(
        np.cumsum([bucket_sizes[bucket] for bucket in buckets]), broadcast_rows, "right"
    )
    in_common_bucket = count_bucket.isin(buckets[:n_common_buckets])

    common = counts.where(in_common_bucket).select("key", "count").toArrow()
    ranked = common.sort_by([("count", "descending"), ("key", "ascending")])
    bitset = _build_bitset(
        counts.where(~in_common_bucket),
        sum(bucket_sizes[bucket] for bucket in buckets[n_common_buckets:]),
    )
    index = SequenceIndex(
        pd.Index(ranked["key"].to_numpy()), ranked["count"].to_numpy(), bitset
    )
    index_bc = broadcast_model(counts.sparkSession, index)

    @F.arrow_udf("long")
    def lookup_id(keys: pa.Array) -> pa.Array:
        return pa.array(index_bc.value.ids(np.asarray(keys)))

    return FrequentSequences(
        counts.withColumn("id", lookup_id("key")).drop("key"), index, index_bc
    )


def _build_bitset(rows: DataFrame, n_rows: int) -> np.ndarray:
    """Build a bitset of 64-bit cells with one bit set for each ``key``."""
    cells = np.zeros(min(max(n_rows, 1), MAX_CELLS), np.int64)
    if n_rows:
        cell_idx = F.pmod(F.shiftright("key", 6), F.lit(len(cells)))
        bit_mask = F.call_function(
            "shiftleft", F.lit(1).cast("long"), F.pmod("key", F.lit(64)).cast("int")
        )
        nonzero_cells = (
            rows.groupBy(cell_idx.alias("cell"))
            .agg(F.bit_or(bit_mask).alias("bits"))
            .toArrow()
        )
        cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return cells
