"""Corpus-wide term counts and per-document sums of vocabulary values.

A vocabulary grows with the corpus, and its most frequent terms are hot keys. To avoid skew, those few terms
use a broadcast lookup, and only the rare terms go through a shuffle join.
"""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nextread.kernels.matrices import rebatch, to_list_array
from nextread.llm.batches import TokenizedTexts, split_batches_by_size
from nextread.llm.tables import materialize

# Number of buffered rows at which a task pre-aggregates and flushes its partial counts.
MAX_BUFFERED_TERMS = 2_000_000


def frequency_list_type(term_type: str) -> str:
    """Return the DDL type of a term frequency list, which holds a document's terms and their occurrence counts."""
    return f"array<struct<term: {term_type}, occurrences: int>>"


def aggregate_term_counts(
    texts: DataFrame,
    count_fn: Callable[[pa.Array], tuple],
    key_schema: str = "term string",
) -> DataFrame:
    """Count terms across the corpus, returning the columns in ``key_schema`` and their total ``count``.

    ``count_fn`` maps a batch of texts to one array per key column, followed by an array of partial counts.
    """
    keys = StructType.fromDDL(key_schema).names

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_counts = (
            pa.record_batch(list(count_fn(batch["text"])), [*keys, "count"])
            for batch in split_batches_by_size(batches)
        )
        for table in rebatch(MAX_BUFFERED_TERMS, batch_counts):
            sums = table.group_by(keys, use_threads=False).aggregate([("count", "sum")])
            yield from sums.rename_columns({"count_sum": "count"}).to_batches()

    partial_counts = texts.select("text").mapInArrow(
        count_partition, f"{key_schema}, count long"
    )
    return partial_counts.groupBy(*keys).agg(F.sum("count").alias("count"))


def term_frequencies(
    row_indices: np.ndarray, codes: np.ndarray, terms: pa.Array, n_texts: int
) -> pa.ListArray:
    """Build a term frequency list per text from each occurrence's row index and its index into ``terms``."""
    pairs, occurrences = np.unique(row_indices * len(terms) + codes, return_counts=True)
    text_indices, term_indices = np.divmod(pairs, len(terms))
    entries = pa.StructArray.from_arrays(
        [terms.take(term_indices), occurrences.astype(np.int32)],
        ["term", "occurrences"],
    )
    return to_list_array(entries, np.bincount(text_indices, minlength=n_texts))


def rare_term_frequencies(tokens: TokenizedTexts, is_rare: np.ndarray) -> pa.ListArray:
    """Build a term frequency list per text from the tokens selected by the ``is_rare`` mask."""
    terms = tokens.distinct.cast(pa.string())
    return term_frequencies(
        tokens.rows[is_rare], tokens.codes[is_rare], terms, len(tokens.lengths)
    )


def add_rare_terms(
    partial_sums: DataFrame, vocabularies: Mapping[str, DataFrame]
) -> DataFrame:
    """Add the contributions of rare terms to per-document partial sums.

    ``vocabularies`` maps each term frequency list column to a lookup table with a unique ``term`` key and
    numeric value columns. Each value is added, once per occurrence, to the column of the same name in
    ``partial_sums``. Out-of-vocabulary terms contribute nothing.
    """
    with_row_id = materialize(
        partial_sums.withColumn("row", F.monotonically_increasing_id())
    )
    result = with_row_id.drop(*vocabularies)
    for frequency_col, vocabulary in vocabularies.items():
        value_cols = [name for name in vocabulary.columns if name != "term"]
        sum_exprs = [
            F.sum(F.col(name) * F.col("occurrences")).alias(f"rare_{name}")
            for name in value_cols
        ]
        rare_sums = (
            with_row_id.select("row", F.inline(frequency_col))
            .join(vocabulary, "term")
            .groupBy("row")
            .agg(*sum_exprs)
        )
        totals = {
            name: F.col(name) + F.coalesce(f"rare_{name}", F.lit(0))
            for name in value_cols
        }
        result = (
            result.join(rare_sums, "row", "left")
            .withColumns(totals)
            .select(*result.columns)
        )
    return result.drop("row")
