"""Exact token counts without encoding full documents.

A tokenizer first splits text into pre-tokens (roughly words) and never merges across them. Each distinct
pre-token is therefore encoded once, and a document's count is the frequency-weighted sum over its pre-tokens.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from nextread.llm.batches import split_batches_by_size
from nextread.llm.columns import text_or_empty
from nextread.llm.pre_tokens import PreTokenizer
from nextread.llm.shipping import broadcast_model
from nextread.llm.tables import materialize
from nextread.llm.terms import (
    add_rare_terms,
    frequency_list_type,
    rare_term_frequencies,
    aggregate_term_counts,
)

# Bytes per broadcast entry. Longer pre-tokens count as multiple entries towards the broadcast limit.
ENTRY_BYTES = 32


def count_tokens(
    docs: DataFrame, tokenizer_file: str | Path, broadcast_entries: int = 1_000_000
) -> DataFrame:
    """Return ``(doc_id, n_bytes, n_tokens)`` for each row, using a byte-level BPE file in ``tokenizers`` format.

    Texts are never truncated. No special tokens are added, but one that appears literally in a text is
    counted as that token. Null or empty text has zero bytes and zero tokens. Rows are counted independently,
    even with null or duplicate ids, and empty input returns no rows.

    Pre-tokens with a relative frequency of at least ``1 / broadcast_entries`` use a broadcast lookup, which
    bounds its size at ``broadcast_entries``. The rest use a shuffle join. This setting does not affect counts.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    sc = docs.sparkSession.sparkContext
    pre_tokenizer_bc = broadcast_model(docs.sparkSession, PreTokenizer(tokenizer_json))
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    term_counts = aggregate_term_counts(
        texts, lambda batch: pre_tokenizer_bc.value.split(batch).tally()
    )
    vocabulary = materialize(
        _add_token_counts(term_counts, sc.broadcast(tokenizer_json))
    )

    total_count = vocabulary.agg(F.sum("count")).first()[0] or 0
    is_common = F.col("count") >= F.ceil(F.octet_length("term") / ENTRY_BYTES) * (
        total_count / broadcast_entries
    )
    common, rare = (
        vocabulary.filter(condition).select("term", "n_tokens")
        for condition in (is_common, ~is_common)
    )
    return add_rare_terms(
        _count_common_tokens(texts, pre_tokenizer_bc, sc.broadcast(common.toArrow())),
        {"rare": rare},
    )


def _add_token_counts(vocabulary: DataFrame, tokenizer_json_bc: Broadcast) -> DataFrame:
    @F.arrow_udf("long")
    def count_term_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = Tokenizer.from_str(tokenizer_json_bc.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        for terms in batches:
            counts = [
                len(tokenizer.encode(term, add_special_tokens=False))
                for term in terms.to_pylist()
            ]
            yield pa.array(counts, pa.int64())

    return vocabulary.withColumn("n_tokens", count_term_tokens("term"))


def _count_common_tokens(
    texts: DataFrame, pre_tokenizer_bc: Broadcast, common_bc: Broadcast
) -> DataFrame:
    """Return each document's token count from common pre-tokens, plus the frequencies of its rare pre-tokens."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            pre_tokens = pre_tokenizer_bc.value.split(batch["text"])
            token_counts = common_bc.value["n_tokens"].take(
                pc.index_in(pre_tokens.distinct, common_bc.value["term"])
            )
            totals = np.bincount(
                pre_tokens.rows,
                np.asarray(token_counts.fill_null(0))[pre_tokens.codes],
                batch.num_rows,
            )
            rare_frequencies = rare_term_frequencies(
                pre_tokens, np.asarray(token_counts.is_null())[pre_tokens.codes]
            )
            columns = {"n_tokens": totals.astype(np.int64), "rare": rare_frequencies}
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_bytes": batch["n_bytes"], **columns}
            )

    with_n_bytes = texts.withColumn("n_bytes", F.octet_length("text").cast("long"))
    return with_n_bytes.mapInArrow(
        count_partition,
        f"doc_id long, n_bytes long, n_tokens long, rare {frequency_list_type('string')}",
    )
