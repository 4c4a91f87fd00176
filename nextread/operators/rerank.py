"""Post-processing of candidate lists: exact rescoring, diversity reranking and explanations."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextread.functions.vectors import ORDER_DECIMALS, score
from nextread.kernels.matrices import (
    VectorBlock,
    chunk_slices,
    to_list_array,
    to_matrix,
)
from nextread.operators.behaviors import drop_null_ids
from nextread.operators.recommend import MAX_K, validate_k
from nextread.operators.search import HITS_SCHEMA, hit_sort_order, nearest, explode_hits
from nextread.operators.skew import salt_hot_groups, top_per_group
from nextread.operators.vector_set import Batches, VectorSet
from nextread.runtime import materialize

LISTS_PER_BATCH = 48
MAX_BOOKS_PER_HISTORY_PART = 4_096
REASONS_SCHEMA = "id bigint, place int, book_id bigint, user_cosine double, item bigint, cosine double"


def rescore(
    candidates: DataFrame, queries: DataFrame, items: VectorSet, k: int
) -> DataFrame:
    """Rescore equal-length approximate candidate lists by exact cosine and return the top k as ``(id, hits)``."""
    width = items.width

    def rescore_batches(
        batches: Iterable[pa.RecordBatch], vectors: pa.Table
    ) -> Batches:
        block = VectorBlock(vectors, width)
        for batch in batches:
            positions = np.sort(
                block.locate(batch["items"].flatten())[1].reshape(batch.num_rows, -1)
            )
            cosines = block.cosines_to(to_matrix(batch["vector"], width)[1], positions)
            top_idx = np.argsort(-np.round(cosines, ORDER_DECIMALS), kind="stable")[
                :, :k
            ]
            columns = [
                np.take_along_axis(values, top_idx, axis=1).ravel()
                for values in (block.ids[positions], cosines)
            ]
            hits = pa.StructArray.from_arrays(columns, ["item", "cosine"])
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "hits": to_list_array(
                        hits, np.full(len(top_idx), top_idx.shape[1])
                    ),
                }
            )

    candidate_lists = candidates.select("id", F.col("hits.item").alias("items"))
    num_lookups = None
    if not items.is_shared:
        # Materialize and count the candidates before joining the much larger vectors.
        candidate_lists = materialize(candidate_lists)
        num_lookups = candidate_lists.agg(F.sum(F.size("items"))).first()[0] or 0
    candidate_lists = candidate_lists.join(queries.select("id", "vector"), "id")
    return items.map_rows(
        candidate_lists,
        F.col("items"),
        ["id"],
        rescore_batches,
        HITS_SCHEMA,
        num_lookups,
    )


def recommend_diverse(
    users: DataFrame,
    books: VectorSet,
    k: int | None = None,
    num_candidates: int = MAX_K,
    relevance: float = 0.7,
) -> DataFrame:
    """Select k of each user's top ``num_candidates`` by maximal marginal relevance (Carbonell and Goldstein, 1998).

    After the top book, each selection maximises ``relevance`` times its cosine to the user, minus
    ``1 - relevance`` times its highest cosine to an already selected book. Scores are cosines to the user.
    """
    k, width = validate_k(k), books.width

    def diversify_batches(
        batches: Iterable[pa.RecordBatch], vectors: pa.Table
    ) -> Batches:
        block = VectorBlock(vectors, width)
        for batch in batches:
            for chunk in chunk_slices(batch.num_rows, LISTS_PER_BATCH):
                yield _diversify(batch[chunk], block, k, relevance)

    candidates = nearest(users, books, num_candidates)
    num_lookups = (
        users.count() * min(num_candidates, books.size) if books.is_streamed else None
    )
    return explode_hits(
        books.map_rows(
            candidates,
            F.col("hits.item"),
            ["id"],
            diversify_batches,
            HITS_SCHEMA,
            num_lookups,
        )
    )


def _diversify(
    batch: pa.RecordBatch, block: VectorBlock, k: int, relevance: float
) -> pa.RecordBatch:
    hits = batch["hits"].flatten()
    user_idx = np.arange(batch.num_rows)
    # An unfiltered search returns equal-length lists. Sort by id so that argmax breaks ties by lower id.
    item_ids = np.asarray(hits.field("item")).reshape(batch.num_rows, -1)
    id_order = np.argsort(item_ids, axis=1)
    hit_idx = id_order + user_idx[:, None] * item_ids.shape[1]
    relevance_scores = relevance * np.asarray(hits.field("cosine"))[hit_idx]
    similarities = np.stack(
        [
            block.cosines(idx, idx)
            for idx in np.searchsorted(block.ids, item_ids.ravel()[hit_idx])
        ]
    )

    selected = [id_order.argmin(axis=1)]
    max_similarity = np.full(relevance_scores.shape, -np.inf)
    while len(selected) < min(k, item_ids.shape[1]):
        relevance_scores[user_idx, selected[-1]] = -np.inf
        max_similarity = np.maximum(
            max_similarity, similarities[user_idx, selected[-1]]
        )
        selected.append(
            np.round(
                relevance_scores - (1 - relevance) * max_similarity, ORDER_DECIMALS
            ).argmax(axis=1)
        )
    reranked = hits.take(
        np.take_along_axis(hit_idx, np.stack(selected, axis=1), axis=1).ravel()
    )
    return pa.record_batch(
        {
            "id": batch["id"],
            "hits": to_list_array(reranked, np.full(batch.num_rows, len(selected))),
        }
    )


def recommend_with_reasons(
    users: DataFrame, books: VectorSet, weights: DataFrame, k: int | None = None
) -> DataFrame:
    """Recommend books, with the closest match in the user's history as ``because_book_id`` and ``because_score``.

    Self-matches are excluded, and both columns are null if the history has no other book. Long
    histories are salted into buckets, and the best match across all buckets is kept.
    """
    width = books.width

    def explain_batches(
        batches: Iterable[pa.RecordBatch], vectors: pa.Table
    ) -> Batches:
        block = VectorBlock(vectors, width)
        return (_explain(batch, block) for batch in batches)

    user_books = drop_null_ids(weights).select(F.col("user_id").alias("id"), "book_id")
    histories = (
        salt_hot_groups(
            user_books,
            ["id"],
            "book_id",
            min(MAX_BOOKS_PER_HISTORY_PART, books.block_rows),
        )
        .groupBy("id", "part")
        .agg(F.collect_list("book_id").alias("history"))
    )
    user_hits = (
        nearest(users, books, validate_k(k))
        .join(histories, "id", "left")
        .withColumn("history", F.coalesce("history", F.array()))
    )
    reasons = books.map_rows(
        user_hits,
        F.concat("hits.item", "history"),
        ["id", "part"],
        explain_batches,
        REASONS_SCHEMA,
    )
    return top_per_group(reasons, ["id", "place"], hit_sort_order(), 1).select(
        F.col("id").alias("user_id"),
        (F.col("place") + 1).alias("rank"),
        "book_id",
        score("user_cosine").alias("score"),
        F.col("item").alias("because_book_id"),
        score("cosine").alias("because_score"),
    )


def _explain(batch: pa.RecordBatch, block: VectorBlock) -> pa.RecordBatch:
    hits = batch["hits"].flatten()
    lengths = np.asarray(batch["hits"].value_lengths())
    offsets = np.cumsum(lengths) - lengths
    _, recommended_idx = block.locate(hits.field("item"))
    reason_ids = np.zeros(len(hits), np.int64)
    cosines = np.full(len(hits), -np.inf)
    for offset, length, history in zip(offsets, lengths, batch["history"]):
        found, history_idx = block.locate(history.values)
        history_idx = np.sort(history_idx[found])
        hit_slice = slice(offset, offset + length)
        if len(history_idx):
            similarities = block.cosines(recommended_idx[hit_slice], history_idx)
            similarities[recommended_idx[hit_slice, None] == history_idx] = -np.inf
            best_idx = np.round(similarities, ORDER_DECIMALS).argmax(axis=1)
            reason_ids[hit_slice], cosines[hit_slice] = (
                block.ids[history_idx[best_idx]],
                similarities[np.arange(length), best_idx],
            )
    null_mask = np.isneginf(cosines)
    return pa.record_batch(
        {
            "id": np.repeat(np.asarray(batch["id"]), lengths),
            "place": (np.arange(len(hits)) - np.repeat(offsets, lengths)).astype(
                np.int32
            ),
            "book_id": hits.field("item"),
            "user_cosine": hits.field("cosine"),
            "item": pa.array(reason_ids, mask=null_mask),
            "cosine": pa.array(cosines, mask=null_mask),
        }
    )
