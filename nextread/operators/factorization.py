"""Collaborative filtering on the weight matrix alone, as an alternative to content-based vectors."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextread.functions.actions import ACTION_WEIGHTS
from nextread.functions.vectors import ORDER_DECIMALS
from nextread.kernels.matrices import (
    VectorBlock,
    to_dense_matrix,
    chunk_slices,
    to_vector_array,
    unnest,
)
from nextread.kernels.sums import SUMS_SCHEMA, Sums, add_partial_sums, merge_batch_sums
from nextread.operators.means import finalize_sums, sum_matrices
from nextread.operators.recommend import validate_k
from nextread.operators.search import nearest
from nextread.operators.skew import salt_hot_groups
from nextread.operators.vector_set import Batches, VectorSet
from nextread.runtime import repartition_evenly, materialize

MAX_TERMS_PER_HISTORY_PART = 4_096
TERMS_PER_BATCH = 2_048
POINTS_SCHEMA = "id bigint, vector array<float>"


class ALSFactors(NamedTuple):
    """Fitted latent factors: ``users`` is ``(user_id, factors)`` and ``books`` is ``(book_id, factors)``."""

    users: DataFrame
    books: DataFrame


class _Parts(NamedTuple):
    """Materialized ``(owner, part, members, confidences)`` rows and their total member count."""

    rows: DataFrame
    terms: int

    @classmethod
    def counted(cls, df: DataFrame) -> "_Parts":
        return cls(df, df.agg(F.sum(F.size("members"))).first()[0] or 0)


class _PartitionedHistories(NamedTuple):
    """Interaction histories, separated into single-part owners (``whole``) and any multi-part owners (``split``)."""

    whole: _Parts
    split: _Parts | None
    owners: int


def fit_als(
    weights: DataFrame,
    rank: int = 16,
    iterations: int = 5,
    regularization: float = 0.3,
    alpha: float = 3.0,
    block_rows: int | None = None,
) -> ALSFactors:
    """Fit implicit-feedback ALS (Hu, Koren and Volinsky, 2008) to positive weights with non-null ids.

    Confidence grows with the logarithm of the weight, so bulk orders do not dominate. The normal
    equations of a hot key, such as a bestseller or a wholesale buyer, are partially summed across
    tasks, whereas MLlib would process all of its weights in a single task.
    """
    if iterations < 1:
        raise ValueError(f"at least one iteration is needed, not {iterations}")
    interactions = weights.withColumn(
        "confidence", alpha * F.log1p(F.col("weight") / ACTION_WEIGHTS["purchase"])
    )
    terms_per_part = min(
        MAX_TERMS_PER_HISTORY_PART, block_rows or MAX_TERMS_PER_HISTORY_PART
    )
    user_histories = _partition_histories(
        interactions, "user_id", "book_id", terms_per_part
    )
    book_histories = _partition_histories(
        interactions, "book_id", "user_id", terms_per_part
    )
    init_vector = F.array(
        *(
            F.xxhash64("user_id", F.lit(axis)) / 2.0**63 * (3 / rank) ** 0.5
            for axis in range(rank)
        )
    )
    init_factors = (
        weights.select("user_id")
        .distinct()
        .select("user_id", init_vector.cast("array<float>"))
    )
    users = VectorSet(materialize(init_factors.toDF("id", "vector")), rank, block_rows)
    for _ in range(iterations):
        books = _solve_factors(book_histories, users, regularization)
        users = _solve_factors(user_histories, books, regularization)
    return ALSFactors(
        users.rows.toDF("user_id", "factors"), books.rows.toDF("book_id", "factors")
    )


def recommend_from_factors(
    factors: ALSFactors, known_pairs: DataFrame, k: int | None = None
) -> DataFrame:
    """Return ``(user_id, rank, book_id, score)`` for each user's top k books, excluding ``known_pairs``.

    The score is an inner product. Padding all book vectors to the same norm reduces it to cosine similarity
    (Bachrach et al., 2014), so exact search applies. Excluding pairs during the search keeps every list full.
    """
    squared_norm = _squared_norm(F.col("factors"))
    max_squared_norm, rank = factors.books.agg(
        F.max(squared_norm), F.max(F.size("factors"))
    ).first()
    target_squared_norm = F.lit(max_squared_norm or 1.0)

    def pad_factors(df: DataFrame, *padding: Column) -> DataFrame:
        vector = F.concat("factors", F.array(*padding).cast("array<float>"))
        return df.select(F.col(df.columns[0]).alias("id"), vector.alias("vector"))

    books = VectorSet(
        pad_factors(
            factors.books, F.sqrt(target_squared_norm - squared_norm), F.lit(0)
        ),
        (rank or 0) + 2,
    )
    # The trailing 1 keeps the cosine defined for a user whose factors are all zero.
    users = pad_factors(factors.users, F.lit(0), F.lit(1))
    hits = nearest(
        users,
        books,
        validate_k(k),
        known_pairs.select("user_id", "book_id").toDF("id", "item"),
    )
    scales = factors.users.select(
        F.col("user_id").alias("id"),
        F.sqrt(target_squared_norm * (squared_norm + 1)).alias("scale"),
    )
    rounded_cosine = (
        F.rint(F.col("hit.cosine") * 10**ORDER_DECIMALS) / 10**ORDER_DECIMALS
    )
    return (
        hits.join(scales, "id")
        .select("id", "scale", F.posexplode("hits").alias("place", "hit"))
        .select(
            F.col("id").alias("user_id"),
            (F.col("place") + 1).alias("rank"),
            F.col("hit.item").alias("book_id"),
            (rounded_cosine * F.col("scale")).alias("score"),
        )
    )


def _squared_norm(vector: Column) -> Column:
    return F.aggregate(
        vector.cast("array<double>"), F.lit(0.0), lambda acc, x: acc + x * x
    )


def _partition_histories(
    weights: DataFrame, owner_col: str, member_col: str, terms_per_part: int
) -> _PartitionedHistories:
    terms = F.sort_array(F.collect_list(F.struct(member_col, "confidence")))
    parts = (
        salt_hot_groups(weights, [owner_col], member_col, terms_per_part)
        .groupBy(F.col(owner_col).alias("owner"), "part")
        .agg(
            terms[member_col].alias("members"), terms["confidence"].alias("confidences")
        )
    )
    parts = materialize(repartition_evenly(parts, "members"))
    part_counts = materialize(parts.groupBy("owner").count())
    hot_keys = part_counts.filter(F.col("count") > 1)
    if hot_keys.isEmpty():
        return _PartitionedHistories(_Parts.counted(parts), None, part_counts.count())
    single_part, multi_part = (
        materialize(parts.join(hot_keys, "owner", how))
        for how in ("left_anti", "left_semi")
    )
    return _PartitionedHistories(
        _Parts.counted(single_part), _Parts.counted(multi_part), part_counts.count()
    )


def _build_normal_equations(
    batches: Iterable[pa.RecordBatch], fixed_factors: VectorBlock
) -> Iterator[Sums]:
    """Yield partial normal equations per owner, as augmented matrices with the right-hand side in the last column."""
    for batch in batches:
        (rows, members), (_, confidences) = unnest(batch["members"]), unnest(
            batch["confidences"]
        )
        for chunk in chunk_slices(len(rows), TERMS_PER_BATCH):
            factors = fixed_factors[fixed_factors.locate(members[chunk])[1]]
            confidence = confidences[chunk, None]
            terms = (
                factors[:, :, None]
                * np.hstack([confidence * factors, confidence + 1])[:, None, :]
            )
            owners = batch["owner"].take(rows[chunk])
            counts = np.ones(len(terms), np.int64)
            yield add_partial_sums(
                Sums(owners, counts, confidences[chunk], terms.reshape(len(terms), -1))
            )


def _solve_factors(
    histories: _PartitionedHistories, fixed_factors: VectorSet, regularization: float
) -> VectorSet:
    """Run one ALS half-step: solve for the owners' factors while holding their members' factors fixed."""
    rank = fixed_factors.width

    def compute_gram(batch: pa.RecordBatch) -> np.ndarray:
        matrix = to_dense_matrix(batch["vector"], rank).astype(np.float64)
        return matrix.T @ matrix

    gram = sum_matrices(fixed_factors.frame, compute_gram, (rank, rank))

    def solve(sums: Sums) -> pa.RecordBatch:
        lhs, rhs = np.dsplit(sums.totals.reshape(-1, rank, rank + 1), [rank])
        factors = np.linalg.solve(
            gram + lhs + regularization * sums.terms[:, None, None] * np.eye(rank), rhs
        )
        return pa.record_batch(
            {
                "id": sums.owners,
                "vector": to_vector_array(factors[:, :, 0].astype(np.float32)),
            }
        )

    def aggregate_equations(
        parts: _Parts, finalize: Callable[[Sums], pa.RecordBatch], schema: str
    ) -> DataFrame:
        def task(batches: Iterable[pa.RecordBatch], vectors: pa.Table) -> Batches:
            return map(
                finalize,
                merge_batch_sums(
                    _build_normal_equations(
                        batches, VectorBlock(vectors, rank, keep_zero=True)
                    )
                ),
            )

        return fixed_factors.map_rows(
            parts.rows, F.col("members"), ["owner", "part"], task, schema, parts.terms
        )

    solved = aggregate_equations(histories.whole, solve, POINTS_SCHEMA)
    if histories.split is not None:
        solved = solved.union(
            finalize_sums(
                aggregate_equations(histories.split, Sums.to_batch, SUMS_SCHEMA),
                solve,
                POINTS_SCHEMA,
            )
        )
    return fixed_factors.like(materialize(solved), histories.owners)
