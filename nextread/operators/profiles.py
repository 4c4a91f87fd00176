"""User profiles, computed as the weighted mean of each user's book vectors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextread.operators.behaviors import drop_null_ids
from nextread.operators.means import (
    compute_partial_sums,
    make_means_updater,
    compute_weighted_means,
)
from nextread.operators.vector_set import VectorSet, as_points
from nextread.runtime import materialize

INFERENCE_PASSES = 3


def user_profiles(
    weights: DataFrame,
    books: VectorSet,
    keep_zero: bool = True,
    is_stored: bool = False,
) -> DataFrame:
    """Return ``(user_id, embedding)`` for each user with a weight on a book that has a valid vector.

    All-zero book vectors pull the mean toward zero; they are excluded if ``keep_zero`` is false.
    Set ``is_stored`` to skip materializing weights that are read directly from a table or a checkpoint.
    """
    return compute_weighted_means(
        weights, books, "user_id", "book_id", keep_zero, is_stored
    ).drop("terms")


def attach_embeddings(weights: DataFrame, book_vectors: DataFrame) -> DataFrame:
    """Join each weight to its book's stored ``embedding``, dropping unmatched rows."""
    joined = weights.join(book_vectors.select("book_id", "embedding"), "book_id")
    return joined.select(*weights.columns, "embedding")


def affected_profiles(
    weights: DataFrame, books: VectorSet, changed_ids: DataFrame
) -> DataFrame:
    """Return fully recomputed ``(user_id, changed_books, embedding)`` profiles, only for users of changed books."""
    weights = materialize(drop_null_ids(weights))
    affected_weights = weights.join(changed_ids.toDF("book_id"), "book_id", "left_semi")
    affected_users = materialize(
        affected_weights.groupBy("user_id").agg(F.count("*").alias("changed_books"))
    )
    return affected_users.join(
        user_profiles(weights.join(affected_users, "user_id", "left_semi"), books),
        "user_id",
    )


def infer_book_vectors(
    weights: DataFrame, books: VectorSet, passes: int = INFERENCE_PASSES
) -> DataFrame:
    """Infer ``(book_id, users, embedding)`` from user profiles for books that have weights but no valid vector.

    Each pass averages book vectors into user profiles, then profiles into the missing book vectors. Known vectors
    never change, so their contribution is summed only once, and only for users of books without a vector.
    """
    if passes < 1:
        raise ValueError(f"at least one pass is needed, not {passes}")
    weights = materialize(drop_null_ids(weights))
    known_ids = books.valid().select(F.col("id").alias("book_id"))
    unmatched_weights = materialize(weights.join(known_ids, "book_id", "left_anti"))
    histories = weights.join(
        unmatched_weights.select("user_id").distinct().hint("rebalance"), "user_id"
    )
    known_sums = compute_partial_sums(histories, books, "user_id", "book_id")
    update_profiles = make_means_updater(
        known_sums, unmatched_weights, books, "user_id", "book_id"
    )
    user_count, book_count = unmatched_weights.agg(
        F.count_distinct("user_id"), F.count_distinct("book_id")
    ).first()
    estimates = None
    for _ in range(passes):
        users = books.like(as_points(update_profiles(estimates), "user_id"), user_count)
        inferred = materialize(
            compute_weighted_means(unmatched_weights, users, "book_id", "user_id")
        )
        estimates = books.like(as_points(inferred, "book_id"), book_count)
    return inferred.withColumnRenamed("terms", "users")
