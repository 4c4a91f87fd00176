"""Change detection for the books and users affected by catalog changes and new fact rows.

The status is ``added`` if a book or user has a vector only in the current state, ``stale`` if it had one
only in the previous state, and otherwise ``changed`` or ``kept``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextread.operators.catalog import LISTING_COLUMNS, text_fingerprint
from nextread.operators.encoders import Encoder
from nextread.operators.points import book_payload
from nextread.operators.weights import USER_BOOK_KEYS


def diff_listings(
    catalog: DataFrame, previous_hashes: DataFrame, encoder: Encoder
) -> DataFrame:
    """Return each book in either input with its listing, ``text_hash``, ``payload_hash``, ``old_text_hash`` and ``status``.

    ``previous_hashes`` has columns ``(book_id, text_hash, payload_hash)``. The payload can change while the text
    stays the same, because the text renders nulls as literal strings.
    """
    payload_hash = F.sha2(F.to_json(book_payload()), 256).alias("payload_hash")
    current = catalog.select(
        *LISTING_COLUMNS, text_fingerprint(encoder).alias("text_hash"), payload_hash
    )
    previous = previous_hashes.withColumnsRenamed(
        {"text_hash": "old_text_hash", "payload_hash": "old_payload_hash"}
    )
    has_changed = (F.col("text_hash") != F.col("old_text_hash")) | (
        F.col("payload_hash") != F.col("old_payload_hash")
    )
    status = _change_status(
        F.isnotnull("old_text_hash"), F.isnotnull("text_hash"), has_changed
    )
    return (
        current.join(previous, "book_id", "full")
        .withColumn("status", status)
        .drop("old_payload_hash")
    )


def find_affected_users(
    totals: DataFrame, batch: DataFrame, listings: DataFrame
) -> DataFrame:
    """Return each ``user_id`` in the new batch or with a total for a book whose text was added, removed or changed."""
    changed_books = listings.filter(
        ~F.col("text_hash").eqNullSafe(F.col("old_text_hash"))
    ).select("book_id")
    return (
        totals.join(changed_books, "book_id", "left_semi")
        .select("user_id")
        .union(batch.select("user_id"))
        .distinct()
    )


def merge_user_histories(
    totals: DataFrame, batch: DataFrame, users: DataFrame
) -> DataFrame:
    """Return ``(user_id, book_id, old_weight, weight)``: the given users' totals before and after the new batch."""
    previous = filter_by_ids(totals, users).withColumn("old_weight", F.col("weight"))
    merged = previous.unionByName(batch, allowMissingColumns=True)
    return merged.groupBy(*USER_BOOK_KEYS).agg(
        F.sum("old_weight").alias("old_weight"), F.sum("weight").alias("weight")
    )


def detect_changed_users(histories: DataFrame, listings: DataFrame) -> DataFrame:
    """Return ``(user_id, status)`` for users whose positively weighted catalog books changed in weight or text."""

    def build_contribution(weight_column: str, hash_column: str) -> Column:
        contributes = (F.col(weight_column) > 0) & F.isnotnull(hash_column)
        return F.when(
            contributes,
            F.struct(
                F.col(weight_column).alias("weight"), F.col(hash_column).alias("text")
            ),
        )

    old = build_contribution("old_weight", "old_text_hash")
    new = build_contribution("weight", "text_hash")
    return (
        histories.join(
            listings.select("book_id", "old_text_hash", "text_hash"), "book_id"
        )
        .filter(old.isNotNull() | new.isNotNull())
        .groupBy("user_id")
        .agg(
            _change_status(
                F.count(old) > 0, F.count(new) > 0, F.bool_or(~old.eqNullSafe(new))
            ).alias("status")
        )
        .filter(F.col("status") != "kept")
    )


def filter_by_ids(df: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """Filter ``df`` with a null-safe semi join on the first column of ``ids``. Use ``left_anti`` to exclude matches."""
    join_key = ids.columns[0]
    return df.join(
        ids.select(F.col(join_key).alias("wanted")),
        F.col(join_key).eqNullSafe(F.col("wanted")),
        how,
    )


def _change_status(
    had_vector: Column, has_vector: Column, has_changed: Column
) -> Column:
    return (
        F.when(~had_vector, "added")
        .when(~has_vector, "stale")
        .when(has_changed, "changed")
        .otherwise("kept")
    )
