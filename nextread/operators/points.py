"""Convert vectors to collection points and diff them against the published points."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextread.functions.vectors import fingerprint
from nextread.operators.skew import BROADCAST_KEYS
from nextread.runtime import materialize


def book_payload() -> Column:
    """Build the book metadata struct returned with a search hit, from the catalog's columns."""
    book_id = F.col("book_id").cast("long").alias("book_id")
    return F.struct(
        book_id, "title", F.col("category_name").alias("category"), "author"
    ).alias("payload")


def to_points(rows: DataFrame, id_col: str, payload: Column) -> DataFrame:
    """Convert rows with an ``embedding`` to ``(id, vector, payload)``, dropping rows with a null id."""
    return rows.filter(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"),
        F.col("embedding").alias("vector"),
        payload.alias("payload"),
    )


def book_points(book_vectors: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return a point for each vector whose book is in the catalog."""
    return to_points(
        book_vectors.select("book_id", "embedding").join(catalog, "book_id"),
        "book_id",
        book_payload(),
    )


def user_points(profiles: DataFrame) -> DataFrame:
    """Return a point for each profile, excluding the shared guest profile (null ``user_id``)."""
    return to_points(
        profiles, "user_id", F.struct(F.col("user_id").cast("long").alias("user_id"))
    )


def lookup_vectors(points: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the points matching the single column of ``ids``. Null and unknown ids are ignored.

    If few points are excluded, as when every account is looked up, their ids are broadcast to avoid shuffling vectors.
    """
    requested_ids = ids.toDF("id").distinct()
    excluded_ids = materialize(
        points.select("id").join(requested_ids, "id", "left_anti")
    )
    if excluded_ids.count() > BROADCAST_KEYS:
        return points.join(requested_ids, "id", "left_semi")
    return points.filter(F.col("id").isNotNull()).join(
        F.broadcast(excluded_ids), "id", "left_anti"
    )


def diff_points(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return ``(id, action, vector_changed, payload_changed)`` for each book point in either input.

    The action is ``insert``, ``update``, ``unchanged`` or, for a point found only in ``stored``,
    ``untouched``. The flags are null unless the point is in both inputs.
    """

    def select_for_diff(points: DataFrame, alias: str) -> DataFrame:
        metadata = F.struct(
            "payload.title", "payload.category", "payload.author"
        ).alias("described")
        return points.select(
            "id", F.struct(fingerprint("vector").alias("vector"), metadata).alias(alias)
        )

    is_matched = F.col("new").isNotNull() & F.col("old").isNotNull()
    vector_changed = F.when(is_matched, F.col("new.vector") != F.col("old.vector"))
    payload_changed = F.when(
        is_matched, F.col("new.described") != F.col("old.described")
    )
    action = (
        F.when(F.col("old").isNull(), "insert")
        .when(F.col("new").isNull(), "untouched")
        .when(F.col("vector_changed") | F.col("payload_changed"), "update")
        .otherwise("unchanged")
    )
    return (
        select_for_diff(incoming, "new")
        .join(select_for_diff(stored, "old"), "id", "full")
        .withColumns(
            {"vector_changed": vector_changed, "payload_changed": payload_changed}
        )
        .select("id", action.alias("action"), "vector_changed", "payload_changed")
    )


def find_changed_vector_ids(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the ``id`` of each incoming point whose vector is new or differs from the stored one."""
    new, old = (
        points.select("id", fingerprint("vector").alias("fingerprint"))
        for points in (incoming, stored)
    )
    return new.join(old, ["id", "fingerprint"], "left_anti").select("id")
