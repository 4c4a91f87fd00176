"""Apply change records to the book catalog and encode its listings as embeddings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextread.functions.text import BOOK_FIELDS, format_book_text
from nextread.operators.encoders import Encoder
from nextread.operators.skew import top_per_group
from nextread.runtime import spread

LISTING_COLUMNS = ["book_id", *BOOK_FIELDS.values()]


def build_book_texts(catalog: DataFrame) -> DataFrame:
    """Return ``(book_id, text)`` for every listing."""
    return catalog.select("book_id", format_book_text().alias("text"))


def encode_books(
    catalog: DataFrame, encoder: Encoder, *extra_cols: str | Column
) -> DataFrame:
    """Return ``(book_id, embedding)`` for every listing, followed by ``extra_cols``."""
    return spread(catalog, "book_id").select(
        "book_id", encoder.encode(format_book_text()).alias("embedding"), *extra_cols
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the change with the highest ``change_id`` for each book, regardless of arrival order."""
    return top_per_group(changes, ["book_id"], [F.desc("change_id")], 1).drop("rank")


def apply_changes(catalog: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply each book's latest change to the catalog as a delete or a full-row upsert."""
    upserts = (
        get_latest_changes(changes)
        .filter(~F.col("is_deleted"))
        .select(*LISTING_COLUMNS)
    )
    unchanged = catalog.join(
        changes.select("book_id").distinct(), "book_id", "left_anti"
    )
    return unchanged.select(*LISTING_COLUMNS).unionByName(upserts)


def text_fingerprint(encoder: Encoder) -> Column:
    """Hash a listing's text together with the encoder, so that switching encoders invalidates every book."""
    return F.sha2(F.concat(F.lit(repr(encoder)), format_book_text()), 256)


def compare_with_encoded(
    catalog: DataFrame, encoded: DataFrame, encoder: Encoder
) -> DataFrame:
    """Return every listing with its ``fingerprint`` and ``status``: ``added``, ``changed`` or ``kept``."""
    fingerprint = text_fingerprint(encoder)
    previous = encoded.select("book_id", F.col("fingerprint").alias("earlier"))
    status = (
        F.when(F.col("earlier").isNull(), "added")
        .when(F.col("earlier") == F.col("fingerprint"), "kept")
        .otherwise("changed")
    )
    joined = catalog.withColumn("fingerprint", fingerprint).join(
        previous, "book_id", "left"
    )
    return joined.select(*LISTING_COLUMNS, "fingerprint", status.alias("status"))
