"""Feature hashing with inverse document frequency (IDF) weights, which favor rare words over boilerplate labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextread.functions.text import format_book_text, token_hash, tokenize
from nextread.functions.vectors import DEFAULT_WIDTH
from nextread.operators.encoders import build_hashed_vector
from nextread.operators.skew import BROADCAST_KEYS, ROWS_PER_PART
from nextread.runtime import spread


def fit_token_weights(catalog: DataFrame) -> DataFrame:
    """Return ``(token, books, catalog_size, idf)``, where idf is ``ln((catalog_size + 1) / (books + 1))``."""
    num_books = F.lit(catalog.count()).cast("long")
    return (
        spread(catalog, "book_id")
        .select(
            F.explode(F.array_distinct(tokenize(format_book_text()))).alias("token")
        )
        .groupBy("token")
        .agg(F.count("*").alias("books"))
        .select(
            "*",
            num_books.alias("catalog_size"),
            F.ln((num_books + 1) / (F.col("books") + 1)).alias("idf"),
        )
    )


def encode_with_token_weights(
    catalog: DataFrame, token_weights: DataFrame, width: int = DEFAULT_WIDTH
) -> DataFrame:
    """Return ``(book_id, embedding)`` using stored token weights. Unseen tokens have a document frequency of zero.

    The vocabulary grows with the catalog, so only common tokens are broadcast; their share of all
    occurrences bounds their number. The remaining tokens use a shuffle join, which then has no hot keys.
    """
    default_idf, total_doc_freq = (
        token_weights.agg(F.log1p(F.max("catalog_size")), F.sum("books"))
        .fillna(0)
        .first()
    )
    is_common = F.col("books") > max(ROWS_PER_PART, total_doc_freq / BROADCAST_KEYS)
    common_idf, rare_idf = (
        token_weights.filter(cond).select("token", "idf")
        for cond in (is_common, ~is_common)
    )
    occurrences = spread(catalog, "book_id").select(
        "book_id", F.explode(tokenize(format_book_text())).alias("token")
    )
    term = F.struct(
        token_hash(F.col("token")).alias("hash"),
        F.coalesce("idf", F.lit(default_idf)).alias("idf"),
    )
    return (
        occurrences.join(F.broadcast(common_idf), "token", "left_anti")
        .join(rare_idf, "token", "left")
        .unionByName(occurrences.join(F.broadcast(common_idf), "token"))
        .groupBy("book_id")
        .agg(F.sort_array(F.collect_list(term)).alias("terms"))
        .select(
            "book_id",
            build_hashed_vector(width, F.col("terms.hash"), F.col("terms.idf")).alias(
                "embedding"
            ),
        )
    )
