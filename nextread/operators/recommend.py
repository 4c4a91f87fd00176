"""Top-k recommendations ``(user_id, rank, book_id, score)`` and their variants.

``users`` is a DataFrame of ``(id, vector)``. Users and books without a usable vector are never ranked.
No other filters apply unless documented: purchased books and negative scores are included.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextread.functions.text import normalize_text
from nextread.functions.vectors import is_usable
from nextread.operators.behaviors import drop_null_ids
from nextread.operators.profiles import user_profiles
from nextread.operators.search import (
    nearest,
    nearest_in_partitions,
    nearest_self_join,
    nearest_for_small_query_set,
    explode_hits,
)
from nextread.operators.skew import BROADCAST_KEYS, salted_join, top_per_group
from nextread.operators.vector_set import VectorSet, as_points
from nextread.runtime import broadcast_if_small, materialize

# Default and allowed range for the number of recommendations per list.
DEFAULT_K, MIN_K, MAX_K = 20, 1, 100


def validate_k(k: int | None) -> int:
    """Return ``k``, defaulting to 20 for None. Raise ``ValueError`` if it is outside 1 to 100."""
    if k is None:
        return DEFAULT_K
    if not MIN_K <= k <= MAX_K:
        raise ValueError(f"k must be between {MIN_K} and {MAX_K}, not {k}")
    return k


def recommend(
    users: DataFrame,
    books: VectorSet,
    k: int | None = None,
    only: DataFrame | None = None,
) -> DataFrame:
    """Return the k most similar books per user, optionally limited to users whose ``id`` is in ``only``."""
    return explode_hits(nearest(users, books, validate_k(k), only=only))


def recommend_for_user(
    users: DataFrame, books: VectorSet, user_id: int | None, k: int | None = None
) -> DataFrame:
    """Return one user's k most similar books in a single scan of the books. An unknown user yields no rows."""
    k = validate_k(k)
    query = users.filter(F.col("id") == F.lit(user_id)).select("id", "vector").toArrow()
    return explode_hits(nearest_for_small_query_set(query, books, k))


def recommend_from_weights(
    weights: DataFrame, books: VectorSet, catalog: DataFrame, k: int | None = None
) -> DataFrame:
    """Compute user profiles and rank catalog books. Delisted books contribute to profiles but are not recommended."""
    catalog_books = books.frame.join(
        catalog.select(F.col("book_id").alias("id")), "id", "left_semi"
    )
    return _recommend_from_computed_profiles(
        weights, books, books.subset(catalog_books), k
    )


def recommend_within_collection(
    weights: DataFrame, books: VectorSet, k: int | None = None
) -> DataFrame:
    """Rank the usable books against user profiles averaged from the same collection."""
    return _recommend_from_computed_profiles(weights, books, books, k, keep_zero=False)


def _recommend_from_computed_profiles(
    weights: DataFrame,
    books: VectorSet,
    candidates: VectorSet,
    k: int | None,
    keep_zero: bool = True,
) -> DataFrame:
    """Recommend without persisting or recomputing profiles: search them in place, or count users from the weights."""
    weights = (
        drop_null_ids(weights)
        if candidates.is_shared
        else materialize(drop_null_ids(weights))
    )
    profiles = as_points(
        user_profiles(weights, books, keep_zero, is_stored=not candidates.is_shared),
        "user_id",
    )
    if books.is_streamed:
        return explode_hits(nearest_in_partitions(profiles, candidates, validate_k(k)))
    return recommend(
        profiles,
        candidates,
        k,
        None if candidates.is_shared else weights.select(F.col("user_id").alias("id")),
    )


def recommend_excluding_pairs(
    users: DataFrame, books: VectorSet, pairs: DataFrame, k: int | None = None
) -> DataFrame:
    """Return the k most similar books per user, excluding the given ``(user_id, book_id)`` pairs."""
    exclusions = pairs.select(
        F.col("user_id").alias("id"), F.col("book_id").alias("item")
    )
    return explode_hits(nearest(users, books, validate_k(k), exclusions))


def recommend_with_fallback(
    accounts: DataFrame,
    users: DataFrame,
    books: VectorSet,
    catalog: DataFrame,
    k: int | None = None,
) -> DataFrame:
    """Recommend books for every account. ``source`` is ``personal`` with a usable profile, otherwise ``popular``."""
    account_ids = accounts.select(F.col("user_id").alias("id"))
    personalized = recommend(users, books, k, account_ids).withColumn(
        "source", F.lit("personal")
    )
    cold_start_ids = account_ids.join(
        users.filter(is_usable("vector", books.width)), "id", "left_anti"
    )
    popular = recommend_popular(
        cold_start_ids, catalog, "purchase_count", k
    ).withColumn("source", F.lit("popular"))
    return personalized.unionByName(popular, allowMissingColumns=True)


def recommend_popular(
    user_ids: DataFrame, books: DataFrame, metric_col: str, k: int | None = None
) -> DataFrame:
    """Return ``(user_id, rank, book_id)`` with the top k books by ``metric_col`` (nulls last) for every user."""
    top_books = (
        books.orderBy(F.desc_nulls_last(metric_col), "book_id")
        .select("book_id")
        .take(validate_k(k))
    )
    book_ids = F.array(*(F.lit(row.book_id) for row in top_books)).cast("array<bigint>")
    exploded = user_ids.toDF("user_id").select(
        "user_id", F.posexplode(book_ids).alias("place", "book_id")
    )
    return exploded.select("user_id", (F.col("place") + 1).alias("rank"), "book_id")


def recommend_in_favorite_category(
    users: DataFrame, books: VectorSet, weights: DataFrame, k: int | None = None
) -> DataFrame:
    """Return each user's k most similar books within their highest-weighted payload ``category``."""
    categorized = (
        books.usable()
        .select("id", "vector", "payload.category")
        .filter(F.col("category").isNotNull())
    )
    category_weights = (
        drop_null_ids(weights)
        .join(categorized.select(F.col("id").alias("book_id"), "category"), "book_id")
        .groupBy(F.col("user_id").alias("id"), "category")
        .agg(F.sum("weight").alias("weight"))
    )
    favorites = top_per_group(
        category_weights, ["id"], [F.desc("weight"), "category"], 1
    )
    favorites = materialize(favorites.select("id", "category"))
    cell = F.xxhash64("category")
    user_cells = favorites.select("id", F.array(cell).alias("cells"))
    hits = nearest(
        users,
        books.subset(categorized.withColumn("cell", cell)),
        validate_k(k),
        only=user_cells,
    )
    return explode_hits(hits.join(favorites, "id"))


def recommend_distinct_works(
    users: DataFrame, books: VectorSet, k: int | None = None
) -> DataFrame:
    """Return each user's k most similar works, each as its best-scoring listing with a ``listings`` count.

    Listings are deduplicated by payload title and author, ignoring case and leading or trailing
    spaces. A listing without a title is treated as its own work.
    """
    title = normalize_text(F.col("payload.title"))
    author = normalize_text(F.col("payload.author"))
    work_key = F.when(title.isNull(), F.col("id").cast("string")).otherwise(
        F.sha2(F.to_json(F.array(title, author)), 256)
    )
    listings = materialize(books.usable().select("id", work_key.alias("work")))
    works = listings.groupBy("work").agg(
        F.min("id").alias("group"), F.count("*").alias("listings")
    )
    listing_groups = broadcast_if_small(
        salted_join(listings, works, ["work"], "id").drop("work"), BROADCAST_KEYS
    )
    ranked = recommend(users, books.subset(books.frame.join(listing_groups, "id")), k)
    listing_counts = listing_groups.select(F.col("id").alias("book_id"), "listings")
    return ranked.join(listing_counts, "book_id").select(*ranked.columns, "listings")


def similar_books(books: VectorSet, k: int | None = None) -> DataFrame:
    """Return ``(book_id, rank, similar_book_id, score)`` for each book's k nearest neighbours, excluding itself."""
    k = validate_k(k)
    return explode_hits(
        exclude_self_matches(nearest_self_join(books, k + 1), k),
        "book_id",
        "similar_book_id",
    )


def exclude_self_matches(hits: DataFrame, k: int) -> DataFrame:
    """Remove self-matches from a search for k + 1 neighbours and keep the top k hits."""
    other_hits = F.filter("hits", lambda hit: hit["item"] != F.col("id"))
    return hits.select("id", F.slice(other_hits, 1, k).alias("hits"))


def find_book_audience(books: DataFrame, users: VectorSet, k: int = MAX_K) -> DataFrame:
    """Return ``(book_id, rank, user_id, score)`` for the k users most similar to each book ``(id, vector)``."""
    return explode_hits(nearest(books, users, validate_k(k)), "book_id", "user_id")
