"""Ranking jobs available to a deployment. ``k`` is the number of results per list and defaults to 20."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextread.functions.vectors import score
from nextread.operators import (
    approximate,
    baskets,
    pairs,
    projection,
    recommend,
    rerank,
)
from nextread.operators.approximate import INDEX_PASSES, CellIndex
from nextread.operators.behaviors import filter_paid_sales, build_sales_behaviors
from nextread.operators.sessions import get_latest_sessions
from nextread.operators.weights import get_purchased_books
from nextread.plans.models import load_cell_index, load_projection
from nextread.plans.workspace import BOOKS, USERS, Workspace


def best_books(workspace: Workspace, k: int | None = None) -> DataFrame:
    """Return each user's top-k books using exact similarity search."""
    return recommend.recommend(*workspace.users_and_books(), k)


def approximate_best_books(
    workspace: Workspace,
    k: int | None = None,
    probes: int | None = None,
    index_passes: int = INDEX_PASSES,
) -> DataFrame:
    """Return each user's top-k books by probing the nearest cells of an index built for this run."""
    users, books = workspace.users_and_books()
    return approximate.recommend_approximately(
        users, CellIndex.build(books, passes=index_passes), k, probes
    )


def indexed_best_books(
    workspace: Workspace, k: int | None = None, probes: int | None = None
) -> DataFrame:
    """Return each user's top-k books by probing the nearest cells of the stored index."""
    users, books = workspace.users_and_books()
    return approximate.recommend_approximately(
        users, load_cell_index(workspace, books), k, probes
    )


def compressed_best_books(
    workspace: Workspace,
    k: int | None = None,
    effort: int = projection.DEFAULT_OVERSAMPLING,
) -> DataFrame:
    """Return each user's top-k books, retrieved with the stored PCA projection and rescored exactly."""
    users, books = workspace.searched(USERS, BOOKS)
    return projection.recommend_compressed(
        users, books, load_projection(workspace, books), k, effort
    )


def fresh_best_books(workspace: Workspace, k: int | None = None) -> DataFrame:
    """Return each user's top-k listed books, computed directly from the facts to avoid stale points."""
    weights = workspace.weights()
    books = workspace.book_vector_set()
    return recommend.recommend_from_weights(
        weights, books, workspace.table("dim_books"), k
    )


def unbought_books(workspace: Workspace, k: int | None = None) -> DataFrame:
    """Return each user's top-k books, excluding those they purchased and did not return."""
    purchased_books = get_purchased_books(
        build_sales_behaviors(
            workspace.table("fact_sales"), workspace.settings.paid_statuses
        )
    )
    return recommend.recommend_excluding_pairs(
        *workspace.users_and_books(), purchased_books, k
    )


def books_for_every_account(workspace: Workspace, k: int | None = None) -> DataFrame:
    """Return recommendations for every account, falling back to bestsellers for those without a profile."""
    accounts, catalog = workspace.tables("dim_users", "dim_books")
    return recommend.recommend_with_fallback(
        accounts, *workspace.users_and_books(), catalog, k
    )


def favorite_category_books(workspace: Workspace, k: int | None = None) -> DataFrame:
    """Return each user's top-k books within their highest-weighted category."""
    return recommend.recommend_in_favorite_category(
        *workspace.users_and_books(), workspace.weights(), k
    )


def distinct_works(workspace: Workspace, k: int | None = None) -> DataFrame:
    """Return each user's top-k works, deduplicating listings of the same title."""
    return recommend.recommend_distinct_works(*workspace.users_and_books(), k)


def last_session_books(workspace: Workspace, k: int | None = None) -> DataFrame:
    """Return each user's top-k books based only on their latest session."""
    session_weights = workspace.weights(get_latest_sessions(workspace.site_behaviors()))
    return recommend.recommend_within_collection(
        session_weights, workspace.searched_books(), k
    )


def explained_books(workspace: Workspace, k: int | None = None) -> DataFrame:
    """Return each recommendation with the most similar book from the user's history as its explanation."""
    return rerank.recommend_with_reasons(
        *workspace.users_and_books(), workspace.weights(), k
    )


def diverse_books(workspace: Workspace, k: int | None = None) -> DataFrame:
    """Rerank each user's top 100 books to select ``k`` that balance relevance and diversity."""
    return rerank.recommend_diverse(*workspace.users_and_books(), k)


def similar_books(workspace: Workspace, k: int | None = None) -> DataFrame:
    """Return each book's nearest neighbours, excluding itself, for more-like-this recommendations."""
    return recommend.similar_books(workspace.searched_books(), k)


def approximate_similar_books(
    workspace: Workspace,
    k: int | None = None,
    probes: int | None = None,
    index_passes: int = INDEX_PASSES,
) -> DataFrame:
    """Build an approximate nearest-neighbour graph for a catalog that is too large for exact search."""
    books = workspace.searched_books()
    return approximate.find_approximate_neighbours(
        books.frame, CellIndex.build(books, passes=index_passes), k, probes
    )


def new_book_audience(workspace: Workspace, k: int = recommend.MAX_K) -> DataFrame:
    """Return the top-k users for each listed book that is not yet in the book collection."""
    users, published_books = workspace.searched(USERS, BOOKS)
    catalog_ids = workspace.table("dim_books").select(F.col("book_id").alias("id"))
    unpublished_ids = catalog_ids.join(published_books.rows, "id", "left_anti")
    book_vectors = workspace.book_vector_set()
    users.space.admit(book_vectors.space, "the user points")
    return recommend.find_book_audience(
        book_vectors.frame.join(unpublished_ids, "id", "left_semi"), users, k
    )


def bought_together(workspace: Workspace, k: int | None = None) -> DataFrame:
    """Return each book's most frequent co-purchases with their content similarity scores."""
    book_vectors = workspace.book_vector_set()
    sales = filter_paid_sales(
        workspace.table("fact_sales"), workspace.settings.paid_statuses
    )
    co_purchases = baskets.rank_co_purchases(sales, k)
    scored_pairs = pairs.with_cosines(
        co_purchases, "book_id", book_vectors, "other_book_id", book_vectors
    )
    return scored_pairs.select(*co_purchases.columns, score("cosine").alias("score"))
