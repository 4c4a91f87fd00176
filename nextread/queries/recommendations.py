"""Recommendation queries using exact similarity search over the vector collections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextread.functions.vectors import is_usable
from nextread.operators import recommend
from nextread.plans import rankings, reports, serving
from nextread.queries import definitions as sql
from nextread.queries.inputs import read_only, create_source_vector_workspace

SIMILARITY_JOIN_SQL = sql.TOP_BOOKS


def similarity_join(
    spark: SparkSession, folder: str, k: int | None = None
) -> DataFrame:
    """Return the top-k most similar books for each user in the collection."""
    return rankings.best_books(read_only(spark, folder), k)


RECOMMEND_FOR_USER_SQL = sql.top(
    sql.cosine_scores(f"{sql.USERS} ORDER BY id LIMIT 1", sql.BOOKS)
)


def recommend_for_user(
    spark: SparkSession, folder: str, user_id: int | None = None, k: int | None = None
) -> DataFrame:
    """Return the top-k most similar books for one user, defaulting to the lowest id with a usable vector."""
    users, books = read_only(spark, folder).users_and_books()
    if user_id is None:
        user_id = users.filter(is_usable("vector")).agg(F.min("id")).first()[0]
    return recommend.recommend_for_user(users, books, user_id, k)


_RECOMMENDATION_ENTRIES = "coalesce(list({book_id: book_id, score: score} ORDER BY rank) FILTER (rank IS NOT NULL), [])"
RECOMMENDATION_LISTS_SQL = f"""
SELECT user_id, {_RECOMMENDATION_ENTRIES} AS recommendations FROM dim_users LEFT JOIN ({sql.TOP_BOOKS}) USING (user_id)
GROUP BY user_id"""


def recommendation_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Write one ranked recommendation list per user as JSON and return the lists."""
    return serving.write_lists(create_source_vector_workspace(spark, folder))


SERVE_RECOMMENDATION_REQUESTS_SQL = f"""
WITH asked AS (
    SELECT DISTINCT request_id, user_id, coalesce(top_k, 20) AS k, user_id IS NOT NULL AND k BETWEEN 1 AND 100 AS ok
    FROM recommend_requests)
SELECT request_id, asked.user_id, if(ok, 'ok', 'invalid') AS status, CASE WHEN ok THEN {_RECOMMENDATION_ENTRIES} END AS recommendations
FROM asked LEFT JOIN ({sql.top(sql.cosine_scores(sql.USERS, sql.BOOKS), 100)}) best
    ON best.user_id = asked.user_id AND rank <= k
GROUP BY request_id, asked.user_id, ok"""


def serve_recommendation_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return the service response for each distinct request."""
    return serving.serve_requests(create_source_vector_workspace(spark, folder))


COSINE_SCORE_SQL = f"""
WITH carted AS (
    SELECT DISTINCT buyer_id AS user_id, book_id FROM fact_cart WHERE buyer_id IS NOT NULL AND book_id IS NOT NULL)
SELECT user_id, book_id, score FROM carted LEFT JOIN (
    SELECT user_id, book_id, round({sql.cosine("u.vector", "b.vector")}, 4) + 0.0 AS score
    FROM carted JOIN ({sql.USERS}) u ON u.id = user_id JOIN ({sql.BOOKS}) b ON b.id = book_id
) USING (user_id, book_id)"""


def cosine_score(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the cosine similarity between each user's stored profile and each book added to their cart."""
    return reports.cart_fit(read_only(spark, folder))


RECOMMEND_FROM_FACTS_SQL = sql.top(
    sql.cosine_scores(
        sql.usable_points(sql.PROFILES, "user_id", "embedding"), sql.LISTED_MODEL_BOOKS
    )
)


def recommend_from_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each user's top catalog books directly from the fact tables, avoiding stale points."""
    return rankings.fresh_best_books(read_only(spark, folder))


RECOMMEND_UNBOUGHT_SQL = sql.top(f"""
FROM ({sql.cosine_scores(sql.USERS, sql.BOOKS)}) ANTI JOIN (
    SELECT user_id AS query, book_id AS item FROM ({sql.PURCHASES}) GROUP BY ALL HAVING sum(quantity) > 0
) USING (query, item)""")


def recommend_unbought(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top books for each user in the collection, excluding purchases that were not fully returned."""
    return rankings.unbought_books(read_only(spark, folder))


RECOMMEND_WITH_FALLBACK_SQL = f"""
SELECT *, 'personal' AS source FROM ({sql.TOP_BOOKS}) SEMI JOIN dim_users USING (user_id)
UNION ALL
SELECT user_id, rank, book_id, NULL, 'popular'
FROM dim_users JOIN (
    SELECT book_id, (row_number() OVER (ORDER BY purchase_count DESC NULLS LAST, book_id))::INT AS rank FROM dim_books
) ON rank <= 20
WHERE user_id NOT IN (SELECT id FROM ({sql.USERS}))"""


def recommend_with_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Return personalized recommendations, falling back to bestsellers for users without a profile."""
    return rankings.books_for_every_account(read_only(spark, folder))


_WITHIN_CATEGORY = sql.cosine_scores(
    f"FROM ({sql.USERS}) JOIN favorites ON user_id = id",
    "FROM shelved",
    "q.category = i.category",
)
RECOMMEND_IN_FAVORITE_CATEGORY_SQL = f"""
WITH shelved AS (
    SELECT id, vector, payload.category FROM book_collection
    WHERE {sql.usable("vector")} AND payload.category IS NOT NULL),
favorites AS (
    SELECT user_id, category FROM ({sql.NON_NULL_WEIGHTS}) JOIN shelved ON id = book_id GROUP BY user_id, category
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY sum(weight) DESC, category) = 1)
SELECT user_id, category, rank, book_id, score FROM ({sql.top(_WITHIN_CATEGORY)}) JOIN favorites USING (user_id)"""


def recommend_in_favorite_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top books for each user in the collection, limited to their highest-weighted category."""
    return rankings.favorite_category_books(read_only(spark, folder))


_BEST_LISTINGS = f"""
FROM ({sql.cosine_scores(sql.USERS, sql.BOOKS)}) JOIN works ON book_id = item
QUALIFY row_number() OVER (PARTITION BY query, work ORDER BY round(cosine, 10) DESC, item) = 1"""
RECOMMEND_DISTINCT_TITLES_SQL = f"""
WITH named AS (
    SELECT id, lower(trim(coalesce(payload.title, ''), ' ')) AS title,
           lower(trim(coalesce(payload.author, ''), ' ')) AS author
    FROM book_collection WHERE {sql.usable("vector")}),
works AS (
    SELECT id AS book_id, min(id) OVER same AS work, count(*) OVER same AS listings FROM named
    WINDOW same AS (PARTITION BY title, author, CASE WHEN title = '' THEN id END))
SELECT user_id, rank, book_id, score, listings FROM ({sql.top(_BEST_LISTINGS)}) JOIN works USING (book_id)"""


def recommend_distinct_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top books for each user in the collection, deduplicated by title and author."""
    return rankings.distinct_works(read_only(spark, folder))


_LAST_SESSIONS = """
FROM (
    SELECT *, epoch_us("timestamp") - lag(epoch_us("timestamp")) OVER (PARTITION BY user_id ORDER BY "timestamp")
        AS pause
    FROM behavior_log WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL)
QUALIFY "timestamp" >= max("timestamp") FILTER (pause IS NULL OR pause > 1800e6) OVER (PARTITION BY user_id)"""
_SESSION_PROFILES = sql.means(
    sql.non_null_weights(_LAST_SESSIONS),
    f"FROM ({sql.BOOKS}) books(book_id, embedding)",
)
RECOMMEND_FROM_LAST_SESSION_SQL = sql.top(
    sql.cosine_scores(
        sql.usable_points(_SESSION_PROFILES, "user_id", "embedding"), sql.BOOKS
    )
)


def recommend_from_last_session(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's top books based only on their most recent session."""
    return rankings.last_session_books(read_only(spark, folder))


EXPLAIN_RECOMMENDATIONS_SQL = f"""
WITH shown AS MATERIALIZED ({sql.TOP_BOOKS}), books AS MATERIALIZED ({sql.BOOKS}),
reasons AS (
    SELECT user_id, rank, owned.book_id AS because_book_id, {sql.cosine("a.vector", "b.vector")} AS cosine
    FROM shown JOIN ({sql.NON_NULL_WEIGHTS}) owned USING (user_id)
    JOIN books a ON a.id = shown.book_id JOIN books b ON b.id = owned.book_id
    WHERE shown.book_id <> owned.book_id
    QUALIFY row_number() OVER (PARTITION BY user_id, rank ORDER BY round(cosine, 10) DESC, owned.book_id) = 1)
SELECT shown.*, because_book_id, round(cosine, 4) + 0.0 AS because_score
FROM shown LEFT JOIN reasons USING (user_id, rank)"""


def explain_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each recommendation with the most similar book from the user's interaction history."""
    return rankings.explained_books(read_only(spark, folder))


def recommend_diverse(spark: SparkSession, folder: str) -> DataFrame:
    """Rerank the top 100 candidates for diversity and return 20 books for each user in the collection."""
    return rankings.diverse_books(read_only(spark, folder))


SIMILAR_BOOKS_SQL = sql.top(
    sql.cosine_scores(sql.BOOKS, sql.BOOKS, "q.id <> i.id"),
    20,
    "book_id",
    "similar_book_id",
)


def similar_books(spark: SparkSession, folder: str) -> DataFrame:
    """Return each published book's nearest neighbors, excluding itself, for item-to-item recommendations."""
    return rankings.similar_books(read_only(spark, folder))


NEW_BOOK_AUDIENCE_SQL = sql.top(
    sql.cosine_scores(
        f"FROM ({sql.LISTED_MODEL_BOOKS}) ANTI JOIN (SELECT id FROM book_collection) USING (id)",
        sql.USERS,
    ),
    100,
    "book_id",
    "user_id",
)


def new_book_audience(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 100 most similar users for each catalog book not yet published to the collection."""
    return rankings.new_book_audience(read_only(spark, folder))


BOUGHT_TOGETHER_SQL = f"""
WITH lines AS (SELECT DISTINCT order_id, book_id FROM fact_sales WHERE {sql.PAID} AND coalesce(quantity, 1) > 0),
books AS MATERIALIZED ({sql.MODEL_BOOKS}),
companions AS MATERIALIZED (
    SELECT a.book_id, (row_number() OVER (PARTITION BY a.book_id ORDER BY count(*) DESC, b.book_id))::INT AS rank,
           b.book_id AS other_book_id, count(*) AS order_count
    FROM lines a JOIN lines b ON a.order_id = b.order_id AND a.book_id <> b.book_id
    GROUP BY a.book_id, b.book_id QUALIFY rank <= 20)
SELECT companions.*, score FROM companions LEFT JOIN (
    SELECT book_id, other_book_id, round({sql.cosine("a.vector", "b.vector")}, 4) + 0.0 AS score
    FROM companions JOIN books a ON a.id = book_id JOIN books b ON b.id = other_book_id
) USING (book_id, other_book_id)"""


def bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Return the books most frequently co-purchased with each book, with their content similarity."""
    return rankings.bought_together(read_only(spark, folder))
