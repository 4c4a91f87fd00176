"""Data quality checks for the source tables and evaluation metrics for the recommendations."""

from pyspark.sql import DataFrame, SparkSession

from nextread.operators.catalog import apply_changes
from nextread.plans import reports
from nextread.queries import definitions as sql
from nextread.queries.inputs import (
    HOLDOUT_START,
    YEAR_END,
    read_only,
    create_temp_workspace,
)

SCAN_TABLE_SQL = "SELECT * FROM dim_books"


def scan_table(spark: SparkSession, folder: str, name: str = "dim_books") -> DataFrame:
    """Read a source table by name, defaulting to the book catalog."""
    return read_only(spark, folder).table(name)


OVERWRITE_TABLE_SQL = sql.CHANGED_CATALOG


def overwrite_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write a working copy of the catalog, overwrite it with the updated catalog and read it back."""
    workspace = create_temp_workspace(spark, folder)
    listings = workspace.table("dim_books")
    workspace.write("working_catalog", listings)
    workspace.write(
        "working_catalog", apply_changes(listings, workspace.table("book_changes"))
    )
    return workspace.written("working_catalog")


TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}"
    for name in reports.SOURCE_TABLES
)


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows in each of the six source tables."""
    return reports.check_sources(read_only(spark, folder))


SOURCE_QUALITY_AUDIT_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS table_name, count(*) AS row_count,
           count(*) - count({user_col}) AS null_users, count(*) - count(book_id) AS null_books,
           count({user_col}) FILTER ({user_col} NOT IN (SELECT user_id FROM dim_users)) AS unknown_users,
           count(book_id) FILTER (book_id NOT IN (SELECT book_id FROM dim_books)) AS unknown_books,
           count(*) - count("{time_col}") AS null_times, count(*) - count(quantity) AS null_quantities,
           count(*) FILTER (quantity <= 0) AS nonpositive_quantities,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS repeated_rows
    FROM {name}""" for name, (user_col, time_col) in reports.FEEDS.items())


def source_quality_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count nulls, orphaned foreign keys, non-positive quantities and duplicate rows in each behavior feed."""
    return reports.feed_quality(read_only(spark, folder))


PAYMENT_STATUS_AUDIT_SQL = f"""
SELECT payment_status, {sql.PAID} AS kept,
       NOT {sql.PAID} AND lower(trim(payment_status, ' ')) IN ('paid', 'completed', 'success') AS near_miss,
       count(*) AS row_count, count(DISTINCT buyer_id) AS buyers,
       sum(10 * coalesce(quantity, 1)::BIGINT)::BIGINT AS weight
FROM fact_sales GROUP BY payment_status"""


def payment_status_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report the total weight of each payment status and whether it passes the paid filter."""
    return reports.payment_statuses(read_only(spark, folder))


DAILY_BEHAVIOR_VOLUME_SQL = f"""
SELECT date, action, count(quantity) AS row_count, count(DISTINCT user_id) AS users,
       coalesce(sum(worth), 0)::BIGINT AS weight
FROM (SELECT date, unnest(['cart', 'purchase']) AS action FROM dim_date)
LEFT JOIN (SELECT *, "timestamp"::DATE AS date, {sql.BEHAVIOR_WEIGHT} AS worth FROM ({sql.BEHAVIORS})) USING (date, action)
GROUP BY date, action"""


def daily_behavior_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Report cart and purchase volume for every calendar day to expose gaps in the feeds."""
    return reports.daily_volume(read_only(spark, folder))


EMBEDDING_COVERAGE_SQL = f"""
SELECT *, covered_weight / weight AS coverage FROM (
    SELECT user_id, count(*) AS books, count(covered) AS covered_books, sum(weight)::BIGINT AS weight,
           coalesce(sum(weight) FILTER (covered), 0)::BIGINT AS covered_weight
    FROM ({sql.NON_NULL_WEIGHTS})
    LEFT JOIN (SELECT book_id, true AS covered FROM book_vectors WHERE {sql.valid("embedding")}) USING (book_id)
    GROUP BY user_id)"""


def embedding_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the fraction of each user's interaction weight covered by books with a valid embedding."""
    return reports.embedding_coverage(read_only(spark, folder))


OUTDATED_BOOK_RATINGS_SQL = """
SELECT book_id, rating_avg, score, make_timestamp(epoch_us(snapshot_date)) AS snapshot_date
FROM dim_books JOIN (
    FROM fact_reviews WHERE snapshot_date IS NOT NULL AND isfinite(score)
    QUALIFY row_number() OVER (
        PARTITION BY book_id ORDER BY snapshot_date DESC, total_reviews_at_snapshot DESC NULLS LAST, score DESC) = 1
) USING (book_id)
WHERE rating_avg IS DISTINCT FROM score"""


def outdated_book_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Return books whose rating in the encoder input text differs from their latest review snapshot."""
    return reports.outdated_ratings(read_only(spark, folder))


def approximate_book_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct users who interacted with each book across all feeds."""
    return reports.book_reach(read_only(spark, folder))


def weight_matrix_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute quantiles of interaction weights, books per user and users per book."""
    return reports.weight_quantiles(read_only(spark, folder))


def _ranking_sql(weights: str) -> str:
    profiles = sql.usable_points(
        sql.means(weights, "FROM book_vectors"), "user_id", "embedding"
    )
    return sql.top(sql.cosine_scores(profiles, sql.LISTED_MODEL_BOOKS))


def _holdout_metrics_sql(rankings: str) -> str:
    return f"""
    WITH cuts(k) AS (VALUES (1), (5), (10), (20)),
    targets AS (
        SELECT DISTINCT user_id, book_id, true AS hit FROM ({sql.PURCHASES})
        WHERE book_id IS NOT NULL AND quantity > 0
          AND "timestamp" >= TIMESTAMP '2025-10-01' AND "timestamp" < TIMESTAMP '2026-01-01'),
    per_user AS (
        SELECT k, user_id, wanted, count(hit) AS hits, coalesce(sum(1 / log2(rank + 1)) FILTER (hit), 0) AS gain
        FROM ({rankings}) JOIN cuts ON rank <= k
        JOIN (SELECT user_id, count(*) AS wanted FROM targets GROUP BY user_id) USING (user_id)
        LEFT JOIN targets USING (user_id, book_id) GROUP BY ALL)
    SELECT k, count(user_id) AS users, avg((hits > 0)::INT) AS hit_rate, avg(hits / k) AS "precision",
           avg(hits / wanted) AS recall,
           avg(gain / list_sum(list_transform(range(least(k, wanted)), lambda place: 1 / log2(place + 2)))) AS ndcg
    FROM cuts LEFT JOIN per_user USING (k) GROUP BY k"""


_TRAINING_WEIGHTS = sql.non_null_weights(where="\"timestamp\" < TIMESTAMP '2025-10-01'")
HOLDOUT_EVALUATION_SQL = _holdout_metrics_sql(_ranking_sql(_TRAINING_WEIGHTS))


def holdout_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate recommendations built from earlier data against the last quarter's held-out purchases."""
    return reports.holdout_metrics(read_only(spark, folder), HOLDOUT_START, YEAR_END)


_POPULAR_LISTS = f"""
FROM (SELECT DISTINCT user_id FROM ({_TRAINING_WEIGHTS})) JOIN (
    SELECT book_id, row_number() OVER (ORDER BY count(*) DESC, book_id) AS rank
    FROM ({_TRAINING_WEIGHTS}) SEMI JOIN dim_books USING (book_id) GROUP BY book_id
) ON rank <= 20"""
COMPARE_RANKING_METHODS_SQL = f"""
SELECT 'content' AS method, * FROM ({HOLDOUT_EVALUATION_SQL})
UNION ALL SELECT 'decayed', * FROM ({_holdout_metrics_sql(_ranking_sql(sql.decayed_weights("2025-10-01")))})
UNION ALL SELECT 'popular', * FROM ({_holdout_metrics_sql(_POPULAR_LISTS)})"""


def compare_ranking_methods(spark: SparkSession, folder: str) -> DataFrame:
    """Compare last-quarter holdout metrics for raw weights, time-decayed weights and a popularity baseline."""
    return reports.compare_methods(read_only(spark, folder), HOLDOUT_START, YEAR_END)


REQUEST_OUTCOMES_SQL = f"""
SELECT date_trunc('hour', make_timestamp(epoch_us(requested_at))) AS hour_start,
       CASE WHEN user_id IS NULL OR top_k NOT BETWEEN 1 AND 100 THEN 'invalid' WHEN id IS NULL THEN 'unknown_user'
            WHEN {sql.usable("vector")} THEN 'answered' ELSE 'unusable_vector' END AS outcome,
       count(DISTINCT request_id) AS requests, count(DISTINCT user_id) AS users
FROM recommend_requests LEFT JOIN user_collection ON id = user_id GROUP BY ALL"""


def request_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Count recommendation requests by hour and outcome (answered, or the failure reason)."""
    return reports.request_outcomes(read_only(spark, folder))


RECOMMENDATION_CONVERSION_SQL = f"""
WITH shown AS MATERIALIZED (
    SELECT request_id, user_id, book_id, rank, requested_at
    FROM (SELECT DISTINCT request_id, user_id, coalesce(top_k, 20) AS k, requested_at FROM recommend_requests)
    JOIN ({sql.top(sql.cosine_scores(sql.USERS, sql.BOOKS), 100)}) USING (user_id)
    WHERE k BETWEEN 1 AND 100 AND rank <= k),
credited AS (
    SELECT request_id, rank, action
    FROM (SELECT *, row_number() OVER () AS line FROM behavior_log WHERE coalesce(quantity, 1) > 0)
    JOIN shown USING (user_id, book_id)
    WHERE epoch_us("timestamp") - epoch_us(requested_at) BETWEEN 0 AND 86400000000
    QUALIFY row_number() OVER (PARTITION BY line ORDER BY requested_at DESC, request_id DESC) = 1)
SELECT rank, count(DISTINCT request_id) AS impressions,
       count(*) FILTER (action = 'view') AS views, count(*) FILTER (action = 'click') AS clicks,
       count(*) FILTER (action = 'wishlist') AS wishlists, count(*) FILTER (action = 'cart') AS carts,
       count(*) FILTER (action = 'purchase') AS purchases,
       count(DISTINCT request_id) FILTER (action = 'purchase') / count(DISTINCT request_id) AS conversion_rate
FROM shown LEFT JOIN credited USING (request_id, rank) GROUP BY rank"""


def recommendation_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Count view, click, wishlist, cart and purchase events by rank, using a 24-hour attribution window."""
    return reports.recommendation_conversion(read_only(spark, folder))


PROFILE_DRIFT_SQL = f"""
WITH fresh AS MATERIALIZED ({sql.usable_points(sql.PROFILES, "user_id", "embedding")}),
kept AS (
    SELECT user_id AS id, count(*) AS books
    FROM ({sql.top(sql.cosine_scores("FROM fresh", sql.BOOKS))}) JOIN ({sql.TOP_BOOKS}) USING (user_id, book_id) GROUP BY ALL)
SELECT id AS user_id, {sql.cosine("fresh.vector", "held.vector")} AS similarity, coalesce(books, 0)::INT AS shared_books
FROM fresh JOIN ({sql.USERS}) held USING (id) LEFT JOIN kept USING (id)"""


def profile_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each user's recomputed and published profiles by cosine similarity and recommendation overlap."""
    return reports.profile_drift(read_only(spark, folder))


CATALOG_EXPOSURE_SQL = f"""
SELECT book_id, book_id IN (SELECT book_id FROM dim_books) AS in_catalog,
       book_id IN (SELECT id FROM ({sql.BOOKS})) AS searchable, count(rank) AS users, min(rank) AS best_rank
FROM (SELECT book_id FROM dim_books UNION SELECT id FROM book_collection)
LEFT JOIN ({sql.TOP_BOOKS}) USING (book_id) GROUP BY book_id"""


def catalog_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Count recommendations per book to find books with no exposure and delisted books still being recommended."""
    return reports.catalog_exposure(read_only(spark, folder))
