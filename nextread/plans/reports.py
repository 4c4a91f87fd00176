"""Reports on source data quality, interaction weights and recommendations."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextread.functions.vectors import score
from nextread.operators import (
    audits,
    categories,
    clustering,
    conversion,
    evaluation,
    pairs,
    serving,
    sketches,
)
from nextread.operators.approximate import CellIndex
from nextread.operators.attribution import ATTRIBUTION_WINDOW_HOURS, conversion_by_rank
from nextread.operators.behaviors import drop_null_ids
from nextread.operators.profiles import user_profiles
from nextread.operators.recommend import (
    recommend,
    recommend_from_weights,
    recommend_popular,
)
from nextread.operators.weights import decayed_weights
from nextread.plans.workspace import BOOKS, USERS, Workspace
from nextread.runtime import materialize, union_with_label

SOURCE_TABLES = (
    "dim_books",
    "dim_users",
    "dim_date",
    "fact_cart",
    "fact_reviews",
    "fact_sales",
)
# Maps each behavior table to its (user id column, timestamp column).
FEEDS = {
    "fact_cart": ("buyer_id", "added_at"),
    "fact_sales": ("buyer_id", "order_date"),
    "behavior_log": ("user_id", "timestamp"),
}
CURVE_EFFORTS = (1, 2, 4, 8, 16)


def check_sources(workspace: Workspace) -> DataFrame:
    """Return row counts for the six source tables, raising an error that names any unreadable table."""
    return audits.count_table_rows(
        dict(zip(SOURCE_TABLES, workspace.tables(*SOURCE_TABLES)))
    )


def feed_quality(workspace: Workspace) -> DataFrame:
    """Audit each behavior feed for null keys, orphaned foreign keys, anomalous quantities and duplicates."""
    users, catalog, *feeds = workspace.tables("dim_users", "dim_books", *FEEDS)
    audit_dfs = (
        audits.audit_source_quality(name, feed, *FEEDS[name], users, catalog)
        for name, feed in zip(FEEDS, feeds)
    )
    return reduce(DataFrame.unionByName, audit_dfs)


def payment_statuses(workspace: Workspace) -> DataFrame:
    """Report the weight of each payment status and whether it passes the paid filter."""
    settings = workspace.settings
    return audits.payment_statuses(
        workspace.table("fact_sales"), settings.paid_statuses, settings.action_weights
    )


def daily_volume(workspace: Workspace) -> DataFrame:
    """Report cart and purchase volume for every calendar day to expose gaps in the feeds."""
    return audits.daily_volume(
        workspace.behaviors(),
        workspace.table("dim_date"),
        workspace.settings.action_weights,
    )


def embedding_coverage(workspace: Workspace) -> DataFrame:
    """Report how much of each user's weight comes from books with a valid embedding."""
    vectors, space = workspace.book_vectors()
    return audits.embedding_coverage(workspace.weights(), vectors, space.width)


def outdated_ratings(workspace: Workspace) -> DataFrame:
    """Find books where the rating in the book text differs from the latest review snapshot."""
    return audits.outdated_ratings(*workspace.tables("dim_books", "fact_reviews"))


def book_reach(workspace: Workspace) -> DataFrame:
    """Return the approximate distinct user count per book across all feeds."""
    interactions = (
        feed.select(user_col, "book_id")
        for feed, (user_col, _) in zip(workspace.tables(*FEEDS), FEEDS.values())
    )
    return sketches.book_reach(
        reduce(DataFrame.union, interactions).toDF("user_id", "book_id")
    )


def weight_quantiles(workspace: Workspace) -> DataFrame:
    """Compute quantiles of weights, books per user and users per book."""
    return sketches.weight_quantiles(workspace.weights())


def learned_action_weights(workspace: Workspace) -> DataFrame:
    """Estimate how strongly view, click, wishlist and cart events predict a purchase."""
    return conversion.learn_action_weights(workspace.site_behaviors())


def cart_fit(workspace: Workspace) -> DataFrame:
    """Compute the cosine similarity between each user's stored profile and each book they added to a cart."""
    users, books = workspace.searched(USERS, BOOKS)
    cart_pairs = (
        workspace.table("fact_cart")
        .select(F.col("buyer_id").alias("user_id"), "book_id")
        .dropna()
        .distinct()
    )
    scored_pairs = pairs.with_cosines(cart_pairs, "user_id", users, "book_id", books)
    return scored_pairs.select("user_id", "book_id", score("cosine").alias("score"))


def holdout_metrics(
    workspace: Workspace, cut_off: datetime, end: datetime
) -> DataFrame:
    """Evaluate recommendations built from events before ``cut_off`` against holdout purchases up to ``end``."""
    train_df, targets = evaluation.split_by_time(workspace.behaviors(), cut_off, end)
    books = workspace.book_vector_set()
    catalog = workspace.table("dim_books")
    train_weights = workspace.weights(train_df).join(
        targets.select("user_id").distinct(), "user_id", "left_semi"
    )
    return evaluation.ranking_metrics(
        recommend_from_weights(train_weights, books, catalog), targets
    )


def compare_methods(
    workspace: Workspace, cut_off: datetime, end: datetime
) -> DataFrame:
    """Compare holdout metrics for undecayed weights, time-decayed weights and a popularity baseline."""
    train_df, targets = evaluation.split_by_time(
        drop_null_ids(workspace.behaviors()), cut_off, end
    )
    weights, targets = materialize(workspace.weights(train_df)), materialize(targets)
    decayed = decayed_weights(
        train_df, cut_off, action_weights=workspace.settings.action_weights
    )
    books = workspace.book_vector_set()
    catalog = workspace.table("dim_books")
    popularity = (
        weights.groupBy("book_id").count().join(catalog, "book_id", "left_semi")
    )
    holdout_users = targets.select("user_id").distinct()
    weights, decayed = (
        df.join(holdout_users, "user_id", "left_semi") for df in (weights, decayed)
    )
    recs_by_method = {
        "content": recommend_from_weights(weights, books, catalog),
        "decayed": recommend_from_weights(decayed, books, catalog),
        "popular": recommend_popular(
            weights.select("user_id").distinct(), popularity, "count"
        ),
    }
    return union_with_label(
        "method",
        {
            name: evaluation.ranking_metrics(recs, targets)
            for name, recs in recs_by_method.items()
        },
    )


def request_outcomes(workspace: Workspace) -> DataFrame:
    """Count served and unserved recommendation requests per hour, with failure reasons."""
    return serving.request_outcomes(
        workspace.table("recommend_requests"), *workspace.searched(USERS)
    )


def recommendation_conversion(
    workspace: Workspace, credit_hours: float = ATTRIBUTION_WINDOW_HOURS
) -> DataFrame:
    """Report the actions attributed to impressions and the purchase conversion rate for each rank."""
    impressions = serving.impressions(
        workspace.table("recommend_requests"), *workspace.users_and_books()
    )
    return conversion_by_rank(impressions, workspace.site_behaviors(), credit_hours)


def profile_drift(workspace: Workspace, k: int | None = None) -> DataFrame:
    """Measure the drift and top-k overlap between each user's recomputed and published profiles."""
    vectors, (users, books) = workspace.book_vector_set(), workspace.users_and_books()
    books.space.admit(vectors.space, "the book points")
    return evaluation.profile_drift(
        user_profiles(workspace.weights(), vectors), users, books, k
    )


def catalog_exposure(workspace: Workspace, k: int | None = None) -> DataFrame:
    """Count recommendations per book to find books never recommended and delisted books still recommended."""
    users, books = workspace.users_and_books()
    return evaluation.catalog_exposure(
        recommend(users, books, k), workspace.table("dim_books"), books
    )


def recall_curve(workspace: Workspace, k: int | None = None) -> DataFrame:
    """Measure cell index recall and scan cost at five probe counts, using the 16 lowest-id books as centroids."""
    users, books = workspace.users_and_books()
    centroids = clustering.Centres.from_points(
        books.usable().orderBy("id").limit(max(CURVE_EFFORTS)), books.width
    )
    return CellIndex.around(centroids, books).recall_curve(users, CURVE_EFFORTS, k)


def user_segments(
    workspace: Workspace, segments: int = clustering.SEGMENTS
) -> DataFrame:
    """Cluster user profiles and return each user's segment, with its size and best-matching book."""
    return clustering.user_segments(*workspace.searched(USERS, BOOKS), segments)


def predicted_categories(workspace: Workspace) -> DataFrame:
    """Return each book's actual category and the category predicted from its nearest neighbors."""
    return categories.predict_categories(
        workspace.table("dim_books"), workspace.book_vector_set()
    )
