"""Queries that derive behavior events and interaction weights from the fact tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextread.functions import actions, times
from nextread.operators import behaviors, weights
from nextread.plans import users
from nextread.queries import definitions as sql
from nextread.queries.inputs import (
    LAST_LOAD_START,
    YEAR_END,
    read_only,
    create_temp_workspace,
)
from nextread.runtime import empty_frame

CART_BEHAVIORS_SQL = sql.CARTS


def cart_behaviors(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each cart row to a behavior event."""
    return behaviors.build_cart_behaviors(read_only(spark, folder).table("fact_cart"))


PAID_SALES_SQL = f"SELECT * FROM fact_sales WHERE {sql.PAID}"


def paid_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return the order lines that count as paid."""
    return behaviors.filter_paid_sales(read_only(spark, folder).table("fact_sales"))


SALES_BEHAVIORS_SQL = sql.PURCHASES


def sales_behaviors(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each paid sale to a behavior event."""
    return behaviors.build_sales_behaviors(read_only(spark, folder).table("fact_sales"))


USER_BEHAVIORS_SQL = sql.BEHAVIORS


def user_behaviors(spark: SparkSession, folder: str) -> DataFrame:
    """Combine cart events and paid sales into a single log with parsed timestamps."""
    return read_only(spark, folder).behaviors()


EPOCH_TO_TIMESTAMP_SQL = (
    f"SELECT order_item_id, order_date, {sql.ORDER_TIME} AS ordered_at FROM fact_sales"
)


def epoch_to_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order line's raw epoch value and parsed timestamp."""
    ordered_at = times.epoch_to_timestamp("order_date").alias("ordered_at")
    return (
        read_only(spark, folder)
        .table("fact_sales")
        .select("order_item_id", "order_date", ordered_at)
    )


DEFAULT_QUANTITY_SQL = (
    "SELECT cart_id, quantity, coalesce(quantity, 1) AS counted_quantity FROM fact_cart"
)


def default_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """Return each cart row's raw quantity and its effective quantity, which defaults to 1 when null."""
    cart = read_only(spark, folder).table("fact_cart")
    return cart.select(
        "cart_id",
        "quantity",
        actions.quantity_or_default(cart).alias("counted_quantity"),
    )


ACTION_WEIGHT_SQL = f"SELECT user_id, book_id, action, {sql.BEHAVIOR_WEIGHT} AS weight FROM behavior_log"


def action_weight(spark: SparkSession, folder: str) -> DataFrame:
    """Return the weight of each logged event, or null if its action has no configured weight."""
    events = read_only(spark, folder).site_behaviors()
    return events.select(
        "user_id", "book_id", "action", weights.worth().alias("weight")
    )


USER_BOOK_WEIGHTS_SQL = sql.WEIGHTS


def user_book_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Build the weight matrix from cart events and paid sales, and return the stored table."""
    workspace = create_temp_workspace(spark, folder)
    users.build_weights(workspace)
    return workspace.written("user_book_weights")


BEHAVIOR_LOG_WEIGHTS_SQL = sql.weights("FROM behavior_log")


def behavior_log_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the weight matrix from the site's behavior log, using all five action types."""
    return weights.user_book_weights(read_only(spark, folder).site_behaviors())


INCREMENTAL_WEIGHTS_SQL = f"""
SELECT user_id, book_id, earlier.weight AS old_weight, later.weight AS new_weight
FROM ({sql.non_null_weights(sql.BEHAVIORS_BEFORE_DECEMBER)}) earlier
FULL JOIN ({sql.NON_NULL_WEIGHTS}) later USING (user_id, book_id)
WHERE old_weight IS DISTINCT FROM new_weight"""


def incremental_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally load the last month's facts into the stored totals and return the changed weights."""
    workspace = create_temp_workspace(spark, folder)
    users.add_load(workspace, "history", until=LAST_LOAD_START)
    return users.add_load(workspace, "last month", since=LAST_LOAD_START)


DECAYED_WEIGHTS_SQL = sql.decayed_weights("2026-01-01")


def decayed_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Compute time-decayed weights as of year end with a 90-day half-life."""
    return users.recent_weights(read_only(spark, folder), YEAR_END)


WEIGHTS_BACKFILL_SQL = f"""
SELECT d.date AS as_of, user_id, book_id, sum({sql.BEHAVIOR_WEIGHT})::BIGINT AS weight
FROM dim_date d JOIN ({sql.BEHAVIORS}) ON "timestamp" < d.date
WHERE day(d.date) = 1 AND month(d.date) IN (1, 4, 7, 10) AND user_id IS NOT NULL AND book_id IS NOT NULL
GROUP BY ALL HAVING weight > 0"""


def weights_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the weight matrix for each quarter start in ``dim_date`` and return the stored snapshots."""
    workspace = create_temp_workspace(spark, folder)
    if not users.backfill_weights(workspace):
        return empty_frame(
            spark, "as_of date, user_id bigint, book_id bigint, weight bigint"
        )
    return workspace.written("weight_snapshots").select(
        F.col("as_of").cast("date"), "user_id", "book_id", "weight"
    )
