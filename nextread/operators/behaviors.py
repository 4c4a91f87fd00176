"""Normalise carts, sales and site actions to one schema: ``(user_id, book_id, action, timestamp, quantity)``.

Rows are not deduplicated, and rows with null ids or timestamps are retained.
"""

import logging
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextread.functions.actions import PAID_STATUSES, quantity_or_default, is_paid
from nextread.functions.times import (
    is_in_time_range,
    parse_order_time,
    as_utc_timestamp,
)
from nextread.runtime import empty_frame
from nextread.sources.schemas import BEHAVIOR_LOG

logger = logging.getLogger(__name__)


def build_user_behaviors(
    cart: DataFrame, sales: DataFrame, paid_statuses: Iterable[str] = PAID_STATUSES
) -> DataFrame:
    """Union all cart rows and paid sales. Supports both batch and streaming DataFrames."""
    return build_cart_behaviors(cart).unionByName(
        build_sales_behaviors(sales, paid_statuses)
    )


def build_behaviors_between(
    cart: DataFrame,
    sales: DataFrame,
    since: datetime | None,
    until: datetime | None,
    paid_statuses: Iterable[str] = PAID_STATUSES,
) -> DataFrame:
    """Return the behaviours within a time range.

    Null timestamps are treated as earlier than any start time, and epochs beyond the year 9999 as later.
    """
    behaviors = build_cart_behaviors(cart).unionByName(
        build_sales_behaviors(sales, paid_statuses, clamp_times=True)
    )
    return behaviors.filter(is_in_time_range("timestamp", since, until))


def build_cart_behaviors(cart: DataFrame) -> DataFrame:
    """Map each row to a ``cart`` action. Warn and return no rows if a required column is missing."""
    if not _has_required_columns(cart, "fact_cart", "added_at"):
        return empty_frame(cart.sparkSession, BEHAVIOR_LOG)
    return _to_behavior_schema(
        cart, "buyer_id", F.lit("cart"), as_utc_timestamp(cart.schema["added_at"])
    )


def build_sales_behaviors(
    sales: DataFrame,
    paid_statuses: Iterable[str] = PAID_STATUSES,
    clamp_times: bool = False,
) -> DataFrame:
    """Map each paid sale to a ``purchase`` action. Warn and return no rows if a required column is missing."""
    if not _has_required_columns(sales, "fact_sales", "order_date"):
        return empty_frame(sales.sparkSession, BEHAVIOR_LOG)
    timestamp = parse_order_time(sales.schema["order_date"], clamp_times)
    return _to_behavior_schema(
        filter_paid_sales(sales, paid_statuses),
        "buyer_id",
        F.lit("purchase"),
        timestamp,
    )


def normalize_behavior_log(log: DataFrame) -> DataFrame:
    """Cast the site's action log to the behaviour schema, defaulting null quantities to 1."""
    return _to_behavior_schema(
        log, "user_id", F.col("action"), as_utc_timestamp(log.schema["timestamp"])
    )


def filter_paid_sales(
    sales: DataFrame, paid_statuses: Iterable[str] = PAID_STATUSES
) -> DataFrame:
    """Return the paid sales, or all sales if there is no ``payment_status`` column."""
    if "payment_status" not in sales.columns:
        return sales
    return sales.filter(is_paid(F.col("payment_status"), paid_statuses))


def drop_null_ids(df: DataFrame) -> DataFrame:
    """Drop rows with a null ``user_id`` or ``book_id``."""
    return df.filter("user_id IS NOT NULL AND book_id IS NOT NULL")


def _has_required_columns(fact: DataFrame, table_name: str, time_column: str) -> bool:
    missing = sorted({"buyer_id", "book_id", time_column}.difference(fact.columns))
    if missing:
        logger.warning(
            "Skipping %s, which lacks the required columns: %s",
            table_name,
            ", ".join(missing),
        )
    return not missing


def _to_behavior_schema(
    df: DataFrame, user_column: str, action: Column, timestamp: Column
) -> DataFrame:
    return df.select(
        F.col(user_column).cast("long").alias("user_id"),
        F.col("book_id").cast("long"),
        action.alias("action"),
        timestamp.alias("timestamp"),
        quantity_or_default(df).alias("quantity"),
    )
