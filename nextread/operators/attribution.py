"""Last-touch attribution of site actions to recommendation impressions.

This is an as-of join. Impressions and actions are unioned into one timeline per user and book, which avoids
joining each action to all earlier impressions. The timeline is split into time buckets to spread a hot key
over many tasks; only each bucket's last impression is carried forward to later buckets.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nextread.functions.times import MICROS_PER_SECOND
from nextread.operators.behaviors import drop_null_ids
from nextread.operators.weights import USER_BOOK_KEYS
from nextread.runtime import materialize

# Maps each attributable action to its count column.
ACTION_COUNT_COLUMNS = {
    "view": "views",
    "click": "clicks",
    "wishlist": "wishlists",
    "cart": "carts",
    "purchase": "purchases",
}
ATTRIBUTION_WINDOW_HOURS = 24.0
TIME_BUCKET_MICROS = 60 * MICROS_PER_SECOND


def attribute_actions(
    impressions: DataFrame,
    behaviors: DataFrame,
    window_hours: float = ATTRIBUTION_WINDOW_HOURS,
) -> DataFrame:
    """Return ``(request_id, rank, views, ..., purchases)`` for each impression with an attributed action.

    ``impressions`` has columns ``(request_id, user_id, book_id, rank, requested_at)``. Each action is attributed
    to the latest impression for the same user and book within the preceding ``window_hours``, bounds inclusive.
    Ties go to the higher request id. Duplicate rows are all counted; rows without a user, book, timestamp or
    positive quantity are ignored.
    """
    if window_hours < 0:
        raise ValueError(f"the credit period cannot be negative, unlike {window_hours}")
    timeline = materialize(_build_timeline(impressions, behaviors))
    running_window = (
        Window.partitionBy(*USER_BOOK_KEYS, "slot")
        .orderBy("micros")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prior_buckets = (
        Window.partitionBy(*USER_BOOK_KEYS)
        .orderBy("slot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    latest_per_bucket = timeline.groupBy(*USER_BOOK_KEYS, "slot").agg(
        F.max("shown").alias("shown")
    )
    carryover = latest_per_bucket.select(
        *USER_BOOK_KEYS, "slot", F.max("shown").over(prior_buckets).alias("carried")
    )
    return (
        timeline.join(carryover, [*USER_BOOK_KEYS, "slot"])
        .withColumn(
            "latest", F.coalesce(F.max("shown").over(running_window), "carried")
        )
        .filter(F.greatest(*ACTION_COUNT_COLUMNS.values()) > 0)
        .filter(
            F.col("micros") - F.col("latest.micros")
            <= timedelta(hours=window_hours) // timedelta.resolution
        )
        .groupBy("latest.request_id", "latest.rank")
        .agg(*(F.sum(name).alias(name) for name in ACTION_COUNT_COLUMNS.values()))
    )


def conversion_by_rank(
    impressions: DataFrame,
    behaviors: DataFrame,
    window_hours: float = ATTRIBUTION_WINDOW_HOURS,
) -> DataFrame:
    """Return ``(rank, impressions, views, ..., purchases, conversion_rate)`` for each rank that was served.

    The conversion rate is the fraction of the rank's impressions with at least one attributed purchase.
    """
    impressions = materialize(
        impressions.select("request_id", *USER_BOOK_KEYS, "rank", "requested_at")
    )
    served_ranks = impressions.select("rank", F.lit(1).alias("impressions"))
    return (
        served_ranks.unionByName(
            attribute_actions(impressions, behaviors, window_hours),
            allowMissingColumns=True,
        )
        .groupBy("rank")
        .agg(
            *(
                F.zeroifnull(F.sum(name)).alias(name)
                for name in ("impressions", *ACTION_COUNT_COLUMNS.values())
            ),
            (F.count_if(F.col("purchases") > 0) / F.sum("impressions")).alias(
                "conversion_rate"
            ),
        )
    )


def _build_timeline(impressions: DataFrame, behaviors: DataFrame) -> DataFrame:
    """Return the time bucket (``slot``), last impression (``shown``) and action counts per user, book and timestamp."""
    served_at = F.unix_micros("requested_at").alias("micros")
    impression_events = impressions.select(
        *USER_BOOK_KEYS,
        served_at,
        F.struct(served_at, "request_id", "rank").alias("shown"),
    )
    eligible = drop_null_ids(behaviors).filter(
        F.col("action").isin(*ACTION_COUNT_COLUMNS) & (F.col("quantity") > 0)
    )
    action_events = eligible.dropna(subset="timestamp").select(
        *USER_BOOK_KEYS, F.unix_micros("timestamp").alias("micros"), "action"
    )
    counts = [
        F.count_if(F.col("action") == action).alias(name)
        for action, name in ACTION_COUNT_COLUMNS.items()
    ]
    return (
        impression_events.unionByName(action_events, allowMissingColumns=True)
        .groupBy(*USER_BOOK_KEYS, "micros")
        .agg(F.max("shown").alias("shown"), *counts)
        .withColumn(
            "slot", F.col("micros") - F.pmod("micros", F.lit(TIME_BUCKET_MICROS))
        )
    )
