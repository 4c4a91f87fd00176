"""Sessionization and hourly aggregation of the behaviour log."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nextread.functions.actions import ACTION_WEIGHTS
from nextread.functions.times import floor_div, utc_hour
from nextread.operators.recommend import validate_k
from nextread.operators.skew import salted_join, top_per_group
from nextread.operators.weights import filter_positive_weights, aggregate_weights

SESSION_GAP = timedelta(minutes=30)


def get_latest_sessions(
    behaviors: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Return the events in each user's latest session. Inactivity longer than ``gap`` starts a new session.

    A time bucket of length ``gap`` cannot span two sessions, so events are pre-aggregated to one row per user
    and bucket. Each user's window partition then scales with the log's time span, not with their event count.
    """
    gap_micros = gap // timedelta(microseconds=1)
    events = behaviors.dropna(subset=["user_id", "timestamp"]).withColumn(
        "micros", F.unix_micros("timestamp")
    )
    time_buckets = events.groupBy(
        "user_id", floor_div("micros", gap_micros).alias("slot")
    ).agg(F.min("micros").alias("first"), F.max("micros").alias("last"))
    idle_micros = F.col("first") - F.lag("last").over(
        Window.partitionBy("user_id").orderBy("slot")
    )
    session_starts = (
        time_buckets.withColumn("pause", idle_micros)
        .filter(F.col("pause").isNull() | (F.col("pause") > gap_micros))
        .groupBy("user_id")
        .agg(F.max("first").alias("session_start"))
    )
    joined = salted_join(
        events, session_starts, ["user_id"], F.struct("micros", "book_id")
    )
    return joined.filter(F.col("micros") >= F.col("session_start")).select(
        *behaviors.columns
    )


def compute_hourly_totals(
    behaviors: DataFrame, action_weights: Mapping[str, int] = ACTION_WEIGHTS
) -> DataFrame:
    """Sum action weights per book and UTC hour as ``(hour_start, book_id, weight)``, including anonymous users."""
    events = behaviors.dropna(subset=["book_id", "timestamp"]).withColumn(
        "hour_start", utc_hour("timestamp")
    )
    return aggregate_weights(events, action_weights, ["hour_start", "book_id"])


def rank_trending_books(totals: DataFrame, k: int | None = None) -> DataFrame:
    """Return ``(hour_start, rank, book_id, weight)`` for the k books with the highest positive totals per hour."""
    ranked = top_per_group(
        filter_positive_weights(totals),
        ["hour_start"],
        [F.desc("weight"), "book_id"],
        validate_k(k),
    )
    return ranked.select("hour_start", "rank", "book_id", "weight")
