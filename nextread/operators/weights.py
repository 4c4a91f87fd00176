"""The sparse user-book weight matrix: current, time-decayed and point-in-time weights.

Sums use map-side aggregation, so a hot user or book shuffles only one row per pair per task.
"""

from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextread.functions.actions import ACTION_WEIGHTS, action_weight
from nextread.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    timestamp_literal,
    utc_date,
)
from nextread.operators.behaviors import drop_null_ids

USER_BOOK_KEYS = ["user_id", "book_id"]
HALF_LIFE_DAYS = 90.0


def worth(action_weights: Mapping[str, int] = ACTION_WEIGHTS) -> Column:
    """Return the weight a behavior row contributes to its user-book pair, or null if its action has no weight."""
    return action_weight(F.col("action"), F.col("quantity"), action_weights)


def aggregate_weights(
    behaviors: DataFrame,
    action_weights: Mapping[str, int] = ACTION_WEIGHTS,
    keys: Sequence[str] = USER_BOOK_KEYS,
) -> DataFrame:
    """Sum ``weight`` per key. Zero and negative totals are kept because later rows may make them positive."""
    weighted_behaviors = behaviors.filter(F.col("action").isin(list(action_weights)))
    return weighted_behaviors.groupBy(*keys).agg(
        F.sum(worth(action_weights)).alias("weight")
    )


def filter_positive_weights(totals: DataFrame) -> DataFrame:
    """Keep rows with a positive weight, which indicates user interest."""
    return totals.filter(F.col("weight") > 0)


def user_book_weights(
    behaviors: DataFrame, action_weights: Mapping[str, int] = ACTION_WEIGHTS
) -> DataFrame:
    """Return ``(user_id, book_id, weight)`` for pairs with a positive total. Null ids are grouped like other values."""
    return filter_positive_weights(aggregate_weights(behaviors, action_weights))


def decayed_weights(
    behaviors: DataFrame,
    as_of: datetime,
    half_life_days: float = HALF_LIFE_DAYS,
    threshold: float = 0.001,
    action_weights: Mapping[str, int] = ACTION_WEIGHTS,
) -> DataFrame:
    """Sum the exponentially decayed weights of actions before ``as_of``, keeping totals above ``threshold``."""
    if half_life_days <= 0:
        raise ValueError(f"the half-life must be positive, not {half_life_days}")
    as_of_ts = timestamp_literal(as_of)
    age_days = (F.unix_micros(as_of_ts) - F.unix_micros("timestamp")) / (
        SECONDS_PER_DAY * MICROS_PER_SECOND
    )
    return (
        drop_null_ids(behaviors)
        .filter(F.col("timestamp") < as_of_ts)
        .groupBy(*USER_BOOK_KEYS)
        .agg(
            F.sum(worth(action_weights) * F.pow(0.5, age_days / half_life_days)).alias(
                "weight"
            )
        )
        .filter(F.col("weight") > threshold)
    )


def compute_weights_as_of(
    behaviors: DataFrame,
    dates: Sequence[date],
    action_weights: Mapping[str, int] = ACTION_WEIGHTS,
) -> DataFrame:
    """Return ``(as_of, user_id, book_id, weight)`` snapshots of the matrix at 00:00 UTC on each date.

    Each date is a conditional sum in a single aggregation, so the facts are read and shuffled
    once regardless of the number of snapshots.
    """
    events = drop_null_ids(behaviors).withColumns(
        {"day": utc_date("timestamp"), "worth": worth(action_weights)}
    )
    snapshots = [
        F.struct(
            F.lit(as_of).alias("as_of"),
            F.sum(F.when(F.col("day") < as_of, F.col("worth"))).alias("weight"),
        )
        for as_of in sorted(set(dates))
    ]
    totals = (
        events.filter(F.col("day") < max(dates))
        .groupBy(*USER_BOOK_KEYS)
        .agg(F.array(*snapshots).alias("snapshots"))
    )
    return filter_positive_weights(
        totals.select(*USER_BOOK_KEYS, F.inline("snapshots"))
    ).select("as_of", *USER_BOOK_KEYS, "weight")


def changed_weights(previous_totals: DataFrame, increments: DataFrame) -> DataFrame:
    """Return ``(user_id, book_id, old_weight, new_weight)`` for the weights changed by ``increments``.

    A weight is null if its pair is missing or its total is zero or negative.
    """
    old = F.col("earlier")
    new = F.coalesce(old, F.lit(0)) + F.col("weight")
    # Unlike the outer join, a semi join can broadcast a small load, which avoids shuffling the stored totals.
    affected_totals = previous_totals.join(increments, USER_BOOK_KEYS, "left_semi")
    return (
        drop_null_ids(increments)
        .join(
            affected_totals.withColumnRenamed("weight", "earlier"),
            USER_BOOK_KEYS,
            "left",
        )
        .select(
            *USER_BOOK_KEYS,
            F.when(old > 0, old).alias("old_weight"),
            F.when(new > 0, new).alias("new_weight"),
        )
        .filter(~F.col("old_weight").eqNullSafe(F.col("new_weight")))
    )


def get_purchased_books(purchases: DataFrame) -> DataFrame:
    """Return the ``(user_id, book_id)`` pairs with more purchases than returns."""
    return user_book_weights(drop_null_ids(purchases), {"purchase": 1}).select(
        *USER_BOOK_KEYS
    )
