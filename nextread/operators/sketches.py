"""Approximate aggregations with bounded state per group, regardless of group size."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextread.operators.behaviors import drop_null_ids
from nextread.runtime import materialize

SKETCH_BITS = 14
QUANTILE_ACCURACY = 10_000


def book_reach(interactions: DataFrame) -> DataFrame:
    """Return ``(book_id, row_count, users)``: exact row counts and distinct user estimates (standard error under 1%).

    Each book has one theta sketch, which keeps the 16,384 lowest user hashes. A task shuffles at most one sketch
    per book, so state stays bounded for hot keys. Neither duplicates nor row order affect the estimate.
    """
    distinct_users = F.theta_sketch_estimate(F.theta_sketch_agg("user_id", SKETCH_BITS))
    valid_interactions = interactions.filter(F.col("book_id").isNotNull())
    return valid_interactions.groupBy("book_id").agg(
        F.count("*").alias("row_count"), distinct_users.alias("users")
    )


def weight_quantiles(
    weights: DataFrame, percentiles: Sequence[int] = (50, 90, 99, 100)
) -> DataFrame:
    """Return ``(metric, percentile, n, value)`` for weights, books per user and users per book.

    Percentiles are approximate, with a rank error of at most n / 10,000. Percentile 100 is the exact maximum.
    """
    pairs = materialize(drop_null_ids(weights))
    metrics = {
        "weight": pairs.select("weight"),
        "books_per_user": pairs.groupBy("user_id").count().select("count"),
        "users_per_book": pairs.groupBy("book_id").count().select("count"),
    }
    estimates = F.percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    agg_exprs = [
        F.count("*").alias("n"),
        estimates.alias("estimates"),
        F.max("value").alias("top"),
    ]
    summaries = [
        df.toDF("value").agg(F.lit(metric).alias("metric"), *agg_exprs)
        for metric, df in metrics.items()
    ]
    value = F.when(F.col("percentile") == 100, F.col("top")).otherwise(
        F.get("estimates", F.col("place"))
    )
    return (
        reduce(DataFrame.unionByName, summaries)
        .select(
            "*", F.posexplode(F.lit(list(percentiles))).alias("place", "percentile")
        )
        .select("metric", "percentile", "n", value.alias("value"))
    )
