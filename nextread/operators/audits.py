"""Data quality reports on source records that the jobs would silently accept, drop or mishandle."""

import math
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextread.functions.actions import (
    ACTION_WEIGHTS,
    PAID_STATUSES,
    action_weight,
    quantity_or_default,
    is_paid,
)
from nextread.functions.times import utc_date
from nextread.functions.vectors import DEFAULT_WIDTH, is_valid
from nextread.operators.behaviors import drop_null_ids
from nextread.operators.weights import worth


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``(table_name, row_count)`` for each table, including empty ones."""
    counts = [df.agg(F.lit(name), F.count("*")) for name, df in tables.items()]
    return reduce(DataFrame.union, counts).toDF("table_name", "row_count")


def audit_source_quality(
    table_name: str,
    fact: DataFrame,
    user_column: str,
    time_column: str,
    accounts: DataFrame,
    catalog: DataFrame,
) -> DataFrame:
    """Return one row counting a fact table's nulls, orphaned foreign keys, non-positive quantities and duplicates.

    Rows are aggregated by id before the lookup, so a hot key reaches the join as a single row.
    """

    def count_orphans(column: str, dimension_ids: DataFrame, metric: str) -> DataFrame:
        id_counts = fact.groupBy(F.col(column).alias("id")).count().dropna()
        return id_counts.join(dimension_ids.toDF("id"), "id", "left_anti").agg(
            F.sum("count").alias(metric)
        )

    conditions = {
        "row_count": F.lit(True),
        "null_users": F.col(user_column).isNull(),
        "null_books": F.col("book_id").isNull(),
        "null_times": F.col(time_column).isNull(),
        "null_quantities": F.col("quantity").isNull(),
        "nonpositive_quantities": F.col("quantity") <= 0,
    }
    occurrences = F.col("copies")
    counts = (
        fact.groupBy(*fact.columns)
        .agg(F.count("*").alias("copies"))
        .agg(
            *(
                F.sum(F.when(condition, occurrences)).alias(metric)
                for metric, condition in conditions.items()
            ),
            F.sum(occurrences - 1).alias("repeated_rows"),
        )
    )
    metrics = [
        *counts.columns[:3],
        "unknown_users",
        "unknown_books",
        *counts.columns[3:],
    ]
    return (
        counts.unionByName(
            count_orphans(user_column, accounts.select("user_id"), "unknown_users"),
            allowMissingColumns=True,
        )
        .unionByName(
            count_orphans("book_id", catalog.select("book_id"), "unknown_books"),
            allowMissingColumns=True,
        )
        .agg(
            F.lit(table_name).alias("table_name"),
            *(F.zeroifnull(F.sum(metric)).alias(metric) for metric in metrics),
        )
    )


def payment_statuses(
    sales: DataFrame,
    paid_statuses: Iterable[str] = PAID_STATUSES,
    action_weights: Mapping[str, int] = ACTION_WEIGHTS,
) -> DataFrame:
    """Return the row count, distinct buyers and total weight for each raw payment status.

    ``kept`` flags statuses that count as paid; ``near_miss`` flags those that match only after trimming spaces.
    """
    status = F.col("payment_status")
    paid = is_paid(status, paid_statuses)
    totals = sales.groupBy(status).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("buyer_id").alias("buyers"),
        F.sum(
            action_weight(F.lit("purchase"), quantity_or_default(sales), action_weights)
        ).alias("weight"),
    )
    near_miss = ~paid & is_paid(F.trim(status), paid_statuses)
    return totals.select(
        status,
        paid.alias("kept"),
        near_miss.alias("near_miss"),
        "row_count",
        "buyers",
        "weight",
    )


def daily_volume(
    behaviors: DataFrame,
    calendar: DataFrame,
    action_weights: Mapping[str, int] = ACTION_WEIGHTS,
) -> DataFrame:
    """Return ``(date, action, row_count, users, weight)`` for carts and purchases, zero-filling inactive days."""
    metrics = {
        "row_count": F.count("*"),
        "users": F.count_distinct("user_id"),
        "weight": F.sum(worth(action_weights)),
    }
    daily = behaviors.groupBy(utc_date("timestamp").alias("date"), "action").agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    date_spine = calendar.select(
        "date", F.explode(F.lit(["cart", "purchase"])).alias("action")
    )
    return date_spine.join(daily, ["date", "action"], "left").fillna(0, list(metrics))


def embedding_coverage(
    weights: DataFrame, book_vectors: DataFrame, width: int = DEFAULT_WIDTH
) -> DataFrame:
    """Return each user's book count and weight, both in total and for books with a valid embedding.

    ``coverage`` is the fraction of the user's weight on books with a valid embedding.
    """
    covered_books = book_vectors.filter(is_valid("embedding", width)).select(
        "book_id", F.lit(True).alias("covered")
    )
    return (
        drop_null_ids(weights)
        .join(covered_books, "book_id", "left")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("books"),
            F.count("covered").alias("covered_books"),
            F.sum("weight").alias("weight"),
            F.sum(F.when(F.col("covered"), F.col("weight")).otherwise(0)).alias(
                "covered_weight"
            ),
        )
        .withColumn("coverage", F.col("covered_weight") / F.col("weight"))
    )


def outdated_ratings(catalog: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return ``(book_id, rating_avg, score, snapshot_date)`` where the catalog and latest review snapshot differ."""
    latest = (
        reviews.filter(F.col("snapshot_date").isNotNull() & (F.abs("score") < math.inf))
        .groupBy("book_id")
        .agg(
            F.max(
                F.struct("snapshot_date", "total_reviews_at_snapshot", "score")
            ).alias("latest")
        )
    )
    joined = catalog.join(latest, "book_id").select(
        "book_id", "rating_avg", "latest.score", "latest.snapshot_date"
    )
    return joined.filter(~F.col("rating_avg").eqNullSafe(F.col("score")))
