"""Estimate how strongly each action predicts a purchase, to validate the manually configured action weights."""

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextread.operators.skew import salted_join
from nextread.operators.weights import USER_BOOK_KEYS
from nextread.runtime import empty_frame, materialize

SIGNALS = ("view", "click", "wishlist", "cart")


def build_purchase_examples(behaviors: DataFrame) -> DataFrame:
    """Build training examples per user-book pair: signal counts before the first purchase and a ``bought`` label."""
    valid_events = behaviors.dropna(subset=[*USER_BOOK_KEYS, "timestamp"]).filter(
        F.col("action").isin("purchase", *SIGNALS)
    )
    events = materialize(
        valid_events.groupBy(*USER_BOOK_KEYS, "action", "timestamp").count()
    )
    is_purchase = F.col("action") == "purchase"
    first_purchases = (
        events.filter(is_purchase)
        .groupBy(*USER_BOOK_KEYS)
        .agg(F.min("timestamp").alias("bought_at"))
    )
    return (
        salted_join(
            events.filter(~is_purchase),
            first_purchases,
            USER_BOOK_KEYS,
            "timestamp",
            "left",
        )
        .filter(F.col("bought_at").isNull() | (F.col("timestamp") < F.col("bought_at")))
        .groupBy(*USER_BOOK_KEYS, F.col("bought_at").isNotNull().alias("bought"))
        .agg(
            *(
                F.sum(
                    F.when(F.col("action") == name, F.col("count")).otherwise(0)
                ).alias(name)
                for name in SIGNALS
            )
        )
    )


def learn_action_weights(behaviors: DataFrame, l2_penalty: float = 0.0005) -> DataFrame:
    """Fit a logistic regression of purchase on each signal's ``ln(1 + count)`` and return ``(term, coefficient)``.

    The objective is mean log loss plus ``l2_penalty`` times the sum of squared coefficients; the intercept is
    not regularised. Identical examples are aggregated into one weighted row before fitting. The result is
    empty unless both classes are present.
    """
    spark = behaviors.sparkSession
    example_counts = materialize(
        build_purchase_examples(behaviors).groupBy("bought", *SIGNALS).count()
    )
    if example_counts.select("bought").distinct().count() < 2:
        return empty_frame(spark, "term string, coefficient double")
    examples = example_counts.select(
        array_to_vector(F.array(*map(F.log1p, SIGNALS))).alias("features"),
        F.col("bought").cast("double").alias("label"),
        F.col("count").cast("double"),
    )
    # Spark's L2 term is regParam / 2 times the sum of squared coefficients, hence the factor of 2.
    model = LogisticRegression(
        weightCol="count", regParam=2 * l2_penalty, standardization=False, tol=1e-9
    ).fit(examples)
    coefficients = {
        "term": ["intercept", *SIGNALS],
        "coefficient": [model.intercept, *model.coefficients.toArray()],
    }
    return spark.createDataFrame(pa.table(coefficients))
