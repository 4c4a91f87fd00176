"""Query plans for vector sets too large to broadcast and for skewed keys return the same rows as the default plans."""

import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from nextread.operators import idf, means, skew, vector_set
from nextread.operators.baskets import rank_co_purchases
from nextread.operators.profiles import user_profiles
from nextread.operators.recommend import recommend_excluding_pairs
from nextread.operators.skew import salted_join, salt_hot_groups
from nextread.operators.vector_set import VectorSet
from nextread.plans import rankings, reports, users
from nextread.plans.models import fit_projection
from nextread.queries import recommendations, vectors
from nextread.queries.inputs import SOURCE_VECTOR_SETTINGS
from nextread.queries.reports import PROFILE_DRIFT_SQL
from nextread.runtime import empty_frame
from tests.brute_force import directions, get_valid_vectors
from tests.comparison import assert_matches_sql
from tests.shop import make_edge_case_points

SMALL_LIMITS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "17",
}


@pytest.fixture(autouse=True)
def small_limits(spark):
    for name, value in SMALL_LIMITS.items():
        spark.conf.set(name, value)
    yield
    for name in SMALL_LIMITS:
        spark.conf.unset(name)


@pytest.mark.parametrize(
    "job",
    [
        rankings.diverse_books,
        rankings.approximate_best_books,
        rankings.compressed_best_books,
    ],
)
def test_ranking_is_independent_of_block_size(open_workspace, job):
    fit_projection(open_workspace(**SOURCE_VECTOR_SETTINGS))
    multi_block_df, single_block_df = (
        job(open_workspace(block_rows=size, **SOURCE_VECTOR_SETTINGS))
        for size in (24, None)
    )
    assert sorted(multi_block_df.collect()) == sorted(single_block_df.collect())


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (users.profiles_of_changed_books, vectors.REFRESH_AFFECTED_PROFILES_SQL),
        (reports.cart_fit, recommendations.COSINE_SCORE_SQL),
    ],
    ids=["means", "pairs"],
)
def test_falls_back_to_join_above_streaming_limit(
    open_workspace, odd_shop, monkeypatch, plans, job, statement
):
    monkeypatch.setattr(vector_set, "MAX_STREAMED_BLOCKS", 1)
    assert_matches_sql(
        job(open_workspace(block_rows=24, **SOURCE_VECTOR_SETTINGS)),
        statement,
        odd_shop,
    )
    assert "CartesianProduct" not in "".join(plans)


def test_block_plans_handle_empty_inputs(spark):
    points_df = spark.createDataFrame(make_edge_case_points(range(50), 4))
    empty_pairs_df = empty_frame(spark, "user_id bigint, book_id bigint, weight bigint")
    books = VectorSet(points_df, 4, 16)
    malformed_books = VectorSet(
        points_df.withColumn("vector", F.array(F.lit(1.0))), 4, 16
    )
    assert user_profiles(empty_pairs_df, books).collect() == []
    assert (
        recommend_excluding_pairs(points_df.limit(0), books, empty_pairs_df).collect()
        == []
    )
    assert (
        recommend_excluding_pairs(points_df, malformed_books, empty_pairs_df).collect()
        == []
    )


@pytest.mark.parametrize("block_rows", [1_000, 16])
@pytest.mark.parametrize("keep_zero", [True, False])
def test_profiles_are_weighted_means(spark, block_rows, keep_zero):
    points = make_edge_case_points(range(100), 4)
    valid_vectors = {
        book: vector
        for book, vector in get_valid_vectors(points, 4).items()
        if keep_zero or vector.any()
    }
    histories = {1: range(100), None: [1, 2, 96], 3: [5], 4: [93, 94, 500, None]}
    rows = [
        (user, book, 1 + (book or 0) ** 6)
        for user, history in histories.items()
        for book in history
    ]
    weights_df = spark.createDataFrame(
        rows, "user_id bigint, book_id bigint, weight bigint"
    )
    books = VectorSet(spark.createDataFrame(points), 4, block_rows)
    profiles = dict(user_profiles(weights_df, books, keep_zero).collect())
    assert profiles.keys() == {1, None, 3}
    for user, profile in profiles.items():
        user_weights = {
            book: weight
            for row_user, book, weight in rows
            if row_user == user and book in valid_vectors
        }
        expected = sum(
            weight * valid_vectors[book] for book, weight in user_weights.items()
        ) / sum(user_weights.values())
        np.testing.assert_allclose(profile, expected, rtol=1e-6)


def test_sum_matrices_merges_partial_sums_via_shuffle(spark, monkeypatch):
    monkeypatch.setattr(means, "COLLECT_BYTES", 0)
    total = means.sum_matrices(
        spark.range(100, numPartitions=5),
        lambda batch: np.eye(2) * batch.num_rows,
        (2, 2),
    )
    assert total.tolist() == [[100, 0], [0, 100]]


def test_salting_evenly_splits_only_hot_groups(spark):
    df = spark.range(3_000).withColumn(
        "key", F.when(F.col("id") >= 1_000, F.col("id") % 200)
    )
    bucket_sizes = (
        salt_hot_groups(df, ["key"], "id", 100).groupBy("key", "part").count().collect()
    )
    assert sum(row["count"] for row in bucket_sizes) == 3_000
    assert max(row["count"] for row in bucket_sizes) < 150
    assert {row.part for row in bucket_sizes if row.key is not None} == {0}


def test_salts_all_hot_keys_when_broadcast_limit_is_exceeded(spark, monkeypatch, plans):
    monkeypatch.setattr(skew, "BROADCAST_KEYS", 5)
    df = spark.range(8_000).withColumn("key", F.col("id") % 40)
    counts_df = (
        salt_hot_groups(df, ["key"], "id", 50)
        .groupBy("key")
        .agg(F.count_distinct("part"), F.count("*"))
    )
    assert sorted(counts_df.collect()) == [(key, 4, 200) for key in range(40)]
    assert "Broadcast" not in plans[-1]


def test_broadcasting_frequent_tokens_does_not_change_embeddings(
    spark, odd_shop, monkeypatch
):
    monkeypatch.setattr(idf, "ROWS_PER_PART", 20)
    assert_matches_sql(
        vectors.idf_book_embeddings(spark, odd_shop),
        vectors.IDF_BOOK_EMBEDDINGS_SQL,
        odd_shop,
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, how):
    df = spark.range(300).withColumn(
        "key", F.when(F.col("id") < 100, 1).when(F.col("id") < 280, F.col("id") % 30)
    )
    lookup_df = spark.createDataFrame(
        [(1, "a"), (1, "b"), (2, "c"), (None, "d")], "key bigint, value string"
    )
    salted_df = salted_join(df, lookup_df, ["key"], "id", how, rows_per_part=10)
    assert Counter(salted_df.collect()) == Counter(
        df.join(lookup_df, "key", how).collect()
    )


@pytest.mark.parametrize("max_basket", [1, 4, 1_000])
def test_co_purchase_ranking_is_exact_for_any_basket_threshold(spark, max_basket):
    rng = np.random.default_rng(0)
    orders = [
        range(45),
        range(20, 60),
        range(20, 60),
        *(rng.integers(0, 70, size).tolist() for size in [2, 3, 9] * 20),
    ]
    rows = [
        (order_id, book, None)
        for order_id, order in enumerate(orders)
        for book in order
    ]
    invalid_rows = [(0, 61, 0), (0, 62, -1), (None, 1, 1), (None, 2, 1), (1, None, 1)]
    sales_df = spark.createDataFrame(
        rows + invalid_rows, "order_id bigint, book_id bigint, quantity int"
    )

    pair_counts = Counter(
        pair for order in orders for pair in permutations(set(order), 2)
    )
    ranks, expected = Counter(), set()
    for (book, other_book), count in sorted(
        pair_counts.items(), key=lambda entry: (-entry[1], entry[0])
    ):
        ranks[book] += 1
        if ranks[book] <= 5:
            expected.add((book, ranks[book], other_book, count))
    assert sorted(rank_co_purchases(sales_df, 5, max_basket).collect()) == sorted(
        expected
    )
