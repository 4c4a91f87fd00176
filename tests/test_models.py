"""Validate approximate search, fitted models and estimates against exact results or held-out data."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from nextread.operators import clustering
from nextread.operators.approximate import CellIndex, find_approximate_neighbours
from nextread.operators.conversion import SIGNALS
from nextread.operators.factorization import fit_als
from nextread.operators.projection import reduce_vectors
from nextread.operators.recommend import similar_books
from nextread.operators.search import _route_to_blocks
from nextread.operators.sketches import book_reach
from nextread.operators.vector_set import VectorSet
from nextread.plans import models as model_jobs
from nextread.plans.publishing import import_collections
from nextread.queries import definitions as sql
from nextread.queries import models, reports
from nextread.queries.inputs import SOURCE_VECTOR_SETTINGS
from tests.brute_force import (
    read_unit_vectors,
    group_ranked_rows,
    ranking,
    unit,
    get_valid_vectors,
)
from tests.comparison import assert_matches_sql, run_sql
from tests.shop import make_edge_case_points


@pytest.fixture(params=["larger_shop", "odd_shop", "empty_shop"])
def shop(request):
    return request.getfixturevalue(request.param)


def fetch_sql_rows(statement, folder):
    return [tuple(row.values()) for row in run_sql(statement, folder).to_pylist()]


def assert_valid_rankings(ranked_df, queries, items, without_self=False):
    """Assert that rankings have the correct length, order and scores, with at least 90% recall against exact search."""
    rankings = group_ranked_rows(ranked_df)
    in_exact_top_k = []
    assert rankings.keys() == queries.keys()
    for query_id, query_vector in queries.items():
        candidates = {
            item: vector
            for item, vector in items.items()
            if not (without_self and item == query_id)
        }
        exact_ids, actual_ids = ranking(query_vector, candidates)[:20], [
            row[2] for row in rankings[query_id]
        ]
        assert len(actual_ids) == len(exact_ids)
        assert actual_ids == ranking(
            query_vector, {item: candidates[item] for item in actual_ids}
        )
        cosines = [query_vector @ items[item] for item in actual_ids]
        assert [row.score for row in rankings[query_id]] == pytest.approx(
            cosines, abs=5e-5
        )
        in_exact_top_k += [
            cosine >= query_vector @ items[exact_ids[-1]] - 1e-10 for cosine in cosines
        ]
    assert sum(in_exact_top_k) >= 0.9 * len(in_exact_top_k)


def check_converged_centroids(assignments, vectors):
    """Assert that at least 95% of vectors are assigned to their nearest centroid and return the unit centroids."""
    assert assignments.keys() == vectors.keys()
    sums = defaultdict(float)
    for vector_id, cell in assignments.items():
        sums[cell] += vectors[vector_id]
    centroids = {cell: unit(total) for cell, total in sums.items()}
    losses = [
        max(v @ c for c in centroids.values()) - v @ centroids[assignments[key]]
        for key, v in vectors.items()
    ]
    assert sum(loss > 1e-4 for loss in losses) <= 0.05 * len(losses)
    return centroids


@pytest.mark.parametrize(
    "query",
    [
        models.approximate_top_k,
        models.recommend_from_stored_index,
        models.recommend_from_reduced_vectors,
    ],
)
def test_approximate_recommendations_meet_recall_target(spark, shop, query):
    users = read_unit_vectors(shop, "user_collection")
    books = read_unit_vectors(shop, "book_collection")
    assert_valid_rankings(query(spark, shop), users, books)


def test_approximate_neighbours_meet_recall_target(spark, shop):
    books = read_unit_vectors(shop, "book_collection")
    assert_valid_rankings(
        models.approximate_similar_books(spark, shop), books, books, without_self=True
    )


def test_probing_all_cells_matches_exact_search(spark, odd_shop):
    assert_matches_sql(
        models.approximate_top_k(spark, odd_shop, probes=1_000), sql.TOP_BOOKS, odd_shop
    )


def test_single_probe_still_returns_k_results(spark, odd_shop):
    rankings = group_ranked_rows(
        models.approximate_top_k(spark, odd_shop, k=100, probes=1)
    )
    assert {len(rows) for rows in rankings.values()} == {100}


def test_empty_index_returns_no_results(spark):
    users_df = spark.createDataFrame(make_edge_case_points(range(20), 8))
    index = CellIndex.build(VectorSet(users_df.limit(0), 8))
    assert index.nearest(users_df, 5).collect() == []
    assert index.recall_curve(users_df, [1]).collect() == [(1, None, None)]


def test_index_retains_duplicate_vectors(spark):
    books = VectorSet(spark.createDataFrame(make_edge_case_points(range(500), 8)), 8)
    index = CellIndex.build(books)
    assert index.sizes.sum() == index.items.frame.count() == books.usable().count()
    assert sorted(
        find_approximate_neighbours(books.frame, index, 100, 1_000).collect()
    ) == sorted(similar_books(books, 100).collect())


def test_query_results_are_independent_of_other_queries(spark):
    users_df = spark.createDataFrame(make_edge_case_points(range(700), 8, seed=1))
    index = CellIndex.build(
        VectorSet(spark.createDataFrame(make_edge_case_points(range(900), 8)), 8)
    )
    prefiltered_df = index.nearest(users_df.filter("id < 5"), 3)
    postfiltered_df = index.nearest(users_df, 3).filter("id < 5")
    assert sorted(prefiltered_df.collect()) == sorted(postfiltered_df.collect())


def test_large_index_routes_queries_to_few_blocks(spark):
    rng = np.random.default_rng(0)
    matrix = np.repeat(rng.normal(size=(4, 16)), 1_000, axis=0) + rng.normal(
        0, 0.5, (4_000, 16)
    )
    points_df = spark.createDataFrame(
        list(enumerate(matrix.tolist())), "id bigint, vector array<float>"
    )
    index = CellIndex.build(VectorSet(points_df, 16, block_rows=500))
    routed_queries_df, block_items_df = _route_to_blocks(
        index._with_cells(points_df, 15), index._in_blocks()
    )
    assert [
        size for _, size in block_items_df.groupBy("block").count().collect()
    ] == pytest.approx([500] * 8, abs=30)
    assert routed_queries_df.count() / 4_000 < 4


def test_clustering_raises_on_non_convergence_or_too_many_centroids(spark, monkeypatch):
    books = VectorSet(spark.createDataFrame(make_edge_case_points(range(500), 8)), 8)
    with pytest.raises(clustering.ClusteringConvergenceError):
        clustering.cluster(books, max_passes=2, misplaced_share=0)
    monkeypatch.setattr(clustering, "max_centres", lambda width: 10)
    with pytest.raises(ValueError, match="too many"):
        clustering.cluster(books)


def test_index_cells_converge_and_are_deterministic(spark, shop):
    books = read_unit_vectors(shop, "book_collection")
    rows = sorted(models.book_index_cells(spark, shop).collect())
    centroids = check_converged_centroids(
        {row.book_id: row.cell for row in rows}, books
    )
    num_cells = math.ceil(math.sqrt(len(books)))
    assert centroids.keys() <= set(range(num_cells)) and len(centroids) >= num_cells / 2
    assert [row.similarity for row in rows] == pytest.approx(
        [books[row.book_id] @ centroids[row.cell] for row in rows]
    )
    assert sorted(models.book_index_cells(spark, shop).collect()) == rows


def test_user_segments_converge_and_report_top_book(spark, shop):
    users = read_unit_vectors(shop, "user_collection")
    books = read_unit_vectors(shop, "book_collection")
    rows = models.user_segments(spark, shop).collect()
    centroids = check_converged_centroids(
        {row.user_id: row.segment for row in rows}, users
    )
    assert centroids.keys() <= set(range(16)) and len(centroids) >= min(8, len(users))
    sizes = Counter(row.segment for row in rows)
    expected = {
        (segment, sizes[segment], ranking(centroid, books)[0])
        for segment, centroid in centroids.items()
    }
    assert {row[1:] for row in rows} == expected


def test_reduced_vectors_are_principal_components(spark, shop):
    stored_vectors = get_valid_vectors(pq.read_table(f"{shop}/book_vectors.parquet"))
    vectors = {
        book: vector for book, vector in sorted(stored_vectors.items()) if vector.any()
    }
    rows = sorted(models.reduce_book_vectors(spark, shop).collect())
    assert [row.book_id for row in rows] == list(vectors)
    if rows:
        matrix = np.array(list(vectors.values()))
        u, singular_values, _ = np.linalg.svd(
            matrix - matrix.mean(axis=0), full_matrices=False
        )
        expected = (u * singular_values)[:, :64]
        reduced = np.array([row.reduced for row in rows])
        np.testing.assert_allclose(
            reduced,
            expected * np.sign((expected * reduced).sum(axis=0)),
            rtol=1e-5,
            atol=1e-4,
        )
        np.testing.assert_allclose(
            [row.reduced_norm for row in rows],
            np.linalg.norm(expected, axis=1),
            rtol=1e-5,
        )


def test_stored_projection_reproduces_coordinates_and_zero_pads_beyond_rank(
    open_workspace,
):
    workspace = open_workspace(**SOURCE_VECTOR_SETTINGS)
    fitted_rows = sorted(model_jobs.fit_and_reduce(workspace, 200).collect())
    projection = model_jobs.load_projection(workspace, workspace.book_vector_set())
    assert (
        sorted(
            reduce_vectors(workspace.book_vector_set(), projection, "book_id").collect()
        )
        == fitted_rows
    )
    assert not any(any(row.reduced[len(fitted_rows) :]) for row in fitted_rows)


def test_learned_action_weights_minimise_regularised_log_loss(spark, shop):
    histories = defaultdict(list)
    for user, book, action, time in fetch_sql_rows(
        'SELECT #1, #2, #3, epoch_us("timestamp") FROM behavior_log', shop
    ):
        if None not in (user, book, time):
            histories[user, book].append((action, time))
    features, labels = [], []
    for history in histories.values():
        first_purchase_at = min(
            (time for action, time in history if action == "purchase"), default=math.inf
        )
        counts = [
            sum(
                action == signal and time < first_purchase_at
                for action, time in history
            )
            for signal in SIGNALS
        ]
        if any(counts):
            features.append([1, *np.log1p(counts)])
            labels.append(first_purchase_at < math.inf)

    expected = {}
    if len(set(labels)) == 2:
        x = np.array(features)
        penalty = np.diag([0, 0.001, 0.001, 0.001, 0.001])
        coefficients = np.zeros(5)
        for _ in range(30):
            probabilities = 1 / (1 + np.exp(-x @ coefficients))
            hessian = x.T * (probabilities * (1 - probabilities)) @ x / len(x) + penalty
            coefficients -= np.linalg.solve(
                hessian,
                x.T @ (probabilities - labels) / len(x) + penalty @ coefficients,
            )
        expected = dict(zip(["intercept", *SIGNALS], coefficients))
    assert dict(models.learn_action_weights(spark, shop).collect()) == pytest.approx(
        expected, abs=5e-4
    )


def test_category_accuracy_is_comparable_to_nearest_neighbour_baseline(spark, shop):
    vectors = read_unit_vectors(shop, "book_vectors")
    category_rows = fetch_sql_rows(
        "SELECT book_id, nullif(lower(trim(category_name, ' ')), '') FROM dim_books",
        shop,
    )
    labels = {book: label for book, label in category_rows if book in vectors}
    rows = models.predict_book_categories(spark, shop).collect()
    assert sorted(row[:2] for row in rows) == sorted(labels.items())
    assert {row.predicted for row in rows} <= set(labels.values()) - {None}

    labelled = {book: vectors[book] for book, label in labels.items() if label}
    nearest = {
        book: next(
            other for other in ranking(labelled[book], labelled) if other != book
        )
        for book in labelled
    }
    baseline_correct = sum(
        labels[book] == labels[other] for book, other in nearest.items()
    )
    assert sum(
        row.label == row.predicted for row in rows
    ) >= baseline_correct - 0.1 * len(labelled)


def load_prior_histories(folder):
    histories = defaultdict(set)
    for user, book, _ in fetch_sql_rows(
        sql.non_null_weights(where="\"timestamp\" < TIMESTAMP '2025-10-01'"), folder
    ):
        histories[user].add(book)
    return histories


def test_als_recommendations_exclude_seen_books(spark, any_shop):
    histories = load_prior_histories(any_shop)
    rankings = group_ranked_rows(models.factorized_recommendations(spark, any_shop))
    training_books = set().union(*histories.values())
    assert rankings.keys() == {
        user for user, history in histories.items() if history != training_books
    }
    for user, rows in rankings.items():
        books = {row.book_id for row in rows}
        scores = [row.score for row in rows]
        assert books <= training_books - histories[user]
        assert len(books) == len(rows) == min(20, len(training_books - histories[user]))
        assert np.isfinite(scores).all() and scores == sorted(scores, reverse=True)


@pytest.mark.parametrize(
    ("scale", "share_of_baseline"), [("sf0.01", 0.8), ("sf0.1", 1.2)]
)
def test_als_predicts_holdout_purchases(spark, data_dir, scale, share_of_baseline):
    folder = str(data_dir / scale)
    holdout_filter = "quantity > 0 AND \"timestamp\" >= TIMESTAMP '2025-10-01' AND \"timestamp\" < TIMESTAMP '2026-01-01'"
    purchased = set(
        fetch_sql_rows(
            f"SELECT user_id, book_id FROM ({sql.PURCHASES}) WHERE {holdout_filter}",
            folder,
        )
    )
    histories = load_prior_histories(folder)
    users_per_book = Counter(book for history in histories.values() for book in history)
    popular_books = sorted(
        users_per_book, key=lambda book: (-users_per_book[book], book)
    )
    baseline = {
        (user, book)
        for user, history in histories.items()
        for book in [
            book for book in popular_books[: 20 + len(history)] if book not in history
        ][:20]
    }
    recommended = set(
        models.factorized_recommendations(spark, folder)
        .select("user_id", "book_id")
        .collect()
    )
    assert len(recommended & purchased) >= share_of_baseline * len(baseline & purchased)


def test_als_factors_satisfy_normal_equations_with_salted_hot_keys(spark):
    matrix = np.random.default_rng(0).choice([0, 0, 0, 0, 0, 0, 5, 30], (60, 50))
    matrix[0], matrix[:, 0] = 10, 20
    rows = [
        (int(user), int(book), int(matrix[user, book]))
        for user, book in np.argwhere(matrix)
    ]
    weights_df = spark.createDataFrame(
        rows, "user_id bigint, book_id bigint, weight bigint"
    )
    factor_dfs = fit_als(weights_df, rank=3, iterations=1, block_rows=20)
    user_factors, book_factors = (
        np.array([row.factors for row in sorted(df.collect())]) for df in factor_dfs
    )
    for user_vector, confidence in zip(
        user_factors, 3 * np.log1p(matrix / 10), strict=True
    ):
        lhs = book_factors.T * (1 + confidence) @ book_factors + 0.3 * np.count_nonzero(
            confidence
        ) * np.eye(3)
        np.testing.assert_allclose(
            lhs @ user_vector,
            book_factors.T @ ((1 + confidence) * (confidence > 0)),
            atol=1e-4,
        )


def test_als_does_not_broadcast_low_rank_factors_above_row_limit(spark, monkeypatch):
    matrix = np.random.default_rng(0).choice([0, 0, 0, 5, 30], (60, 50))
    rows = [
        (int(user), int(book), int(matrix[user, book]))
        for user, book in np.argwhere(matrix)
    ]
    weights_df = spark.createDataFrame(
        rows, "user_id bigint, book_id bigint, weight bigint"
    )

    def fit_factors():
        return [
            row.factors
            for df in fit_als(weights_df, rank=3, iterations=2)
            for row in sorted(df.collect())
        ]

    expected = fit_factors()
    monkeypatch.setattr(
        "nextread.operators.vector_set.BROADCAST_ROWS", 20, raising=False
    )
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda _: pytest.fail("the factors were broadcast"),
    )
    np.testing.assert_allclose(fit_factors(), expected, rtol=1e-6)


def assert_reach_is_close(estimates, exact_rows):
    assert {row[:2] for row in estimates} == {row[:2] for row in exact_rows}
    exact_counts = {book: user_count for book, _, user_count in exact_rows}
    for book, _, user_count in estimates:
        assert abs(user_count - exact_counts[book]) <= (
            max(2, 0.05 * exact_counts[book]) if exact_counts[book] else 0
        )


def test_reach_approximates_distinct_user_count(spark, shop):
    exact_sql = """
    SELECT book_id, count(*) AS row_count, count(DISTINCT user_id) AS users FROM (
        SELECT user_id, book_id FROM behavior_log
        UNION ALL SELECT buyer_id, book_id FROM fact_cart UNION ALL SELECT buyer_id, book_id FROM fact_sales)
    WHERE book_id IS NOT NULL GROUP BY book_id"""
    assert_reach_is_close(
        reports.approximate_book_reach(spark, shop).collect(),
        fetch_sql_rows(exact_sql, shop),
    )


def test_reach_is_accurate_at_high_cardinality(spark):
    cardinalities = [10, 1_000, 20_000, 500_000]
    interactions_df = spark.range(2 * max(cardinalities)).select(
        F.explode(F.lit(cardinalities)).alias("book_id"), "id"
    )
    interactions_df = interactions_df.withColumn(
        "user_id", F.col("id") % F.col("book_id")
    )
    estimates = book_reach(interactions_df).collect()
    assert_reach_is_close(
        estimates, [(count, 2 * max(cardinalities), count) for count in cardinalities]
    )
    deduplicated_estimates = book_reach(
        interactions_df.filter("id = user_id").repartition(5)
    ).collect()
    assert {row[::2] for row in deduplicated_estimates} == {
        row[::2] for row in estimates
    }


def test_quantiles_are_within_rank_error_tolerance(spark, shop):
    pairs = fetch_sql_rows(sql.NON_NULL_WEIGHTS, shop)
    metrics = {
        "weight": [weight for _, _, weight in pairs],
        "books_per_user": Counter(user for user, _, _ in pairs).values(),
        "users_per_book": Counter(book for _, book, _ in pairs).values(),
    }
    rows = reports.weight_matrix_quantiles(spark, shop).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (name, pct) for name in metrics for pct in (50, 90, 99, 100)
    )
    for metric, percentile, n, value in rows:
        values = sorted(metrics[metric])
        tolerance = 0 if percentile == 100 else 0.001 * n + 1
        allowed = [
            v
            for rank, v in enumerate(values, 1)
            if abs(rank - n * percentile / 100) <= tolerance
        ]
        assert n == len(values) and value in (allowed or [None])
