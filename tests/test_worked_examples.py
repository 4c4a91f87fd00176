"""Test reports and rankings against hand-calculated results on a small dataset.

All rows are synthetic. The aggregated user-book weights are:

    user 1: book 1 -> 15 (5 before October), book 2 -> 10 (none before October)
    user 2: book 2 -> 10, book 5 -> 30, both before October; book 4 -> 10 in November
    user 9: book 8 -> 5, no timestamp
"""

import math
from datetime import UTC, date, datetime

import pyarrow as pa
import pytest

from nextread.queries import behavior, models, recommendations, reports, vectors
from tests.shop import COUNT, ID, NUMBER, TEXT, TIME, VECTOR, WIDTH, table, write_tables

MARCH = datetime(2025, 3, 1, 23, 59, 59, tzinfo=UTC)
NOVEMBER = datetime(2025, 11, 1, tzinfo=UTC)
LINE = {"buyer_id": ID, "book_id": ID, "quantity": COUNT}
CART = LINE | {"added_at": TIME}
SALE = LINE | {"order_date": ID, "payment_status": TEXT}
REVIEW = {
    "book_id": ID,
    "score": NUMBER,
    "total_reviews_at_snapshot": COUNT,
    "snapshot_date": TIME,
}


def make_planar_vector_table(id_col, vector_col, points):
    return table(
        {id_col: ID, vector_col: VECTOR},
        [(key, [*point, *[0] * (WIDTH - 2)]) for key, point in points.items()],
    )


@pytest.fixture(scope="module")
def rows_of(spark, tmp_path_factory):
    """Return a query runner for the dataset that rounds floats to 4 decimals and truncates vectors to 2 dimensions."""
    march_epoch = int(MARCH.timestamp())
    november_epoch = int(NOVEMBER.timestamp())
    sales = [
        (1, 1, 1, november_epoch, "PAID"),
        (1, 2, None, november_epoch * 1000, None),
        (2, 2, 1, march_epoch * 1000 + 999, "paid"),
        (2, 5, 3, march_epoch, "paid"),
        (2, 4, 1, november_epoch, "paid"),
        (None, 3, -2, march_epoch, " paid"),
        *[(1, None, 1, None, "")] * 2,
    ]
    reviews = [
        (1, 3.0, 9, MARCH),
        (1, 4.0, 1, NOVEMBER),
        (2, 5.0, None, NOVEMBER),
        (2, 2.0, 7, NOVEMBER),
        (2, 2.5, 7, NOVEMBER),
        (3, 1.0, 1, MARCH),
        (3, math.nan, 2, NOVEMBER),
        (5, 1.0, 1, None),
    ]
    requests = [
        (1, 1, None),
        (1, 1, None),
        (2, 1, 100),
        (3, 1, 101),
        (4, None, 5),
        (5, 3, 5),
        (6, 77, 5),
    ]
    tables = {
        "dim_books": table(
            {"book_id": ID, "rating_avg": NUMBER, "purchase_count": COUNT},
            [(1, 4.0, None), (2, 5.0, 7), (3, None, 9), (5, 2.0, 7)],
        ),
        "dim_users": table({"user_id": ID}, [(1,), (3,)]),
        "dim_date": table(
            {"date": pa.date32()}, [(date(2025, 3, 1),), (date(2025, 3, 2),)]
        ),
        "fact_cart": table(
            CART, [(1, 1, None, MARCH), (None, 1, -2, MARCH), (9, 8, 1, None)]
        ),
        "fact_sales": table(SALE, sales),
        "fact_reviews": table(REVIEW, reviews),
        "behavior_log": table(
            {"user_id": ID, "book_id": ID, "timestamp": TIME, "quantity": COUNT}, []
        ),
        "recommend_requests": table(
            {"request_id": ID, "user_id": ID, "top_k": COUNT, "requested_at": TIME},
            [(*row, MARCH) for row in requests],
        ),
        "book_vectors": make_planar_vector_table(
            "book_id", "embedding", {1: (1, 0), 2: (0, 2), 3: (3, 4), 4: (3, 4)}
        ),
        "book_collection": make_planar_vector_table(
            "id", "vector", {1: (1, 0), 2: (0, 1), 4: (3, 4), 3: (3, 4), 6: (0, 0)}
        ),
        "user_collection": make_planar_vector_table(
            "id", "vector", {1: (1, 0), 3: (0, 0), 4: (0, 1)}
        ),
    }
    source_dir = write_tables(tmp_path_factory.mktemp("worked_shop"), tables)

    def normalize_value(value):
        if isinstance(value, list):
            return tuple(map(normalize_value, value[:2]))
        return round(value, 4) if isinstance(value, float) else value

    def run_query(query, condition="true"):
        result_df = query(spark, source_dir).filter(condition)
        return sorted(
            (
                tuple(map(normalize_value, row.values()))
                for row in result_df.toArrow().to_pylist()
            ),
            key=repr,
        )

    return run_query


def test_source_quality(rows_of):
    assert rows_of(reports.source_quality_audit) == [
        ("behavior_log", 0, 0, 0, 0, 0, 0, 0, 0, 0),
        ("fact_cart", 3, 1, 0, 1, 1, 1, 1, 1, 0),
        ("fact_sales", 8, 1, 2, 3, 1, 2, 1, 1, 1),
    ]


def test_payment_statuses(rows_of):
    assert set(rows_of(reports.payment_status_audit)) == {
        ("PAID", True, False, 1, 1, 10),
        ("paid", True, False, 3, 1, 50),
        (None, True, False, 1, 1, 10),
        (" paid", False, True, 1, 0, -20),
        ("", False, False, 2, 1, 20),
    }


def test_daily_volume(rows_of):
    assert rows_of(reports.daily_behavior_volume) == [
        (date(2025, 3, 1), "cart", 2, 1, -5),
        (date(2025, 3, 1), "purchase", 2, 1, 40),
        (date(2025, 3, 2), "cart", 0, 0, 0),
        (date(2025, 3, 2), "purchase", 0, 0, 0),
    ]


def test_embedding_coverage(rows_of):
    assert rows_of(reports.embedding_coverage) == [
        (1, 2, 2, 25, 25, 1),
        (2, 3, 2, 50, 20, 0.4),
        (9, 1, 0, 5, 0, 0),
    ]


def test_outdated_ratings(rows_of):
    assert rows_of(reports.outdated_book_ratings) == [
        (2, 5.0, 2.5, NOVEMBER),
        (3, None, 1.0, MARCH),
    ]


def test_request_outcomes(rows_of):
    hour = datetime(2025, 3, 1, 23, tzinfo=UTC)
    outcomes = [
        ("answered", 2, 1),
        ("invalid", 2, 1),
        ("unknown_user", 1, 1),
        ("unusable_vector", 1, 1),
    ]
    assert rows_of(reports.request_outcomes) == [
        (hour, *outcome) for outcome in outcomes
    ]


def test_holdout_evaluation(rows_of):
    """User 1 is recommended books 1, 3, 2 and buys 1 and 2. User 2 buys only book 4, which is not in the catalog."""
    ndcg = round((1 + 1 / 2) / (1 + 1 / math.log2(3)) / 2, 4)
    expected = {
        (1, 2, 0.5, 0.5, 0.25, 0.5),
        *((k, 2, 0.5, 1 / k, 0.5, ndcg) for k in (5, 10, 20)),
    }
    assert set(rows_of(reports.holdout_evaluation)) == expected


def test_compare_ranking_methods(rows_of):
    """Books 1, 2 and 5 each had one user, so the popularity ranking is 1, 2, 5, which is ideal for user 1."""
    assert rows_of(reports.compare_ranking_methods, "k = 5") == [
        ("content", 5, 2, 0.5, 0.2, 0.5, 0.4599),
        ("decayed", 5, 2, 0.5, 0.2, 0.5, 0.4599),
        ("popular", 5, 2, 0.5, 0.2, 0.5, 0.5),
    ]


def test_profile_drift(rows_of):
    assert rows_of(reports.profile_drift) == [(1, 0.6, 4)]


def test_catalog_exposure(rows_of):
    assert rows_of(reports.catalog_exposure) == [
        (1, True, True, 2, 1),
        (2, True, True, 2, 1),
        (3, True, True, 2, 2),
        (4, False, True, 2, 3),
        (5, True, False, 0, None),
        (6, False, False, 0, None),
    ]


def test_popularity_fallback(rows_of):
    personalized = [
        (1, rank, *hit, "personal")
        for rank, hit in enumerate([(1, 1), (3, 0.6), (4, 0.6), (2, 0)], 1)
    ]
    popular = [
        (3, rank, book_id, None, "popular")
        for rank, book_id in enumerate([3, 2, 5, 1], 1)
    ]
    assert rows_of(recommendations.recommend_with_fallback) == personalized + popular


def test_explanations(rows_of):
    assert rows_of(
        recommendations.explain_recommendations, "user_id = 1 OR rank = 1"
    ) == [
        (1, 1, 1, 1, 2, 0),
        (1, 2, 3, 0.6, 2, 0.8),
        (1, 3, 4, 0.6, 2, 0.8),
        (1, 4, 2, 0, 1, 0),
        (4, 1, 2, 1, None, None),
    ]


def test_inferred_vectors(rows_of):
    """User 2's vector is the mean of books 2 and 4 in every iteration. Book 8 has no buyer with a vector."""
    assert rows_of(vectors.infer_missing_book_vectors) == [(5, 1, (1.5, 3))]


def test_affected_profiles(rows_of):
    assert rows_of(vectors.refresh_affected_profiles) == [
        (1, 1, (0.6, 0.8)),
        (2, 1, (1.5, 3)),
    ]


def test_recall_curve(rows_of):
    """Books 3 and 4 are in the index cell centered on book 3, which both users probe second."""
    expected = {(1, 0.25, 0.25), (2, 0.75, 0.75), (4, 1, 1), (8, 1, 1), (16, 1, 1)}
    assert set(rows_of(models.approximate_recall_curve)) == expected


def test_epochs_parsed_as_far_future_are_included_in_last_load(spark, tmp_path):
    cutoff = int(datetime(2025, 12, 1, tzinfo=UTC).timestamp())
    first_load = [None, 0, -(2**63), 10**12 + 1, cutoff * 1000 - 1]
    last_load = [946_684_800_000, 10**12, 2**63 - 1, cutoff]
    sales = [
        (1, book_id, 1, epoch, "paid")
        for book_id, epoch in enumerate(first_load + last_load)
    ]
    source_dir = write_tables(
        tmp_path, {"fact_cart": table(CART, []), "fact_sales": table(SALE, sales)}
    )
    changes_df = behavior.incremental_weights(spark, source_dir)
    assert sorted(changes_df.collect()) == [
        (1, book_id, None, 10) for book_id in range(5, 9)
    ]
