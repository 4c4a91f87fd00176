"""Tests for deriving behaviors, weights and sessions from fact tables."""

from datetime import UTC, datetime, timedelta

import pytest

from nextread.operators.behaviors import build_user_behaviors
from nextread.operators.sessions import get_latest_sessions
from nextread.operators.weights import decayed_weights, user_book_weights
from nextread.sources.schemas import BEHAVIOR_LOG

NOON = datetime(2025, 6, 1, 12, tzinfo=UTC)


@pytest.fixture
def cart(spark):
    rows = [
        (1, 10, 2, NOON),
        (1, 10, None, None),
        (1, 11, 1, NOON),
        (1, 11, -1, NOON),
        (None, 10, 1, NOON),
    ]
    return spark.createDataFrame(
        rows, "buyer_id int, book_id int, quantity int, added_at timestamp"
    )


@pytest.fixture
def sales(spark):
    rows = [(1, 10, 3, 0, "Paid"), (2, 10, 1, None, None), (2, 11, 1, 0, "refunded")]
    schema = "buyer_id int, book_id int, quantity int, order_date bigint, payment_status string"
    return spark.createDataFrame(rows, schema)


def collect_weights(cart, sales):
    return {
        (user_id, book_id): weight
        for user_id, book_id, weight in user_book_weights(
            build_user_behaviors(cart, sales)
        ).collect()
    }


def test_weights_sum_carts_and_paid_sales(cart, sales):
    assert collect_weights(cart, sales) == {(1, 10): 45, (None, 10): 5, (2, 10): 10}


def test_fact_table_missing_required_column_is_skipped_with_warning(
    cart, sales, caplog
):
    assert collect_weights(cart.drop("added_at"), sales) == {(1, 10): 30, (2, 10): 10}
    assert "fact_cart" in caplog.text and "added_at" in caplog.text


def test_skipping_both_fact_tables_returns_empty_result_with_schema(cart, sales):
    weights = user_book_weights(
        build_user_behaviors(cart.drop("book_id"), sales.drop("buyer_id"))
    )
    assert weights.dtypes == [
        ("user_id", "bigint"),
        ("book_id", "bigint"),
        ("weight", "bigint"),
    ]
    assert weights.isEmpty()


def test_optional_columns_may_be_missing(cart, sales):
    weights = collect_weights(
        cart.drop("quantity"), sales.drop("quantity", "payment_status")
    )
    assert weights == {
        (1, 10): 20,
        (1, 11): 10,
        (None, 10): 5,
        (2, 10): 10,
        (2, 11): 10,
    }


def test_action_weight_halves_every_half_life(spark):
    rows = [(1, 10, "purchase", NOON - timedelta(days=days), 1) for days in (0, 10, 20)]
    behaviors = spark.createDataFrame(rows, BEHAVIOR_LOG)
    assert decayed_weights(
        behaviors, NOON, half_life_days=10
    ).first().weight == pytest.approx(5 + 2.5)
    with pytest.raises(ValueError, match="half-life"):
        decayed_weights(behaviors, NOON, half_life_days=0)


def test_new_session_starts_only_when_inactivity_exceeds_gap(spark):
    gap = timedelta(minutes=30)
    epsilon = timedelta(microseconds=1)
    timestamps = {
        1: NOON,
        2: NOON + gap + epsilon,
        3: NOON + 2 * gap + epsilon,
        4: NOON + 2 * gap + epsilon,
        5: None,
    }
    rows = [
        (user_id, book_id, "view", ts, 1)
        for book_id, ts in timestamps.items()
        for user_id in (1, None)
    ]
    latest = get_latest_sessions(spark.createDataFrame(rows, BEHAVIOR_LOG))
    assert sorted(latest.select("user_id", "book_id").collect()) == [
        (1, 2),
        (1, 3),
        (1, 4),
    ]
