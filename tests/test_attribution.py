"""Tests for last-touch attribution of actions to impressions against hand-computed results."""

from datetime import timedelta

from nextread.operators.attribution import conversion_by_rank
from nextread.operators.behaviors import normalize_behavior_log
from tests.shop import COUNT, ID, TEXT, TIME, YEAR_START, table

DAY = 86_400
IMPRESSIONS = {
    "request_id": ID,
    "user_id": ID,
    "book_id": ID,
    "rank": COUNT,
    "requested_at": TIME,
}
LOG = {
    "user_id": ID,
    "book_id": ID,
    "action": TEXT,
    "timestamp": TIME,
    "quantity": COUNT,
}


def at(seconds: float):
    return YEAR_START + timedelta(seconds=seconds)


def test_attribution_orders_by_time_then_request_id_with_inclusive_window(spark):
    impressions = [
        (1, 5, 7, 1, at(0)),
        (2, 5, 7, 2, at(630)),
        (3, 5, 7, 3, at(630)),
        (4, 6, 7, 3, at(0)),
    ]
    request_1_events = [(5, 7, "view", at(0), None), (5, 7, "click", at(629), 1)]
    request_3_events = [
        (5, 7, "cart", at(630), 4),
        *[(5, 7, "purchase", at(630 + DAY), 1)] * 2,
    ]
    unattributed_events = [
        (5, 7, "view", at(-1), 1),
        (5, 7, "wishlist", at(630 + DAY + 1e-6), 1),
        (5, 7, "cart", at(700), 0),
        (5, 7, "View", at(700), 1),
        (5, 7, "view", None, 1),
        (5, 8, "view", at(700), 1),
        (None, 7, "view", at(700), 1),
    ]
    log = normalize_behavior_log(
        spark.createDataFrame(
            table(LOG, request_1_events + request_3_events + unattributed_events)
        )
    )
    report = conversion_by_rank(
        spark.createDataFrame(table(IMPRESSIONS, impressions)), log
    )
    assert sorted(map(tuple, report.collect())) == [
        (1, 1, 1, 1, 0, 0, 0, 0.0),
        (2, 1, 0, 0, 0, 0, 0, 0.0),
        (3, 2, 0, 0, 0, 1, 2, 0.5),
    ]
