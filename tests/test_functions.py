"""Tests for column expressions: text formatting, timestamps, actions and vector validation."""

import math
from datetime import UTC, date, datetime

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from nextread.functions.actions import action_weight, is_paid
from nextread.functions.numbers import format_double
from nextread.functions.times import (
    epoch_to_timestamp,
    parse_order_time,
    utc_date,
    utc_hour,
)
from nextread.functions.vectors import fingerprint, is_usable, is_valid, vector_status
from nextread.operators.catalog import build_book_texts
from tests.shop import COUNT, ID, LISTING, NUMBER, TEXT, TIME, VECTOR, table


@pytest.fixture
def evaluate(spark):
    def evaluate_column(column, values, data_type):
        df = spark.createDataFrame(
            pa.table({"value": pa.array(values, data_type)}), _schema(data_type)
        )
        return df.select(column).toArrow()[0].to_pylist()

    return evaluate_column


def _schema(data_type):
    return from_arrow_type(pa.struct({"value": data_type}), prefer_timestamp_ntz=True)


def test_book_text_has_seven_labelled_lines(spark):
    listing = (1, " Sea\nGlass ", None, "", "corner_shop", 12_500_000.0, None, 8)
    catalog = spark.createDataFrame(table({"book_id": ID, **LISTING}, [listing]))
    assert build_book_texts(catalog).first().text == (
        "Title:  Sea\nGlass \nAuthor: None\nCategory: \nSeller: corner_shop\n"
        "Price: 12500000.0\nRating: None\nPurchase count: 8"
    )


def test_format_double_matches_python_repr(evaluate):
    rng = np.random.default_rng(0)
    edge_cases = [
        0.0,
        -0.0,
        1e-4,
        1e-3,
        2e-3,
        1e7,
        1e16,
        9999999999999998.0,
        1e23,
        2e23,
        1e36,
        1e37,
        1.7976931348623157e308,
    ]
    values = [
        *edge_cases,
        *(math.nan, math.inf, -math.inf),
        *(2.0**exponent for exponent in range(-1074, 1024)),
        *(rng.normal(size=8000) * 10.0 ** rng.integers(-8, 40, 8000)).tolist(),
        *np.round(rng.uniform(0, 1e9, 1000), 2).tolist(),
        *rng.integers(0, 2**63, 500).view(np.float64).tolist(),
    ]
    assert evaluate(format_double("value"), [None, *values], NUMBER) == [
        None,
        *map(repr, values),
    ]


def test_epochs_above_threshold_are_parsed_as_milliseconds(evaluate):
    cases = {
        None: None,
        -1: -1,
        1_750_000_000: 1_750_000_000,
        1_750_000_000_999: 1_750_000_000,
        253_402_300_799: 253_402_300_799,
        10**12: None,
        10**12 + 1: 10**9,
        2**63 - 1: None,
        -(2**63): None,
    }
    assert evaluate(
        F.unix_seconds(epoch_to_timestamp("value")), list(cases), ID
    ) == list(cases.values())


@pytest.mark.parametrize(
    ("value", "data_type"),
    [
        (86_400, COUNT),
        ("86400", TEXT),
        (datetime(1970, 1, 2, microsecond=900, tzinfo=UTC), TIME),
        (datetime(1970, 1, 2), pa.timestamp("us")),
        (date(1970, 1, 2), pa.date32()),
    ],
)
def test_parse_order_time_accepts_epochs_and_timestamps(evaluate, value, data_type):
    order_time = parse_order_time(_schema(data_type)["value"])
    assert evaluate(F.unix_micros(order_time), [value], data_type) == [86_400_000_000]


def test_date_and_hour_truncation_use_utc(evaluate):
    timestamps = [
        datetime(2025, 3, 1, 23, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 0, 10, 0, 5, tzinfo=UTC),
    ]
    assert evaluate(utc_date("value"), timestamps, TIME) == [
        ts.date() for ts in timestamps
    ]
    assert evaluate(utc_hour("value"), timestamps, TIME) == [
        ts.replace(minute=0, microsecond=0) for ts in timestamps
    ]


@pytest.mark.parametrize(
    ("accepted", "expected"),
    [
        (["paid"], [True, True, False, False, False]),
        ([" Pending ", ""], [True, False, False, False, True]),
        ([], [True] * 5),
        (["", " "], [True] * 5),
    ],
)
def test_is_paid_trims_accepted_statuses_but_not_column_values(
    evaluate, accepted, expected
):
    assert (
        evaluate(
            is_paid(F.col("value"), accepted),
            [None, "PAID", " paid", "", "pending"],
            TEXT,
        )
        == expected
    )


def test_action_weight_requires_exact_match_and_avoids_int32_overflow(evaluate):
    weights = evaluate(
        action_weight(F.col("value"), F.lit(2_000_000_000)),
        ["purchase", "view", "View", None],
        TEXT,
    )
    assert weights == [20_000_000_000, 2_000_000_000, None, None]


def test_vector_checks_are_consistent_and_never_null(evaluate):
    cases = [
        (None, "missing"),
        ([], "wrong_width"),
        ([math.nan], "wrong_width"),
        ([1, None], "not_finite"),
        ([None, None], "not_finite"),
        ([1, math.nan], "not_finite"),
        ([-math.inf, 1], "not_finite"),
        ([0, math.inf], "not_finite"),
        ([0.0, -0.0], "zero"),
        ([0, -1e-45], "ok"),
        ([3e38, -3e38], "ok"),
    ]
    vectors, statuses = map(list, zip(*cases))
    assert evaluate(vector_status("value", 2), vectors, VECTOR) == statuses
    assert evaluate(is_valid("value", 2), vectors, VECTOR) == [
        status in ("ok", "zero") for status in statuses
    ]
    assert evaluate(is_usable("value", 2), vectors, VECTOR) == [
        status == "ok" for status in statuses
    ]


def test_fingerprints_match_only_for_equal_vectors(evaluate):
    vectors = [[0.0, 1], [-0.0, 1], [1, 0], [0, None, 1], [None, 1], [1], [], None]
    first, second, *others = evaluate(fingerprint("value"), vectors, VECTOR)
    assert first == second and len({first, *others}) == 1 + len(others)
