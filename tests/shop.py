"""A small shop dataset with edge cases in every table, skewed toward one user, book, order and vector.

All names and rows are synthetic test data, and the malformed values are intentional.
"""

import math
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

WIDTH = 384
ID = pa.int64()
COUNT = pa.int32()
TEXT = pa.string()
NUMBER = pa.float64()
TIME = pa.timestamp("us", "UTC")
VECTOR = pa.list_(pa.float32())
LISTING = {
    "title": TEXT,
    "author": TEXT,
    "category_name": TEXT,
    "seller_username": TEXT,
    "price": NUMBER,
    "rating_avg": NUMBER,
    "purchase_count": COUNT,
}
BOOK_PAYLOAD = pa.struct(
    {"book_id": ID, "title": TEXT, "category": TEXT, "author": TEXT}
)

BOOKS = [7, -3, 0, 2**63 - 1, *range(2**40, 2**40 + 146)]
USERS = [11, -5, 0, 2**63 - 2, *range(2**33, 2**33 + 36)]
TITLES = [
    None,
    "",
    "Sea Glass",
    " sea glass ",
    "Café 42",
    "Đất rừng",
    "海の本 📚",
    'A\t"B"\nC',
    "long " * 5000,
]
PRICES = [
    None,
    0.0,
    4.25,
    1 / 3,
    12_500_000.0,
    1e16,
    1.5e-5,
    5e-4,
    math.nan,
    math.inf,
    -math.inf,
]
STATUSES = [
    None,
    "",
    "paid",
    "PAID",
    "Completed",
    "success",
    " paid",
    "pending",
    "đã trả",
]
ACTIONS = [
    None,
    "view",
    "view",
    "click",
    "wishlist",
    "cart",
    "purchase",
    "View",
    "cart ",
    "share",
]
QUANTITIES = [None, None, 0, -1, -3, *[1] * 8, 2, 2, 5]
EPOCHS = [None, 0, -1, 946_684_800_000, 10**12, 10**12 + 1, 2**63 - 1, -(2**63)]
YEAR_START = datetime(2025, 1, 1, tzinfo=UTC)


def table(columns: Mapping[str, pa.DataType], rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table with the given schema from row tuples."""
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], pa.schema(columns)
    )


def write_tables(output_dir: Path, tables: Mapping[str, pa.Table]) -> str:
    """Write each table as a single Parquet file and return the directory path."""
    output_dir.mkdir(exist_ok=True)
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, output_dir / f"{name}.parquet")
    return str(output_dir)


def make_edge_case_vectors(
    count: int, width: int = WIDTH, seed: int = 0
) -> list[list | None]:
    """Generate vectors in five clusters. A third are identical, and the last ten are extreme or malformed."""
    centroids = np.random.default_rng(0).normal(size=(5, width))
    noise = np.random.default_rng(seed + 1).normal(size=(count, width))
    matrix = centroids[np.arange(count) % 5] + noise
    matrix[::3] = matrix[0]
    padding = [1.0] * (width - 1)
    extreme = [
        (matrix[-1] * 1e-30).tolist(),
        (matrix[-2] * 1e4).tolist(),
        (-matrix[0]).tolist(),
    ]
    malformed = [
        None,
        [],
        padding,
        [0.0] * width,
        [math.nan, *padding],
        [-math.inf, *padding],
        [None, *padding],
    ]
    return [*matrix[:-10].tolist(), *extreme, *malformed]


def make_edge_case_points(ids: Sequence[int], width: int, seed: int = 0) -> pa.Table:
    """Build an ``(id, vector)`` table using ``make_edge_case_vectors``."""
    return table(
        {"id": ID, "vector": VECTOR},
        zip(ids, make_edge_case_vectors(len(ids), width, seed)),
    )


class EdgeCaseSampler(random.Random):
    """Seeded random generator for reproducible edge-case values."""

    def key(self, ids: Sequence[int]) -> int | None:
        return ids[0] if self.random() < 1 / 3 else self.choice([None, None, 999, *ids])

    def quantity(self) -> int | None:
        return 2_000_000_000 if self.random() < 0.01 else self.choice(QUANTITIES)

    def time(self, hours: int = 370 * 24) -> datetime | None:
        """Sample a nullable timestamp in 30-minute steps, so it often hits an hour, day or session boundary."""
        return (
            None
            if self.random() < 0.05
            else YEAR_START + timedelta(minutes=30 * self.randrange(2 * hours))
        )

    def epoch(self) -> int | None:
        timestamp = self.time()
        return (
            self.choice(EPOCHS)
            if timestamp is None
            else self.choice([1, 1000]) * int(timestamp.timestamp()) + 1
        )

    def listing(self) -> tuple:
        return (
            self.choice([*TITLES, *(f"Volume {number}" for number in range(12))]),
            self.choice([None, "", "Ann Example", "ANN EXAMPLE", "B. Sample"]),
            self.choice([None, "", "Poetry", "poetry ", "Travel", "Éco"]),
            self.choice([None, "corner_shop"]),
            self.choice(PRICES),
            self.choice([None, 3.0, 4.5, math.nan]),
            self.choice([None, 0, 8, 8, 120]),
        )

    def with_repeats(self, rows: list) -> list:
        return self.sample(rows + rows[::9], len(rows + rows[::9]))


@cache
def odd_tables() -> dict[str, pa.Table]:
    """Return all tables in the edge-case dataset, keyed by name."""
    sampler = EdgeCaseSampler(1)
    catalog = {book_id: sampler.listing() for book_id in BOOKS[:10] + BOOKS[16:]}
    return (
        _build_dimension_tables(catalog)
        | _build_vector_tables(sampler, catalog)
        | _build_fact_tables(sampler)
        | _build_feed_tables(sampler, catalog)
    )


def _build_dimension_tables(catalog: Mapping[int, tuple]) -> dict[str, pa.Table]:
    dates = [(date(2024, 12, 30) + timedelta(offset),) for offset in range(372)]
    return {
        "dim_books": table(
            {"book_id": ID, **LISTING},
            [(book_id, *listing) for book_id, listing in catalog.items()],
        ),
        "dim_users": table(
            {"user_id": ID}, [(user_id,) for user_id in USERS[:8] + USERS[12:]]
        ),
        "dim_date": table({"date": pa.date32()}, dates),
    }


def _build_vector_tables(
    sampler: EdgeCaseSampler, catalog: Mapping[int, tuple]
) -> dict[str, pa.Table]:
    current_vectors = make_edge_case_vectors(len(BOOKS))
    stale_vectors = make_edge_case_vectors(len(BOOKS), seed=1)
    book_points = []
    for book_id, current, stale in zip(BOOKS, current_vectors, stale_vectors):
        title, author, category, *_ = (
            catalog[book_id]
            if book_id in catalog and sampler.random() < 0.8
            else sampler.listing()
        )
        payload = (
            None
            if sampler.random() < 0.05
            else (sampler.choice([book_id, None]), title, category, author)
        )
        book_points.append(
            (book_id, sampler.choice([current, current, current, stale]), payload)
        )
    user_points = [
        (user_id, vector, (user_id,))
        for user_id, vector in zip(USERS, make_edge_case_vectors(len(USERS), seed=2))
    ]
    vectors = list(zip(BOOKS, current_vectors))
    return {
        "book_vectors": table(
            {"book_id": ID, "embedding": VECTOR}, vectors[:20] + vectors[26:]
        ),
        "book_collection": table(
            {"id": ID, "vector": VECTOR, "payload": BOOK_PAYLOAD},
            book_points[:30] + book_points[36:],
        ),
        "user_collection": table(
            {"id": ID, "vector": VECTOR, "payload": pa.struct({"user_id": ID})},
            user_points[:15] + user_points[18:],
        ),
    }


def _build_fact_tables(sampler: EdgeCaseSampler) -> dict[str, pa.Table]:
    line_item_columns = {"buyer_id": ID, "book_id": ID, "quantity": COUNT}
    carts = [
        (
            i // 2,
            sampler.key(USERS),
            sampler.key(BOOKS),
            sampler.quantity(),
            sampler.time(),
        )
        for i in range(300)
    ]
    sales = [
        (
            i,
            sampler.key(range(150)),
            sampler.key(USERS),
            sampler.key(BOOKS),
            sampler.quantity(),
            sampler.epoch(),
            status,
        )
        for i, status in enumerate(sampler.choices(STATUSES, k=1200))
    ]
    reviews = [
        (
            sampler.key(BOOKS),
            sampler.choice([None, 3.0, 4.5, math.nan, math.inf]),
            sampler.choice([None, 1, 2]),
            sampler.time(1),
        )
        for _ in range(500)
    ]
    return {
        "fact_cart": table(
            {"cart_id": ID, **line_item_columns, "added_at": TIME},
            sampler.with_repeats(carts),
        ),
        "fact_sales": table(
            {
                "order_item_id": ID,
                "order_id": ID,
                **line_item_columns,
                "order_date": ID,
                "payment_status": TEXT,
            },
            sampler.with_repeats(sales),
        ),
        "fact_reviews": table(
            {
                "book_id": ID,
                "score": NUMBER,
                "total_reviews_at_snapshot": COUNT,
                "snapshot_date": TIME,
            },
            sampler.with_repeats(reviews),
        ),
    }


def _build_feed_tables(
    sampler: EdgeCaseSampler, catalog: Mapping[int, tuple]
) -> dict[str, pa.Table]:
    events = [
        (
            sampler.key(USERS),
            sampler.key(BOOKS),
            sampler.choice(ACTIONS),
            sampler.time(12),
            sampler.quantity(),
        )
        for _ in range(900)
    ]
    top_k_values = [None, None, -1, 0, 1, 7, 100, 101, 2**31 - 1]
    requests = [
        (request_id, sampler.key(USERS), sampler.choice(top_k_values), YEAR_START)
        for request_id in range(90)
    ]
    changes = []
    for change_id in range(120):
        book_id = sampler.key(BOOKS[:40]) or 1234
        is_deleted = sampler.random() < 0.25
        listing = sampler.choice(
            [sampler.listing(), catalog.get(book_id) or sampler.listing()]
        )
        changes.append(
            (
                change_id,
                book_id,
                YEAR_START,
                is_deleted,
                *([None] * len(LISTING) if is_deleted else listing),
            )
        )
    return {
        "behavior_log": table(
            {
                "user_id": ID,
                "book_id": ID,
                "action": TEXT,
                "timestamp": TIME,
                "quantity": COUNT,
            },
            sampler.with_repeats(events),
        ),
        "recommend_requests": table(
            {"request_id": ID, "user_id": ID, "top_k": COUNT, "requested_at": TIME},
            sampler.with_repeats(requests),
        ),
        "book_changes": table(
            {
                "change_id": ID,
                "book_id": ID,
                "changed_at": TIME,
                "is_deleted": pa.bool_(),
                **LISTING,
            },
            sampler.with_repeats(changes),
        ),
    }
