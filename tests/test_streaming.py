"""Streaming results match batch results across micro-batches, mid-batch failures and late-arriving data."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from nextread.operators.catalog import build_book_texts
from nextread.operators.recommend import recommend_within_collection
from nextread.plans.publishing import import_collections
from nextread.plans.workspace import BOOKS
from nextread.queries.inputs import SOURCE_VECTOR_SETTINGS
from nextread.sources.schemas import BOOK_CHANGES
from nextread.sources.versioned import LoadId
from nextread.streaming.catalog import CatalogStream
from nextread.streaming.requests import RequestStream
from tests.comparison import assert_same_rows
from tests.shop import YEAR_START, odd_tables, write_tables

FEEDS = (
    "fact_cart",
    "fact_sales",
    "behavior_log",
    "book_changes",
    "recommend_requests",
)
NUM_BATCHES = 3


@pytest.fixture
def workspace(open_workspace, tmp_path):
    """Open a workspace on the edge-case dataset with only its static tables and no feed data."""
    static_tables = {
        name: rows for name, rows in odd_tables().items() if name not in FEEDS
    }
    return open_workspace(
        source=write_tables(tmp_path / "source", static_tables),
        **SOURCE_VECTOR_SETTINGS,
    )


def write_feed_batch(workspace, batch_index):
    for name in FEEDS:
        feed_dir = Path(workspace.settings.source, f"{name}.parquet")
        feed_dir.mkdir(exist_ok=True)
        pq.write_table(
            odd_tables()[name][batch_index::NUM_BATCHES],
            feed_dir / f"{batch_index}.parquet",
        )


def assert_same(actual_df, expected_df):
    expected_rows = expected_df.toArrow()
    assert expected_rows.num_rows
    assert_same_rows(actual_df.toArrow(), expected_rows)


def test_out_of_order_changes_do_not_overwrite_updates_or_undo_deletes(
    spark, workspace
):
    def make_changes_df(*changes):
        rows = [
            (change_id, book_id, YEAR_START, title is None, title, *[None] * 6)
            for change_id, book_id, title in changes
        ]
        return spark.createDataFrame(rows, BOOK_CHANGES)

    job = CatalogStream(workspace)
    job.apply(make_changes_df((5, 1, "Current"), (6, 2, None)), LoadId(job.name, 0))
    job.apply(
        make_changes_df((3, 1, "Outdated"), (4, 2, "Withdrawn since")),
        LoadId(job.name, 1),
    )
    assert job.result().select("id", "payload.title").collect() == [(1, "Current")]


def count_rows_scanned_by_lookups(monkeypatch, table, apply_batch):
    """Apply a batch, then replay its table lookup and return the number of rows scanned from Parquet."""
    spark = table.spark
    lookups = []
    original_read = table.read
    monkeypatch.setattr(
        table, "read", lambda only: lookups.append(only) or original_read(only)
    )
    apply_batch()
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        (lookup_df,) = map(original_read, lookups)
        assert lookup_df.collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    leaves = lookup_df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName().startswith("Scan parquet")
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def test_duplicate_of_old_request_does_not_scan_full_history(
    spark, workspace, monkeypatch
):
    columns = [
        "id AS request_id",
        "1L AS user_id",
        "0 AS k",
        "'top_k is outside 1 to 100' AS reason",
    ]
    job = RequestStream(workspace)
    job.seen.merge(spark.range(1_000_000).selectExpr(*columns))
    batch_df = spark.range(3, 1_000_004, 1_000_000).selectExpr(*columns)
    rows_scanned = count_rows_scanned_by_lookups(
        monkeypatch, job.seen, lambda: job.apply(batch_df, LoadId(job.name, 0))
    )
    assert 0 < rows_scanned < 1_000_000 / 10
    assert RequestStream(workspace).rejected().count() == 1_000_001
