"""Tests for batch job guarantees: safety checks, idempotency and failure recovery."""

from datetime import date
from pathlib import Path

import pyarrow as pa
import pytest

from nextread.operators.catalog import apply_changes
from nextread.operators.encoders import HashingEncoder
from nextread.plans import publishing, refresh, reports, users
from nextread.plans.workspace import BOOKS, USERS
from nextread.queries import definitions as sql
from nextread.queries.refresh import FULL_REFRESH_SQL
from nextread.settings import Settings
from nextread.sources.locations import UnreadableTableError
from nextread.spaces import VectorSpaceMismatchError
from tests.comparison import assert_matches_sql
from tests.shop import odd_tables, write_tables


def stop(*arguments, **options):
    raise InterruptedError("made up for the test")


@pytest.mark.parametrize(
    "spell", ["{}", " {}/ ", "file://{}", "{}/inside", "{}/inside/.."]
)
@pytest.mark.parametrize("setting", ["output", "store"])
def test_source_directory_is_read_only(open_workspace, odd_shop, setting, spell):
    for source in (odd_shop, odd_shop.upper()):
        with pytest.raises(ValueError, match="read-only"):
            open_workspace(**{setting: spell.format(source)})


@pytest.mark.parametrize("output", ["gold", " GOLD ", "spark_catalog.`gold`"])
def test_source_namespace_is_read_only(open_workspace, output):
    with pytest.raises(ValueError, match="read-only"):
        open_workspace(source="gold", output=output)


def test_dedicated_source_catalog_is_read_only(open_workspace):
    open_workspace(source="lake.gold", output="main.recommender")
    with pytest.raises(ValueError, match="read-only"):
        open_workspace(source="lake.gold", output=" LAKE.recommender")


def test_rejects_path_traversal_in_table_name():
    with pytest.raises(ValueError, match="underscores"):
        Settings("gold", names={"book_embeddings": "../gold/dim_books"})


def test_check_sources_reports_unreadable_table_name(open_workspace):
    with pytest.raises(UnreadableTableError, match="ratings_2031"):
        reports.check_sources(open_workspace(names={"fact_reviews": "ratings_2031"}))


def test_user_refresh_writes_nothing_without_book_embeddings(open_workspace):
    workspace = open_workspace()
    with pytest.raises(UnreadableTableError, match="book_embeddings"):
        refresh.refresh_users(workspace)
    assert not Path(workspace.settings.output).exists()


def test_refresh_into_namespace_is_idempotent(
    spark, open_workspace, odd_shop, tmp_path
):
    workspace = open_workspace(
        output="shelf", store=str(tmp_path), names={"user_embeddings": "tastes"}
    )
    publishing.import_collections(workspace)
    first_counts = refresh.refresh_all(workspace)
    second_counts = refresh.refresh_all(workspace)
    assert first_counts == second_counts
    assert spark.table("shelf.tastes").count() == second_counts["user_embeddings"]
    assert_matches_sql(
        refresh.stage_report(workspace, second_counts), FULL_REFRESH_SQL, odd_shop
    )


def test_pruning_stale_points_is_idempotent(open_workspace):
    workspace = open_workspace()
    publishing.import_collections(workspace)
    files = set(workspace.collection(BOOKS).points().inputFiles())
    assert publishing.prune_stale_points(workspace) == {BOOKS: 6, USERS: 4}
    assert files < set(workspace.collection(BOOKS).points().inputFiles())
    assert publishing.prune_stale_points(workspace) == {BOOKS: 0, USERS: 0}


def test_readers_see_old_collections_until_both_are_rebuilt(
    open_workspace, monkeypatch
):
    reader = open_workspace()
    writer = open_workspace(encoder=HashingEncoder(64))
    publishing.import_collections(reader)
    with pytest.raises(VectorSpaceMismatchError, match="rebuild"):
        refresh.refresh_books(writer)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(publishing, "user_profiles", stop)
        publishing.rebuild_collections(writer)
    assert [points.width for points in reader.searched(BOOKS, USERS)] == [384, 384]
    publishing.rebuild_collections(writer)
    assert [points.width for points in reader.searched(BOOKS, USERS)] == [64, 64]


def test_superseded_paths_exclude_current_version(open_workspace):
    def get_active_dirs():
        files = (
            file
            for points in workspace.searched(BOOKS, USERS)
            for file in points.rows.inputFiles()
        )
        return {Path(file.removeprefix("file://")).parent for file in files}

    workspace = open_workspace()
    assert publishing.superseded_paths(workspace) == []
    publishing.import_collections(workspace)
    old_dirs = get_active_dirs()
    for collection in map(workspace.collection, (BOOKS, USERS)):
        collection.restore(collection.points())
    (min(old_dirs).parent / "being_written").mkdir()
    superseded = set(map(Path, publishing.superseded_paths(workspace)))
    assert {
        path for path in superseded if path.is_dir()
    } == old_dirs and not old_dirs & get_active_dirs()
    assert all(path < max(path.parent.glob("*.json")) for path in superseded - old_dirs)


def test_incremental_load_is_idempotent_and_retains_negative_totals(
    open_workspace, tmp_path
):
    def apply_load(load_id, **quantities):
        rows = [
            {"buyer_id": 1, "book_id": ord(book), "quantity": quantity}
            for book, quantity in quantities.items()
        ]
        cart = pa.Table.from_pylist(rows, odd_tables()["fact_cart"].schema)
        source = write_tables(
            tmp_path / load_id,
            {"fact_cart": cart, "fact_sales": odd_tables()["fact_sales"][:0]},
        )
        changes = users.add_load(open_workspace(source=source), load_id)
        return {
            chr(row.book_id): (row.old_weight, row.new_weight)
            for row in changes.collect()
        }

    assert apply_load("monday", a=-2, b=1, c=1) == {"b": (None, 5), "c": (None, 5)}
    assert apply_load("tuesday", a=3, b=-1, c=0) == {"a": (None, 5), "b": (5, None)}
    assert apply_load("tuesday", a=3, b=-1, c=0) == {}
    assert apply_load("wednesday", a=1) == {"a": (5, 10)}


def test_single_date_backfill_preserves_other_snapshots(open_workspace):
    def collect_snapshot_totals(workspace):
        return dict(
            workspace.written("weight_snapshots")
            .groupBy("as_of")
            .sum("weight")
            .collect()
        )

    backfill_date = date(2025, 7, 1)
    workspace = open_workspace()
    users.backfill_weights(workspace)
    before = collect_snapshot_totals(workspace)
    users.backfill_weights(
        open_workspace(action_weights={"cart": 10, "purchase": 20}), [backfill_date]
    )
    assert collect_snapshot_totals(workspace) == before | {
        backfill_date: 2 * before[backfill_date]
    }


def test_paid_statuses_are_configurable(open_workspace, odd_shop):
    workspace = open_workspace(paid_statuses=[])
    users.build_weights(workspace)
    unfiltered_behaviors_sql = f"{sql.CARTS} UNION ALL SELECT buyer_id, book_id, 'purchase', NULL, quantity FROM fact_sales"
    assert_matches_sql(
        workspace.written("user_book_weights"),
        sql.weights(unfiltered_behaviors_sql),
        odd_shop,
    )
