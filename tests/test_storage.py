"""Tests for table storage, vector collections and exports."""

from collections import defaultdict
from contextlib import contextmanager
from datetime import date
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark import TaskContext
from pyspark.errors import PySparkException
from nextread.runtime import get_shared_folder
from nextread.sources.collections import (
    CollectionStore,
    MissingCollectionError,
    RejectedUpdateError,
)
from nextread.sources.export import FolderSink, export_points
from nextread.sources.files import HadoopFolder, Manifest
from nextread.sources.locations import UnreadableTableError, open_location
from nextread.sources.versioned import (
    MAX_CHANGE_LAYERS,
    KeyedTable,
    LoadId,
    TotalsTable,
)

PAIRS = "key bigint, weight bigint"
POINTS = "id bigint, vector array<float>, payload string"


@pytest.fixture(params=["folder", "namespace"])
def address(request, tmp_path):
    return str(tmp_path / "new") if request.param == "folder" else tmp_path.name


@pytest.fixture
def store(spark, tmp_path):
    return CollectionStore(spark, str(tmp_path))


@pytest.mark.parametrize("table_format", ["parquet", "orc", "json"])
def test_replace_overwrites_table_and_returns_row_count(spark, address, table_format):
    location = open_location(spark, address, table_format)
    assert location.replace("numbers", spark.range(5)) == 5
    assert location.replace("numbers", spark.range(0)) == 0
    assert location.replace("numbers", spark.range(7, 9)) == 2
    assert sorted(
        open_location(spark, address, table_format).read("numbers").collect()
    ) == [(7,), (8,)]


def test_failed_write_leaves_previous_table_readable(spark, address):
    location = open_location(spark, address)
    location.replace("numbers", spark.range(3))
    with pytest.raises((PySparkException, Py4JJavaError)):
        location.replace(
            "numbers",
            spark.range(9).filter(
                "assert_true(id < 8, 'made up for the test') IS NULL"
            ),
        )
    assert location.replace("numbers", location.read("numbers").filter("id > 0")) == 2


def test_interrupted_swap_leaves_previous_table_readable(spark, tmp_path, monkeypatch):
    def fail_on_staging_move(folder, name, new_name):
        if new_name == "numbers.parquet":
            raise InterruptedError("made up for the test")
        original_move(folder, name, new_name)

    location = open_location(spark, str(tmp_path))
    original_move = HadoopFolder.move
    location.replace("numbers", spark.range(3))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(HadoopFolder, "move", fail_on_staging_move)
        location.replace("numbers", spark.range(5))
    assert location.read("numbers").count() == 3 and location.replaced_entries() == []
    location.replace("numbers", spark.range(5))
    assert (
        location.read("numbers").count() == 5 and len(location.replaced_entries()) == 1
    )


def test_missing_table_error_includes_table_name(spark, address):
    with pytest.raises(UnreadableTableError, match="fact_absent"):
        open_location(spark, address).read("fact_absent")


def test_replace_dates_overwrites_only_given_dates_even_without_new_rows(
    spark, address
):
    location = open_location(spark, address)
    days = [date(2025, month, 1) for month in (1, 4, 7)]
    initial_df = spark.createDataFrame(
        [(1, day) for day in days], "value int, day date"
    )
    assert location.replace_dates("history", initial_df, "day", days) == 3
    assert (
        location.replace_dates(
            "history",
            spark.createDataFrame([(2, days[1])], initial_df.schema),
            "day",
            days[1:],
        )
        == 1
    )
    assert sorted(location.read("history").collect()) == [(1, days[0]), (2, days[1])]


def test_manifest_rejects_write_with_stale_version(spark, tmp_path):
    manifest = Manifest(spark, str(tmp_path))
    manifest.write(1, {"writer": "first"})
    with pytest.raises(FileExistsError):
        manifest.write(1, {"writer": "second"})
    assert manifest.read() == (1, {"writer": "first"})


def test_keyed_table_preserves_upserts_and_deletes_across_compaction(spark, tmp_path):
    table, expected = KeyedTable(spark, str(tmp_path), PAIRS, ["key"]), dict.fromkeys(
        range(30), 0
    )
    table.merge(spark.createDataFrame(expected.items(), PAIRS))
    initial_df = table.read()
    for step in range(1, MAX_CHANGE_LAYERS + 4):
        upserts = dict.fromkeys(
            range(5, 25) if step == MAX_CHANGE_LAYERS + 3 else (step - 1, 100 + step),
            step,
        )
        deletes_df = spark.createDataFrame(
            [(step,), (100 + step,), (999,)], "key bigint"
        )
        assert table.merge(
            spark.createDataFrame(upserts.items(), PAIRS), deletes_df
        ) == len(upserts)
        expected = {
            key: weight for key, weight in expected.items() if key != step
        } | upserts
        assert sorted(table.read().collect()) == sorted(expected.items())
    assert dict(initial_df.collect()) == dict.fromkeys(range(30), 0)


def test_merge_above_broadcast_limit_preserves_unmatched_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("nextread.sources.versioned.MAX_BROADCAST_KEYS", 5)
    table = KeyedTable(spark, str(tmp_path), PAIRS, ["key"])
    for weight, keys in enumerate([range(10), range(3, 12), range(12), range(6, 14)]):
        table.merge(spark.createDataFrame([(key, weight) for key in keys], PAIRS))
    assert sorted(table.read().collect()) == [
        (key, 2 if key < 6 else 3) for key in range(14)
    ]


def test_small_merges_do_not_rewrite_large_snapshot(spark, tmp_path):
    table, expected = KeyedTable(spark, str(tmp_path), PAIRS, ["key"]), dict.fromkeys(
        range(1_000), 0
    )
    table.merge(spark.createDataFrame(expected.items(), PAIRS))
    snapshot_files = set(table.read().inputFiles())
    for step in range(20):
        table.merge(
            spark.sql(f"SELECT {step - 1} AS key, 1 AS weight"),
            spark.range(step, 600, 500).toDF("key"),
        )
        expected = {
            key: weight for key, weight in expected.items() if key % 500 != step
        } | {step - 1: 1}
    assert snapshot_files < set(table.read().inputFiles())
    assert sorted(table.read().collect()) == sorted(expected.items())


def test_totals_table_add_is_idempotent_per_load(spark, tmp_path):
    table = TotalsTable(spark, str(tmp_path), PAIRS, ["key"])
    df = spark.createDataFrame([(None, 1), (5, -2)], PAIRS)
    num_loads = MAX_CHANGE_LAYERS + 2
    for load_number in range(num_loads):
        table.add(df, LoadId("feed", load_number))
        table.add(df, LoadId("feed", load_number))
    table.add(df, LoadId("feed", 0))
    assert dict(table.read().collect()) == {None: num_loads, 5: -2 * num_loads}


def test_ensure_preserves_existing_collection_settings_and_points(spark, store):
    store.ensure("books", 2, "string").upsert(
        spark.createDataFrame([(1, [1.0, 0.0], "a")], POINTS)
    )
    reopened = store.ensure("books", 64, "string")
    assert (reopened.width, reopened.metric, reopened.points().count()) == (
        2,
        "cosine",
        1,
    )
    with pytest.raises(MissingCollectionError, match="users"):
        store.open("users")


@pytest.mark.parametrize(
    ("bad_point", "reason"),
    [
        ((2, [0.0, 1.0], "c"), "more than once"),
        ((None, [0.0, 1.0], "c"), "no id"),
        ((3, [1.0], "c"), "2 finite elements"),
        ((3, [1.0, None], "c"), "2 finite elements"),
        ((3, None, "c"), "2 finite elements"),
    ],
)
def test_invalid_point_rejects_entire_upsert(spark, store, bad_point, reason):
    collection = store.ensure("books", 2, "string")
    collection.upsert(spark.createDataFrame([(1, [0.0, 0.0], "a")], POINTS))
    with pytest.raises(RejectedUpdateError, match=reason):
        collection.upsert(
            spark.createDataFrame([(2, [1.0, 1.0], "b"), bad_point], POINTS)
        )
    assert collection.points().collect() == [(1, [0.0, 0.0], "a")]


@pytest.mark.parametrize(
    ("batch_size", "full"), [(None, 1000), (0, 1000), (7_000, 7_000)]
)
def test_only_last_batch_per_sender_is_partial(spark, tmp_path, batch_size, full):
    points_df = spark.range(30_001)
    sink = FolderSink.create(spark, str(tmp_path / "with space"))
    assert export_points(points_df, sink, batch_size, senders=2) == 30_001
    batches_df = (
        sink.read(spark, points_df.schema).groupBy("batch_id", "batch_size").count()
    )
    sizes_by_sender = defaultdict(list)
    for batch_id, size, row_count in sorted(batches_df.collect()):
        assert 0 < row_count == size <= full
        sizes_by_sender[batch_id.partition("-")[0]].append(size)
    assert len(sizes_by_sender) == 2 and all(
        set(sizes[:-1]) == {full} for sizes in sizes_by_sender.values()
    )


def test_export_task_retry_does_not_create_duplicates(spark, tmp_path):
    points_df = spark.range(100)
    folder_sink = FolderSink.create(spark, str(tmp_path))

    class FailOnceSink:
        @contextmanager
        def connect(self):
            with folder_sink.connect() as send:
                yield send
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("made up for the test")

    assert export_points(points_df, FailOnceSink(), 8) == 100
    assert sorted(
        row.id for row in folder_sink.read(spark, points_df.schema).collect()
    ) == list(range(100))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
