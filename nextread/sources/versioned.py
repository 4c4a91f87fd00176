"""Versioned Parquet tables that support updates with concurrent readers.

Plain Parquet supports neither merges nor overwrites during a read. Each write therefore goes to a new
folder and is committed through a small manifest listing the table's folders: a snapshot plus later
change layers. A job that fails before the commit leaves the table unchanged. The cost of a small update
is roughly proportional to its size: accumulated changes are compacted together, and an older layer is
rewritten only once the newer layers total half its size.

A table supports one writer at a time. This module never deletes files: ``list_superseded_entries``
returns the paths that a retention policy may delete once their readers have finished.
"""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nextread.runtime import empty_frame, run_concurrently
from nextread.sources.files import Manifest
from nextread.sources.locations import UnreadableTableError, write_and_count

MAX_CHANGE_LAYERS = 8
# Compact changes into an older layer once they reach this fraction of its size, which avoids a join on read.
COMPACTION_RATIO = 0.5
MAX_BROADCAST_KEYS = 2_000_000
# Limits for pushing lookup keys down to the scan as range predicates. Larger lookups read most pages anyway.
MAX_PUSHED_KEYS, MAX_PUSHED_RANGES = 100_000, 32

# Row counts by folder name. Empty folders are omitted.
FolderRowCounts = dict[str, int]
# A layer's data folders ("rows") and its tombstone folders ("removed"), which delete keys from older layers.
Layer = dict[str, FolderRowCounts]


class LoadId(NamedTuple):
    """Idempotency key for one load of a feed. Load numbers must increase within a feed."""

    feed: str
    number: int = 0


@dataclass
class _TableState:
    version: int = 0
    snapshot: FolderRowCounts = field(default_factory=dict)
    # Oldest first.
    changes: list[Layer] = field(default_factory=list)
    last_loads: dict[str, int] = field(default_factory=dict)

    def has(self, load: LoadId | None) -> bool:
        return (
            load is not None
            and self.last_loads.get(load.feed, load.number - 1) >= load.number
        )

    @property
    def layers(self) -> list[Layer]:
        return [{"rows": self.snapshot, "removed": {}}, *self.changes]


def _get_folder_row_counts(layers: Iterable[Layer], *kinds: str) -> FolderRowCounts:
    return {
        name: row_count
        for layer in layers
        for kind in kinds
        for name, row_count in layer.get(kind, {}).items()
    }


def _count_layer_rows(layers: Iterable[Layer]) -> int:
    return sum(_get_folder_row_counts(layers, "rows", "removed").values())


def _build_key_range_filter(keys_df: DataFrame) -> Column:
    """Build a range filter covering the distinct integer keys in ``keys_df``, for Parquet predicate pushdown."""
    key_col = keys_df.columns[0]
    values = np.unique(
        keys_df.select(key_col).dropna().limit(MAX_PUSHED_KEYS + 1).toArrow()[key_col]
    )
    if not 0 < len(values) <= MAX_PUSHED_KEYS:
        return F.lit(len(values) > 0)
    widest_gaps = np.argsort(-np.diff(values.astype(float)), kind="stable")[
        : MAX_PUSHED_RANGES - 1
    ]
    key_ranges = np.split(values, np.sort(widest_gaps) + 1)
    return F.expr(
        " OR ".join(
            f"({key_col} >= {keys[0]}L AND {key_col} <= {keys[-1]}L)"
            for keys in key_ranges
        )
    )


class VersionedTable(ABC):
    """A table stored as a snapshot plus change layers. Subclasses define how the layers are merged.

    With ``is_sorted``, files are sorted by key so that lookups can skip most of the data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        is_sorted: bool = False,
    ):
        self.spark = spark
        self.is_sorted = is_sorted
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.keys = list(keys)
        self.manifest = Manifest(spark, path)

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Read the current version, optionally filtered to the rows whose first key is in ``only``.

        ``only`` must have a single integer column. Later writes do not affect the returned DataFrame.
        """
        layers = self._state().layers
        if only is None:
            return self._combine(layers)
        lookup_keys_df = only.distinct()
        return self._combine(layers, lookup_keys_df).filter(
            _build_key_range_filter(lookup_keys_df)
        )

    def read_existing(self) -> DataFrame:
        """Read the whole table, raising ``UnreadableTableError`` if it has never been written."""
        if not self._state().version:
            raise UnreadableTableError(f"there is no table in {self.path}")
        return self.read()

    def replace(self, df: DataFrame) -> int:
        """Overwrite the table with ``df``, which may be derived from it, and return the row count."""
        state = self._state()
        state.snapshot, state.changes = self._write(df), []
        self._commit(state, None)
        return sum(state.snapshot.values())

    def has_applied(self, load: LoadId) -> bool:
        """Return whether this load, or a later one from the same feed, has been committed."""
        return self._state().has(load)

    def _state(self) -> _TableState:
        return _TableState(**self.manifest.read()[1])

    def _commit(self, state: _TableState, load: LoadId | None) -> None:
        if len(state.changes) > MAX_CHANGE_LAYERS:
            self._merge_newest_layers(state)
        if load is not None:
            state.last_loads[load.feed] = load.number
        state.version += 1
        self.manifest.write(state.version, asdict(state))

    def _merge_newest_layers(self, state: _TableState) -> None:
        layers = state.layers
        start = len(layers) - 2
        while start and _count_layer_rows(
            layers[start:]
        ) >= COMPACTION_RATIO * _count_layer_rows([layers[start - 1]]):
            start -= 1
        merged_df = self._combine(layers[start:])
        compacted = self._write(
            merged_df.repartitionByRange(*self.keys) if self.is_sorted else merged_df
        )
        if start:
            tombstones = _get_folder_row_counts(layers[start:], "removed")
            if len(tombstones) > 1:
                tombstones = self._write(self._scan(tombstones).distinct(), self.keys)
            state.changes = [
                *layers[1:start],
                {"rows": compacted, "removed": tombstones},
            ]
        else:
            state.snapshot, state.changes = compacted, []

    def _write(
        self, df: DataFrame | None, columns: Sequence[str] | None = None
    ) -> FolderRowCounts:
        if df is None:
            return {}
        column_types = {
            name: self.schema[name].dataType.simpleString()
            for name in columns or self.schema.names
        }
        typed_df = df.selectExpr(
            *(
                f"CAST({name} AS {data_type})"
                for name, data_type in column_types.items()
            )
        )
        if self.is_sorted:
            typed_df = typed_df.sortWithinPartitions(*self.keys)
        folder = uuid.uuid4().hex
        row_count = write_and_count(
            typed_df, lambda writer: writer.parquet(f"{self.path}/{folder}")
        )
        return {folder: row_count} if row_count else {}

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        paths = [f"{self.path}/{folder}" for folder in folders]
        return (
            self.spark.read.schema(self.schema).parquet(*paths)
            if paths
            else empty_frame(self.spark, self.schema)
        )

    def _matching(self, df: DataFrame, only: DataFrame | None) -> DataFrame:
        return (
            df if only is None else df.join(only, only.columns, "left_semi")
        ).select(*self.schema.names)

    @abstractmethod
    def _combine(
        self, layers: list[Layer], only: DataFrame | None = None
    ) -> DataFrame: ...


class KeyedTable(VersionedTable):
    """A table in which an upsert replaces all rows with matching keys. Keys must not be null."""

    def merge(
        self,
        df: DataFrame | None,
        deletes_df: DataFrame | None = None,
        load: LoadId | None = None,
        checks: Sequence[Callable[[DataFrame], object]] = (),
    ) -> int:
        """Delete the keys in ``deletes_df``, then upsert ``df``, replacing all existing rows for its keys.

        The ``checks`` run concurrently on the newly written rows and can abort the commit by
        raising. Returns the number of rows upserted.
        """
        state = self._state()
        if state.has(load):
            return 0
        upserts, deletes = run_concurrently(
            self.spark,
            partial(self._write, df),
            partial(self._write, deletes_df, self.keys),
        )
        num_upserted = sum(upserts.values())
        num_existing = _count_layer_rows(state.layers)
        compact = num_upserted > 0 and num_upserted >= COMPACTION_RATIO * num_existing
        unchanged_df = (
            self._untouched(self._combine(state.layers), upserts | deletes)
            if compact and num_existing
            else None
        )
        check_tasks = [partial(check, self._scan(upserts)) for check in checks]
        unchanged_folders, *_ = run_concurrently(
            self.spark, partial(self._write, unchanged_df), *check_tasks
        )
        if compact:
            state.snapshot, state.changes = upserts | unchanged_folders, []
        elif upserts or deletes:
            state.changes.append({"rows": upserts, "removed": deletes})
        self._commit(state, load)
        return num_upserted

    def _combine(self, layers: list[Layer], only: DataFrame | None = None) -> DataFrame:
        layer_dfs, newer_folders = [], {}
        for layer in reversed(layers):
            layer_dfs.append(self._without(self._scan(layer["rows"]), newer_folders))
            newer_folders = newer_folders | layer["rows"] | layer["removed"]
        return self._matching(reduce(DataFrame.unionByName, layer_dfs), only)

    def _untouched(self, df: DataFrame, update_folders: FolderRowCounts) -> DataFrame:
        """Return the rows unaffected by an update. A very large update leaves few, so compute their keys first."""
        if sum(update_folders.values()) <= MAX_BROADCAST_KEYS:
            return self._without(df, update_folders)
        unchanged_key_folders = self._write(
            self._without(df, update_folders), self.keys
        )
        return df.join(self._keys_in(unchanged_key_folders), self.keys, "left_semi")

    def _without(self, df: DataFrame, folders: FolderRowCounts) -> DataFrame:
        return (
            df.join(self._keys_in(folders), self.keys, "left_anti") if folders else df
        )

    def _keys_in(self, folders: FolderRowCounts) -> DataFrame:
        """Read the join keys from ``folders``, broadcasting them to avoid a shuffle if the row count is small."""
        keys_df = self._scan(folders).select(*self.keys)
        return (
            F.broadcast(keys_df)
            if sum(folders.values()) <= MAX_BROADCAST_KEYS
            else keys_df
        )


class TotalsTable(VersionedTable):
    """A table with a running total of ``weight`` per key. Keys may be null."""

    def add(self, totals_df: DataFrame, load: LoadId) -> DataFrame:
        """Add a load's totals and return them as stored. If the load was already applied, just return the input."""
        state = self._state()
        if state.has(load):
            return totals_df
        new_folders = self._write(totals_df)
        state.changes.append({"rows": new_folders})
        self._commit(state, load)
        return self._scan(new_folders)

    def _combine(self, layers: list[Layer], only: DataFrame | None = None) -> DataFrame:
        folders = _get_folder_row_counts(layers, "rows")
        df = self._matching(self._scan(folders), only)
        return (
            df.groupBy(*self.keys).agg(F.sum("weight").alias("weight"))
            if len(folders) > 1
            else df
        )
