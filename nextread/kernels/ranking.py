"""Exact top-k cosine search for a batch of queries over one item block or a stream of blocks.

A float32 matrix product selects a shortlist, which is then rescored in float64. A query's result is
final if its k-th score exceeds every omitted item's score by more than the rounding error. Otherwise
(e.g. with many identical vectors) it falls back to a full scan, so shortlisting never changes the result.
Once earlier blocks have filled a query's top-k, items with an upper bound below its k-th score are pruned.

Each candidate's sort key is packed into one integer: the rounded cosine in the high bits and the
item's inverted position in id order in the low bits. A larger key is a better hit.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from nextread.functions.vectors import ORDER_DECIMALS
from nextread.kernels.bounds import BoundedItems, compute_principal_axes
from nextread.kernels.matrices import (
    VectorBlock,
    locate,
    chunk_slices,
    to_list_array,
    to_matrix,
    sparse_flatnonzero,
    normalize_rows,
    unnest,
)

TILE_QUERIES, TILE_ITEMS = 500, 2_000
# Small initial tiles raise the score threshold cheaply, so few items in the larger tiles pass it.
FIRST_TILE_ENDS = (256, 768)
FIRST_BLOCK_ENDS = (8_192, 16_384)
SHORTLIST_MARGIN = 8
# Below this many queries or items, fitting bounds costs more than pruning saves.
MIN_PRUNING_SIZE = 1_024
POSITION_BITS = 28
# Lower than any cosine: marks excluded items and empty slots.
SENTINEL_SCORE = -2.0


def _encode_sort_keys(
    cosines: np.ndarray | float, positions: np.ndarray | int
) -> np.ndarray:
    quantized = np.rint(
        np.multiply(cosines, 10**ORDER_DECIMALS, dtype=np.float64)
    ).astype(np.int64)
    return (quantized << POSITION_BITS) + (2**POSITION_BITS - 1 - positions)


def _decode_cosines(keys: np.ndarray) -> np.ndarray:
    return (keys >> POSITION_BITS) / 10**ORDER_DECIMALS


def _decode_positions(keys: np.ndarray) -> np.ndarray:
    return ~keys & (2**POSITION_BITS - 1)


SENTINEL_KEY = _encode_sort_keys(SENTINEL_SCORE, 0)


def _append_candidate_keys(
    current_keys: np.ndarray,
    scores: np.ndarray,
    positions: np.ndarray,
    min_scores: np.ndarray,
) -> np.ndarray:
    """Append keys of candidates that may beat a row's lowest key and minimum score, padding rows to equal length."""
    thresholds = (
        np.maximum(_decode_cosines(current_keys.min(axis=1)), min_scores)[:, None]
        - 10.0**-ORDER_DECIMALS
    )
    candidates = sparse_flatnonzero(scores > thresholds.astype(scores.dtype))
    rows, columns = np.divmod(candidates, len(positions))
    counts = np.bincount(rows, minlength=len(scores))
    keys = np.full((len(scores), counts.max()), SENTINEL_KEY)
    keys[np.arange(counts.max()) < counts[:, None]] = _encode_sort_keys(
        scores.ravel()[candidates], positions[columns]
    )
    return np.hstack([current_keys, keys])


def _group_members_by_label(
    labels: np.ndarray, members: np.ndarray
) -> dict[int, np.ndarray]:
    order = np.argsort(labels, kind="stable")
    unique_labels, starts = np.unique(labels[order], return_index=True)
    return dict(zip(unique_labels.tolist(), np.split(members[order], starts[1:])))


def _group_queries_by_depth(
    batch: pa.RecordBatch, k: int
) -> list[tuple[pa.RecordBatch, int]]:
    """Group queries by requested hit count and return ``(queries, depth)`` pairs, with depth capped at k."""
    if "depth" not in batch.column_names:
        return [(batch, k)]
    rows_by_depth = _group_members_by_label(
        np.asarray(batch["depth"]), np.arange(batch.num_rows)
    )
    return [(batch.take(rows), min(depth, k)) for depth, rows in rows_by_depth.items()]


def merge_top_k(batches: Iterable[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Merge ``(id, hits)`` rows sorted by id into each query's top k, buffering one query between batches."""
    pending = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
    for batch in batches:
        hits = batch["hits"].flatten()
        incoming = (
            np.repeat(batch["id"], batch["hits"].value_lengths()),
            hits.field("item"),
            hits.field("cosine"),
        )
        ids, items, cosines = map(np.concatenate, zip(pending, incoming))
        order = np.lexsort((items, -np.rint(cosines * 10**ORDER_DECIMALS), ids))
        top_indices = order[np.arange(len(ids)) - np.searchsorted(ids, ids) < k]
        is_last_query = ids[top_indices] == ids[-1:]
        pending = [
            column[top_indices[is_last_query]] for column in (ids, items, cosines)
        ]
        yield _build_hits_batch(
            *(column[top_indices[~is_last_query]] for column in (ids, items, cosines))
        )
    yield _build_hits_batch(*pending)


def _build_hits_batch(
    ids: np.ndarray, items: np.ndarray, cosines: np.ndarray
) -> pa.RecordBatch:
    query_ids, hit_counts = np.unique(ids, return_counts=True)
    hits = pa.StructArray.from_arrays([items, cosines], ["item", "cosine"])
    return pa.record_batch({"id": query_ids, "hits": to_list_array(hits, hit_counts)})


class SearchBlock(VectorBlock):
    """Items ``(id, vector[, cell][, group])`` searchable by queries ``(id, vector[, cells][, excluded][, depth])``."""

    def __init__(self, table: pa.Table | pa.RecordBatch, width: int):
        super().__init__(table, width)
        self.groups = (
            np.asarray(table["group"])[self.table_rows]
            if "group" in table.column_names
            else None
        )
        self._axes = self._bounded = None
        all_positions = np.arange(len(self.ids))
        self.cells = {None: all_positions}
        if "cell" in table.column_names:
            self.cells = _group_members_by_label(
                np.asarray(table["cell"])[self.table_rows], all_positions
            )

    def search(self, batch: pa.RecordBatch, k: int) -> Iterator[pa.RecordBatch]:
        """Return ``(id, hits)`` for each valid query in the batch, with hits in descending score order."""
        return search_blocks([batch], [self], self.width, k)

    def best(
        self, batch: pa.RecordBatch, queries: np.ndarray, k: int, min_scores: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each query's top-k positions and cosines. Items below its minimum score may be omitted."""
        keys, fallback_rows = self._search_shortlists(batch, queries, k, min_scores)
        if len(fallback_rows):
            keys[fallback_rows] = self._search_in_full(
                batch.take(fallback_rows),
                queries[fallback_rows],
                k,
                min_scores[fallback_rows],
            )
        return _decode_positions(keys), self._exact_cosines(queries, keys)

    def _search_shortlists(
        self, batch: pa.RecordBatch, queries: np.ndarray, k: int, min_scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top-k keys of each query's shortlist and the query rows that need a full scan."""
        shortlist_size = k * (1 if self.groups is None else 3) + SHORTLIST_MARGIN
        rounding_error = (self.width + 2) * float(np.finfo(np.float32).eps)
        shortlist = np.full((len(queries), shortlist_size), SENTINEL_KEY)
        unit_queries = normalize_rows(queries, np.float32)
        scan_rows = self._fill_by_bounds(
            shortlist, batch, unit_queries, min_scores - rounding_error
        )
        for tile_rows, positions, scores in (
            self._tiles(batch.take(scan_rows), unit_queries[scan_rows])
            if len(scan_rows)
            else ()
        ):
            rows = scan_rows[tile_rows]
            keys = _append_candidate_keys(
                shortlist[rows], scores, positions, min_scores[rows] - rounding_error
            )
            shortlist[rows] = np.sort(keys)[:, : -shortlist_size - 1 : -1]

        top_keys = self._best_first(
            _encode_sort_keys(
                self._exact_cosines(queries, shortlist), _decode_positions(shortlist)
            ),
            k,
        )
        cutoff = _decode_cosines(shortlist[:, -1])
        return top_keys, np.flatnonzero(
            (cutoff > SENTINEL_SCORE)
            & (_decode_cosines(top_keys[:, -1]) <= cutoff + rounding_error)
        )

    def _bounds(self) -> BoundedItems | None:
        """Fit and cache the bounds. Return None if they need too many axes to be much cheaper than scoring."""
        if self._axes is None:
            self._axes = compute_principal_axes(self)
            self._bounded = (
                BoundedItems(self, self._axes)
                if 2 * self._axes.shape[1] < self.width
                else None
            )
        return self._bounded

    def _fill_by_bounds(
        self,
        shortlist: np.ndarray,
        batch: pa.RecordBatch,
        unit_queries: np.ndarray,
        min_scores: np.ndarray,
    ) -> np.ndarray:
        """Fill the shortlists of queries for which bounds prune nearly all items. Return the remaining rows."""
        needs_scan = np.ones(len(min_scores), bool)
        prunable_rows = np.flatnonzero(min_scores > SENTINEL_SCORE)
        has_filters = "cells" in batch.column_names or "excluded" in batch.column_names
        if (
            has_filters
            or min(len(prunable_rows), len(self.ids)) < MIN_PRUNING_SIZE
            or (bounds := self._bounds()) is None
        ):
            return np.flatnonzero(needs_scan)
        for query_rows in (
            prunable_rows[chunk]
            for chunk in chunk_slices(len(prunable_rows), TILE_QUERIES)
        ):
            rows, positions, scores, needs_scan[query_rows] = bounds.reaching(
                unit_queries[query_rows], min_scores[query_rows]
            )
            keys = _encode_sort_keys(scores, positions)
            order = np.lexsort((-keys, rows))
            rows, keys = rows[order], keys[order]
            ranks = np.arange(len(rows)) - np.searchsorted(rows, rows)
            in_shortlist = ranks < shortlist.shape[1]
            shortlist[query_rows[rows[in_shortlist]], ranks[in_shortlist]] = keys[
                in_shortlist
            ]
        return np.flatnonzero(needs_scan)

    def _search_in_full(
        self, batch: pa.RecordBatch, queries: np.ndarray, k: int, min_scores: np.ndarray
    ) -> np.ndarray:
        top_keys = np.full((len(queries), k), SENTINEL_KEY)
        for rows, positions, scores in self._tiles(batch, normalize_rows(queries)):
            top_keys[rows] = self._best_first(
                _append_candidate_keys(
                    top_keys[rows], scores, positions, min_scores[rows]
                ),
                k,
            )
        return top_keys

    def _exact_cosines(self, queries: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Compute float64 cosines for each query's keys, given in descending order. Empty slots are skipped."""
        cosines = np.full(keys.shape, SENTINEL_SCORE)
        hit_counts = (_decode_cosines(keys) > SENTINEL_SCORE).sum(axis=1)
        for n_hits, rows in _group_members_by_label(
            hit_counts[hit_counts > 0], np.flatnonzero(hit_counts)
        ).items():
            cosines[rows, :n_hits] = self.cosines_to(
                queries[rows], _decode_positions(keys[rows, :n_hits])
            )
        return cosines

    def _tiles(
        self, batch: pa.RecordBatch, unit_queries: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield query rows, item positions and scores for each tile, at the precision of ``unit_queries``."""
        rows_by_cell = {None: np.arange(batch.num_rows)}
        if "cells" in batch.column_names:
            rows, cells = unnest(batch["cells"])
            rows_by_cell = _group_members_by_label(cells, rows)
        exclusion_rows = excluded_positions = np.empty(0, np.int64)
        if "excluded" in batch.column_names:
            exclusion_rows, excluded_ids = unnest(batch["excluded"])
            found, positions = self.locate(excluded_ids)
            exclusion_rows = exclusion_rows[found]
            excluded_positions = positions[found]
        for cell in rows_by_cell.keys() & self.cells.keys():
            tile_ends = [
                *FIRST_TILE_ENDS,
                *range(TILE_ITEMS, len(self.cells[cell]), TILE_ITEMS),
            ]
            for tile_positions in filter(len, np.split(self.cells[cell], tile_ends)):
                unit_items = normalize_rows(self[tile_positions], unit_queries.dtype)
                item_in_tile, tile_columns = locate(tile_positions, excluded_positions)
                for rows in (
                    rows_by_cell[cell][chunk]
                    for chunk in chunk_slices(len(rows_by_cell[cell]), TILE_QUERIES)
                ):
                    scores = unit_queries[rows] @ unit_items.T
                    query_in_tile, tile_rows = locate(
                        rows, exclusion_rows[item_in_tile]
                    )
                    scores[
                        tile_rows[query_in_tile],
                        tile_columns[item_in_tile][query_in_tile],
                    ] = SENTINEL_SCORE
                    yield rows, tile_positions, scores

    def _best_first(self, keys: np.ndarray, k: int) -> np.ndarray:
        """Return each row's top k keys in descending order, with at most one per group."""
        if self.groups is not None:
            keys = np.take_along_axis(
                keys, np.lexsort((keys, self.groups[_decode_positions(keys)])), axis=1
            )
            groups = self.groups[_decode_positions(keys)]
            keys[:, :-1][groups[:, :-1] == groups[:, 1:]] = SENTINEL_KEY
        return np.sort(keys)[:, : -k - 1 : -1]


class _TopKAccumulator:
    """Running top-k hits for the valid queries in one batch."""

    def __init__(self, batch: pa.RecordBatch, width: int, k: int):
        valid_rows, self.queries = to_matrix(batch["vector"], width)
        self.batch = batch.drop_columns("vector").take(valid_rows)
        self.k = k
        self.cosines = np.full((len(valid_rows), k), SENTINEL_SCORE)
        self.items, self.groups = np.zeros((2, len(valid_rows), k), np.int64)

    def add(self, block: SearchBlock) -> None:
        """Merge a block into the running top-k. Only items that reach a query's k-th score are scored exactly."""
        if not len(self.queries) or not len(block.ids):
            return
        positions, block_cosines = block.best(
            self.batch, self.queries, self.k, self.cosines[:, -1]
        )
        rows = np.flatnonzero(block_cosines[:, 0] > SENTINEL_SCORE)
        labels = block.ids if block.groups is None else block.groups
        current = self.cosines, self.items, self.groups
        incoming = (
            block_cosines[rows],
            block.ids[positions[rows]],
            labels[positions[rows]],
        )
        cosines, items, groups = (
            np.hstack([old[rows], new]) for old, new in zip(current, incoming)
        )
        if block.groups is not None:
            order = np.lexsort((items, -_encode_sort_keys(cosines, 0), groups))
            cosines, items, groups = (
                np.take_along_axis(column, order, axis=1)
                for column in (cosines, items, groups)
            )
            cosines[:, 1:][groups[:, 1:] == groups[:, :-1]] = SENTINEL_SCORE
        top_indices = np.lexsort((items, -_encode_sort_keys(cosines, 0)))[:, : self.k]
        for old, merged in zip(current, (cosines, items, groups)):
            old[rows] = np.take_along_axis(merged, top_indices, axis=1)

    def to_batch(self) -> pa.RecordBatch:
        """Return ``(id, hits)`` rows with hits in descending score order."""
        is_filled = self.cosines > SENTINEL_SCORE
        hits = pa.StructArray.from_arrays(
            [self.items[is_filled], self.cosines[is_filled]], ["item", "cosine"]
        )
        return pa.record_batch(
            {"id": self.batch["id"], "hits": to_list_array(hits, is_filled.sum(axis=1))}
        )


def iter_search_blocks(tables: Iterable[pa.Table], width: int) -> Iterator[SearchBlock]:
    """Yield one block per table, splitting the first at doubling offsets to establish score thresholds early."""
    split_points = FIRST_BLOCK_ENDS
    for table in tables:
        for start, end in pairwise(
            [0, *(end for end in split_points if end < len(table)), len(table)]
        ):
            yield SearchBlock(table[start:end], width)
        split_points = ()


def search_blocks(
    batches: Iterable[pa.RecordBatch], blocks: Iterable[SearchBlock], width: int, k: int
) -> Iterator[pa.RecordBatch]:
    """Return ``(id, hits)`` for valid queries, loading one block at a time. Empty if there are no items."""
    accumulators = [
        _TopKAccumulator(queries, width, depth)
        for batch in batches
        for queries, depth in _group_queries_by_depth(batch, k)
    ]
    n_items = 0
    for block in blocks:
        n_items += len(block.ids)
        for accumulator in accumulators:
            accumulator.add(block)
        del block
    return (
        accumulator.to_batch()
        for accumulator in accumulators
        if n_items and len(accumulator.queries)
    )
