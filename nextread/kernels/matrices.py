"""Conversions between Arrow vector columns and NumPy matrices, and row-wise cosine similarity."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray
# Number of gathered vectors that fit in one CPU core's cache.
CACHED_VECTORS = 256


def to_matrix(
    vectors: ArrowColumn, width: int, keep_zero: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and matrix of the valid vectors, excluding zero vectors unless ``keep_zero`` is set."""
    positions, matrix = _filter_by_width(vectors, width)
    valid_mask = _is_valid_norm(squared_norms(matrix), keep_zero)
    return (
        (positions, matrix)
        if valid_mask.all()
        else (positions[valid_mask], matrix[valid_mask])
    )


def to_dense_matrix(vectors: ArrowColumn, width: int) -> np.ndarray:
    """Convert vectors that all have ``width`` elements to a matrix, zero-copy if possible. Null elements become NaN."""
    return np.asarray(pc.list_flatten(vectors)).reshape(-1, width)


def _filter_by_width(vectors: ArrowColumn, width: int) -> tuple[np.ndarray, np.ndarray]:
    matches_width = pc.fill_null(pc.equal(pc.list_value_length(vectors), width), False)
    positions = np.flatnonzero(np.asarray(matches_width))
    if len(positions) < len(vectors):
        vectors = vectors.filter(matches_width)
    return positions, to_dense_matrix(vectors, width)


def _is_valid_norm(sq_norms: np.ndarray, keep_zero: bool) -> np.ndarray:
    return np.isfinite(sq_norms) & (keep_zero | (sq_norms > 0))


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_vector_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def unnest(list_column: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list column into the parent row index and value of each element."""
    return np.asarray(pc.list_parent_indices(list_column)), np.asarray(
        pc.list_flatten(list_column)
    )


def locate(
    sorted_values: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up ``keys`` in a sorted array, returning a found mask and positions that are valid where found."""
    positions = np.searchsorted(sorted_values, keys)
    found = positions < len(sorted_values)
    found[found] = sorted_values[positions[found]] == keys[found]
    return found, positions


def occurrences(
    sorted_values: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return every position in a sorted array that matches a key, along with that key's index in ``keys``."""
    starts = np.searchsorted(sorted_values, keys)
    counts = np.searchsorted(sorted_values, keys, "right") - starts
    key_indices = np.repeat(np.arange(len(keys)), counts)
    return (
        np.arange(len(key_indices))
        + (starts + counts - np.cumsum(counts))[key_indices],
        key_indices,
    )


def sparse_flatnonzero(mask: np.ndarray) -> np.ndarray:
    """Compute ``np.flatnonzero`` for a sparse mask by bit-packing it and skipping zero bytes."""
    packed = np.packbits(mask)
    byte_indices = np.flatnonzero(packed != 0)
    bit_indices = np.flatnonzero(np.unpackbits(packed[byte_indices]).view(bool))
    return 8 * byte_indices[bit_indices >> 3] + (bit_indices & 7)


def chunk_slices(length: int, chunk_size: int) -> list[slice]:
    """Return consecutive slices of at most ``chunk_size`` rows, to bound the size of intermediate arrays."""
    chunk_size = max(chunk_size, 1)
    return [slice(start, start + chunk_size) for start in range(0, length, chunk_size)]


def rebatch(batch_size: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches into non-empty tables of ``batch_size`` rows. Only the last may be smaller."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        rows_to_emit = table.num_rows - table.num_rows % batch_size
        yield from (
            table.slice(start, batch_size)
            for start in range(0, rows_to_emit, batch_size)
        )
        pending = (
            table.slice(rows_to_emit).to_batches()
            if rows_to_emit < table.num_rows
            else []
        )
    if pending:
        yield pa.Table.from_batches(pending)


def select_vectors_by_id(
    sorted_ids: np.ndarray, batches: Iterable[pa.RecordBatch], width: int
) -> pa.Table:
    """Collect rows matching ``sorted_ids`` into a contiguous ``(id, vector)`` table, without buffering other rows."""
    ids = np.empty_like(sorted_ids)
    matrix = np.empty((len(sorted_ids), width), np.float32)
    offset = 0
    for batch in batches:
        batch_ids = np.asarray(batch["id"])
        vectors = to_dense_matrix(batch["vector"], width)
        rows = np.flatnonzero(locate(sorted_ids, batch_ids)[0])
        matrix = matrix.astype(np.result_type(matrix, vectors), copy=False)
        ids[offset : offset + len(rows)], matrix[offset : offset + len(rows)] = (
            batch_ids[rows],
            vectors[rows],
        )
        offset += len(rows)
    return pa.table({"id": ids[:offset], "vector": to_vector_array(matrix[:offset])})


def squared_norms(matrix: np.ndarray) -> np.ndarray:
    """Compute each row's squared L2 norm in float64 to avoid float32 overflow and underflow."""
    return np.einsum("...d,...d->...", matrix, matrix, dtype=np.float64)


def normalize_rows(matrix: np.ndarray, dtype: type = np.float64) -> np.ndarray:
    """L2-normalize each row, leaving zero rows unchanged."""
    norms = np.sqrt(squared_norms(matrix))[..., None]
    return np.multiply(
        matrix, 1 / np.where(norms > 0, norms, 1), out=np.empty(matrix.shape, dtype)
    )


def row_cosines(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the float64 cosine similarity between corresponding rows of ``left`` and ``right``."""
    dot_products = np.einsum("nd,nd->n", left, right, dtype=np.float64)
    return np.clip(
        dot_products / np.sqrt(squared_norms(left) * squared_norms(right)), -1, 1
    )


class VectorBlock:
    """The valid vectors of an ``(id, vector)`` table, indexed by position in id order.

    Zero vectors are excluded unless ``keep_zero`` is set.
    """

    def __init__(
        self, table: pa.Table | pa.RecordBatch, width: int, keep_zero: bool = False
    ):
        source_rows, self._matrix = _filter_by_width(table["vector"], width)
        ids = np.asarray(table["id"])[source_rows]
        sq_norms = squared_norms(self._matrix)
        valid_rows = np.flatnonzero(_is_valid_norm(sq_norms, keep_zero))
        self._rows = valid_rows[np.argsort(ids[valid_rows])]
        self.width = width
        self.table_rows = source_rows[self._rows]
        self.ids = ids[self._rows]
        self.lengths = np.sqrt(sq_norms[self._rows])

    def locate(self, ids: ArrowColumn | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up ``ids`` in this block, returning a found mask and positions that are valid where found."""
        return locate(self.ids, np.asarray(ids))

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return self._matrix[self._rows[positions]]

    def cosines(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute pairwise float64 cosine similarities between the vectors at positions ``left`` and ``right``."""
        left_vectors = self[left].astype(np.float64)
        right_vectors = (
            left_vectors if right is left else self[right].astype(np.float64)
        )
        return (
            left_vectors
            @ right_vectors.T
            / np.outer(self.lengths[left], self.lengths[right])
        )

    def cosines_to(self, queries: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Compute float64 cosine similarities between each ``queries[i]`` and the vectors at ``positions[i]``."""
        dot_products = np.empty(positions.shape)
        for chunk in chunk_slices(len(queries), CACHED_VECTORS // positions.shape[1]):
            items = self[positions[chunk]].astype(np.float64)
            dot_products[chunk] = (items @ normalize_rows(queries[chunk])[:, :, None])[
                :, :, 0
            ]
        return dot_products / self.lengths[positions]
