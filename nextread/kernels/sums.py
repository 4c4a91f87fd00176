"""Weighted vector sums over rows sorted by owner, or over a stream of vector blocks."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nextread.kernels.matrices import (
    CACHED_VECTORS,
    VectorBlock,
    occurrences,
    chunk_slices,
    to_vector_array,
)

SUMS_SCHEMA = "owner bigint, terms bigint, weight double, total array<double>"
MEANS_SCHEMA = "owner bigint, terms bigint, mean array<float>"


class Sums(NamedTuple):
    """Per-owner aggregates: term count, total weight and weighted vector sum."""

    owners: pa.Array
    terms: np.ndarray
    weights: np.ndarray
    totals: np.ndarray

    @classmethod
    def from_batch(cls, batch: pa.RecordBatch) -> "Sums":
        """Read the sums from a batch in ``SUMS_SCHEMA``."""
        totals = np.asarray(batch["total"].flatten()).reshape(batch.num_rows, -1)
        return cls(
            batch["owner"],
            np.asarray(batch["terms"]),
            np.asarray(batch["weight"]),
            totals,
        )

    def to_batch(self) -> pa.RecordBatch:
        """Return a batch in ``SUMS_SCHEMA`` for merging with other partial sums."""
        columns = [self.owners, self.terms, self.weights, to_vector_array(self.totals)]
        return pa.record_batch(columns, names=["owner", "terms", "weight", "total"])

    def to_means(self) -> pa.RecordBatch:
        """Return weighted means in ``MEANS_SCHEMA``, omitting owners whose total weight is zero."""
        has_weight = self.weights != 0
        means = (self.totals[has_weight] / self.weights[has_weight, None]).astype(
            np.float32
        )
        columns = [
            self.owners.filter(has_weight),
            self.terms[has_weight],
            to_vector_array(means),
        ]
        return pa.record_batch(columns, names=["owner", "terms", "mean"])


def _find_runs(owners: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    runs = pc.run_end_encode(owners, run_end_type=pa.int64())
    ends = np.asarray(runs.run_ends)
    return runs.values, np.concatenate([[0], ends])[:-1], ends


def sum_rows(
    owners: pa.Array,
    weights: np.ndarray,
    matrix: np.ndarray | VectorBlock,
    rows: np.ndarray,
) -> Sums:
    """Sum ``weights[i] * matrix[rows[i]]`` in double precision over each run of equal owners."""
    run_owners, starts, ends = _find_runs(owners)
    totals = np.empty((len(run_owners), matrix[rows[:0]].shape[1]))
    for total, start, end in zip(totals, starts, ends):
        np.dot(weights[start:end], matrix[rows[start:end]], out=total)
    return Sums(run_owners, ends - starts, np.add.reduceat(weights, starts), totals)


def sum_over_blocks(
    terms: pa.RecordBatch, blocks: Iterable[VectorBlock], width: int
) -> Sums:
    """Aggregate ``(owner, member, weight)`` rows by owner, loading one block of member vectors at a time.

    An owner with no matching member vectors has a term count of zero.
    """
    terms = terms.sort_by("member")
    encoded = terms["owner"].dictionary_encode(null_encoding="encode")
    owner_indices, members, weights = map(
        np.asarray, (encoded.indices, terms["member"], terms["weight"])
    )
    n_owners = len(encoded.dictionary)
    sums = Sums(
        encoded.dictionary,
        np.zeros(n_owners, np.int64),
        np.zeros(n_owners),
        np.zeros((n_owners, width)),
    )
    for block in blocks:
        term_indices, rows = occurrences(members, block.ids)
        order = np.argsort(owner_indices[term_indices], kind="stable")
        _add_terms(
            sums,
            owner_indices[term_indices[order]],
            weights[term_indices[order]],
            block,
            rows[order],
        )
    return sums


def _add_terms(
    sums: Sums,
    owner_indices: np.ndarray,
    weights: np.ndarray,
    block: VectorBlock,
    rows: np.ndarray,
) -> None:
    """Add terms sorted by owner index to ``sums``, batching owners with equal term counts into one product."""
    _, starts, lengths = np.unique(owner_indices, return_index=True, return_counts=True)
    for length in np.unique(lengths):
        run_starts = starts[lengths == length]
        for chunk in chunk_slices(len(run_starts), CACHED_VECTORS // length):
            chunk_owners = owner_indices[run_starts[chunk]]
            term_indices = run_starts[chunk, None] + np.arange(length)
            sums.terms[chunk_owners] += length
            sums.weights[chunk_owners] += weights[term_indices].sum(axis=1)
            sums.totals[chunk_owners] += np.einsum(
                "nt,ntd->nd",
                weights[term_indices],
                block[rows[term_indices]].astype(np.float64),
            )


def add_partial_sums(partial_sums: Sums) -> Sums:
    """Combine consecutive partial sums that have the same owner."""
    run_owners, starts, _ = _find_runs(partial_sums.owners)
    return Sums(
        run_owners, *(np.add.reduceat(column, starts) for column in partial_sums[1:])
    )


def merge_batch_sums(batches: Iterable[Sums]) -> Iterator[Sums]:
    """Merge the sums of owners that span batch boundaries, buffering one batch at a time."""
    pending = None
    for current in batches:
        if not len(current.owners):
            continue
        if pending is not None:
            if pending.owners[-1].as_py() == current.owners[0].as_py():
                for column, pending_column in zip(current[1:], pending[1:]):
                    column[0] += pending_column[-1]
                pending = Sums(*(column[:-1] for column in pending))
            yield pending
        pending = current
    if pending is not None:
        yield pending
