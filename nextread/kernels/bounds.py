"""Upper bounds on cosine similarity, used to prune most items at a fraction of the cost of scoring them.

Each unit vector is split into a projection onto the items' principal axes and a small residual. Cosine similarity
is at most the dot product of the projections plus the product of the residual norms (Cauchy-Schwarz). This holds
for any orthonormal axes, so the choice of axes affects only pruning efficiency, never the results.
"""

import numpy as np

from nextread.kernels.matrices import (
    CACHED_VECTORS,
    VectorBlock,
    chunk_slices,
    sparse_flatnonzero,
    normalize_rows,
)

# Approximate sample size per block for fitting the axes, and the fraction of squared norm left in the residuals.
FITTED_ITEMS, TAIL_SHARE = 2_048, 0.03
# Approximate cost of scoring a pair individually, relative to scoring it within a matrix multiplication.
PAIR_COST = 32
TILE_ITEMS = 512


def compute_principal_axes(block: VectorBlock) -> np.ndarray:
    """Return, as columns, the fewest orthonormal axes that capture nearly all energy of the normalized vectors."""
    sample = normalize_rows(
        block[np.arange(0, len(block.ids), max(1, len(block.ids) // FITTED_ITEMS))]
    )
    eigenvalues, axes = np.linalg.eigh(sample.T @ sample)
    return axes[:, np.cumsum(eigenvalues) > TAIL_SHARE * len(sample)].astype(np.float32)


class BoundedItems:
    """A block's items as float32 unit vectors, with their projections onto ``axes`` and residual norms."""

    def __init__(self, block: VectorBlock, axes: np.ndarray):
        self.axes = axes
        # Upper bound on the rounding error in a dot product of projections or in a projection's squared norm.
        self.margin = (
            3
            * (block.width + 2)
            * axes.shape[1] ** 0.5
            * float(np.finfo(np.float32).eps)
        )
        self.directions = np.empty((len(block.ids), block.width), np.float32)
        positions = np.arange(len(block.ids))
        for chunk in chunk_slices(len(positions), CACHED_VECTORS):
            self.directions[chunk] = normalize_rows(block[positions[chunk]], np.float32)
        self.short = self._shortened(self.directions)

    def reaching(
        self, unit_queries: np.ndarray, thresholds: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Find the query-item pairs that score at or above their query's threshold.

        Returns query rows, item positions, scores, and a mask of the queries with too many candidates for
        pruning to be worthwhile. No pairs are returned for those queries.
        """
        projected = self._shortened(unit_queries)
        cutoffs = (thresholds - self.margin).astype(np.float32)[:, None]
        max_candidates = len(self.short) // PAIR_COST
        counts = np.zeros(len(projected), np.int64)
        pairs = []
        for chunk in chunk_slices(len(self.short), TILE_ITEMS):
            bounds = projected @ self.short[chunk].T
            rows, columns = np.divmod(
                sparse_flatnonzero(bounds >= cutoffs), bounds.shape[1]
            )
            pairs.append((rows, columns + chunk.start))
            counts += np.bincount(rows, minlength=len(counts))
            cutoffs[counts > max_candidates] = np.inf
            if counts.min() > max_candidates:
                break
        rows, positions = map(np.concatenate, zip(*pairs))
        rows, positions = (
            rows[counts[rows] <= max_candidates],
            positions[counts[rows] <= max_candidates],
        )
        scores = np.empty(len(rows), np.float32)
        for chunk in chunk_slices(len(rows), CACHED_VECTORS):
            scores[chunk] = np.vecdot(
                unit_queries[rows[chunk]], self.directions[positions[chunk]]
            )
        meets_threshold = scores >= thresholds[rows]
        return (
            rows[meets_threshold],
            positions[meets_threshold],
            scores[meets_threshold],
            counts > max_candidates,
        )

    def _shortened(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Project each unit vector onto the axes and append an upper bound on its residual norm."""
        projections = unit_vectors @ self.axes
        return np.column_stack(
            [
                projections,
                np.sqrt(1 + self.margin - np.vecdot(projections, projections)),
            ]
        )
