"""Task-local shingling, circulant MinHash bucketing and exact Jaccard comparison."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column

from nextread.kernels.matrices import chunk_slices, unnest
from nextread.llm.batches import sorted_distinct, split_words
from nextread.llm.hashing import combine_hashes, hash_words

# Shingles per chunk, chosen so that their hash values fit in a CPU core's cache.
CACHED_SHINGLES = 512
Counts = np.ndarray | Column


@dataclass(frozen=True)
class MinHashSettings:
    """Settings for the near-duplicate threshold and LSH candidate generation.

    Two texts match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``min_percent``. With 32 bands of 5 rows, the false negative rate is 3 in a million at exactly 80%
    similarity, and below 1 in a trillion at 90%. Both permutations have ``2 ** universe_bits`` entries.
    ``block_shingles`` controls the size of the comparison tasks and does not affect results.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 32
    band_rows: int = 5
    universe_bits: int = 22
    seed: int = 0
    block_shingles: int = 500_000

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.bands, self.band_rows, self.block_shingles) < 1:
            raise ValueError(
                "shingle_words, bands, band_rows and block_shingles must be positive"
            )
        if not 0 < self.min_percent <= 100:
            raise ValueError("min_percent must be above 0 and at most 100")

    def are_similar(
        self, intersection_size: Counts, left_size: Counts, right_size: Counts
    ) -> Counts:
        """Check whether the Jaccard similarity meets the threshold, using integer arithmetic."""
        return 100 * intersection_size >= self.min_percent * (
            left_size + right_size - intersection_size
        )


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes. Fewer than ``shingle_size`` words form one shingle."""
    word_ids, vocabulary, lengths = split_words(texts)
    word_hashes = hash_words(vocabulary)[word_ids]
    ends = np.cumsum(lengths)
    remaining_words = np.repeat(ends, lengths) - np.arange(len(word_hashes))
    hashes = np.zeros_like(word_hashes)
    for offset in range(shingle_size):
        hashes = np.where(
            offset < remaining_words,
            combine_hashes(hashes, np.roll(word_hashes, -offset)),
            hashes,
        )
    shingle_counts = np.maximum(lengths - shingle_size + 1, lengths > 0)
    signed_hashes = hashes.view(np.int64)
    return [
        sorted_distinct(signed_hashes[start : start + count])
        for start, count in zip(ends - lengths, shingle_counts)
    ]


class CirculantMinHash:
    """C-MinHash (Li and Li, 2022).

    An initial permutation randomizes the set's elements. Entry k of the signature is the set's minimum under
    a second permutation circularly shifted by k, so a shingle's hash values are a contiguous slice of that table.
    """

    def __init__(self, settings: MinHashSettings):
        self._settings = settings
        self._coordinates = settings.bands * settings.band_rows
        rng = np.random.default_rng(settings.seed)
        universe = np.arange(1 << settings.universe_bits, dtype=np.uint32)
        self.scatter = rng.permutation(universe)
        self.shifted = rng.permutation(universe)
        wrapped = np.pad(self.shifted, (0, self._coordinates - 1), "wrap")
        self._all_shifts = sliding_window_view(wrapped, self._coordinates)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature of a set. An empty set gets out-of-range sentinel values."""
        positions = self.scatter[shingles % len(self.scatter)]
        min_hashes = np.full(self._coordinates, len(self.scatter), np.uint32)
        for chunk in chunk_slices(len(positions), CACHED_SHINGLES):
            np.minimum(
                min_hashes,
                self._all_shifts[positions[chunk]].min(axis=0),
                out=min_hashes,
            )
        return min_hashes

    def buckets(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute an LSH bucket for each set and band by hashing the band index and its signature values."""
        bands = np.array(
            [self.signature(shingles) for shingles in shingle_sets]
        ).reshape(len(shingle_sets), self._settings.bands, -1)
        hashes = np.arange(self._settings.bands, dtype=np.uint64) << 32
        for row in range(self._settings.band_rows):
            hashes = combine_hashes(hashes, bands[:, :, row])
        return hashes.view(np.int64)


def find_component_links(
    components: np.ndarray, shingle_sets: pa.Array, settings: MinHashSettings
) -> Iterator[tuple[int, int]]:
    """Yield the edges of a spanning forest connecting components that have a similar pair of shingle sets.

    Only shingles that occur in multiple components can be shared by such a pair. Their count is an upper
    bound on each set's overlap, which prunes most pairs without an exact comparison.
    """
    labels = components.copy()
    num_sets = len(components)
    rows, shingles = unnest(shingle_sets)
    sizes = np.bincount(rows, minlength=num_sets)
    _, first_indices, shingle_ids = np.unique(
        shingles, return_index=True, return_inverse=True
    )
    shingle_labels = labels[rows]
    is_shared = (
        np.bincount(
            shingle_ids[shingle_labels != shingle_labels[first_indices][shingle_ids]],
            minlength=len(first_indices),
        )[shingle_ids]
        > 0
    )
    rows = rows[is_shared]
    shingle_ids = shingle_ids[is_shared]
    max_overlap = np.bincount(rows, minlength=num_sets)
    ends = np.cumsum(max_overlap)
    is_pending = settings.are_similar(max_overlap, sizes, max_overlap)
    for row in np.flatnonzero(is_pending & (labels != labels.min())):
        is_pending[row] = False
        is_candidate = is_pending & (labels != labels[row])
        is_candidate &= settings.are_similar(
            np.minimum(max_overlap, max_overlap[row]), sizes, sizes[row]
        )
        if not is_candidate.any():
            continue
        in_current_set = np.zeros(len(first_indices), bool)
        in_current_set[shingle_ids[ends[row] - max_overlap[row] : ends[row]]] = True
        intersection_sizes = np.bincount(
            rows[in_current_set[shingle_ids]], minlength=num_sets
        )
        matched_labels = np.unique(
            labels[
                is_candidate
                & settings.are_similar(intersection_sizes, sizes, sizes[row])
            ]
        )
        yield from ((int(labels[row]), int(label)) for label in matched_labels)
        labels[np.isin(labels, matched_labels)] = labels[row]
