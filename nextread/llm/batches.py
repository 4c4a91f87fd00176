"""Handling Arrow batches of texts inside a task."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
SLICE_ROWS = 4096


class TokenizedTexts(NamedTuple):
    """The words of some texts in order, as positions in a list of the distinct ones, and their number per text."""

    codes: np.ndarray
    distinct: pa.Array
    lengths: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        """The text that each word is in."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def tally(self) -> tuple[pa.Array, np.ndarray]:
        """The distinct words and how often each occurs."""
        return self.distinct.cast(pa.string()), np.bincount(
            self.codes, minlength=len(self.distinct)
        )


def text_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES, max_rows: int = SLICE_ROWS
) -> Iterator[slice]:
    """Consecutive runs of whole texts that bound a task's working memory. A longer text is a run of its own."""
    offsets = np.concatenate([[0], np.cumsum(pc.binary_length(texts).fill_null(0))])
    start = 0
    while start < len(texts):
        fitting = int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        stop = min(max(fitting, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that hold about ``SLICE_BYTES`` of text."""
    for batch in batches:
        yield from (batch[part] for part in text_slices(batch[column]))


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Lower-case A to Z and split at ASCII white space."""
    pieces = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    flat = pc.list_flatten(pieces)
    is_word = pc.greater(pc.binary_length(flat), 0)
    encoded = flat.filter(is_word).dictionary_encode()
    lengths = np.bincount(
        pc.list_parent_indices(pieces).filter(is_word), minlength=len(texts)
    )
    return TokenizedTexts(np.asarray(encoded.indices), encoded.dictionary, lengths)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """The distinct integers in order. Sorting is several times faster than the hash table of ``np.unique``."""
    ordered = np.sort(values)
    is_first = np.ones(len(ordered), bool)
    is_first[1:] = ordered[1:] != ordered[:-1]
    return ordered[is_first]
