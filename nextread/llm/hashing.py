"""64-bit hashes of words and of word sequences, inside one task."""

import numpy as np
import pyarrow as pa
import xxhash


def hash_words(words: pa.Array) -> np.ndarray:
    """The hash of each word's bytes."""
    spellings = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, spellings), np.uint64, len(spellings)
    )


def combine_hashes(state: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Absorb values into hashes, by the finaliser of SplitMix64."""
    mixed = state ^ values
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)
