"""Encoders that turn a text column into a vector column. Jobs take one as a parameter."""

from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from nextread.functions.text import token_hash, token_tail_hash, tokenize
from nextread.functions.vectors import DEFAULT_WIDTH
from nextread.kernels.matrices import to_vector_array, unnest


class Encoder(Protocol):
    """A deterministic text encoder. Its ``repr`` must change whenever its output would."""

    width: int

    def encode(self, text: Column) -> Column:
        """An ``array<float>`` of ``width`` elements for each non-null text."""


@dataclass(frozen=True)
class HashingEncoder:
    """Signed feature hashing of tokens (Weinberger et al., 2009). It is lexical and needs no model."""

    width: int = DEFAULT_WIDTH

    def encode(self, text: Column) -> Column:
        return build_hashed_vector(self.width, F.transform(tokenize(text), token_hash))


@dataclass(frozen=True)
class TailHashingEncoder(HashingEncoder):
    """Feature hashing on the tail of each token's digest, giving a separate vector space with different collisions."""

    def encode(self, text: Column) -> Column:
        return build_hashed_vector(
            self.width, F.transform(tokenize(text), token_tail_hash)
        )


def build_hashed_vector(
    width: int, hashes: Column, weights: Column | None = None
) -> Column:
    """Add each token's weight (default 1) at index ``hash mod width``, negated if ``hash div width`` is odd."""

    @F.arrow_udf("array<float>")
    def scatter_add(*columns: pa.Array) -> pa.Array:
        rows, hash_values = unnest(columns[0])
        values = unnest(columns[1])[1] if len(columns) > 1 else 1.0
        quotients, buckets = np.divmod(hash_values, width)
        sums = np.bincount(
            rows * width + buckets,
            np.where(quotients % 2, -values, values),
            len(columns[0]) * width,
        )
        return to_vector_array(sums.astype(np.float32).reshape(-1, width))

    return scatter_add(hashes) if weights is None else scatter_add(hashes, weights)
