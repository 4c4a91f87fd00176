"""Deployment configuration shared by all jobs."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from enum import StrEnum

from nextread.functions.actions import ACTION_WEIGHTS, PAID_STATUSES
from nextread.functions.vectors import DEFAULT_WIDTH
from nextread.operators.encoders import Encoder
from nextread.spaces import VectorSpace


class BookVectorSource(StrEnum):
    """Source of the book vectors that are published and averaged into user profiles."""

    ENCODED = "encoded"
    INCREMENTAL = "incremental"
    SOURCE = "source"


class PointSource(StrEnum):
    """Source of the points used for similarity search."""

    PUBLISHED = "published"
    SOURCE = "source"


@dataclass(frozen=True)
class Settings:
    """Storage locations, name overrides and business rules.

    Attributes:
        source: Location of the read-only tables: a directory (any path with a slash) or a catalog namespace.
        output: Directory or namespace where result tables are overwritten. Must differ from ``source``.
        store: Directory for collections, running totals, JSON exports and streaming checkpoints. Defaults
            to ``<output>/store`` and is required if the output is a namespace.
        source_format: Format of the tables in a source directory.
        output_format: Format of the tables in ``output``.
        names: Table and collection name overrides, keyed by default name.
        paid_statuses: Payment statuses treated as paid. If empty, all sales are included.
        action_weights: Weight per unit of quantity for each action type.
        encoder: Encoder for book texts. Required by jobs that compute book embeddings; there is no default.
        source_width: Dimension of externally supplied vectors, used when no encoder is configured.
        book_vectors: The output table ``book_embeddings`` (``encoded``), the incrementally updated
            table (``incremental``), or the source table ``book_vectors`` (``source``).
        points: The collections in the store (``published``), or the source tables
            ``book_collection`` and ``user_collection`` (``source``).
        block_rows: Maximum number of vectors per task or broadcast. Defaults to the number that fit in 192 MB.
    """

    source: str
    output: str | None = None
    store: str | None = None
    source_format: str = "parquet"
    output_format: str = "parquet"
    names: Mapping[str, str] = field(default_factory=dict)
    paid_statuses: Sequence[str] = PAID_STATUSES
    action_weights: Mapping[str, int] = field(default_factory=ACTION_WEIGHTS.copy)
    encoder: Encoder | None = None
    source_width: int = DEFAULT_WIDTH
    book_vectors: BookVectorSource = BookVectorSource.ENCODED
    points: PointSource = PointSource.PUBLISHED
    block_rows: int | None = None

    def __post_init__(self) -> None:
        # Prevent path traversal: a separator in a name could redirect writes outside the output location.
        for name in self.names.values():
            if not re.fullmatch(r"\w+", name):
                raise ValueError(
                    f"a name may hold only letters, digits and underscores, unlike {name!r}"
                )

    @property
    def width(self) -> int:
        """The vector dimension, used unless a table records its own."""
        return self.encoder.width if self.encoder else self.source_width

    def encoder_space(self) -> VectorSpace:
        """Return the encoder's vector space, or raise ``ValueError`` if no encoder is configured."""
        if self.encoder is None:
            raise ValueError("this job encodes books, so it needs an encoder")
        return VectorSpace(repr(self.encoder), self.width)

    def name_of(self, default_name: str) -> str:
        """Return the configured name of a table or collection."""
        return self.names.get(default_name, default_name)
