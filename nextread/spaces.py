"""Compatibility checks between vector spaces."""

from typing import NamedTuple


class VectorSpaceMismatchError(ValueError):
    """Raised before any write when vectors have incompatible encoders or dimensions."""


class VectorSpace(NamedTuple):
    """The encoder (None for externally generated vectors) and dimension of a set of vectors."""

    encoder: str | None
    width: int

    def __str__(self) -> str:
        return self.encoder or f"an outside encoder of width {self.width}"

    def admit(self, other: "VectorSpace", label: str) -> None:
        """Raise if ``other`` is incompatible with this space. An external space only requires the same dimension.

        ``label`` describes the existing vectors in the error message.
        """
        if self.width != other.width or self.encoder not in (None, other.encoder):
            raise VectorSpaceMismatchError(
                f"{label} stem from {self}, not from {other}; rebuild the collections"
            )
