"""Column expressions shared by the corpus operators."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

UNIFORM_HASH_BITS = 52


def text_or_empty(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase only A to Z. ``translate`` is slow, so it is used only when ``lower`` might alter other characters."""
    can_use_lower = (F.octet_length(text) == F.length(text)) | (F.lower(text) == text)
    return F.when(can_use_lower, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a uniform value strictly between 0 and 1 that is stable across task retries."""
    return (
        F.shiftrightunsigned(F.xxhash64(*columns), 64 - UNIFORM_HASH_BITS) + 0.5
    ) / float(1 << UNIFORM_HASH_BITS)


def is_held_out(n_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is 1. Null ids are not held out."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(1)


def array_sha256(values: Column) -> Column:
    """Return the SHA-256 hex digest of an array of strings joined by commas."""
    return F.sha2(F.array_join(values, ","), 256)
