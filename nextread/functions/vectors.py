"""Checks on ``array<float>`` columns, which are given by name.

A vector is *valid* if it has the expected number of finite, non-null elements, and *usable* for
search if it is also not all zero.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_WIDTH = 384
# Cosine similarities are ranked at 10 decimals, so that floating-point noise cannot break a tie, and reported at 4.
ORDER_DECIMALS = 10
SCORE_DECIMALS = 4

# Spark sorts NaN above infinity, and array_contains returns null instead of false if any element is null.
# Unlike higher-order functions with a lambda, these functions support codegen.
_IS_FINITE_SQL = "coalesce(array_max({0}) < float('inf') AND NOT array_contains({0}, float('-inf')), false)"
_IS_VALID_SQL = "{0} IS NOT NULL AND size({0}) = {1} AND " + _IS_FINITE_SQL
_IS_ZERO_SQL = "({0}[0] = 0 AND array_max({0}) = 0 AND array_min({0}) = 0)"


def is_valid(vector_col: str, width: int = DEFAULT_WIDTH) -> Column:
    """Return whether the vector is valid, and so can be stored and averaged. Never null."""
    return F.expr(_IS_VALID_SQL.format(vector_col, width))


def is_usable(vector_col: str, width: int = DEFAULT_WIDTH) -> Column:
    """Return whether the vector is valid and nonzero, as cosine similarity requires. Never null."""
    return F.expr(f"{_IS_VALID_SQL} AND NOT {_IS_ZERO_SQL}".format(vector_col, width))


def vector_status(vector_col: str, width: int = DEFAULT_WIDTH) -> Column:
    """Return the first matching status: ``missing``, ``wrong_width``, ``not_finite``, ``zero`` or ``ok``."""
    return F.expr(f"""
        CASE WHEN {vector_col} IS NULL THEN 'missing'
             WHEN size({vector_col}) != {width} THEN 'wrong_width'
             WHEN NOT {_IS_FINITE_SQL.format(vector_col)} THEN 'not_finite'
             WHEN {_IS_ZERO_SQL.format(vector_col)} THEN 'zero'
             ELSE 'ok' END""")


def fingerprint(vector_col: str) -> Column:
    """Return a 64-bit hash of the vector, so that vectors can be compared without shuffling them."""
    return F.xxhash64(F.array_size(vector_col), vector_col)


def score(cosine: Column | str) -> Column:
    """Round a cosine similarity to the precision reported to callers."""
    return F.round(cosine, SCORE_DECIMALS)
