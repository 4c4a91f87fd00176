"""Column expressions for filtering and weighting user actions."""

from collections.abc import Iterable, Mapping
from types import MappingProxyType

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Per-unit weight of each action type.
ACTION_WEIGHTS = MappingProxyType(
    {"view": 1, "click": 2, "wishlist": 3, "cart": 5, "purchase": 10}
)
# The payment statuses under which a sale counts as a purchase.
PAID_STATUSES = ("paid", "completed", "success")


def is_paid(status: Column, paid_statuses: Iterable[str] = PAID_STATUSES) -> Column:
    """Return whether the status is null or in ``paid_statuses`` (case-insensitive). Never null.

    Allowlist entries are trimmed and blanks are dropped; an empty allowlist accepts every status. The status
    itself is not trimmed, so that whitespace-padded feed values show up in the payment audit.
    """
    allowed_statuses = sorted({entry.strip().lower() for entry in paid_statuses} - {""})
    return (
        F.coalesce(F.lower(status).isin(allowed_statuses), F.lit(True))
        if allowed_statuses
        else F.lit(True)
    )


def quantity_or_default(df: DataFrame) -> Column:
    """Return each row's quantity, defaulting to 1 if the value is null or the column is missing."""
    quantity = F.col("quantity") if "quantity" in df.columns else F.lit(None)
    return F.coalesce(quantity.cast("int"), F.lit(1))


def action_weight(
    action: Column, quantity: Column, weights: Mapping[str, int] = ACTION_WEIGHTS
) -> Column:
    """Return quantity times the action's weight as a long, or null if the action has no weight."""
    weight_cases = [F.when(action == name, weight) for name, weight in weights.items()]
    return F.coalesce(*weight_cases, F.lit(None)).cast("long") * quantity
