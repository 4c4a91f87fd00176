"""User jobs: compute interaction weights, average book vectors into profiles and publish the profiles."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextread.operators.behaviors import build_behaviors_between
from nextread.operators.points import find_changed_vector_ids, user_points
from nextread.operators.profiles import affected_profiles, user_profiles
from nextread.operators.vector_set import VectorSet
from nextread.operators.weights import (
    HALF_LIFE_DAYS,
    USER_BOOK_KEYS,
    changed_weights,
    decayed_weights,
    aggregate_weights,
    compute_weights_as_of,
)
from nextread.plans.workspace import USERS, Workspace
from nextread.sources import schemas
from nextread.sources.versioned import LoadId


def build_weights(workspace: Workspace) -> int:
    """Aggregate cart events and paid sales into the weight matrix and overwrite ``user_book_weights``."""
    return workspace.write("user_book_weights", workspace.weights())


def build_profiles(workspace: Workspace, books: VectorSet | None = None) -> int:
    """Average each user's book vectors using the stored weights and overwrite ``user_embeddings``."""
    books = books or workspace.book_vector_set()
    profiles = user_profiles(
        workspace.written("user_book_weights"), books, is_stored=True
    )
    return workspace.write("user_embeddings", profiles, books.space)


def publish_users(workspace: Workspace) -> int:
    """Upsert the stored profiles into the user collection, excluding the guest profile."""
    profiles, space = workspace.written_vectors("user_embeddings")
    return workspace.collection_for(USERS, space).upsert(user_points(profiles))


def profiles_of_changed_books(workspace: Workspace) -> DataFrame:
    """Recompute profiles only for users affected by book vectors that differ from the published version."""
    vectors = workspace.book_vector_set()
    changed_ids = find_changed_vector_ids(
        vectors.valid(), workspace.searched_books().rows
    )
    return affected_profiles(workspace.weights(), vectors, changed_ids)


def recent_weights(
    workspace: Workspace, as_of: datetime, half_life_days: float = HALF_LIFE_DAYS
) -> DataFrame:
    """Compute a time-decayed weight matrix from cart events and purchases."""
    action_weights = workspace.settings.action_weights
    return decayed_weights(
        workspace.behaviors(), as_of, half_life_days, action_weights=action_weights
    )


def add_load(
    workspace: Workspace,
    load_name: str,
    since: datetime | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Apply an incremental load to the stored totals and return the changed weights.

    The load covers all source facts unless a time range is given. Rows with null timestamps are included
    only when ``since`` is None. Earlier loads are not reprocessed, and reusing a ``load_name`` is a no-op.
    """
    totals = workspace.totals_table(
        "loaded_weight_totals", schemas.WEIGHT_TOTALS, *USER_BOOK_KEYS
    )
    load_id = LoadId(load_name)
    facts = workspace.tables("fact_cart", "fact_sales")
    behaviors = build_behaviors_between(
        *facts, since, until, workspace.settings.paid_statuses
    )
    previous_totals = totals.read()
    already_applied = totals.has_applied(load_id)
    added_weights = totals.add(
        aggregate_weights(behaviors, workspace.settings.action_weights), load_id
    )
    return changed_weights(
        previous_totals, added_weights.limit(0) if already_applied else added_weights
    )


def quarter_starts(dim_date: DataFrame) -> list[date]:
    """Return the quarter start dates in the date dimension, in ascending order."""
    start_dates = dim_date.filter(F.col("date") == F.trunc("date", "quarter")).select(
        "date"
    )
    return sorted(row.date for row in start_dates.collect())


def backfill_weights(workspace: Workspace, dates: Sequence[date] = ()) -> int:
    """Backfill ``weight_snapshots`` with the weight matrix as of each date, defaulting to quarter starts.

    Only the snapshots for those dates are overwritten, even when the new snapshot is empty.
    """
    dates = sorted(set(dates)) or quarter_starts(workspace.table("dim_date"))
    if not dates:
        return 0
    snapshots = compute_weights_as_of(
        workspace.behaviors(), dates, workspace.settings.action_weights
    )
    return workspace.output.replace_dates(
        workspace.settings.name_of("weight_snapshots"), snapshots, "as_of", dates
    )
