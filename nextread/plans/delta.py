"""Incremental refresh that recomputes only the data affected by catalog edits and a new load of facts.

Its state consists of running totals and listing hashes, both committed only after everything is
published. An interrupted run therefore detects the same changes on restart and finishes applying them.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextread.operators import deltas
from nextread.operators.behaviors import build_behaviors_between
from nextread.operators.catalog import apply_changes, encode_books
from nextread.operators.points import book_payload, to_points, user_points
from nextread.operators.profiles import user_profiles
from nextread.operators.vector_set import as_points
from nextread.operators.weights import (
    USER_BOOK_KEYS,
    filter_positive_weights,
    aggregate_weights,
)
from nextread.plans.books import Update
from nextread.plans.publishing import load_points
from nextread.plans.workspace import BOOKS, USERS, Workspace
from nextread.runtime import (
    broadcast_if_small,
    empty_frame,
    materialize,
    union_with_label,
)
from nextread.sources import schemas
from nextread.sources.versioned import MAX_BROADCAST_KEYS, LoadId
from nextread.spaces import VectorSpace


def refresh_delta(
    workspace: Workspace,
    load_name: str,
    since: datetime | None = None,
    until: datetime | None = None,
    skip_edits: bool = False,
) -> Update:
    """Apply catalog edits and a new load of facts to all three tables and both collections.

    The result matches a full refresh over the edited catalog and all loads so far. The first run is a full
    refresh; later runs encode, average and upsert only what changed. Stale books and users are removed from
    the tables but keep their points. A load whose name was already applied is not counted again. The returned
    decisions are ``(collection, id, status)`` for every record whose status is not ``kept``.
    """
    space = workspace.settings.encoder_space()
    workspace.check_space(space)
    hashes = workspace.keyed_table("delta_listings", schemas.LISTING_HASHES, "book_id")
    totals = workspace.totals_table(
        "delta_weight_totals", schemas.WEIGHT_TOTALS, *USER_BOOK_KEYS
    )
    load_id = LoadId(load_name)
    run = _DeltaRun(workspace, space, is_first=totals.manifest.read()[0] == 0)

    catalog = workspace.table("dim_books")
    catalog = (
        catalog
        if skip_edits
        else apply_changes(catalog, workspace.table("book_changes"))
    )
    listings = materialize(
        deltas.diff_listings(catalog, hashes.read(), workspace.settings.encoder)
    )
    changed_books = listings.filter(F.col("status") != "kept")
    is_stale = F.col("status") == "stale"
    empty_totals = empty_frame(workspace.spark, schemas.WEIGHT_TOTALS)
    increments = (
        empty_totals
        if totals.has_applied(load_id)
        else _load_totals(workspace, since, until)
    )

    upserted_count = run.update_books(changed_books)
    histories = run.update_weights(totals.read(), increments, listings)
    changed_users = broadcast_if_small(
        deltas.detect_changed_users(histories, listings), MAX_BROADCAST_KEYS
    )
    upserted_count += run.update_users(histories, changed_users)

    totals.add(increments, load_id)
    if not changed_books.isEmpty():
        hashes.merge(changed_books.filter(~is_stale), changed_books.filter(is_stale))
    changes = {BOOKS: changed_books.select("book_id", "status"), USERS: changed_users}
    return Update(
        upserted_count,
        union_with_label(
            "collection",
            {kind: df.toDF("id", "status") for kind, df in changes.items()},
        ),
    )


def _load_totals(
    workspace: Workspace, since: datetime | None, until: datetime | None
) -> DataFrame:
    facts = workspace.tables("fact_cart", "fact_sales")
    behaviors = build_behaviors_between(
        *facts, since, until, workspace.settings.paid_statuses
    )
    return materialize(aggregate_weights(behaviors, workspace.settings.action_weights))


class _DeltaRun:
    """The three idempotent steps of an incremental run. After the first run, a step with no changes writes nothing."""

    def __init__(self, workspace: Workspace, space: VectorSpace, is_first: bool):
        self.workspace = workspace
        self.space = space
        self.is_first = is_first

    def update_books(self, changed_books: DataFrame) -> int:
        """Encode, store and publish added and changed books. Return the number of points upserted."""
        book_ids = broadcast_if_small(
            changed_books.select("book_id"), MAX_BROADCAST_KEYS
        )
        if not self._is_due(book_ids):
            return 0
        active_books = changed_books.filter(F.col("status") != "stale")
        encoded_books = materialize(
            encode_books(active_books, self.workspace.settings.encoder, book_payload())
        )
        self._replace_rows(
            "book_embeddings", book_ids, encoded_books.drop("payload"), self.space
        )
        return load_points(
            self.workspace,
            BOOKS,
            to_points(encoded_books, "book_id", F.col("payload")),
            self.space,
        )

    def update_weights(
        self, totals: DataFrame, increments: DataFrame, listings: DataFrame
    ) -> DataFrame:
        """Store the updated weights of affected users and return their histories."""
        affected_users = broadcast_if_small(
            deltas.find_affected_users(totals, increments, listings), MAX_BROADCAST_KEYS
        )
        histories = materialize(
            deltas.merge_user_histories(totals, increments, affected_users)
        )
        if self._is_due(increments):
            self._replace_rows(
                "user_book_weights",
                affected_users,
                filter_positive_weights(histories).drop("old_weight"),
            )
        return histories

    def update_users(self, histories: DataFrame, changed_users: DataFrame) -> int:
        """Compute, store and publish profiles for added and changed users. Return the number of points upserted."""
        if not self._is_due(changed_users):
            return 0
        books = self.workspace.vector_set(
            as_points(self.workspace.written("book_embeddings"), "book_id"), self.space
        )
        profiles = materialize(
            user_profiles(
                deltas.filter_by_ids(filter_positive_weights(histories), changed_users),
                books,
            )
        )
        self._replace_rows("user_embeddings", changed_users, profiles, self.space)
        return self.workspace.collection_for(USERS, self.space).upsert(
            user_points(profiles)
        )

    def _is_due(self, changes: DataFrame) -> bool:
        return self.is_first or not changes.isEmpty()

    def _replace_rows(
        self,
        table_name: str,
        ids: DataFrame,
        df: DataFrame,
        space: VectorSpace | None = None,
    ) -> None:
        if not self.is_first:
            df = deltas.filter_by_ids(
                self.workspace.written(table_name), ids, "left_anti"
            ).unionByName(df)
        self.workspace.write(table_name, df, space)
