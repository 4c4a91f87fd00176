"""Jobs that load and maintain the book and user collections used to serve recommendations."""

import logging
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from nextread.functions.vectors import is_valid, vector_status
from nextread.operators.catalog import encode_books
from nextread.operators.points import book_payload, to_points, user_points
from nextread.operators.profiles import user_profiles
from nextread.plans.workspace import (
    BOOKS,
    PAYLOAD_SCHEMAS,
    SOURCE_POINT_TABLES,
    USERS,
    Workspace,
)
from nextread.runtime import materialize, run_concurrently
from nextread.sources.collections import Collection
from nextread.sources.export import FolderSink, Sink, export_points
from nextread.sources.files import HadoopFolder, list_superseded_entries
from nextread.sources.locations import Folder
from nextread.spaces import VectorSpace

logger = logging.getLogger(__name__)


def load_points(
    workspace: Workspace, kind: str, points: DataFrame, space: VectorSpace | None = None
) -> int:
    """Upsert valid points and overwrite the ``quarantined_<kind>`` table with invalid points and their status.

    Without a ``space``, the points are treated as externally generated. They are reread only if some are invalid.
    """
    collection = workspace.collection_for(
        kind, space or VectorSpace(None, workspace.settings.width)
    )
    observation = Observation()
    has_valid_vector = is_valid("vector", collection.width)

    def quarantine_invalid_points() -> None:
        invalid_points = (
            points.filter(~has_valid_vector)
            if observation.get["invalid"]
            else points.limit(0)
        )
        workspace.write(
            f"quarantined_{kind}",
            invalid_points.withColumn(
                "status", vector_status("vector", collection.width)
            ),
        )

    observed_points = points.observe(
        observation, F.count(F.when(~has_valid_vector, 1)).alias("invalid")
    )
    upserted_count = collection.upsert(
        observed_points.filter(has_valid_vector),
        before_commit=quarantine_invalid_points,
    )
    logger.info("Sent %d points to the collection of %s", upserted_count, kind)
    return upserted_count


def import_collections(workspace: Workspace, *kinds: str) -> dict[str, int]:
    """Initialize the collections from the source tables that hold points from previous runs."""
    drafts = _drafts(
        workspace, kinds or (BOOKS, USERS), VectorSpace(None, workspace.settings.width)
    )

    def restore_collection(kind: str) -> int:
        return drafts[kind].restore(workspace.table(SOURCE_POINT_TABLES[kind]))

    counts = run_concurrently(
        workspace.spark, *(partial(restore_collection, kind) for kind in drafts)
    )
    _switch_collections(workspace, drafts)
    return dict(zip(drafts, counts))


def send_collection(
    workspace: Workspace, kind: str, sink: Sink, batch_size: int | None = None
) -> int:
    """Export a full collection in batches to a custom sink, such as a vector database."""
    return export_points(workspace.searched(kind)[0].rows, sink, batch_size)


def export_collection(
    workspace: Workspace, kind: str, folder: str, batch_size: int | None = None
) -> int:
    """Export a full collection in batches to a new folder, for loading into an external vector store."""
    workspace.refuse_source(Folder(workspace.spark, folder))
    return send_collection(
        workspace, kind, FolderSink.create(workspace.spark, folder), batch_size
    )


def prune_stale_points(workspace: Workspace) -> dict[str, int]:
    """Delete the points of delisted books and closed accounts, which upserts do not remove."""
    active_ids = {
        BOOKS: workspace.table("dim_books").select("book_id"),
        USERS: workspace.table("dim_users").select("user_id"),
    }
    prune_tasks = [
        partial(workspace.collection(kind).retain, ids.toDF("id"))
        for kind, ids in active_ids.items()
    ]
    deleted_counts = dict(
        zip(active_ids, run_concurrently(workspace.spark, *prune_tasks))
    )
    logger.info("Deleted stale points: %s", deleted_counts)
    return deleted_counts


def rebuild_collections(workspace: Workspace) -> dict[str, int]:
    """Rebuild both collections and both vector tables from the sources, for example after an encoder change.

    Readers use the old collections until both new ones are complete, so searches never mix vector spaces.
    After the switch, jobs reject any table, index or projection that is still in the old space.
    """
    space = workspace.settings.encoder_space()
    drafts = _drafts(workspace, (BOOKS, USERS), space)
    encoded_books = encode_books(
        workspace.table("dim_books"), workspace.settings.encoder, book_payload()
    )
    book_count = drafts[BOOKS].upsert(
        to_points(encoded_books, "book_id", F.col("payload"))
    )
    book_vectors = workspace.vector_set(drafts[BOOKS].points(), space)
    profiles = materialize(user_profiles(workspace.weights(), book_vectors))
    user_count = drafts[USERS].upsert(user_points(profiles))
    _switch_collections(workspace, drafts)
    run_concurrently(
        workspace.spark,
        lambda: workspace.write(
            "book_embeddings", book_vectors.frame.toDF("book_id", "embedding"), space
        ),
        lambda: workspace.write("user_embeddings", profiles, space),
    )
    return {BOOKS: book_count, USERS: user_count}


def superseded_paths(workspace: Workspace) -> list[str]:
    """List the table and collection versions that new readers no longer use, without deleting them."""
    folders = (
        f"{parent.rstrip('/')}/{name}"
        for parent in (workspace.store.address, workspace.collections.path)
        for name in HadoopFolder(workspace.spark, parent).entries()
    )
    store_paths = [
        path
        for folder in folders
        for path in list_superseded_entries(workspace.spark, folder)
    ]
    locations = [
        workspace.store,
        *([workspace.output] if workspace.settings.output else []),
    ]
    replaced_paths = {
        path for location in locations for path in location.replaced_entries()
    }
    return store_paths + sorted(replaced_paths)


def _drafts(
    workspace: Workspace, kinds: tuple[str, ...], space: VectorSpace
) -> dict[str, Collection]:
    store = workspace.collections
    get_name = workspace.settings.name_of
    return {
        kind: store.draft(
            get_name(kind), space.width, PAYLOAD_SCHEMAS[kind], space.encoder
        )
        for kind in kinds
    }


def _switch_collections(workspace: Workspace, drafts: dict[str, Collection]) -> None:
    workspace.collections.switch_to(
        {workspace.settings.name_of(kind): draft for kind, draft in drafts.items()}
    )
