"""Scheduled jobs that refresh the published collections from the source tables.

Every stage overwrites a table or upserts by id, so it is idempotent and an interrupted run can simply be
restarted. Given a ``run`` name, such as the scheduled hour, a job also checkpoints its completed stages,
and a restart with the same name resumes from the first incomplete stage.
"""

from collections.abc import Callable, Mapping
from functools import partial, reduce
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextread.functions.vectors import is_valid
from nextread.plans.books import BookRun
from nextread.plans.users import build_profiles, build_weights, publish_users
from nextread.plans.workspace import BOOKS, USERS, Workspace
from nextread.runtime import run_concurrently
from nextread.sources.files import Manifest

Stages = Mapping[str, Callable[[Workspace], int]]

PUBLISHING_STAGES = {"book_points": BOOKS, "user_points": USERS}


def refresh_books(
    workspace: Workspace, catalog: DataFrame | None = None, run: str | None = None
) -> dict[str, int]:
    """Encode the catalog, store the vectors and publish them."""
    workspace.check_space(workspace.settings.encoder_space())
    book_run = BookRun(workspace.table("dim_books") if catalog is None else catalog)
    return _run_steps(
        workspace,
        run,
        {"book_embeddings": book_run.embed},
        {"book_points": book_run.publish},
    )


def refresh_users(workspace: Workspace, run: str | None = None) -> dict[str, int]:
    """Store weights and profiles and publish the profiles.

    Fails before writing anything unless book vectors exist in the collections' vector space.
    """
    books = workspace.book_vector_set()
    workspace.check_space(books.space)
    return _run_steps(
        workspace,
        run,
        {"user_book_weights": build_weights},
        {"user_embeddings": partial(build_profiles, books=books)},
        {"user_points": publish_users},
    )


def refresh_all(
    workspace: Workspace, run: str | None = None, hold_users: bool = False
) -> dict[str, int]:
    """Run all five stages. Books are published first, so published profiles never depend on unpublished books.

    Set ``hold_users`` to skip publishing the user profiles so they can be checked for drift first.
    """
    workspace.check_space(workspace.settings.encoder_space())
    book_run = BookRun(workspace.table("dim_books"))
    return _run_steps(
        workspace,
        run,
        {"book_embeddings": book_run.embed, "user_book_weights": build_weights},
        {"book_points": book_run.publish, "user_embeddings": build_profiles},
        {} if hold_users else {"user_points": publish_users},
    )


def _run_steps(workspace: Workspace, run: str | None, *steps: Stages) -> dict[str, int]:
    """Run steps sequentially and each step's stages concurrently, skipping stages that a named run has completed."""
    checkpoint = run and Manifest(
        workspace.spark, workspace.store_path(f"runs/{quote(run, safe='')}")
    )
    counts = checkpoint.read()[1] if checkpoint else {}
    for stages in steps:
        pending_stages = {
            name: partial(stage, workspace)
            for name, stage in stages.items()
            if name not in counts
        }
        counts.update(
            zip(
                pending_stages,
                run_concurrently(workspace.spark, *pending_stages.values()),
            )
        )
        if checkpoint and pending_stages:
            checkpoint.write(len(counts), counts)
    return {name: counts[name] for stages in steps for name in stages}


def stage_report(workspace: Workspace, counts: Mapping[str, int]) -> DataFrame:
    """Return ``(stage, row_count, stored_count, checksum)`` to reconcile a run's counts with the stored data.

    The checksum is the sum of the weights, or of the absolute values of the elements of all valid vectors.
    """
    reports = []
    for stage, count in counts.items():
        report = _read_checksum_values(workspace, stage).agg(
            F.lit(stage).alias("stage"),
            F.lit(count).cast("long").alias("row_count"),
            F.count_if(F.zeroifnull("place") == 0).alias("stored_count"),
            F.zeroifnull(F.sum(F.abs("amount"))).cast("double").alias("checksum"),
        )
        reports.append(report)
    return reduce(DataFrame.unionByName, reports)


def _read_checksum_values(workspace: Workspace, stage: str) -> DataFrame:
    if stage == "user_book_weights":
        return workspace.written(stage).select(
            F.lit(0).alias("place"), F.col("weight").alias("amount")
        )
    if stage in PUBLISHING_STAGES:
        collection = workspace.collection(PUBLISHING_STAGES[stage])
        embeddings = collection.points().withColumnRenamed("vector", "embedding")
        space = collection.space
    else:
        embeddings, space = workspace.written_vectors(stage)
    valid_embedding = F.when(is_valid("embedding", space.width), F.col("embedding"))
    return embeddings.select(
        F.posexplode_outer(valid_embedding).alias("place", "amount")
    )
