"""Helpers for creating query workspaces and formatting query results."""

from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from nextread.operators.encoders import Encoder, HashingEncoder
from nextread.plans.workspace import BOOKS, USERS, Workspace
from nextread.runtime import new_scratch_path, union_with_label
from nextread.settings import BookVectorSource, PointSource, Settings

# Backtests train on the first three quarters of the trading year and are evaluated on the fourth.
HOLDOUT_START = datetime(2025, 10, 1, tzinfo=UTC)
YEAR_END = datetime(2026, 1, 1, tzinfo=UTC)
# The last month of the year is loaded incrementally.
LAST_LOAD_START = datetime(2025, 12, 1, tzinfo=UTC)

SOURCE_VECTOR_SETTINGS = {
    "book_vectors": BookVectorSource.SOURCE,
    "points": PointSource.SOURCE,
}


def read_only(spark: SparkSession, folder: str) -> Workspace:
    """Create a read-only workspace that reads tables, book vectors and points from ``folder``."""
    return Workspace(
        spark, Settings(_ensure_trailing_slash(folder), **SOURCE_VECTOR_SETTINGS)
    )


def create_temp_workspace(
    spark: SparkSession,
    folder: str,
    encoder: Encoder = HashingEncoder(),
    **settings: Any,
) -> Workspace:
    """Create a workspace over ``folder`` with an empty scratch output. The default hashing encoder needs no model."""
    return Workspace(
        spark,
        Settings(
            _ensure_trailing_slash(folder),
            new_scratch_path(spark),
            encoder=encoder,
            **settings,
        ),
    )


def create_source_vector_workspace(spark: SparkSession, folder: str) -> Workspace:
    """Create a temporary workspace that reads book vectors and search points from ``folder``."""
    return create_temp_workspace(spark, folder, **SOURCE_VECTOR_SETTINGS)


def read_all_points(workspace: Workspace) -> DataFrame:
    """Read ``(collection, id, vector)`` rows from the book and user collections."""
    return union_with_label(
        "collection",
        {
            kind: workspace.collection(kind).points().drop("payload")
            for kind in (BOOKS, USERS)
        },
    )


def flatten_payload(points: DataFrame, *extra_cols: str) -> DataFrame:
    """Flatten the title, category and author payload fields of book points into top-level columns."""
    return points.select(
        "id",
        "vector",
        "payload.title",
        "payload.category",
        "payload.author",
        *extra_cols,
    )


def _ensure_trailing_slash(folder: str) -> str:
    return f"{str(folder).rstrip('/')}/"
