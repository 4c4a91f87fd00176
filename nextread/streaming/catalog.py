"""Streaming job that applies catalog changes to the book collection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextread.operators.catalog import encode_books, get_latest_changes
from nextread.operators.points import book_payload, to_points
from nextread.plans.workspace import BOOKS, Workspace
from nextread.runtime import materialize
from nextread.sources import schemas
from nextread.sources.versioned import LoadId
from nextread.streaming.feeds import FeedJob, Pace


class CatalogStream(FeedJob):
    """Encode incoming catalog changes and apply them to the book collection.

    The highest applied ``change_id`` is tracked per book, including deletes, so an out-of-order
    change cannot overwrite newer data or restore a deleted book.
    """

    def __init__(self, workspace: Workspace):
        super().__init__(workspace, "book_points")
        self.applied = workspace.keyed_table(
            "applied_book_changes", schemas.APPLIED_CHANGES, "book_id", is_sorted=True
        )
        self.space = workspace.settings.encoder_space()
        workspace.check_space(self.space)

    def read(self, pace: Pace) -> DataFrame:
        return self.feed("book_changes", schemas.BOOK_CHANGES, pace)

    def apply(self, batch_df: DataFrame, load: LoadId) -> None:
        applied_df = self.applied.read(
            only=batch_df.select("book_id")
        ).withColumnRenamed("change_id", "applied_id")
        is_newer = F.col("applied_id").isNull() | (
            F.col("change_id") > F.col("applied_id")
        )
        changes_df = materialize(
            get_latest_changes(batch_df)
            .join(applied_df, "book_id", "left")
            .filter(is_newer)
        )
        encoded_df = encode_books(
            changes_df.filter(~F.col("is_deleted")),
            self.workspace.settings.encoder,
            book_payload(),
        )
        deletes_df = changes_df.filter("is_deleted").select(
            F.col("book_id").alias("id")
        )
        collection = self.workspace.collection_for(BOOKS, self.space)
        collection.upsert(
            to_points(encoded_df, "book_id", F.col("payload")), deletes_df
        )
        # Mark changes as applied last, so a failure before this line only repeats the upsert.
        self.applied.merge(changes_df, load=load)

    def result(self) -> DataFrame:
        return self.workspace.collection(BOOKS).points()
