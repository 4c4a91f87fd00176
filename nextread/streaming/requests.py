"""Streaming job that serves recommendation requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextread.operators.serving import answer_requests, answer_rows, validate_requests
from nextread.operators.vector_set import VectorSet
from nextread.plans.workspace import Workspace
from nextread.runtime import materialize
from nextread.sources import schemas
from nextread.sources.files import HadoopFolder
from nextread.sources.versioned import LoadId
from nextread.streaming.feeds import FeedJob, Pace


class RequestStream(FeedJob):
    """Answer each request exactly once, using a snapshot of the points taken at job start.

    Duplicates can arrive at any time, so processed requests are tracked in a table instead of streaming state.
    Each batch reads only the key ranges that contain its request ids.
    """

    def __init__(
        self,
        workspace: Workspace,
        users_and_books: tuple[DataFrame, VectorSet] | None = None,
    ):
        super().__init__(workspace, "requests")
        self.users, self.books = users_and_books or workspace.users_and_books()
        self.seen = workspace.keyed_table(
            "seen_requests", schemas.VALIDATED_REQUESTS, "request_id", is_sorted=True
        )
        self.answers = workspace.store_path("answers")
        HadoopFolder(workspace.spark, self.answers).create()

    def read(self, pace: Pace) -> DataFrame:
        return validate_requests(
            self.feed("recommend_requests", schemas.RECOMMEND_REQUESTS, pace)
        )

    def apply(self, batch_df: DataFrame, load: LoadId) -> None:
        if self.seen.has_applied(load):
            return
        processed_df = self.seen.read(only=batch_df.select("request_id"))
        new_requests_df = materialize(
            batch_df.distinct().join(processed_df, "request_id", "left_anti")
        )
        answers_df = answer_requests(
            new_requests_df.filter(F.isnull("reason")), self.users, self.books
        )
        # Each batch writes its own partition and is marked as applied last, so a replay overwrites only its answers.
        answer_rows(answers_df).write.parquet(
            f"{self.answers}/batch={load.number}", "overwrite"
        )
        self.seen.merge(new_requests_df, load=load)

    def result(self) -> DataFrame:
        """Return ``(request_id, user_id, rank, book_id, score)`` for all requests accepted so far."""
        return (
            self.workspace.spark.read.schema(f"{schemas.ANSWERS}, batch bigint")
            .parquet(self.answers)
            .drop("batch")
        )

    def rejected(self) -> DataFrame:
        """Return ``(request_id, user_id, k, reason)`` for all requests rejected so far."""
        return self.seen.read().filter(F.isnotnull("reason"))
