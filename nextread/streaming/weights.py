"""Streaming job that updates the weight matrix from cart and sales events."""

from pyspark.sql import DataFrame

from nextread.operators.behaviors import build_user_behaviors
from nextread.operators.weights import (
    USER_BOOK_KEYS,
    filter_positive_weights,
    aggregate_weights,
)
from nextread.plans.workspace import Workspace
from nextread.sources import schemas
from nextread.sources.versioned import LoadId
from nextread.streaming.feeds import FeedJob, Pace


class WeightStream(FeedJob):
    """Incrementally update the weight matrix ``(user_id, book_id, weight)`` from the cart and sales feeds."""

    def __init__(self, workspace: Workspace):
        super().__init__(workspace, "weights")
        self.totals = workspace.totals_table(
            "streamed_weight_totals", schemas.WEIGHT_TOTALS, *USER_BOOK_KEYS
        )

    def read(self, pace: Pace) -> DataFrame:
        cart = self.feed("fact_cart", schemas.FACT_CART, pace)
        sales = self.feed("fact_sales", schemas.FACT_SALES, pace)
        return build_user_behaviors(
            cart, sales, self.workspace.settings.paid_statuses
        ).drop("timestamp")

    def apply(self, batch_df: DataFrame, load: LoadId) -> None:
        self.totals.add(
            aggregate_weights(batch_df, self.workspace.settings.action_weights), load
        )

    def result(self) -> DataFrame:
        return filter_positive_weights(self.totals.read())
