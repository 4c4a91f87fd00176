"""Exact top-k co-purchases for each book, even when an order contains the whole catalog.

Only orders up to a size threshold are exploded into book pairs. Bulk orders are counted separately,
using two optimisations:

* Books that appear in exactly the same bulk orders form an equivalence class (``kind``). Overlaps are
  counted between kinds, and only a kind's lowest book ids can reach the top k through bulk orders alone.
* A kind's largest order does not need to be exploded. A book that shares only that order with the kind has a
  count of 1 and loses the tie-break to the order's lowest ids; other books need only a membership lookup.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextread.functions.actions import quantity_or_default
from nextread.operators.recommend import validate_k
from nextread.operators.skew import salted_join, top_per_group
from nextread.runtime import materialize

MAX_BASKET_BOOKS = 64
BOOK_PAIR_KEYS = ["book_id", "other_book_id"]
KIND_PAIR_KEYS = ["kind", "largest", "other_kind"]


def rank_co_purchases(
    sales: DataFrame, k: int | None = None, max_basket_size: int = MAX_BASKET_BOOKS
) -> DataFrame:
    """Return ``(book_id, rank, other_book_id, order_count)``, ranked by shared order count and then by lowest id.

    Returned items and duplicate order lines are ignored. ``max_basket_size`` affects only the query plan,
    not the result.
    """
    k = validate_k(k)
    lines = materialize(
        sales.filter(quantity_or_default(sales) > 0)
        .select("order_id", "book_id")
        .dropna()
        .distinct()
    )
    order_sizes = lines.groupBy("order_id").agg(F.count("*").alias("books"))
    bulk_orders = materialize(order_sizes.filter(F.col("books") > max_basket_size))
    if bulk_orders.isEmpty():
        pair_counts = _count_basket_pairs(lines)
    else:
        basket_counts = _count_basket_pairs(
            lines.join(bulk_orders, "order_id", "left_anti").hint("rebalance")
        )
        bulk = _BulkOrders(materialize(lines.join(bulk_orders, "order_id")))
        candidates = bulk.add_to(basket_counts).unionByName(bulk.best_companions(k))
        pair_counts = candidates.groupBy(*BOOK_PAIR_KEYS).agg(
            F.max("order_count").alias("order_count")
        )
    ranked = top_per_group(
        pair_counts, ["book_id"], [F.desc("order_count"), "other_book_id"], k
    )
    return ranked.select("book_id", "rank", "other_book_id", "order_count")


def _count_basket_pairs(lines: DataFrame) -> DataFrame:
    return (
        lines.groupBy("order_id")
        .agg(F.collect_list("book_id").alias("basket"))
        .select(F.explode("basket").alias("book_id"), "basket")
        .select(
            "book_id",
            F.explode(F.array_remove("basket", F.col("book_id"))).alias(
                "other_book_id"
            ),
        )
        .groupBy(*BOOK_PAIR_KEYS)
        .agg(F.count("*").alias("order_count"))
    )


class _BulkOrders:
    """Bulk order lines ``(order_id, book_id, books)``, aggregated into equivalence classes and their overlaps."""

    def __init__(self, lines: DataFrame):
        self.lines = lines
        # Hash each book's set of orders into a 128-bit signature to avoid collecting its order ids.
        signature = F.concat_ws(
            ":", *(F.bit_xor(F.xxhash64("order_id", F.lit(seed))) for seed in (1, 2))
        )
        largest_order = F.max_by("order_id", F.struct("books", "order_id"))
        self.kinds = materialize(
            lines.groupBy("book_id").agg(
                signature.alias("kind"), largest_order.alias("largest")
            )
        )

        kind_orders = materialize(
            lines.join(self.kinds, "book_id")
            .select("kind", "largest", "order_id")
            .distinct()
        )
        self.members = kind_orders.select(F.col("kind").alias("other_kind"), "order_id")
        smaller_orders = kind_orders.filter(F.col("order_id") != F.col("largest"))
        self.lesser_overlaps = materialize(
            salted_join(
                smaller_orders,
                self.members,
                ["order_id"],
                "kind",
                rows_per_part=MAX_BASKET_BOOKS,
            )
            .groupBy(*KIND_PAIR_KEYS)
            .agg(F.count("*").alias("shared"))
        )

    def add_to(self, pair_counts: DataFrame) -> DataFrame:
        """Add the number of shared bulk orders to each book pair's count."""
        with_kinds = pair_counts.join(self.kinds, "book_id", "left").join(
            self._other_kinds(), "other_book_id", "left"
        )
        # Salt the join to handle skew: most pairs have the same few kinds, or null ones.
        overlaps = salted_join(
            materialize(with_kinds),
            self.lesser_overlaps,
            KIND_PAIR_KEYS,
            F.struct(*BOOK_PAIR_KEYS),
            "left",
        )
        total_overlaps = _add_largest_order_overlap(
            overlaps,
            self.lines.select(F.col("book_id").alias("other_book_id"), "order_id"),
        )
        return total_overlaps.select(
            *BOOK_PAIR_KEYS,
            (F.col("order_count") + F.col("shared")).alias("order_count")
        )

    def best_companions(self, k: int) -> DataFrame:
        """Return the candidate pairs that could reach a book's top k through bulk orders alone."""
        # Keep one extra candidate, since a book may match itself.
        limit = k + 1
        top_per_kind = top_per_group(
            self._other_kinds(), ["other_kind"], ["other_book_id"], limit
        )
        top_per_order = top_per_group(
            self.lines, ["order_id"], ["book_id"], limit
        ).select(
            F.col("order_id").alias("largest"),
            F.col("book_id").alias("other_book_id"),
            F.lit(1).alias("shared"),
        )
        from_smaller_orders = _add_largest_order_overlap(
            self.lesser_overlaps, self.members
        ).join(top_per_kind, "other_kind")
        from_largest_order = (
            self.kinds.select("kind", "largest")
            .distinct()
            .join(top_per_order, "largest")
        )
        candidates = (
            from_smaller_orders.unionByName(
                from_largest_order, allowMissingColumns=True
            )
            .groupBy("kind", "other_book_id")
            .agg(F.max("shared").alias("order_count"))
        )
        ranked = materialize(
            top_per_group(
                candidates, ["kind"], [F.desc("order_count"), "other_book_id"], limit
            )
        )
        return (
            self.kinds.join(ranked, "kind")
            .filter("book_id != other_book_id")
            .select(*BOOK_PAIR_KEYS, "order_count")
        )

    def _other_kinds(self) -> DataFrame:
        return self.kinds.select("book_id", "kind").toDF("other_book_id", "other_kind")


def _add_largest_order_overlap(
    overlaps: DataFrame, order_contents: DataFrame
) -> DataFrame:
    """Increment ``shared`` where the kind's largest order contains the other book or kind."""
    membership = order_contents.withColumnRenamed("order_id", "largest")
    joined = overlaps.join(
        membership.withColumn("inside", F.lit(1)), membership.columns, "left"
    )
    return joined.withColumn("shared", F.zeroifnull("shared") + F.zeroifnull("inside"))
