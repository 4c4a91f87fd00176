"""Exact k-nearest-neighbour join between a query table and an item table, by cosine similarity.

Pairwise scores exist only inside matrix products; each task emits at most k hits per query.
The join strategy depends on the row counts of the two sides:

* if the items fit in one block, they are broadcast and the queries are streamed;
* if the query set is small, it is broadcast and the items are searched in place;
* otherwise the queries are split into partitions (*lanes*), each keeping a running top k over the streamed items;
* cell-partitioned items too large to stream are split into blocks, and each query is routed to the blocks it needs.
"""

import math
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextread.functions.vectors import ORDER_DECIMALS, score
from nextread.kernels.matrices import rebatch, chunk_slices
from nextread.kernels.ranking import (
    SearchBlock,
    iter_search_blocks,
    merge_top_k,
    search_blocks,
)
from nextread.operators.lanes import (
    PartitionTask,
    tag_existing_partitions,
    map_partitions_with_vectors,
)
from nextread.operators.skew import (
    BROADCAST_KEYS,
    bucket,
    explode_buckets,
    salt_hot_groups,
    top_per_group,
)
from nextread.operators.vector_set import (
    BATCH_ROWS,
    Batches,
    VectorSet,
    VectorTask,
    map_blocks,
)
from nextread.runtime import repartition_evenly, materialize, spread

HITS_SCHEMA = "id bigint, hits array<struct<item: bigint, cosine: double>>"
# Maximum total hits (queries times k) for broadcasting the queries, since every task emits a list per query.
FEW_HITS = 20_000
# Approximate memory footprint of a query with its hits and filters, measured in vectors.
QUERY_LOAD = 2


def nearest(
    queries: DataFrame,
    items: VectorSet,
    k: int,
    exclusions: DataFrame | None = None,
    only: DataFrame | None = None,
) -> DataFrame:
    """Return ``(id, hits)`` with the k most similar usable items for each usable query ``(id, vector)``.

    Hits are ordered by cosine rounded to 10 decimals, then by lower item id. Three filters apply
    before the top-k limit, so filtered items do not count towards k:

    * ``exclusions`` holds ``(id, item)`` pairs that must not be returned;
    * if the items have a ``cell``, each query searches only the cells in its ``cells`` array;
    * if the items have a ``group``, only the best item of each group is returned.

    A query with a ``depth`` below k is searched only to that depth, and only that many of its hits are exact.

    ``only`` selects the queries to search by ``id``, and may supply their ``cells`` or ``depth``. If the items
    exceed one block, it is counted first and joined to the queries without an extra shuffle of their
    vectors. Without it the queries themselves are counted, so materialize them if they are expensive.
    """
    _check_cells(queries.columns + ([] if only is None else only.columns), items)
    if items.shared is not None:
        return _search_broadcast_items(
            _select_queries(queries, items, only), items, k, exclusions
        )
    if only is not None:
        only = materialize(only.distinct())
    num_queries = (queries if only is None else only).count()
    queries = queries.filter(F.size("vector") == items.width)
    if only is not None and num_queries <= BROADCAST_KEYS:
        queries = queries.join(F.broadcast(only), "id")
        only = None
    if exclusions is None and num_queries <= min(items.block_rows, FEW_HITS // k):
        return nearest_for_small_query_set(
            _select_queries(queries, items, only).toArrow(), items, k
        )
    if items.is_streamed or "cell" not in items.frame.columns:
        return _search_streamed_items(
            _select_queries(queries, items), num_queries, items, k, exclusions, only
        )
    return _search_in_blocks(
        materialize(_select_queries(queries, items, only)), items, k, exclusions
    )


def nearest_for_small_query_set(
    queries: pa.Table, items: VectorSet, k: int
) -> DataFrame:
    """Compute ``nearest`` by broadcasting at most one block of queries and scanning any number of items once."""
    if queries.num_rows > items.block_rows:
        raise ValueError(
            f"{queries.num_rows} queries are too many to broadcast; the limit is {items.block_rows}"
        )
    broadcast_queries = items.frame.sparkSession.sparkContext.broadcast(queries)
    width = items.width
    block_rows = items.block_rows

    def search(item_batches: Batches) -> Batches:
        for item_chunk in rebatch(block_rows, item_batches):
            block = SearchBlock(item_chunk, width)
            for batch in broadcast_queries.value.to_batches(BATCH_ROWS):
                yield from block.search(batch, k)

    # With only a few queries, searching in place is cheaper than shuffling the items.
    items_df = spread(items.frame, "id") if queries.num_rows > width else items.frame
    return merge_hits(items_df.mapInArrow(search, HITS_SCHEMA), items, k)


def nearest_in_partitions(queries: DataFrame, items: VectorSet, k: int) -> DataFrame:
    """Compute ``nearest`` for pre-partitioned queries, searching them in place without writing them to disk."""
    _check_cells(queries.columns, items)
    return map_partitions_with_vectors(
        tag_existing_partitions(_select_queries(queries, items)),
        items.packs,
        _make_partition_search_task(items, k),
        HITS_SCHEMA,
    )


def nearest_self_join(items: VectorSet, k: int) -> DataFrame:
    """Compute ``nearest`` as a self-join. Partitions receive only ids and read their vectors from the item stream."""
    if items.is_shared:
        return nearest(items.frame, items, k)

    def filter_by_ids(lane: pa.RecordBatch, batches: Batches) -> Batches:
        return (batch.filter(pc.is_in(batch["id"], lane["id"])) for batch in batches)

    ids = items.rows.select("id")
    schema = items.frame.schema.simpleString()
    return nearest_in_partitions(
        items.stream_past(ids, ["id"], QUERY_LOAD * items.size, filter_by_ids, schema),
        items,
        k,
    )


def merge_hits(partial_hits: DataFrame, items: VectorSet, k: int) -> DataFrame:
    """Merge per-block hits into each query's top k. Without groups, hit arrays are shuffled without exploding."""
    if "group" not in items.frame.columns:
        by_query = partial_hits.repartition("id").sortWithinPartitions("id")
        return by_query.mapInArrow(
            lambda batches: filter(len, merge_top_k(batches, k)), HITS_SCHEMA
        )
    groups = items.frame.select(F.col("id").alias("item"), "group")
    hits = top_per_group(
        partial_hits.select("id", F.inline("hits")).join(groups, "item"),
        ["id", "group"],
        hit_sort_order(),
        1,
    )
    sorted_hits = F.sort_array(
        F.collect_list(F.struct("rank", F.struct("item", "cosine").alias("hit")))
    )
    return (
        top_per_group(hits, ["id"], hit_sort_order(), k)
        .groupBy("id")
        .agg(sorted_hits["hit"].alias("hits"))
    )


def explode_hits(
    hits: DataFrame, query: str = "user_id", item: str = "book_id"
) -> DataFrame:
    """Return one ``(query, rank, item, score)`` row per hit, with any extra columns after the query column."""
    extra_cols = [name for name in hits.columns if name not in ("id", "hits")]
    return hits.select(
        "id", *extra_cols, F.posexplode("hits").alias("place", "hit")
    ).select(
        F.col("id").alias(query),
        *extra_cols,
        (F.col("place") + 1).alias("rank"),
        F.col("hit.item").alias(item),
        score("hit.cosine").alias("score"),
    )


def hit_sort_order() -> list[Column]:
    """Return the sort keys for hits: rounded ``cosine`` descending, then ``item`` ascending."""
    return [F.rint(F.col("cosine") * 10**ORDER_DECIMALS).desc(), F.col("item")]


def _check_cells(query_columns: list[str], items: VectorSet) -> None:
    if "cell" in items.frame.columns and "cells" not in query_columns:
        raise ValueError(
            "the items lie in cells, so the queries must name the cells to search"
        )


def _select_queries(
    queries: DataFrame, items: VectorSet, only: DataFrame | None = None
) -> DataFrame:
    """Select the query rows and columns that the search needs."""
    if only is not None:
        queries = queries.join(only.distinct(), "id")
    optional_cols = ("cells", "depth") if "cell" in items.frame.columns else ("depth",)
    return queries.select(
        "id", "vector", *(name for name in optional_cols if name in queries.columns)
    )


def _make_search_task(width: int, k: int) -> VectorTask:
    def search(batches: Iterable[pa.RecordBatch], items: pa.Table) -> Batches:
        block = SearchBlock(items, width)
        for batch in batches:
            yield from block.search(batch, k)

    return search


def _search_broadcast_items(
    queries: DataFrame, items: VectorSet, k: int, exclusions: DataFrame | None
) -> DataFrame:
    if exclusions is not None:
        queries = _with_exclusions(queries, exclusions, items.frame, [])
    broadcast_items = items.shared
    search = _make_search_task(items.width, k)
    return repartition_evenly(queries, "id").mapInArrow(
        lambda batches: search(batches, broadcast_items.value), HITS_SCHEMA
    )


def _search_streamed_items(
    queries: DataFrame,
    num_queries: int,
    items: VectorSet,
    k: int,
    exclusions: DataFrame | None,
    only: DataFrame | None,
) -> DataFrame:
    """Search streamed items. Queries and their details are co-partitioned in one shuffle and joined by id per task."""
    details = only
    if exclusions is not None:
        details = _with_exclusions(
            queries.select("id") if only is None else only, exclusions, items.frame, []
        )
    if details is not None:
        queries = queries.unionByName(
            details.select("id", F.struct("*").alias("details")),
            allowMissingColumns=True,
        )
    return items.stream_past(
        queries,
        ["id"],
        QUERY_LOAD * num_queries,
        _make_partition_search_task(items, k),
        HITS_SCHEMA,
    )


def _make_partition_search_task(items: VectorSet, k: int) -> PartitionTask:
    width = items.width
    partition_rows = items.lane_rows

    def search(lane: pa.RecordBatch, item_batches: Batches) -> Batches:
        if "details" in lane.column_names:
            lane = _join_query_details(lane)
        blocks = iter_search_blocks(rebatch(partition_rows, item_batches), width)
        return search_blocks(
            (lane[chunk] for chunk in chunk_slices(len(lane), BATCH_ROWS)),
            blocks,
            width,
            k,
        )

    return search


def _join_query_details(lane: pa.RecordBatch) -> pa.RecordBatch:
    """Inner join a partition's query rows to its ``details`` rows on id, flattening the struct into columns."""
    details = lane.filter(lane["details"].is_valid())
    detail_idx = pc.index_in(lane["id"], details["id"], skip_nulls=True)
    is_matched = pc.and_(lane["details"].is_null(), detail_idx.is_valid())
    queries = lane.drop_columns("details").filter(is_matched)
    matched_details = pa.RecordBatch.from_struct_array(
        details["details"].take(detail_idx.filter(is_matched))
    ).drop_columns("id")
    return pa.record_batch(
        queries.columns + matched_details.columns,
        names=queries.column_names + matched_details.column_names,
    )


def _search_in_blocks(
    queries: DataFrame, items: VectorSet, k: int, exclusions: DataFrame | None
) -> DataFrame:
    """Search the item blocks each query is routed to, replicating hot blocks across several partitions."""
    routed_queries, block_items = _route_to_blocks(queries, items)
    partition_plan, num_partitions = _plan_partitions(routed_queries, items)
    if exclusions is not None:
        routed_queries = _with_exclusions(
            routed_queries, exclusions, block_items, ["block"]
        )
    routed_queries = routed_queries.join(partition_plan, "block").withColumn(
        "lane", bucket(F.col("lanes"), "id")
    )
    replicated_items = block_items.join(partition_plan, "block").withColumn(
        "lane", explode_buckets(F.col("lanes"))
    )
    sides = (
        df.withColumn("slot", F.col("first_slot") + F.col("lane"))
        for df in (routed_queries, replicated_items)
    )
    return merge_hits(
        map_blocks(
            *sides, num_partitions, _make_search_task(items.width, k), HITS_SCHEMA
        ),
        items,
        k,
    )


def _plan_partitions(
    routed_queries: DataFrame, items: VectorSet
) -> tuple[DataFrame, int]:
    """Return ``(block, lanes, first_slot)`` and the partition count, with one item block replica per query block."""
    spark = routed_queries.sparkSession
    # Safe to collect: there is one row per item block, and the number of blocks is known.
    query_counts = routed_queries.groupBy("block").count().toArrow()
    replicas = np.ceil(np.asarray(query_counts["count"]) / items.block_rows).astype(
        np.int32
    )
    plan = pa.table(
        {
            "block": query_counts["block"],
            "lanes": replicas,
            "first_slot": replicas.cumsum(dtype=np.int32) - replicas,
        }
    )
    return F.broadcast(spark.createDataFrame(plan)), max(1, int(replicas.sum()))


def _route_to_blocks(
    queries: DataFrame, items: VectorSet
) -> tuple[DataFrame, DataFrame]:
    """Return both sides with a ``block`` column. Items without one are bucketed by cell, with hot cells salted."""
    block_items = items.frame
    if "block" not in block_items.columns:
        salted_items = salt_hot_groups(
            block_items, ["cell"], "id", math.ceil(items.block_rows / 8)
        )
        block_items = salted_items.withColumn(
            "block", bucket(items.blocks, "cell", "part")
        ).drop("part")
    routes = (
        queries.select("id", F.explode("cells").alias("cell"))
        .join(materialize(block_items.select("cell", "block").distinct()), "cell")
        .groupBy("id")
        .agg(F.collect_set("block").alias("blocks"))
    )
    return (
        queries.join(materialize(routes), "id")
        .withColumn("block", F.explode("blocks"))
        .drop("blocks"),
        block_items,
    )


def _with_exclusions(
    queries: DataFrame, exclusions: DataFrame, items: DataFrame, block: list[str]
) -> DataFrame:
    """Add each query's ``excluded`` items, collected per block so that no array exceeds the block size."""
    valid_exclusions = exclusions.select("id", "item").join(
        items.select(F.col("id").alias("item"), *block), "item"
    )
    exclusion_lists = valid_exclusions.groupBy("id", *block).agg(
        F.collect_set("item").alias("excluded")
    )
    return queries.join(exclusion_lists, ["id", *block], "left")
