"""Approximate nearest neighbour search using learned space partitions (Dong, Indyk, Razenshteyn and Wagner, 2020).

The k-NN graph of a sample is split into balanced partitions. One classifier assigns each vector to a partition.
A second predicts which partitions contain a vector's neighbours and routes each query to the most probable
ones, where the candidates are reranked by exact distance.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nextread.kernels.matrices import (
    to_dense_matrix,
    chunk_slices,
    squared_norms,
    to_list_array,
    to_vector_array,
)
from nextread.llm.columns import deterministic_uniform
from nextread.llm.partitioning import balanced_partition, fit_classifier, softmax
from nextread.llm.tables import bounded_sample, materialize
from nextread.operators.skew import bucket, explode_buckets, top_per_group
from nextread.runtime import empty_frame

HITS_SCHEMA = "query_id long, vec_id long, score double"
# Maximum number of elements in an intermediate matrix.
MATRIX_CELLS = 1 << 21
MIN_PARTITION_SAMPLES = 32
DEFAULT_COVERAGE = 0.97
# Clip standardised features to this magnitude so that outliers cannot destabilise the classifiers.
FEATURE_LIMIT = 8.0


@dataclass(frozen=True)
class IndexSettings:
    """Index training settings: sample up to ``sample_rows`` vectors and link each to its ``degree`` nearest neighbours.

    Small samples use fewer partitions than ``partitions`` so that each has at least 32 training vectors.
    """

    partitions: int = 128
    sample_rows: int = 16_384
    degree: int = 10
    seed: int = 0


@dataclass(frozen=True)
class Router:
    """Weights of the partition assignment and query routing classifiers, with their standardisation parameters."""

    centre: np.ndarray
    scale: float
    placing: np.ndarray
    routing: np.ndarray

    def place(self, vectors: pa.Array) -> pa.Array:
        """Assign each vector to a partition."""
        features = _build_features(
            to_dense_matrix(vectors, len(self.centre)), self.centre, self.scale
        )
        return pa.array((features @ self.placing).argmax(axis=1), pa.int32())

    def route(
        self,
        vectors: pa.Array,
        coverage: float,
        partition_sizes: np.ndarray,
        min_rows: int,
    ) -> pa.Array:
        """Select partitions to probe per vector, most probable first, until ``coverage`` and ``min_rows`` are met."""
        probabilities = softmax(
            _build_features(
                to_dense_matrix(vectors, len(self.centre)), self.centre, self.scale
            )
            @ self.routing
        )
        order = np.argsort(-probabilities, axis=1, kind="stable").astype(np.int32)
        sorted_probs = np.take_along_axis(probabilities, order, axis=1)
        preceding_coverage, preceding_rows = (
            np.cumsum(values, axis=1) - values
            for values in (sorted_probs, partition_sizes[order])
        )
        is_probed = (
            (preceding_coverage < coverage)
            | (preceding_rows < min_rows)
            | (coverage == 1)
        )
        return to_list_array(order[is_probed], is_probed.sum(axis=1))


@dataclass(frozen=True)
class PartitionIndex:
    """Indexed ``(vec_id, embedding, partition)`` rows and their router, which is None if no vectors are valid."""

    rows: DataFrame
    router: Router | None


def build_index(
    vectors_df: DataFrame, settings: IndexSettings = IndexSettings()
) -> PartitionIndex:
    """Build an index over the valid ``(vec_id, embedding)`` rows.

    A row is dropped if its id or vector is null, or if its vector is empty, is all zeros, contains a null or
    non-finite value, or does not have the most common dimension. Duplicate ids keep the lexicographically
    smallest vector.
    """
    valid_df = _filter_usable_vectors(vectors_df)
    dim_counts_df = valid_df.groupBy(F.size("embedding").alias("width")).count()
    most_common = dim_counts_df.orderBy(F.desc("count"), "width").first()
    if most_common is None:
        return PartitionIndex(valid_df.withColumn("partition", F.lit(0)), None)
    same_dim_df = valid_df.filter(F.size("embedding") == most_common.width)
    sample = bounded_sample(
        same_dim_df, deterministic_uniform("vec_id", "embedding"), settings.sample_rows
    ).toArrow()
    router = _fit_router(
        vectors_df.sparkSession,
        np.unique(to_dense_matrix(sample["embedding"], most_common.width), axis=0),
        settings,
    )

    @F.arrow_udf("int")
    def assign_partition(embeddings: pa.Array) -> pa.Array:
        return router.place(embeddings)

    return PartitionIndex(
        materialize(
            _deduplicate_by_id(same_dim_df).withColumn(
                "partition", assign_partition("embedding")
            )
        ),
        router,
    )


def search(
    index: PartitionIndex,
    queries_df: DataFrame,
    k: int = 10,
    coverage: float = DEFAULT_COVERAGE,
    block_cells: int = 1 << 22,
) -> DataFrame:
    """Return each query's approximate k nearest neighbours as ``(query_id, rank, vec_id, score)``.

    The score is the Euclidean distance in double precision. Queries are validated and deduplicated like the
    indexed rows. Matches on the query's own id are excluded, ties go to the smaller id, and the result is empty
    if either input is empty. ``coverage`` is the expected fraction of a query's neighbours in the probed
    partitions: it approximates recall, and 1 gives an exact search. Each task holds about ``block_cells`` vector
    components per side, so partitions with many vectors or queries are split into blocks.
    """
    if k < 1 or not 0 < coverage <= 1:
        raise ValueError("k must be positive, and coverage above 0 and at most 1")
    router = index.router
    if router is None:
        return _select_top_k(empty_frame(queries_df.sparkSession, HITS_SCHEMA), k)
    dim = len(router.centre)
    partition_sizes = _compute_partition_sizes(index.rows, router)

    @F.arrow_udf("array<int>")
    def route_queries(embeddings: pa.Array) -> pa.Array:
        return router.route(embeddings, coverage, partition_sizes, k + 1)

    valid_queries_df = _deduplicate_by_id(
        _filter_usable_vectors(queries_df).filter(F.size("embedding") == dim)
    )
    routed_df = materialize(
        valid_queries_df.withColumn("partition", route_queries("embedding"))
    ).withColumn("partition", F.explode("partition"))
    block_rows = max(block_cells // dim, 1)
    num_item_blocks = _partition_block_count(
        partition_sizes, min(block_rows, math.ceil(2 * partition_sizes.mean()))
    )
    num_query_blocks = _partition_block_count(
        _compute_partition_sizes(routed_df, router), block_rows
    )
    items_df = index.rows.withColumn(
        "block", bucket(num_item_blocks, "vec_id")
    ).withColumn("lane", explode_buckets(num_query_blocks))
    probes_df = routed_df.withColumn(
        "block", explode_buckets(num_item_blocks)
    ).withColumn("lane", bucket(num_query_blocks, "vec_id"))

    def rerank(query_rows: pa.Table, item_rows: pa.Table) -> pa.Table:
        return _search_block(query_rows, item_rows, dim, k)

    group_keys = ["partition", "block", "lane"]
    return _select_top_k(
        probes_df.groupBy(*group_keys)
        .cogroup(items_df.groupBy(*group_keys))
        .applyInArrow(rerank, HITS_SCHEMA),
        k,
    )


def measure_recall(
    index: PartitionIndex,
    queries_df: DataFrame,
    k: int = 10,
    coverage: float = DEFAULT_COVERAGE,
) -> float:
    """Compute recall@k at ``coverage``, using an exhaustive search as ground truth."""
    approx_df = search(index, queries_df, k, coverage).select(
        "query_id", "vec_id", F.lit(1).alias("found")
    )
    joined_df = search(index, queries_df, k, 1).join(
        approx_df, ["query_id", "vec_id"], "left"
    )
    return joined_df.agg(
        F.coalesce(F.try_divide(F.count("found"), F.count("*")), F.lit(1.0))
    ).first()[0]


def _filter_usable_vectors(vectors_df: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    is_nonzero = F.exists("embedding", lambda x: x != 0)
    typed_df = vectors_df.select(F.col("vec_id").cast("long"), "embedding")
    return typed_df.filter(F.col("vec_id").isNotNull() & is_finite & is_nonzero)


def _deduplicate_by_id(vectors_df: DataFrame) -> DataFrame:
    return vectors_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _build_features(matrix: np.ndarray, centre: np.ndarray, scale: float) -> np.ndarray:
    standardised = np.clip((matrix - centre) / scale, -FEATURE_LIMIT, FEATURE_LIMIT)
    return np.hstack([standardised, np.ones((len(matrix), 1))], dtype=np.float32)


def _build_knn_graph(spark: SparkSession, points: np.ndarray, k: int) -> np.ndarray:
    """Compute the indices of each point's ``k`` nearest neighbours, including itself, on the executors."""
    broadcast_points = spark.sparkContext.broadcast(points)

    def find_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrix = broadcast_points.value
        half_sq_norms = squared_norms(matrix).astype(np.float32) / 2
        for batch in batches:
            for chunk in chunk_slices(batch.num_rows, MATRIX_CELLS // len(matrix)):
                point_ids = np.asarray(batch["id"][chunk])
                neighbour_ids = np.argpartition(
                    half_sq_norms - matrix[point_ids] @ matrix.T, k - 1, axis=1
                )[:, :k]
                yield pa.record_batch(
                    {
                        "id": point_ids,
                        "nearest": to_vector_array(np.sort(neighbour_ids)),
                    }
                )

    graph = (
        spark.range(len(points))
        .mapInArrow(find_neighbours, "id long, nearest array<long>")
        .toArrow()
    )
    return to_dense_matrix(graph.sort_by("id")["nearest"], k)


def _fit_router(
    spark: SparkSession, sample: np.ndarray, settings: IndexSettings
) -> Router:
    centre = np.median(sample, axis=0).astype(np.float64)
    scale = math.sqrt(np.median(squared_norms(sample - centre)) / len(centre)) or 1.0
    features = _build_features(sample, centre, scale)
    rng = np.random.default_rng(settings.seed)
    graph = _build_knn_graph(spark, features, min(settings.degree + 1, len(sample)))
    num_partitions = max(
        min(settings.partitions, len(sample) // MIN_PARTITION_SAMPLES), 1
    )
    assignment_weights = fit_classifier(
        features,
        balanced_partition(graph, num_partitions, rng)[graph],
        num_partitions,
        rng,
    )
    assignments = (features @ assignment_weights).argmax(axis=1)
    return Router(
        centre,
        scale,
        assignment_weights,
        fit_classifier(features, assignments[graph], num_partitions, rng),
    )


def _compute_partition_sizes(df: DataFrame, router: Router) -> np.ndarray:
    sizes = np.zeros(router.placing.shape[1], np.int64)
    for partition, size in df.groupBy("partition").count().collect():
        sizes[partition] = size
    return sizes


def _partition_block_count(partition_sizes: np.ndarray, block_rows: int) -> Column:
    """Return a column with the number of blocks in each row's partition."""
    return F.get(
        F.lit([max(math.ceil(size / block_rows), 1) for size in partition_sizes]),
        F.col("partition"),
    )


def _select_top_k(hits_df: DataFrame, k: int) -> DataFrame:
    return top_per_group(hits_df, ["query_id"], ["score", "vec_id"], k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _search_block(
    query_rows: pa.Table, item_rows: pa.Table, dim: int, k: int
) -> pa.Table:
    """Return each query's k nearest neighbours within a block.

    A matrix product shortlists candidates, allowing for rounding error, before exact distances are computed.
    """
    hits = [
        pa.table(
            {
                "query_id": np.empty(0, np.int64),
                "vec_id": np.empty(0, np.int64),
                "score": np.empty(0),
            }
        )
    ]
    if not item_rows.num_rows or not query_rows.num_rows:
        return hits[0]
    queries, items = (
        to_dense_matrix(table["embedding"], dim).astype(np.float64)
        for table in (query_rows, item_rows)
    )
    query_ids = np.asarray(query_rows["vec_id"])
    item_ids = np.asarray(item_rows["vec_id"])
    item_sq_norms = squared_norms(items)
    kth = min(k, len(items) - 1)
    for chunk in chunk_slices(len(queries), MATRIX_CELLS // len(items)):
        sq_norm_sums = squared_norms(queries[chunk])[:, None] + item_sq_norms
        approx_sq_dists = sq_norm_sums - 2 * queries[chunk] @ items.T
        error_bound = sq_norm_sums * (4 * dim * np.finfo(float).eps)
        threshold = np.partition(approx_sq_dists + error_bound, kth, axis=1)[
            :, kth, None
        ]
        query_idx, item_idx = np.nonzero(
            (approx_sq_dists - error_bound <= threshold)
            & (query_ids[chunk, None] != item_ids)
        )
        distances = np.empty(len(query_idx))
        for pair_chunk in chunk_slices(len(query_idx), MATRIX_CELLS // dim):
            distances[pair_chunk] = np.sqrt(
                np.square(
                    queries[chunk][query_idx[pair_chunk]] - items[item_idx[pair_chunk]]
                ).sum(axis=1)
            )
        order = np.lexsort((item_ids[item_idx], distances, query_idx))
        top_k = order[
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
        ]
        hit_columns = [
            query_ids[chunk][query_idx[top_k]],
            item_ids[item_idx[top_k]],
            distances[top_k],
        ]
        hits.append(pa.table(hit_columns, hits[0].column_names))
    return pa.concat_tables(hits)
