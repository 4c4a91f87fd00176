"""Spherical k-means (Dhillon and Modha, 2001), for IVF index cells and user segmentation.

Each iteration is one scan in which tasks compute partial sums per centroid, so a hot cluster causes no
skew. Unlike in MLlib, seeds are selected by a hash of their direction, which makes runs reproducible
regardless of input partitioning, and convergence is based on the fraction of misassigned points.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nextread.functions.vectors import ORDER_DECIMALS
from nextread.kernels.matrices import (
    to_dense_matrix,
    chunk_slices,
    to_list_array,
    to_matrix,
    to_vector_array,
    normalize_rows,
)
from nextread.kernels.sums import sum_rows
from nextread.operators.means import sum_matrices
from nextread.operators.search import nearest_for_small_query_set
from nextread.operators.vector_set import BLOCK_BYTES, VectorSet
from nextread.runtime import materialize, spread

# A point is misassigned if another centroid is more similar than its assigned one by more than this tolerance.
MISPLACED_BY = 1e-4
TILE_SCORES, MIN_TILE_ROWS = 500_000, 128
SEGMENTS = 16


class ClusteringConvergenceError(RuntimeError):
    """Raised when k-means reaches the iteration limit with too many points still misassigned."""


def max_centres(width: int) -> int:
    """Return the maximum number of centroids that can be broadcast."""
    return BLOCK_BYTES // (8 * width)


def _tile_rows(centroids: np.ndarray) -> int:
    return max(TILE_SCORES // max(centroids.shape), MIN_TILE_ROWS)


def _centroid_cosines(unit_vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.round(unit_vectors @ centroids.T, ORDER_DECIMALS)


def _top_k_columns(cosines: np.ndarray, k: int) -> np.ndarray:
    """Return each row's top-k column indices in rank order, using a partial sort. Ties go to the lower index."""
    num_columns = cosines.shape[1]
    sort_keys = np.rint(cosines * -(10**ORDER_DECIMALS)).astype(
        np.int64
    ) * num_columns + np.arange(num_columns)
    if k < num_columns:
        sort_keys = np.partition(sort_keys, k, axis=1)[:, :k]
    return (np.sort(sort_keys) % num_columns).astype(np.int32)


def _order_by_bisection(
    unit_vectors: np.ndarray, sizes: np.ndarray, num_blocks: int
) -> np.ndarray:
    """Return row indices ordered by recursive bisection along the principal axis."""
    if num_blocks == 1 or len(unit_vectors) < 2:
        return np.arange(len(unit_vectors))
    centred = unit_vectors - unit_vectors.mean(axis=0)
    order = np.argsort(
        centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1], kind="stable"
    )
    split_index = np.searchsorted(
        np.cumsum(sizes[order]), sizes.sum() * (num_blocks // 2) / num_blocks, "right"
    )
    halves = zip(
        np.split(order, [split_index]), (num_blocks // 2, num_blocks - num_blocks // 2)
    )
    return np.concatenate(
        [
            half[_order_by_bisection(unit_vectors[half], sizes[half], n)]
            for half, n in halves
        ]
    )


class Centres:
    """Broadcast centroids, indexed from 0, with column functions over usable vectors. Ties go to the lower index."""

    def __init__(self, spark: SparkSession, matrix: np.ndarray):
        self.count, self.width = matrix.shape
        if self.count > max_centres(self.width):
            raise ValueError(f"{self.count} centres are too many to broadcast")
        self.spark = spark
        self.matrix = matrix
        self.shared = spark.sparkContext.broadcast(normalize_rows(matrix))

    @classmethod
    def from_points(cls, points: DataFrame, width: int) -> "Centres":
        """Create centroids from ``(id, vector)`` rows, indexed in id order."""
        table = (
            points.select("id", "vector")
            .limit(max_centres(width) + 1)
            .toArrow()
            .sort_by("id")
        )
        return cls(
            points.sparkSession, to_matrix(table["vector"], width, keep_zero=True)[1]
        )

    def to_points(self) -> pa.Table:
        """Return the centroids as an Arrow table of ``(id, vector)`` rows."""
        return pa.table(
            {"id": np.arange(self.count), "vector": to_vector_array(self.matrix)}
        )

    def neighbourly_order(self, sizes: np.ndarray, num_blocks: int) -> np.ndarray:
        """Order centroid indices so that a split into ``num_blocks`` of equal total size keeps neighbours together."""
        return _order_by_bisection(normalize_rows(self.matrix), sizes, num_blocks)

    def nearest(self, vector: Column) -> Column:
        """Return the index of the most similar centroid."""
        centroids_bc, width = self.shared, self.width

        @F.arrow_udf("int")
        def nearest_centre(vectors: pa.Array) -> pa.Array:
            matrix = to_dense_matrix(vectors, width)
            tiles = (
                normalize_rows(matrix[chunk])
                for chunk in chunk_slices(len(matrix), _tile_rows(centroids_bc.value))
            )
            return pa.array(
                np.hstack(
                    [
                        _centroid_cosines(tile, centroids_bc.value).argmax(axis=1)
                        for tile in tiles
                    ]
                ),
                pa.int32(),
            )

        return nearest_centre(vector)

    def ranking(
        self, vector: Column, depth: int, sizes: np.ndarray, min_candidates: int = 0
    ) -> Column:
        """Return the indices of the ``depth`` nearest centroids, most similar first.

        More centroids are included until their ``sizes`` sum to at least ``min_candidates``.
        Unusable vectors are accepted and yield an empty array.
        """
        centroids_bc, width = self.shared, self.width
        max_depth = max(
            depth, int(np.searchsorted(np.cumsum(np.sort(sizes)), min_candidates)) + 1
        )

        @F.arrow_udf("array<int>")
        def rank_centres(vectors: pa.Array) -> pa.Array:
            rankings = []
            for chunk in chunk_slices(len(vectors), _tile_rows(centroids_bc.value)):
                usable, matrix = to_matrix(vectors[chunk], width)
                order = _top_k_columns(
                    _centroid_cosines(normalize_rows(matrix), centroids_bc.value),
                    max_depth,
                )
                candidates_before = np.cumsum(sizes[order], axis=1) - sizes[order]
                probe_mask = (np.arange(order.shape[1]) < depth) | (
                    candidates_before < min_candidates
                )
                lengths = np.zeros(len(vectors[chunk]), np.int64)
                lengths[usable] = probe_mask.sum(axis=1)
                rankings.append(to_list_array(order[probe_mask], lengths))
            return pa.concat_arrays(rankings)

        return rank_centres(vector)

    def cosine(self, vector: Column, number: Column) -> Column:
        """Return the cosine similarity of a vector to the centroid at index ``number``, or 0 for a zero centroid."""
        centroids_bc, width = self.shared, self.width

        @F.arrow_udf("double")
        def centre_cosine(vectors: pa.Array, indices: pa.Array) -> pa.Array:
            unit_vectors = normalize_rows(to_dense_matrix(vectors, width))
            return pa.array(
                np.einsum(
                    "nd,nd->n", unit_vectors, centroids_bc.value[np.asarray(indices)]
                ).clip(-1, 1)
            )

        return centre_cosine(vector, number)


@dataclass(frozen=True)
class Clustering:
    """K-means result. ``members`` is ``(id, vector, cell)``; each centroid is the mean of its members' unit vectors."""

    members: DataFrame
    centres: Centres
    sizes: np.ndarray


def cluster(
    vectors: VectorSet,
    num_clusters: int | None = None,
    max_passes: int = 100,
    misplaced_share: float = 0.04,
    must_settle: bool = True,
) -> Clustering:
    """Group the n usable vectors into ``num_clusters`` clusters, sqrt(n) by default.

    The algorithm converges once the fraction of misassigned points is at most ``misplaced_share``. If it does not
    converge within ``max_passes`` iterations, it raises ``ClusteringConvergenceError`` unless ``must_settle`` is
    false. It raises ``ValueError`` if there are too many centroids to broadcast.
    """
    spark = vectors.frame.sparkSession
    width = vectors.width
    usable = spread(vectors.usable().select("id", "vector"), "id")
    points = materialize(
        usable.withColumn("direction", _direction_hash(F.col("vector"), width))
    )
    num_points = points.count()
    centroids = Centres.from_points(
        _select_seeds(points, num_clusters or math.ceil(math.sqrt(num_points))), width
    )
    means, sizes, _ = _update_centroids(points, centroids, None)
    for _ in range(max_passes - 1):
        next_centroids = Centres(
            spark, np.where(sizes[:, None] > 0, means, centroids.matrix)
        )
        next_means, next_sizes, num_misassigned = _update_centroids(
            points, next_centroids, centroids
        )
        if num_misassigned <= misplaced_share * num_points:
            break
        centroids = next_centroids
        means = next_means
        sizes = next_sizes
    else:
        if must_settle:
            raise ClusteringConvergenceError(
                f"the cells have not settled after {max_passes} passes"
            )
    members = points.select(
        "id", "vector", centroids.nearest(F.col("vector")).alias("cell")
    )
    return Clustering(members, Centres(spark, means), sizes)


def user_segments(
    users: VectorSet, books: VectorSet, num_segments: int = SEGMENTS
) -> DataFrame:
    """Return ``(user_id, segment, segment_size, top_book_id)``, with the book nearest to each segment's centroid."""
    segments = cluster(users, num_segments)
    top_books = nearest_for_small_query_set(
        segments.centres.to_points(), books, 1
    ).select(
        F.col("id").cast("int").alias("segment"),
        F.col("hits")[0]["item"].alias("top_book_id"),
    )
    segment_size = F.get(
        F.lit(segments.sizes.tolist()).cast("array<bigint>"), F.col("segment")
    )
    return (
        segments.members.select(
            F.col("id").alias("user_id"), F.col("cell").alias("segment")
        )
        .join(F.broadcast(materialize(top_books)), "segment", "left")
        .select("user_id", "segment", segment_size.alias("segment_size"), "top_book_id")
    )


def _direction_hash(vector: Column, width: int) -> Column:
    @F.arrow_udf("bigint")
    def direction_hash(vectors: pa.Array) -> pa.Array:
        multipliers = np.random.default_rng(0).integers(2**63, size=width) | 1
        quantized = np.rint(
            normalize_rows(to_dense_matrix(vectors, width)) * 2**12
        ).astype(np.int64)
        return pa.array(quantized @ multipliers)

    return F.xxhash64(direction_hash(vector))


def _select_seeds(points: DataFrame, num_seeds: int) -> DataFrame:
    """Select ``num_seeds`` points with distinct directions, so that duplicate vectors yield at most one seed."""
    seeds = (
        points.groupBy("direction")
        .agg(F.min("id").alias("id"))
        .orderBy("direction")
        .limit(num_seeds)
    )
    return points.join(F.broadcast(seeds.select("id")), "id", "left_semi")


def _update_centroids(
    points: DataFrame, centroids: Centres, previous: Centres | None
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the cluster means and sizes under ``centroids``, and the number of points misassigned by ``previous``."""
    num_clusters = centroids.count
    width = centroids.width
    centroids_bc = centroids.shared
    previous_bc = previous and previous.shared

    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        """Return each cluster's unit vector sum, point count and misassigned count for one batch."""
        result = np.zeros((num_clusters, width + 2))
        matrix = to_dense_matrix(batch["vector"], width)
        for chunk in chunk_slices(len(matrix), _tile_rows(centroids_bc.value)):
            unit_vectors = normalize_rows(matrix[chunk])
            cosines = _centroid_cosines(unit_vectors, centroids_bc.value)
            labels = cosines.argmax(axis=1)
            order = np.argsort(labels, kind="stable")
            sums = sum_rows(
                pa.array(labels[order]), np.ones(len(order)), unit_vectors, order
            )
            result[np.asarray(sums.owners), :-1] += np.column_stack(
                [sums.totals, sums.terms]
            )
            if previous_bc is not None:
                previous_labels = _centroid_cosines(
                    unit_vectors, previous_bc.value
                ).argmax(axis=1)
                similarity_gap = (
                    cosines.max(axis=1)
                    - cosines[np.arange(len(labels)), previous_labels]
                )
                result[:, -1] += np.bincount(
                    labels[similarity_gap > MISPLACED_BY], minlength=num_clusters
                )
        return result

    totals = sum_matrices(
        points.select("vector"), aggregate_batch, (num_clusters, width + 2)
    )
    sizes = totals[:, -2].astype(np.int64)
    return (
        totals[:, :width] / np.maximum(sizes, 1)[:, None],
        sizes,
        int(totals[:, -1].sum()),
    )
