"""Principal component analysis (PCA) for vector search in reduced dimensions."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nextread.kernels.matrices import (
    squared_norms,
    to_matrix,
    to_vector_array,
    normalize_rows,
)
from nextread.operators.means import sum_matrices
from nextread.operators.recommend import validate_k
from nextread.operators.rerank import rescore
from nextread.operators.search import nearest, explode_hits
from nextread.operators.vector_set import VectorSet
from nextread.runtime import materialize

DIMENSIONS = 64
# Variance below this fraction of the vectors' mean squared norm is treated as rounding noise.
NOISE_VARIANCE_RATIO = 1e-13
MEAN_ROW = -1
DEFAULT_OVERSAMPLING = 3


@dataclass(frozen=True)
class Projection:
    """A PCA model: the mean and unit principal axes in descending order of variance. Zero-variance axes are zeroed."""

    mean: np.ndarray
    axes: np.ndarray

    @classmethod
    def fit(cls, vectors: VectorSet, dimensions: int) -> "Projection":
        """Fit on all usable vectors in one scan. Only their width-by-width moments are collected to the driver."""
        width = vectors.width
        if not 1 <= dimensions <= width:
            raise ValueError(f"cannot reduce {width} dimensions to {dimensions}")

        def compute_moments(batch: pa.RecordBatch) -> np.ndarray:
            matrix = to_matrix(batch["vector"], width)[1]
            augmented = np.column_stack([matrix, np.ones(len(matrix))])
            return augmented.T @ augmented

        moments = sum_matrices(
            vectors.frame.select("vector"), compute_moments, (width + 1, width + 1)
        )
        moments /= max(moments[-1, -1], 1)
        mean = moments[-1, :-1]
        second_moments = moments[:-1, :-1]
        variances, eigenvectors = np.linalg.eigh(second_moments - np.outer(mean, mean))
        axes = (
            eigenvectors.T
            * (variances > NOISE_VARIANCE_RATIO * np.trace(second_moments))[:, None]
        )
        axes = axes[::-1][:dimensions]
        largest_loadings = np.take_along_axis(
            axes, np.abs(axes).argmax(axis=1)[:, None], axis=1
        )
        return cls(mean, axes * np.sign(largest_loadings))

    @classmethod
    def from_frame(cls, df: DataFrame) -> "Projection":
        """Load a projection from the output of ``to_frame``."""
        matrix = np.array([row.vector for row in df.orderBy("axis").collect()])
        return cls(matrix[0], matrix[1:])

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the projection as ``(axis, vector)`` rows, with the mean as axis -1."""
        axis_ids = np.arange(MEAN_ROW, len(self.axes), dtype=np.int32)
        vectors = to_vector_array(np.vstack([self.mean, self.axes]))
        return spark.createDataFrame(pa.table({"axis": axis_ids, "vector": vectors}))

    def apply(self, vector: Column) -> Column:
        """Project a usable vector to a struct of its ``reduced`` coordinates and their L2 norm, ``reduced_norm``."""
        mean, axes = self.mean, self.axes

        @F.arrow_udf("reduced array<float>, reduced_norm double")
        def project(vectors: pa.Array) -> pa.Array:
            reduced = ((to_matrix(vectors, len(mean))[1] - mean) @ axes.T).astype(
                np.float32
            )
            columns = [to_vector_array(reduced), np.sqrt(squared_norms(reduced))]
            return pa.StructArray.from_arrays(columns, ["reduced", "reduced_norm"])

        return project(vector)

    def compress(self, vector: Column) -> Column:
        """Project a usable vector onto the span of the mean and axes, approximately preserving cosine similarity."""
        _, singular_values, vt = np.linalg.svd(
            np.vstack([normalize_rows(self.mean), self.axes]), full_matrices=False
        )
        basis = vt.T * (singular_values**2 > NOISE_VARIANCE_RATIO)

        @F.arrow_udf("array<float>")
        def project_onto_basis(vectors: pa.Array) -> pa.Array:
            return to_vector_array(
                (normalize_rows(to_matrix(vectors, len(basis))[1]) @ basis).astype(
                    np.float32
                )
            )

        return project_onto_basis(vector)

    @property
    def compressed_width(self) -> int:
        """The width of the vectors returned by ``compress``."""
        return min(len(self.axes) + 1, len(self.mean))


def reduce_vectors(
    vectors: VectorSet, projection: Projection, id_col: str
) -> DataFrame:
    """Return ``(id_col, reduced, reduced_norm)`` for each usable vector."""
    projected = vectors.usable().select(
        "id", projection.apply(F.col("vector")).alias("projected")
    )
    return projected.select(F.col("id").alias(id_col), "projected.*")


def recommend_compressed(
    users: VectorSet,
    books: VectorSet,
    projection: Projection,
    k: int | None = None,
    oversampling: int = DEFAULT_OVERSAMPLING,
) -> DataFrame:
    """Return ``(user_id, rank, book_id, score)`` for each user's approximate top k books.

    ``oversampling * k`` candidates are retrieved in reduced dimensions, then rescored with the full vectors.
    The result is exact if the candidates cover the whole catalog.
    """
    k = validate_k(k)
    if oversampling < 1:
        raise ValueError(f"the effort must be at least 1, not {oversampling}")

    def compress_points(points: VectorSet) -> DataFrame:
        # The appended epsilon keeps the cosine defined for a vector that is orthogonal to the span.
        vector = F.array_append(
            projection.compress(F.col("vector")),
            F.lit(NOISE_VARIANCE_RATIO).cast("float"),
        )
        return points.usable().select("id", vector.alias("vector"))

    compressed_books = VectorSet(
        materialize(compress_points(books)),
        projection.compressed_width + 1,
        books.block_rows,
    )
    compressed_users = (
        compress_points(users)
        if compressed_books.is_shared
        else materialize(compress_points(users))
    )
    candidates = nearest(compressed_users, compressed_books, oversampling * k)
    return explode_hits(rescore(candidates, users.frame, books, k))
