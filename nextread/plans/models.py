"""Jobs that fit and persist models, and the loaders that downstream jobs use to read them."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextread.functions.times import timestamp_literal
from nextread.operators.approximate import CellIndex
from nextread.operators.behaviors import drop_null_ids
from nextread.operators.clustering import Centres, cluster
from nextread.operators.factorization import ALSFactors, fit_als, recommend_from_factors
from nextread.operators.idf import encode_with_token_weights, fit_token_weights
from nextread.operators.projection import DIMENSIONS, Projection, reduce_vectors
from nextread.operators.skew import BROADCAST_KEYS
from nextread.operators.vector_set import VectorSet
from nextread.plans.workspace import Workspace
from nextread.runtime import broadcast_if_small, materialize, run_concurrently


def build_cell_index(workspace: Workspace, cells: int | None = None) -> int:
    """Cluster the books and overwrite the ``book_cells`` and ``book_cell_centres`` tables."""
    books = workspace.searched_books()
    clustering = cluster(books, cells)
    similarity = clustering.centres.cosine(F.col("vector"), F.col("cell"))
    assignments = clustering.members.select(
        F.col("id").alias("book_id"), "cell", similarity.alias("similarity")
    )
    centroids = workspace.spark.createDataFrame(clustering.centres.to_points())
    return run_concurrently(
        workspace.spark,
        lambda: workspace.write("book_cells", assignments, books.space),
        lambda: workspace.write("book_cell_centres", centroids, books.space),
    )[0]


def load_cell_index(workspace: Workspace, books: VectorSet) -> CellIndex:
    """Load the index for ``books``, which must be in its vector space. Assign new books to the nearest centroid."""
    centroids = Centres.from_points(
        workspace.fitted("book_cell_centres", books), books.width
    )
    assignments = workspace.fitted("book_cells", books).select(
        F.col("book_id").alias("id"), "cell"
    )
    usable_books = books.usable().select("id", "vector")
    new_ids = broadcast_if_small(
        books.rows.select("id").join(assignments, "id", "left_anti"), BROADCAST_KEYS
    )
    new_assignments = usable_books.join(new_ids, "id", "left_semi").select(
        "id", centroids.nearest(F.col("vector")).alias("cell")
    )
    return CellIndex.of_placed(
        centroids,
        books.subset(
            usable_books.join(
                materialize(assignments.unionByName(new_assignments)), "id"
            )
        ),
    )


def fit_and_encode_with_idf(workspace: Workspace) -> DataFrame:
    """Fit IDF weights, overwrite the ``token_weights`` table and use it to encode the catalog."""
    catalog = workspace.table("dim_books")
    workspace.write("token_weights", fit_token_weights(catalog))
    return encode_with_idf(workspace, catalog)


def encode_with_idf(workspace: Workspace, listings: DataFrame) -> DataFrame:
    """Encode listings, including those added after fitting, with the stored token weights."""
    return encode_with_token_weights(
        listings, workspace.written("token_weights"), workspace.settings.width
    )


def fit_projection(workspace: Workspace, dimensions: int = DIMENSIONS) -> Projection:
    """Fit a PCA projection on the book vectors and overwrite the ``book_projection`` table."""
    books = workspace.book_vector_set()
    projection = Projection.fit(books, dimensions)
    workspace.write(
        "book_projection", projection.to_frame(workspace.spark), books.space
    )
    return projection


def fit_and_reduce(workspace: Workspace, dimensions: int = DIMENSIONS) -> DataFrame:
    """Fit and store a PCA projection, then apply it to the book vectors."""
    return reduce_vectors(
        workspace.book_vector_set(), fit_projection(workspace, dimensions), "book_id"
    )


def load_projection(workspace: Workspace, vectors: VectorSet) -> Projection:
    """Load the stored mean and principal components, which must have been fitted in the space of ``vectors``."""
    return Projection.from_frame(workspace.fitted("book_projection", vectors))


def factorize_and_recommend(
    workspace: Workspace, cut_off: datetime | None = None, k: int | None = None
) -> DataFrame:
    """Fit ALS, store ``user_factors`` and ``book_factors``, and rank each user's unseen books.

    If ``cut_off`` is set, only facts before it are used.
    """
    behaviors = drop_null_ids(workspace.behaviors())
    if cut_off is not None:
        behaviors = behaviors.filter(F.col("timestamp") < timestamp_literal(cut_off))
    weights = materialize(workspace.weights(behaviors))
    factors = fit_als(weights, block_rows=workspace.settings.block_rows)
    run_concurrently(
        workspace.spark,
        lambda: workspace.write("user_factors", factors.users),
        lambda: workspace.write("book_factors", factors.books),
    )
    stored_factors = ALSFactors(
        workspace.written("user_factors"), workspace.written("book_factors")
    )
    return recommend_from_factors(stored_factors, weights, k)
