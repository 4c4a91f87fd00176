"""Queries for model fitting and approximate nearest neighbor search."""

from pyspark.sql import DataFrame, SparkSession

from nextread.plans import models, rankings, reports
from nextread.queries import definitions as sql
from nextread.queries.inputs import (
    HOLDOUT_START,
    read_only,
    create_source_vector_workspace,
    create_temp_workspace,
)


def approximate_top_k(
    spark: SparkSession, folder: str, k: int | None = None, probes: int | None = None
) -> DataFrame:
    """Return the approximate top-k books for each stored user, probing only the nearest index cells."""
    return rankings.approximate_best_books(read_only(spark, folder), k, probes)


def recommend_from_stored_index(spark: SparkSession, folder: str) -> DataFrame:
    """Build and save a cell index, then use it to recommend books for each stored user."""
    workspace = create_source_vector_workspace(spark, folder)
    models.build_cell_index(workspace)
    return rankings.indexed_best_books(workspace)


def recommend_from_reduced_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Retrieve books for each stored user using 64 saved principal components, then rerank by exact score."""
    workspace = create_source_vector_workspace(spark, folder)
    models.fit_projection(workspace)
    return rankings.compressed_best_books(workspace)


def approximate_similar_books(spark: SparkSession, folder: str) -> DataFrame:
    """Build an approximate k-NN graph (k=20) of the published books, avoiding an all-pairs comparison."""
    return rankings.approximate_similar_books(read_only(spark, folder))


APPROXIMATE_RECALL_CURVE_SQL = f"""
WITH centres AS ({sql.BOOKS} ORDER BY id LIMIT 16),
cells AS MATERIALIZED (
    SELECT book_id, cell FROM ({sql.top(sql.cosine_scores(sql.BOOKS, "FROM centres"), 1, "book_id", "cell")})),
probes AS MATERIALIZED (
    SELECT user_id, cell, rank AS depth FROM ({sql.top(sql.cosine_scores(sql.USERS, "FROM centres"), 16, "user_id", "cell")})),
hits AS MATERIALIZED (SELECT depth FROM ({sql.TOP_BOOKS}) JOIN cells USING (book_id) JOIN probes USING (user_id, cell))
SELECT n_probe,
       (SELECT avg((depth <= n_probe)::INT) FROM hits) AS recall,
       (SELECT avg((depth <= n_probe)::INT) FROM probes JOIN cells USING (cell)) AS scanned_share
FROM (VALUES (1), (2), (4), (8), (16)) efforts(n_probe)"""


def approximate_recall_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Measure cell index recall and scan cost at five probe counts, using the 16 lowest-id books as centroids."""
    return reports.recall_curve(read_only(spark, folder))


def book_index_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Build the cell index and return each published book's stored cell assignment and centroid similarity."""
    workspace = create_source_vector_workspace(spark, folder)
    models.build_cell_index(workspace)
    return workspace.written("book_cells")


def user_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the stored profiles and return each user's segment, with its size and best-matching book."""
    return reports.user_segments(read_only(spark, folder))


def reduce_book_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Project the external model's book vectors onto their top 64 principal components."""
    return models.fit_and_reduce(create_source_vector_workspace(spark, folder))


def learn_action_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate how strongly view, click, wishlist and cart events predict a purchase."""
    return reports.learned_action_weights(read_only(spark, folder))


def predict_book_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Return each book's actual category and the category predicted from its nearest neighbors."""
    return reports.predicted_categories(read_only(spark, folder))


def factorized_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend unseen books per user by matrix factorization, trained only on weights before the last quarter."""
    return models.factorize_and_recommend(
        create_temp_workspace(spark, folder), HOLDOUT_START
    )
