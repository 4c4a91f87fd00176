"""Queries that build book embeddings from the catalog and aggregate them into user profiles."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from nextread.operators import catalog, profiles
from nextread.operators.sentence_models import SentenceModelEncoder
from nextread.plans import books, models, users
from nextread.queries import definitions as sql
from nextread.queries.inputs import (
    read_only,
    create_source_vector_workspace,
    create_temp_workspace,
)

BOOK_TEXT_SQL = sql.texts()


def book_text(spark: SparkSession, folder: str) -> DataFrame:
    """Format each catalog listing as encoder input text with labeled fields."""
    return catalog.build_book_texts(read_only(spark, folder).table("dim_books"))


BOOK_EMBEDDINGS_SQL = sql.ENCODED_BOOKS


def book_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Build the book embeddings table with the offline hashing encoder."""
    workspace = create_temp_workspace(spark, folder)
    books.embed_books(workspace)
    return workspace.written("book_embeddings")


def book_model_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Build the book embeddings table with the pretrained sentence model, which must be available on executors."""
    workspace = create_temp_workspace(spark, folder, encoder=SentenceModelEncoder())
    books.embed_books(workspace)
    return workspace.written("book_embeddings")


INCREMENTAL_BOOK_EMBEDDINGS_SQL = f"""
SELECT book_id,
       CASE WHEN earlier.text IS NULL THEN 'added' WHEN earlier.text = later.text THEN 'kept' ELSE 'changed' END
           AS status,
       embedding
FROM ({sql.texts(sql.CHANGED_CATALOG)}) later
JOIN ({sql.ENCODED_CHANGED_BOOKS}) USING (book_id)
LEFT JOIN ({sql.texts()}) earlier USING (book_id)"""


def incremental_book_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored embeddings after applying catalog changes, encoding only new and changed texts."""
    workspace = create_temp_workspace(spark, folder)
    listings = workspace.table("dim_books")
    books.embed_changed_books(workspace, listings)
    update = books.embed_changed_books(
        workspace, catalog.apply_changes(listings, workspace.table("book_changes"))
    )
    return update.decisions.join(workspace.encoded_books().read(), "book_id").drop(
        "fingerprint", "encoder"
    )


_TOKEN_IDFS = f"""
SELECT token, ln(((SELECT count(*) FROM dim_books) + 1) / (count(DISTINCT book_id) + 1)) AS idf
FROM ({sql.token_occurrences()}) GROUP BY token"""
IDF_BOOK_EMBEDDINGS_SQL = sql.hashed_embeddings(
    f"SELECT book_id, token, idf AS amount FROM ({sql.token_occurrences()}) JOIN ({_TOKEN_IDFS}) USING (token)"
)


def idf_book_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Build hashed book embeddings, weighting each token by its inverse document frequency in the catalog."""
    return models.fit_and_encode_with_idf(create_temp_workspace(spark, folder))


ATTACH_EMBEDDINGS_SQL = f"""
SELECT user_id, book_id, weight, embedding FROM ({sql.WEIGHTS}) JOIN book_vectors USING (book_id)"""


def attach_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Join interaction weights to stored book embeddings, producing the input to profile aggregation."""
    workspace = read_only(spark, folder)
    return profiles.attach_embeddings(
        workspace.weights(), workspace.table("book_vectors")
    )


USER_EMBEDDINGS_SQL = sql.PROFILES


def user_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Build the user embeddings table from stored weights and the external model's vectors."""
    workspace = create_source_vector_workspace(spark, folder)
    users.build_weights(workspace)
    users.build_profiles(workspace)
    return workspace.written("user_embeddings")


REFRESH_AFFECTED_PROFILES_SQL = f"""
WITH changed AS (
    SELECT book_id FROM book_vectors LEFT JOIN book_collection ON id = book_id
    WHERE {sql.valid("embedding")} AND embedding IS DISTINCT FROM vector)
SELECT user_id, changed_books, embedding
FROM (SELECT user_id, count(*) AS changed_books FROM ({sql.NON_NULL_WEIGHTS}) JOIN changed USING (book_id) GROUP BY ALL)
JOIN ({sql.PROFILES}) USING (user_id)"""


def refresh_affected_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute profiles only for users who interacted with a book whose vector differs from the published one."""
    return users.profiles_of_changed_books(read_only(spark, folder))


def _inference_pass_sql(earlier_passes: str, number: int) -> str:
    users_sql = sql.means("FROM pairs", f"FROM known UNION ALL FROM books_{number - 1}")
    books_sql = sql.means(
        "FROM pairs ANTI JOIN known USING (book_id)",
        f"FROM users_{number}",
        "book_id",
        "user_id",
    )
    return f"{earlier_passes}, users_{number} AS MATERIALIZED ({users_sql}), books_{number} AS ({books_sql})"


_INFERENCE_BASE_CTES = f"""
WITH pairs AS MATERIALIZED ({sql.NON_NULL_WEIGHTS}),
known AS MATERIALIZED (FROM book_vectors WHERE {sql.valid("embedding")}),
books_0 AS (FROM known LIMIT 0)"""
INFER_MISSING_BOOK_VECTORS_SQL = f"""{reduce(_inference_pass_sql, (1, 2, 3), _INFERENCE_BASE_CTES)}
SELECT book_id, users, embedding
FROM books_3 JOIN (SELECT book_id, count(*) AS users FROM pairs JOIN users_3 USING (user_id) GROUP BY ALL)
USING (book_id)"""


def infer_missing_book_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing book vectors from the profiles of the users who interacted with those books."""
    return books.infer_missing_vectors(read_only(spark, folder))
