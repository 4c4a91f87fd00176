"""End-to-end runs of the scheduled refresh jobs."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextread.operators.catalog import apply_changes
from nextread.operators.encoders import HashingEncoder, TailHashingEncoder
from nextread.operators.vector_set import as_points
from nextread.plans import delta, publishing, refresh, serving
from nextread.plans.workspace import BOOKS, USERS, Workspace
from nextread.queries import definitions as sql
from nextread.queries.inputs import (
    LAST_LOAD_START,
    read_all_points,
    create_source_vector_workspace,
    create_temp_workspace,
)
from nextread.runtime import union_with_label
from nextread.spaces import VectorSpaceMismatchError


def _vector_stages_sql(entity: str, vectors: str) -> str:
    checksum = f"""coalesce(sum(list_sum(list_transform(vector, lambda x: abs(x::DOUBLE))))
        FILTER ({sql.valid("vector")}), 0)"""
    return f"""
    WITH built AS MATERIALIZED ({vectors})
    SELECT '{entity}_embeddings' AS stage, count(*) AS row_count, count(*) AS stored_count, {checksum} AS checksum
    FROM (SELECT embedding AS vector FROM built)
    UNION ALL SELECT '{entity}_points', (SELECT count({entity}_id) FROM built), count(*), {checksum}
    FROM ({sql.upserted_points(f"FROM {entity}_collection", "FROM built", f"{entity}_id")})"""


_WEIGHT_STAGE = f"SELECT 'user_book_weights', count(*), count(*), coalesce(sum(weight), 0)::DOUBLE FROM ({sql.WEIGHTS})"

BOOKS_REFRESH_SQL = _vector_stages_sql("book", sql.ENCODED_BOOKS)


def books_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the existing book collection and return the stage report."""
    workspace = create_temp_workspace(spark, folder)
    publishing.import_collections(workspace, BOOKS)
    return refresh.stage_report(workspace, refresh.refresh_books(workspace))


USERS_REFRESH_SQL = (
    f"{_vector_stages_sql('user', sql.PROFILES)} UNION ALL {_WEIGHT_STAGE}"
)


def users_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the existing user collection from the external model's vectors and return the stage report."""
    workspace = create_source_vector_workspace(spark, folder)
    publishing.import_collections(workspace, USERS)
    return refresh.stage_report(workspace, refresh.refresh_users(workspace))


FULL_REFRESH_SQL = f"""
SELECT * FROM ({BOOKS_REFRESH_SQL})
UNION ALL {_WEIGHT_STAGE}
UNION ALL SELECT * FROM ({_vector_stages_sql("user", sql.ENCODED_PROFILES)})"""


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run all five stages of the hourly job against the existing collections and return the stage report."""
    workspace = create_temp_workspace(spark, folder)
    publishing.import_collections(workspace)
    return refresh.stage_report(workspace, refresh.refresh_all(workspace))


FULL_REFRESH_RESTART_SQL = f"""
SELECT 'books' AS collection, id, vector FROM ({sql.upserted_points("FROM book_collection", sql.ENCODED_BOOKS, "book_id")})
UNION ALL SELECT 'users', id, vector FROM ({sql.upserted_points("FROM user_collection", sql.ENCODED_PROFILES, "user_id")})"""


def full_refresh_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Stop a run before it publishes users, resume it from persisted state and return both collections."""
    interrupted_workspace = create_temp_workspace(spark, folder)
    publishing.import_collections(interrupted_workspace)
    refresh.refresh_all(interrupted_workspace, run="hourly", hold_users=True)
    resumed_workspace = Workspace(spark, interrupted_workspace.settings)
    refresh.refresh_all(resumed_workspace, run="hourly")
    return read_all_points(resumed_workspace)


RECOMMEND_END_TO_END_SQL = sql.top(
    sql.cosine_scores(
        sql.usable_points(sql.ENCODED_PROFILES, "user_id", "embedding"),
        sql.usable_points(sql.ENCODED_BOOKS, "book_id", "embedding"),
    )
)


def recommend_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """Populate empty collections from the raw catalog, carts and sales, and return each user's top 20 books."""
    return serving.refresh_and_recommend(create_temp_workspace(spark, folder))


HOURLY_BOOKS_RERUN_SQL = f"""
SELECT id, vector, published AS in_table
FROM ({sql.upserted_points(f"FROM ({sql.ENCODED_BOOKS}) first_run(id, vector)", sql.ENCODED_CHANGED_BOOKS, "book_id")})"""


def hourly_books_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh books before and after catalog changes, and flag the points still in the embeddings table."""
    workspace = create_temp_workspace(spark, folder)
    listings = workspace.table("dim_books")
    refresh.refresh_books(workspace, listings)
    workspace.write(
        "working_catalog", apply_changes(listings, workspace.table("book_changes"))
    )
    refresh.refresh_books(workspace, workspace.written("working_catalog"))
    current_ids = workspace.written("book_embeddings").select("book_id")
    joined = (
        workspace.collection(BOOKS)
        .points()
        .join(current_ids, F.col("id") == F.col("book_id"), "left")
    )
    return joined.select("id", "vector", F.col("book_id").isNotNull().alias("in_table"))


def _points_with_lineage_sql(catalog: str, vectors: str, weights: str) -> str:
    """Build SQL for a full run's ``(collection, id, basis, vector)``, where ``basis`` lists each point's inputs."""
    return f"""
    SELECT 'books' AS collection, book_id AS id, [text, title, category_name, author] AS basis, embedding AS vector
    FROM ({catalog}) JOIN ({sql.texts(catalog)}) USING (book_id) JOIN ({vectors}) USING (book_id)
    UNION ALL SELECT 'users', user_id, basis, embedding FROM ({sql.means(weights, vectors)}) JOIN (
        SELECT user_id, list(concat_ws(':', book_id, weight, md5(text)) ORDER BY book_id) AS basis
        FROM ({weights}) JOIN ({sql.texts(catalog)}) USING (book_id) GROUP BY user_id
    ) USING (user_id)"""


HOURLY_DELTA_REFRESH_SQL = f"""
SELECT collection, id,
       CASE WHEN earlier.basis IS NULL THEN 'added' WHEN later.basis IS NULL THEN 'stale'
            WHEN earlier.basis IS DISTINCT FROM later.basis THEN 'changed' ELSE 'kept' END AS status,
       coalesce(later.vector, earlier.vector) AS vector
FROM ({_points_with_lineage_sql("FROM dim_books", sql.ENCODED_BOOKS, sql.weights(sql.BEHAVIORS_BEFORE_DECEMBER))}) earlier
FULL JOIN ({_points_with_lineage_sql(sql.CHANGED_CATALOG, sql.ENCODED_CHANGED_BOOKS, sql.WEIGHTS)}) later
USING (collection, id)"""


def hourly_delta_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Apply catalog changes and the last month's facts after a full run, and return each point's change status."""
    workspace = create_temp_workspace(spark, folder)
    delta.refresh_delta(workspace, "history", until=LAST_LOAD_START, skip_edits=True)
    change_statuses = delta.refresh_delta(
        workspace, "last month", since=LAST_LOAD_START
    ).decisions
    points = read_all_points(workspace).join(
        change_statuses, ["collection", "id"], "left"
    )
    return points.select(
        "collection",
        "id",
        F.coalesce("status", F.lit("kept")).alias("status"),
        "vector",
    )


KEEP_ONE_VECTOR_SPACE_SQL = f"""
WITH books AS MATERIALIZED ({sql.hashed_embeddings(sql.token_occurrences(), digits="25:")}),
held(kind, id, vector) AS (
    SELECT 'book', * FROM books UNION ALL SELECT 'user', * FROM ({sql.means(sql.NON_NULL_WEIGHTS, "FROM books")}))
SELECT kind || unnest(['_embeddings', '_points']) AS store, id, 'B' AS encoder, vector FROM held"""


def keep_one_vector_space(spark: SparkSession, folder: str) -> DataFrame:
    """Return all stored vectors, labeled by encoder, after migrating from encoder A to B.

    The migration is followed by a book refresh with A, which must be rejected, and a user refresh.
    """
    old_workspace = create_temp_workspace(spark, folder, HashingEncoder())
    new_workspace = Workspace(
        spark, replace(old_workspace.settings, encoder=TailHashingEncoder())
    )
    refresh.refresh_all(old_workspace)
    publishing.rebuild_collections(new_workspace)
    try:
        refresh.refresh_books(old_workspace)
    except VectorSpaceMismatchError:
        reader = Workspace(spark, replace(old_workspace.settings, encoder=None))
        refresh.refresh_users(reader)
        return _read_stored_vectors(
            reader,
            {
                repr(old_workspace.settings.encoder): "A",
                repr(new_workspace.settings.encoder): "B",
            },
        )
    raise RuntimeError("the book job accepted an encoder that the deployment has left")


def _read_stored_vectors(
    workspace: Workspace, encoder_labels: dict[str, str]
) -> DataFrame:
    """Read both embedding tables and collections as ``(store, id, encoder, vector)``, labeled by recorded encoder."""
    stores = {}
    for kind, entity in ((BOOKS, "book"), (USERS, "user")):
        (embeddings, space), collection = workspace.written_vectors(
            f"{entity}_embeddings"
        ), workspace.collection(kind)
        stores[f"{entity}_embeddings"] = as_points(embeddings, f"{entity}_id"), space
        stores[f"{entity}_points"] = collection.points(), collection.space
    labeled_dfs = {
        store: points.select(
            "id", F.lit(encoder_labels[space.encoder]).alias("encoder"), "vector"
        )
        for store, (points, space) in stores.items()
    }
    return union_with_label("store", labeled_dfs)
