"""Shared DuckDB SQL fragments used to build the reference queries."""

PAID = "(payment_status IS NULL OR lower(payment_status) IN ('paid', 'completed', 'success'))"
ORDER_EPOCH_SECONDS = (
    "CASE WHEN order_date > 1000000000000 THEN order_date // 1000 ELSE order_date END"
)
ORDER_TIME = f"""CASE WHEN {ORDER_EPOCH_SECONDS} BETWEEN -62135596800 AND 253402300799
    THEN make_timestamp(({ORDER_EPOCH_SECONDS}) * 1000000) END"""
UNIT_WEIGHT = """CASE action WHEN 'view' THEN 1 WHEN 'click' THEN 2 WHEN 'wishlist' THEN 3
    WHEN 'cart' THEN 5 WHEN 'purchase' THEN 10 END"""
BEHAVIOR_WEIGHT = f"({UNIT_WEIGHT}) * coalesce(quantity, 1)::BIGINT"

CARTS = """
SELECT buyer_id AS user_id, book_id, 'cart' AS action, make_timestamp(epoch_us(added_at)) AS "timestamp",
       coalesce(quantity, 1) AS quantity
FROM fact_cart"""
PURCHASES = f"""
SELECT buyer_id AS user_id, book_id, 'purchase' AS action, {ORDER_TIME} AS "timestamp",
       coalesce(quantity, 1) AS quantity
FROM fact_sales WHERE {PAID}"""
BEHAVIORS = f"{CARTS} UNION ALL {PURCHASES}"
BEHAVIORS_BEFORE_DECEMBER = f"""
SELECT user_id, book_id, action, quantity FROM ({CARTS}) WHERE coalesce("timestamp" < TIMESTAMP '2025-12-01', true)
UNION ALL SELECT buyer_id, book_id, 'purchase', quantity FROM fact_sales
WHERE {PAID} AND coalesce({ORDER_EPOCH_SECONDS} < epoch(TIMESTAMP '2025-12-01'), true)"""

LISTING_COLUMNS = "book_id, title, author, category_name, seller_username, price, rating_avg, purchase_count"
LATEST_CHANGES = "FROM book_changes QUALIFY row_number() OVER (PARTITION BY book_id ORDER BY change_id DESC) = 1"
CHANGED_CATALOG = f"""
SELECT {LISTING_COLUMNS} FROM dim_books ANTI JOIN book_changes USING (book_id)
UNION ALL SELECT {LISTING_COLUMNS} FROM ({LATEST_CHANGES}) WHERE NOT is_deleted"""


def valid(vector_col: str, width: int = 384) -> str:
    """Build a predicate that checks a vector has exactly ``width`` elements, all finite."""
    finite_count = f"len(list_filter({vector_col}, lambda x: isfinite(x)))"
    return f"coalesce(len({vector_col}) = {width} AND {finite_count} = {width}, false)"


def usable(vector_col: str) -> str:
    """Build a predicate that checks a vector is valid and nonzero."""
    return f"({valid(vector_col)} AND len(list_filter({vector_col}, lambda x: x <> 0)) > 0)"


def cosine(left: str, right: str) -> str:
    """Build an expression for the cosine similarity of two valid, nonzero vectors."""
    return f"list_cosine_similarity({left}::DOUBLE[], {right}::DOUBLE[])"


def usable_points(source: str, id_col: str = "id", vector_col: str = "vector") -> str:
    """Build a query for ``(id, vector)`` rows with a non-null id and a valid, nonzero vector."""
    return f"SELECT {id_col} AS id, {vector_col} AS vector FROM ({source}) WHERE {id_col} IS NOT NULL AND {usable(vector_col)}"


def weights(behaviors: str = BEHAVIORS, where: str = "true") -> str:
    """Build a query for ``(user_id, book_id, weight)``, including null ids."""
    return f"""SELECT user_id, book_id, sum({BEHAVIOR_WEIGHT})::BIGINT AS weight FROM ({behaviors})
        WHERE {where} GROUP BY user_id, book_id HAVING sum({BEHAVIOR_WEIGHT}) > 0"""


def non_null_weights(behaviors: str = BEHAVIORS, where: str = "true") -> str:
    """Build a query for ``(user_id, book_id, weight)``, excluding null ids."""
    return weights(
        behaviors, f"user_id IS NOT NULL AND book_id IS NOT NULL AND {where}"
    )


def decayed_weights(as_of: str) -> str:
    """Build a query for ``(user_id, book_id, weight)`` at the start of day ``as_of``, with a 90-day half-life."""
    age_days = f"(epoch_us(TIMESTAMP '{as_of}') - epoch_us(\"timestamp\")) / 86400e6"
    return f"""
    SELECT user_id, book_id, sum({BEHAVIOR_WEIGHT} * pow(0.5, {age_days} / 90)) AS weight FROM ({BEHAVIORS})
    WHERE user_id IS NOT NULL AND book_id IS NOT NULL AND "timestamp" < TIMESTAMP '{as_of}'
    GROUP BY user_id, book_id HAVING weight > 0.001"""


def means(
    weighted_pairs: str,
    vectors: str,
    group_key: str = "user_id",
    join_key: str = "book_id",
    width: int = 384,
) -> str:
    """Build a query for ``(group_key, embedding)``: the weighted mean of valid embeddings joined on ``join_key``."""
    return f"""
    SELECT {group_key}, list(element::FLOAT ORDER BY place) AS embedding FROM (
        SELECT {group_key}, place, sum(weight * element::DOUBLE) / sum(weight) AS element
        FROM ({weighted_pairs}) JOIN (
            SELECT {join_key}, unnest(embedding) AS element, unnest(range({width})) AS place
            FROM ({vectors}) WHERE {valid("embedding", width)}
        ) USING ({join_key}) GROUP BY {group_key}, place
    ) GROUP BY {group_key}"""


def cosine_scores(queries: str, items: str, on: str = "true") -> str:
    """Build a query for ``(query, item, cosine)``, joining queries ``q`` to items ``i`` with the condition ``on``."""
    return f"""SELECT q.id AS query, i.id AS item, {cosine("q.vector", "i.vector")} AS cosine
        FROM ({queries}) q JOIN ({items}) i ON {on}"""


def top(
    scores: str, k: int = 20, query_col: str = "user_id", item_col: str = "book_id"
) -> str:
    """Build a query for ``(query_col, rank, item_col, score)`` with the top-k items per query id."""
    return f"""
    SELECT query AS {query_col}, place::INT AS rank, item AS {item_col}, round(cosine, 4) + 0.0 AS score FROM (
        SELECT *, row_number() OVER (PARTITION BY query ORDER BY round(cosine, 10) DESC, item) AS place FROM ({scores}))
    WHERE place <= {k}"""


def texts(catalog: str = "FROM dim_books") -> str:
    """Build a query that formats catalog rows as ``(book_id, text)``."""
    return f"""
    SELECT book_id, concat_ws(chr(10),
        'Title: ' || coalesce(title, 'None'),
        'Author: ' || coalesce(author, 'None'),
        'Category: ' || coalesce(category_name, 'None'),
        'Seller: ' || coalesce(seller_username, 'None'),
        'Price: ' || coalesce(price::VARCHAR, 'None'),
        'Rating: ' || coalesce(rating_avg::VARCHAR, 'None'),
        'Purchase count: ' || coalesce(purchase_count::VARCHAR, 'None')) AS text
    FROM ({catalog})"""


def token_occurrences(catalog: str = "FROM dim_books") -> str:
    """Build a query for one ``(book_id, token, amount)`` row per token occurrence, with ``amount`` set to 1."""
    return rf"""SELECT book_id, unnest(regexp_extract_all(lower(text), '[\p{{L}}\p{{N}}]+')) AS token, 1 AS amount
        FROM ({texts(catalog)})"""


def hashed_embeddings(occurrences: str, width: int = 384, digits: str = ":8") -> str:
    """Build a query for ``(book_id, embedding)`` by signed feature hashing of ``(book_id, token, amount)``.

    ``digits`` is the slice of the MD5 hex digest used as the token hash.
    """
    return f"""
    SELECT book_id, list_transform(range({width}), lambda place: coalesce(sums[place], 0)::FLOAT) AS embedding
    FROM (
        SELECT book_id, map(list(slot), list(total)) AS sums FROM (
            SELECT book_id, h % {width} AS slot, sum(amount * (1 - 2 * (h // {width} % 2))) AS total
            FROM (SELECT *, ('0x' || md5(token)[{digits}])::BIGINT AS h FROM ({occurrences})) GROUP BY ALL
        ) GROUP BY book_id
    )"""


def upserted_points(collection: str, updates: str, id_col: str) -> str:
    """Build a query for ``(id, vector, published)`` after upserting ``(id_col, embedding)`` rows into a collection."""
    return f"""
    WITH sent AS (SELECT {id_col} AS id, embedding AS vector FROM ({updates}) WHERE {id_col} IS NOT NULL)
    SELECT id, vector, true AS published FROM sent
    UNION ALL SELECT id, vector, false FROM ({collection}) ANTI JOIN sent USING (id)"""


WEIGHTS = weights()
NON_NULL_WEIGHTS = non_null_weights()
ENCODED_BOOKS = hashed_embeddings(token_occurrences())
ENCODED_CHANGED_BOOKS = hashed_embeddings(token_occurrences(CHANGED_CATALOG))
PROFILES = means(WEIGHTS, "FROM book_vectors")
ENCODED_PROFILES = means(WEIGHTS, ENCODED_BOOKS)
USERS = usable_points("FROM user_collection")
BOOKS = usable_points("FROM book_collection")
MODEL_BOOKS = usable_points("FROM book_vectors", "book_id", "embedding")
LISTED_MODEL_BOOKS = f"FROM ({MODEL_BOOKS}) WHERE id IN (SELECT book_id FROM dim_books)"
TOP_BOOKS = top(cosine_scores(USERS, BOOKS))
