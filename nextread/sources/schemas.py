"""DDL schemas for the streaming feeds and the tables that jobs maintain."""

FACT_CART = (
    "cart_id bigint, buyer_id bigint, book_id bigint, quantity int, added_at timestamp"
)
FACT_SALES = (
    "order_item_id bigint, order_id bigint, buyer_id bigint, seller_id bigint, book_id bigint, "
    "order_date bigint, quantity int, unit_price double, line_total double, "
    "order_overall_status string, item_status string, payment_method string, payment_status string"
)
BEHAVIOR_LOG = (
    "user_id bigint, book_id bigint, action string, timestamp timestamp, quantity int"
)
BOOK_CHANGES = (
    "change_id bigint, book_id bigint, changed_at timestamp, is_deleted boolean, title string, author string, "
    "category_name string, seller_username string, price double, rating_avg double, purchase_count int"
)
RECOMMEND_REQUESTS = (
    "request_id bigint, user_id bigint, top_k int, requested_at timestamp"
)

BOOK_PAYLOAD = (
    "struct<book_id: bigint, title: string, category: string, author: string>"
)
USER_PAYLOAD = "struct<user_id: bigint>"

WEIGHT_TOTALS = "user_id bigint, book_id bigint, weight bigint"
USER_PROFILES = "user_id bigint, embedding array<float>"
ENCODED_BOOKS = (
    "book_id bigint, fingerprint string, encoder string, embedding array<float>"
)
APPLIED_CHANGES = "book_id bigint, change_id bigint"
RECOMMENDATIONS = "user_id bigint, rank int, book_id bigint, score double"
RECOMMENDATION_STATE = "is_user boolean, id bigint, fingerprint bigint, hits array<struct<item: bigint, cosine: double>>"
ANSWERS = "request_id bigint, user_id bigint, rank int, book_id bigint, score double"
VALIDATED_REQUESTS = "request_id bigint, user_id bigint, k int, reason string"
# Hours are stored as epoch seconds because Spark writes timestamps without the statistics needed for data skipping.
HOURLY_TOTALS = "hour_start bigint, book_id bigint, weight bigint"
TRENDING_BOOKS = "hour_start bigint, rank int, book_id bigint, weight bigint"
LISTING_HASHES = "book_id bigint, text_hash string, payload_hash string"
