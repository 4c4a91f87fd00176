"""Column expressions for building, tokenizing and hashing the text used to embed a book."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from nextread.functions.numbers import format_double

# Maps each line's label in the book text to its catalog column. Stored vectors depend on these exact labels.
BOOK_FIELDS = {
    "Title": "title",
    "Author": "author",
    "Category": "category_name",
    "Seller": "seller_username",
    "Price": "price",
    "Rating": "rating_avg",
    "Purchase count": "purchase_count",
}
DOUBLE_FIELDS = ("price", "rating_avg")
NULL_TEXT = "None"
TOKEN_PATTERN = r"[\p{L}\p{N}]+"


def format_book_text() -> Column:
    """Build one ``Label: value`` line per catalog field, without truncating or altering strings."""
    lines = []
    for label, col_name in BOOK_FIELDS.items():
        value = (
            format_double(col_name)
            if col_name in DOUBLE_FIELDS
            else F.col(col_name).cast("string")
        )
        lines.append(F.concat(F.lit(f"{label}: "), F.coalesce(value, F.lit(NULL_TEXT))))
    return F.concat_ws("\n", *lines)


def tokenize(text: Column) -> Column:
    """Split text into lowercase alphanumeric tokens, keeping duplicates."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def token_hash(token: Column) -> Column:
    """Return the first 32 bits of the token's MD5 hash, which is reproducible across engines."""
    return F.conv(F.substring(F.md5(token), 1, 8), 16, 10).cast("long")


def token_tail_hash(token: Column) -> Column:
    """Return the last 32 bits of the token's MD5 hash."""
    return F.conv(F.substring(F.md5(token), -8, 8), 16, 10).cast("long")


def normalize_text(text: Column) -> Column:
    """Trim and lowercase text, returning null if the result is empty."""
    return F.nullif(F.lower(F.trim(text)), F.lit(""))
