"""Small test corpora and related helpers. All texts are synthetic."""

from collections import Counter
from collections.abc import Iterable
from random import Random
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
import pyarrow.parquet as pq
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = {
    "north": "sk vo ld ja fj ør tt kk un eg",
    "south": "ra mi lo ña que ci ós ba do ia",
    "east": "ни ко ва ст ро ли да че му зо",
}
# Column names the operators use internally, for testing name collisions.
CONFLICTING_COLUMN_NAMES = """
    id key row rows unit size count rank score words position shingle bucket component document copies copy first
    kept term rare draw label host path shape template weight target partition prediction findings n_tokens
""".split()


def prose(seed: int, n_words: int = 60, language: str = "north") -> str:
    """Generate random text in a synthetic language. Different seeds produce texts with almost no overlap."""
    rng = Random(seed)
    syllables = SYLLABLES[language].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return ``(doc_id, text, lang, source)`` rows with nulls, blank and very long texts, and duplicate rows and IDs."""
    return [
        *(
            (doc_id, prose(doc_id, 40, lang), lang, f"site{doc_id % 2}")
            for doc_id, lang in enumerate([*SYLLABLES] * 3)
        ),
        (10, None, "north", "site0"),
        (11, "", None, None),
        (12, " \t\r\n\x0b\x0c", "north", "site1"),
        (13, "Éa ÉA éA\u00a0x\u2003İ ΟΔΟΣ \x00 🙂 e\u0301", None, "site1"),
        (14, prose(14, 120_000), "north", None),
        *[(15, prose(15), "north", "site0")] * 3,
        (16, prose(16), "north", "site0"),
        (16, prose(17, 30, "south"), "south", "site1"),
        *[(None, prose(18), "north", "site1")] * 2,
        (None, None, None, None),
        (-(2**63), "1234 ... !", "south", ""),
    ]


def make_document_table(rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from tuples holding the leading columns of ``DOCUMENTS_SCHEMA``."""
    records = [
        dict(zip(DOCUMENTS_SCHEMA.names, row), n_chars=row[1] and len(row[1]) or None)
        for row in rows
    ]
    return pa.Table.from_pylist(records, DOCUMENTS_SCHEMA)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from tuples holding the leading columns of ``DOCUMENTS_SCHEMA``."""
    return spark.createDataFrame(make_document_table(rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def tokenize_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    """Split a text into words, lowercasing only ASCII letters."""
    return regex.findall(
        pattern, (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    )


def collect_multiset(df: DataFrame) -> Counter:
    """Collect rows into a multiset for order-independent comparison."""
    return Counter(map(tuple, df.collect()))


def read_values_by_id(data_dir: str, table_name: str) -> dict:
    """Read a Parquet table into a dict mapping its first column to its second."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[1].to_pylist()))
