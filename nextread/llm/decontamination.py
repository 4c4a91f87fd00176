"""Detect benchmark contamination with a prefix-filtered set join, using only DataFrame functions.

Each window of a benchmark item is a set of shingles with their offsets. A document span that contains
``needed`` of a window's ``n`` shingles must contain one of its ``n - needed + 1`` rarest. Only that prefix is
joined to the corpus, so common phrases generate no candidates. Every candidate is verified by comparing words.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nextread.llm.columns import ascii_lower, text_or_empty
from nextread.llm.tables import materialize

# Non-alphanumeric ASCII characters delimit words. Java regex matches a character list faster than ranges.
SEPARATORS = "".join(
    rf"\x{point:02X}" for point in range(128) if not chr(point).isalnum()
)
WORD = f"[^{SEPARATORS}]+"
# Estimated size of a broadcast row, excluding its text.
ROW_BYTES = 100


@dataclass(frozen=True)
class OverlapSettings:
    """Settings for matching benchmark passages.

    Items are split into sliding windows of ``window_words`` words; a shorter item is a single window. A window
    matches a span of equal length that has ``min_percent`` of its shingles at the same offsets, so 100 requires
    an exact match. The benchmark is broadcast if its size is at most ``broadcast_bytes``, and shuffled otherwise.
    """

    window_words: int = 10
    shingle_words: int = 3
    min_percent: int = 100
    broadcast_bytes: int = 64 << 20

    def __post_init__(self) -> None:
        if (
            min(self.window_words, self.shingle_words) < 1
            or not 0 < self.min_percent <= 100
        ):
            raise ValueError(
                "window_words and shingle_words must be positive, and min_percent from 1 to 100"
            )


def find_overlaps(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    settings: OverlapSettings = OverlapSettings(),
) -> DataFrame:
    """Return ``(doc_id, n_words, n_hit, spans, item_ids)`` per document, given ``(item_id, text)`` benchmark items.

    ``spans`` holds the zero-based, end-exclusive ``(start, end)`` word positions of all matches, and ``n_hit``
    counts the words they cover. Texts of any length are searched in full, with ASCII letters lowercased.

    A null or empty document or item text has no words. Each document row is evaluated on its own text, even
    if its id is null or duplicated. Item ids are deduplicated; an item with a null id is matched but not
    listed. An empty benchmark produces no matches, and an empty corpus produces no rows.
    """
    overlaps_df = (
        _find_occurrences(docs_df, benchmark_df, settings)
        .groupBy("key")
        .agg(
            F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"),
            F.array_sort(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    n_words = F.regexp_count(text_or_empty(), F.lit(WORD)).cast("long")
    joined_df = docs_df.select(
        "doc_id", _document_key().alias("key"), n_words.alias("n_words")
    ).join(overlaps_df, "key", "left")
    filled_df = joined_df.withColumns(
        {name: F.coalesce(name, F.array()) for name in ("spans", "item_ids")}
    )
    return filled_df.select(
        "doc_id",
        "n_words",
        _count_covered_positions(F.col("spans")).alias("n_hit"),
        "spans",
        "item_ids",
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    settings: OverlapSettings = OverlapSettings(),
) -> DataFrame:
    """Return the documents for which ``find_overlaps`` finds no matches, preserving all columns."""
    contaminated_df = materialize(
        _find_occurrences(docs_df, benchmark_df, settings).select("key").distinct()
    )
    keyed_df = docs_df.select(
        _document_key().alias("key"), F.struct("*").alias("document")
    )
    return keyed_df.join(
        _broadcast_if_small(contaminated_df, settings), "key", "left_anti"
    ).select("document.*")


def _document_key() -> Column:
    return F.struct("doc_id", F.xxhash64("text").alias("digest"))


def _tokenize_text() -> Column:
    """Split ``text`` into words. The result is non-nullable so Spark does not tokenize again for a null check."""
    return F.coalesce(
        F.transform(F.regexp_extract_all("text", F.lit(WORD), 0), ascii_lower),
        F.array(),
    )


def _count_covered_positions(spans: Column) -> Column:
    """Count the positions covered by at least one of the sorted spans."""

    def merge_span(acc: Column, span: Column) -> Column:
        end = F.greatest(acc["end"], span["end"])
        total = acc["total"] + end - F.greatest(acc["end"], span["start"])
        return F.struct(total.alias("total"), end.alias("end"))

    return F.aggregate(
        spans,
        F.struct(F.lit(0).cast("long").alias("total"), F.lit(0).alias("end")),
        merge_span,
    )["total"]


def _build_item_windows(benchmark_df: DataFrame, window_words: int) -> DataFrame:
    """Return distinct ``(item_id, phrase)`` rows, where a phrase is a window's words joined by spaces."""
    items_df = benchmark_df.select("item_id", _tokenize_text().alias("words")).filter(
        F.size("words") > 0
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    phrase = F.array_join(F.slice("words", F.col("start"), window_words), " ")
    return (
        items_df.withColumn("start", F.explode(starts))
        .select("item_id", phrase.alias("phrase"))
        .distinct()
    )


def _build_window_shingles(
    windows_df: DataFrame, settings: OverlapSettings
) -> DataFrame:
    """Return ``(phrase, length, width, needed, offset, shingle)`` for each shingle of each distinct window."""
    words = F.split("phrase", " ")
    phrases_df = (
        windows_df.select("phrase").distinct().withColumn("length", F.size(words))
    )
    phrases_df = phrases_df.withColumn(
        "width", F.least("length", F.lit(settings.shingle_words))
    )
    last_offset = F.col("length") - F.col("width")
    min_matches = F.ceil((last_offset + 1) * settings.min_percent / 100)
    offsets_df = phrases_df.select(
        "*",
        min_matches.alias("needed"),
        F.explode(F.sequence(F.lit(0), last_offset)).alias("offset"),
    )
    return offsets_df.withColumn(
        "shingle", _hash_shingle(words, F.col("offset"), settings.shingle_words)
    )


def _hash_shingle(words: Column, position: Column, width: int) -> Column:
    """Hash up to ``width`` words starting at ``position``."""
    return F.xxhash64(*(F.get(words, position + offset) for offset in range(width)))


def _build_document_shingles(texts_df: DataFrame, widths: list[int]) -> DataFrame:
    """Return ``(key, words, n_words, position, shingle)``. The outer explode stops Spark from tokenizing twice."""
    tokenized_df = texts_df.select("key", _tokenize_text().alias("words")).withColumn(
        "n_words", F.size("words")
    )
    positions_df = tokenized_df.select(
        "*", F.posexplode_outer("words").alias("position", "word")
    )
    shingles = [
        _hash_shingle(F.col("words"), F.col("position"), width) for width in widths
    ]
    shingle = shingles[0] if len(shingles) == 1 else F.explode(F.array(*shingles))
    return positions_df.drop("word").withColumn("shingle", shingle)


def _select_prefix_shingles(
    shingles_df: DataFrame, frequencies_df: DataFrame
) -> DataFrame:
    """Select enough of each window's rarest shingles that any match must contain at least one."""
    rarity_window = Window.partitionBy("phrase").orderBy(
        F.asc_nulls_first("count"), "offset"
    )
    ranked_df = shingles_df.join(frequencies_df, "shingle", "left").withColumn(
        "rank", F.row_number().over(rarity_window)
    )
    n_shingles = F.col("length") - F.col("width") + 1
    return ranked_df.filter(F.col("rank") <= n_shingles - F.col("needed") + 1).drop(
        "count", "rank"
    )


def _meets_containment_threshold() -> Column:
    """Check whether ``stretch`` contains enough of the window's shingles, comparing words rather than hashes."""
    phrase_words = F.split("phrase", " ")
    width = F.col("width")
    offsets = F.sequence(F.lit(1), F.size("stretch") - width + 1)
    matched_offsets = F.filter(
        offsets,
        lambda offset: F.slice("stretch", offset, width)
        == F.slice(phrase_words, offset, width),
    )
    return F.size(matched_offsets) >= F.col("needed")


def _can_broadcast(df: DataFrame, settings: OverlapSettings) -> bool:
    """Run an aggregation to check whether the estimated size is within the broadcast threshold."""
    text_bytes = F.octet_length("phrase") if "phrase" in df.columns else F.lit(0)
    return (
        df.agg(F.sum(text_bytes + ROW_BYTES)).first()[0] or 0
    ) <= settings.broadcast_bytes


def _broadcast_if_small(df: DataFrame, settings: OverlapSettings) -> DataFrame:
    return F.broadcast(df) if _can_broadcast(df, settings) else df


def _find_occurrences(
    docs_df: DataFrame, benchmark_df: DataFrame, settings: OverlapSettings
) -> DataFrame:
    """Return ``(key, start, end, item_id)`` for each verified occurrence of a window.

    One scan counts shingle frequencies and a second finds candidates. If the prefixes can be broadcast, no
    text is shuffled. Otherwise, candidates are shuffled as positions and joined back to their texts.
    """
    windows_df = materialize(_build_item_windows(benchmark_df, settings.window_words))
    shingles_df = materialize(_build_window_shingles(windows_df, settings))
    widths = shingles_df.agg(F.collect_set("width")).first()[0] or [
        settings.shingle_words
    ]
    texts_df = docs_df.select(_document_key().alias("key"), "text")
    corpus_df = _build_document_shingles(texts_df, widths)
    benchmark_hashes_df = materialize(shingles_df.select("shingle").distinct())
    if _can_broadcast(benchmark_hashes_df, settings):
        frequencies_df = (
            corpus_df.join(F.broadcast(benchmark_hashes_df), "shingle")
            .groupBy("shingle")
            .count()
        )
    else:
        frequencies_df = (
            corpus_df.groupBy("shingle").count().join(benchmark_hashes_df, "shingle")
        )
    prefixes_df = materialize(_select_prefix_shingles(shingles_df, frequencies_df))

    use_broadcast = _can_broadcast(prefixes_df, settings)
    start = F.col("position") - F.col("offset")
    candidates_df = corpus_df.join(
        F.broadcast(prefixes_df) if use_broadcast else prefixes_df, "shingle"
    )
    candidates_df = candidates_df.withColumns(
        {"start": start, "end": start + F.col("length")}
    )
    candidates_df = candidates_df.filter(
        (F.col("start") >= 0) & (F.col("end") <= F.col("n_words"))
    )
    if not use_broadcast:
        candidates_df = candidates_df.drop("words").join(
            texts_df.distinct().select("key", _tokenize_text().alias("words")), "key"
        )
    span_words = F.slice("words", F.col("start") + 1, F.col("length"))
    spans_df = materialize(
        candidates_df.select(
            "key",
            "start",
            "end",
            "phrase",
            "width",
            "needed",
            span_words.alias("stretch"),
        )
    )
    verified_df = spans_df.filter(_meets_containment_threshold()).join(
        _broadcast_if_small(windows_df, settings), "phrase"
    )
    return verified_df.select("key", "start", "end", "item_id")
