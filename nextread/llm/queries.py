"""Predefined queries that run the corpus operators on a directory of tables, with DuckDB reference SQL."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nextread.llm.columns import is_held_out, array_sha256
from nextread.llm.decontamination import find_overlaps
from nextread.llm.html_extraction import extract_main_text, fit_extractor
from nextread.llm.language_id import fit_language_model, identify_languages
from nextread.llm.minhash import MinHashSettings
from nextread.llm.mixing import assign_cyclic_weights, plan_mix
from nextread.llm.near_duplicates import group_near_duplicates
from nextread.llm.neighbours import build_index, search
from nextread.llm.secret_scan import BASE_RULES, find_secrets
from nextread.llm.suffix_tree import fit_suffix_tree, score_texts
from nextread.llm.token_counts import count_tokens
from nextread.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    has_unwanted_word,
    classify_urls,
)

TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512
LANGUAGE_FOLDS = 3
SCORING_FOLDS = 5
QUERY_STRIDE = 100
SOURCE_WEIGHTS = [5.0, 2.0, 1.0]
URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{table_name}.parquet")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages_df = read_table(spark, data_dir, "pages")
    extracted_df = extract_main_text(pages_df, fit_extractor(pages_df))
    return extracted_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, and summarise the matching benchmark items."""
    overlaps_df = find_overlaps(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return overlaps_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        array_sha256(F.sort_array(F.col("item_ids").cast("array<string>"))).alias(
            "items_sha256"
        ),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles."""
    return group_near_duplicates(
        read_table(spark, data_dir, "documents"), MinHashSettings(shingle_words=4)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs_df = read_table(spark, data_dir, "documents")
    held_out = is_held_out(LANGUAGE_FOLDS)
    predictions_df = identify_languages(
        docs_df, fit_language_model(docs_df.filter(~held_out))
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document. ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    tokenizer_path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    counts_df = count_tokens(read_table(spark, data_dir, "documents"), tokenizer_path)
    return counts_df.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the ten approximate nearest neighbours of each whose id is divisible by 100."""
    vectors_df = read_table(spark, data_dir, "embeddings")
    return search(
        build_index(vectors_df), vectors_df.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, learning templates from the rules and blocklisted keywords."""
    return classify_urls(
        read_table(spark, data_dir, "pages"), URL_RULES, has_unwanted_word(F.col("url"))
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets, returning counts and a digest of base-rule findings, and spans of all findings."""
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column | str) -> Column:
        return F.transform(
            findings,
            lambda finding: F.concat_ws(
                ":", finding["kind"], finding["start"], finding["end"]
            ),
        )

    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        array_sha256(format_findings(filter_by_kind(*base_kinds))).alias("base_sha256"),
        F.array_join(format_findings("findings"), ",").alias("spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability, holding out a fifth of the documents from training."""
    docs_df = read_table(spark, data_dir, "documents")
    held_out = is_held_out(SCORING_FOLDS)
    tree = fit_suffix_tree(docs_df.filter(~held_out))
    train_tokens = F.lit(tree.train_tokens).cast("long").alias("train_tokens")
    scores_df = score_texts(docs_df, tree).withColumn("held_out", held_out)
    return scores_df.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a source-weighted mix the same size as the corpus."""
    docs_df = read_table(spark, data_dir, "documents")
    plan_df = plan_mix(docs_df, assign_cyclic_weights(docs_df, SOURCE_WEIGHTS))
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

BENCHMARK_OVERLAP_SQL = rf"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS line, doc_id,
           regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), items AS (
    SELECT item_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM benchmark
), windows AS (
    SELECT item_id, least(len(words), 10) AS width,
           unnest([array_to_string(words[i:i + 9], ' ') FOR i IN range(1, greatest(len(words) - 8, 2))]) AS phrase
    FROM items WHERE len(words) > 0
), stretches AS (
    SELECT line, unnest(range(1, len(words) - width + 2)) AS start,
           unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM docs, (SELECT DISTINCT width FROM windows)
), hits AS (
    SELECT line, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS ids
    FROM (SELECT line, item_id, unnest(range(start, start + width)) AS word FROM stretches JOIN windows USING (phrase))
    GROUP BY line
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
       sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256, hits.line IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits ON docs.line = hits.line
"""

NEAR_DUPLICATE_GROUPS_SQL = rf"""
WITH RECURSIVE sets AS (
    SELECT doc_id, list_distinct(
        [array_to_string(words[i:i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2)) IF len(words) > 0]
    ) AS shingles
    FROM (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents)
), members AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets
    UNION SELECT doc_id, links.other FROM reached JOIN links ON reached.other = links.one
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
"""
