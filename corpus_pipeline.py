"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes ``(spark, docs, sf_dir)``, processes the full output of the previous stage, and preserves
its input columns, including extra columns of any name. Texts are never truncated, and empty input
produces empty output.

Run it as ``spark-submit corpus_pipeline.py TABLE_FOLDER OUTPUT_FOLDER``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from nextread.llm.decontamination import drop_contaminated
from nextread.llm.language_id import fit_language_model, filter_by_language_score
from nextread.llm.mixing import assign_cyclic_weights, mix_sources
from nextread.llm.near_duplicates import drop_near_duplicates
from nextread.llm.queries import SOURCE_WEIGHTS, read_table
from nextread.llm.secret_scan import redact_secrets
from nextread.llm.tables import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents not confidently classified as a labelled language, including null and empty texts.

    Unlabelled rows are scored like any other. If no row has a label, every text containing a letter is kept.
    """
    return filter_by_language_score(docs, fit_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts at 80% five-word shingle similarity, keeping one row with the smallest id per cluster.

    Rows with a null id or no words are not clustered and are always kept.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text shares a word 10-gram with a benchmark item, or contains a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder. No rows are dropped, and rows without secrets are unchanged."""
    return redact_secrets(docs)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample sources to cyclically assigned weights of 5, 2 and 1, emitting each row at most three times.

    The null source is ordered last, and texts with no words are dropped.
    """
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Write the training mix to a new folder."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "tables", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the mix")
    arguments = parser.parse_args()
    run(SparkSession.builder.getOrCreate(), arguments.tables).write.parquet(
        arguments.output
    )


if __name__ == "__main__":
    main()
