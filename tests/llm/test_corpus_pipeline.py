"""End-to-end tests of the five-stage pipeline on synthetic, edge-case and empty inputs."""

from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline
from tests.comparison import find_unscalable_operators
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    collect_multiset,
    make_document_table,
    make_edge_case_rows,
    prose,
)
from tests.shop import write_tables

LEAKED_TEXT = prose(500, 20)
CLEAN_ROWS = [
    (doc_id, prose(doc_id, 200), "north", "site0") for doc_id in range(100, 110)
]
# The credential below is fake test data.
DIRTY_ROWS = [
    (200, CLEAN_ROWS[0][1], "north", "site1"),
    (201, f"{CLEAN_ROWS[1][1]} and more", "north", "site1"),
    (202, f"{prose(202)} {LEAKED_TEXT}", "north", "site0"),
    (203, f"{prose(203)} password=madeupforthetest", "north", "site0"),
    (204, "漢字だけの文章です", None, "site0"),
]


def run_pipeline_on_rows(spark, data_dir, rows):
    table = make_document_table(rows)
    for name in CONFLICTING_COLUMN_NAMES:
        table = table.append_column(name, pa.repeat("extra", table.num_rows))
    tables = {
        "documents": table,
        "benchmark": pa.table({"item_id": [1], "text": [LEAKED_TEXT]}),
    }
    mixed_df = corpus_pipeline.run(spark, write_tables(data_dir, tables))
    assert mixed_df.columns == table.column_names
    return mixed_df.collect()


@pytest.fixture(scope="module")
def mix(spark, tmp_path_factory):
    return run_pipeline_on_rows(
        spark,
        tmp_path_factory.mktemp("corpus"),
        CLEAN_ROWS + DIRTY_ROWS + make_edge_case_rows(),
    )


def test_clean_documents_pass_unchanged(mix):
    row_counts = Counter(row[:4] for row in mix)
    assert [row_counts[row] for row in CLEAN_ROWS] == [3] * len(CLEAN_ROWS)


def test_drops_duplicate_contaminated_and_unknown_language_documents(mix):
    id_counts = Counter(row.doc_id for row in mix)
    assert not id_counts.keys() & {10, 11, 12, 200, 201, 202, 204}
    assert id_counts[15] == id_counts[16] == 3


def test_redacts_secret_and_recomputes_n_chars(mix):
    redacted = f"{prose(203)} [SECRET]"
    assert {(row.text, row.n_chars) for row in mix if row.doc_id == 203} == {
        (redacted, len(redacted))
    }


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [("language_id", 5), ("near_dedup", 3), ("decontamination", 0), ("secret_scan", 0)],
)
def test_each_stage_handles_edge_cases_in_isolation(
    spark, odd_docs, sample_corpus, plans, stage, dropped
):
    docs = odd_docs.filter("doc_id IS DISTINCT FROM 13")
    input_rows = collect_multiset(docs)
    output_rows = collect_multiset(
        dict(corpus_pipeline.STAGES)[stage](spark, docs, sample_corpus)
    )
    assert output_rows <= input_rows and (input_rows - output_rows).total() == dropped
    assert not find_unscalable_operators(plans)


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert run_pipeline_on_rows(spark, tmp_path, []) == []
