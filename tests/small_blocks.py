"""Helper for testing large-table execution plans on small inputs."""

import sys

from nextread.functions.vectors import DEFAULT_WIDTH
from nextread.operators import vector_set
from tests.comparison import assert_matches_sql, assert_same_rows

ROW_BYTES = 4 * DEFAULT_WIDTH + 32


def assert_correct_in_small_blocks(
    spark, query, data_dir, monkeypatch, plans, block_rows=24
):
    """Assert that the query matches its reference SQL (or its broadcast plan if it has none) without a cogroup."""
    reference_sql = getattr(
        sys.modules[query.__module__], f"{query.__name__.upper()}_SQL", None
    )
    expected = None if reference_sql else query(spark, data_dir).toArrow()
    monkeypatch.setattr(vector_set, "BLOCK_BYTES", block_rows * ROW_BYTES)
    if reference_sql:
        assert_matches_sql(query(spark, data_dir), reference_sql, data_dir)
    else:
        assert_same_rows(query(spark, data_dir).toArrow(), expected)
    assert not any("FlatMapCoGroupsInArrow" in plan for plan in plans)
