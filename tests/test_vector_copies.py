"""Built-in queries avoid unnecessary checkpoints and shuffles of vectors that span multiple blocks."""

import re

import pytest

from nextread.operators.profiles import infer_book_vectors
from nextread.operators.vector_set import VectorSet
from nextread.queries import recommendations
from tests.comparison import assert_same_rows
from tests.shop import make_edge_case_points
from tests.small_blocks import assert_correct_in_small_blocks

BROADCAST_LIMIT = "spark.sql.autoBroadcastJoinThreshold"
VECTOR_SHUFFLE_PATTERN = r"\) Exchange\nInput \[\d+\]: .*\b(?:vector|embedding)#"


@pytest.fixture
def checkpoints(spark, monkeypatch, plans):
    """Record checkpoint schemas by index in ``plans``, with auto-broadcast disabled to simulate large-table joins."""
    schemas, dataframe_cls = {}, type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def record_checkpoint(df):
        schemas[len(plans)] = df.schema.simpleString()
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", record_checkpoint)
    spark.conf.set(BROADCAST_LIMIT, "-1")
    yield schemas
    spark.conf.unset(BROADCAST_LIMIT)


def test_diversity_reranking_does_not_checkpoint_candidates(
    spark, odd_shop, monkeypatch, plans, checkpoints
):
    assert_correct_in_small_blocks(
        spark, recommendations.recommend_diverse, odd_shop, monkeypatch, plans
    )
    assert set(checkpoints.values()) == {"struct<pack:binary>"}


@pytest.mark.parametrize("bulk_books", [0, 60], ids=["even", "bulk buyer"])
def test_inference_iterations_shuffle_sums_only_for_bulk_buyers(
    spark, plans, bulk_books
):
    pairs = {
        (user, book)
        for user in range(60)
        for book in (user, 100 + user // 2, 101 + user // 2)
    }
    rows = [
        (user, book, 1 + book % 7)
        for user, book in pairs | {(3, 100 + book) for book in range(bulk_books)}
    ]
    weights_df = spark.createDataFrame(
        rows, "user_id bigint, book_id bigint, weight bigint"
    )
    points_df = spark.createDataFrame(make_edge_case_points(range(50), 4))
    multi_block_result = infer_book_vectors(
        weights_df, VectorSet(points_df, 4, 40)
    ).toArrow()
    assert bool(
        re.search(r"\) Exchange\nInput \[\d+\]: .*total#", "".join(plans))
    ) == bool(bulk_books)
    assert_same_rows(
        multi_block_result,
        infer_book_vectors(weights_df, VectorSet(points_df, 4)).toArrow(),
    )
