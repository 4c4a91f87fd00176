"""Predefined queries match their reference SQL, where available, and use scalable query plans."""

from functools import partial

import pytest

from nextread.queries import recommendations
from nextread.runtime import materialize
from tests.comparison import find_unscalable_operators


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_detects_cross_join_upstream_of_checkpoint_or_write(
    spark, open_workspace, plans
):
    for persist_fn in (materialize, partial(open_workspace().write, "pairs")):
        plans.clear()
        persist_fn(spark.range(2).crossJoin(spark.range(2).toDF("other")))
        assert find_unscalable_operators(plans)


def test_weights_plan_prunes_columns_and_shuffles_once(open_workspace, capsys):
    plan = get_query_plan(open_workspace().weights(), capsys)
    assert (
        "struct<buyer_id:bigint,book_id:bigint,quantity:int,payment_status:string>"
        in plan
    )
    assert plan.count("hashpartitioning") == 1


def test_search_does_not_read_payloads(spark, odd_shop, capsys):
    assert "payload" not in get_query_plan(
        recommendations.similarity_join(spark, odd_shop), capsys
    )
