"""Tests that plans spanning multiple vector blocks do not checkpoint or reshuffle data already on disk."""

import re

import pytest

from nextread.operators import points, search, vector_set
from nextread.queries import recommendations, refresh, reports, vectors
from tests.comparison import assert_matches_sql
from tests.small_blocks import ROW_BYTES

BROADCAST_LIMIT = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture(autouse=True)
def plans_for_large_tables(spark, monkeypatch):
    monkeypatch.setattr(vector_set, "BLOCK_BYTES", 64 * ROW_BYTES)
    monkeypatch.setattr(search, "FEW_HITS", 0)
    spark.conf.set(BROADCAST_LIMIT, "-1")
    yield
    spark.conf.unset(BROADCAST_LIMIT)


@pytest.fixture
def checkpointed(spark, monkeypatch):
    """Record the schema of each checkpointed DataFrame."""
    schemas, df_class = [], type(spark.range(0))
    original_checkpoint = df_class.checkpoint

    def checkpoint_spy(df):
        schemas.append(df.schema.simpleString())
        return original_checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_spy)
    return schemas


def count_shuffles(plans, column_pattern):
    return len(
        re.findall(
            rf"\) Exchange\nInput \[\d+\]: .*\b{column_pattern}#", "".join(plans)
        )
    )


def test_profile_drift_does_not_checkpoint_user_vectors(spark, odd_shop, checkpointed):
    assert_matches_sql(
        reports.profile_drift(spark, odd_shop), reports.PROFILE_DRIFT_SQL, odd_shop
    )
    assert not any("array<float>" in schema for schema in checkpointed)


def test_distinct_titles_does_not_shuffle_vectors_or_scores(spark, odd_shop, plans):
    ranked = recommendations.recommend_distinct_titles(spark, odd_shop)
    assert_matches_sql(ranked, recommendations.RECOMMEND_DISTINCT_TITLES_SQL, odd_shop)
    assert (count_shuffles(plans, "vector"), count_shuffles(plans, "score")) == (0, 0)


def test_lookup_of_all_users_does_not_shuffle_vectors(spark, odd_shop, plans):
    lists = recommendations.recommendation_lists(spark, odd_shop)
    assert_matches_sql(lists, recommendations.RECOMMENDATION_LISTS_SQL, odd_shop)
    assert count_shuffles(plans, "vector") == 0


@pytest.mark.parametrize(
    "broadcast_keys", [0, 10], ids=["many left out", "few left out"]
)
def test_lookup_ignores_null_unknown_and_duplicate_ids(
    spark, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(points, "BROADCAST_KEYS", broadcast_keys)
    stored_points = spark.createDataFrame(
        [(1, [1.0]), (1, [2.0]), (2, [3.0]), (None, [4.0])], ["id", "vector"]
    )
    ids = spark.createDataFrame([1, 1, 9, None], "bigint")
    assert sorted(points.lookup_vectors(stored_points, ids).collect()) == [
        (1, [1.0]),
        (1, [2.0]),
    ]


def test_profiles_count_weights_per_user_once(spark, odd_shop, plans):
    assert_matches_sql(
        vectors.user_embeddings(spark, odd_shop), vectors.USER_EMBEDDINGS_SQL, odd_shop
    )
    assert count_shuffles(plans, r"owner#.*\bcount") == 1


def test_profiles_do_not_checkpoint_weight_table(spark, odd_shop, checkpointed):
    assert_matches_sql(
        refresh.users_refresh(spark, odd_shop), refresh.USERS_REFRESH_SQL, odd_shop
    )
    assert not any("weight" in schema for schema in checkpointed)


def test_recommend_from_facts_checkpoints_weights_once(spark, odd_shop, checkpointed):
    ranked = recommendations.recommend_from_facts(spark, odd_shop)
    assert_matches_sql(ranked, recommendations.RECOMMEND_FROM_FACTS_SQL, odd_shop)
    assert sum("weight" in schema for schema in checkpointed) == 1
