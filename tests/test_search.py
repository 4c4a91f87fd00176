"""Tests for exact search: task-level ranking, the three execution plans, and reranking."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nextread.kernels.ranking import SearchBlock, search_blocks
from nextread.operators import search, vector_set
from nextread.operators.recommend import validate_k, recommend_for_user
from nextread.operators.search import nearest
from nextread.operators.vector_set import VectorSet
from nextread.queries.recommendations import recommend_diverse
from tests.brute_force import directions, read_unit_vectors, group_ranked_rows, ranking
from tests.shop import ID, VECTOR, make_edge_case_points, table

WIDTH = 6
RESTRICTIONS = [(), ("cell",), ("group",), ("excluded",), ("cell", "group", "excluded")]


def add_restriction_columns(queries, items, restrictions):
    """Return both tables with the given restriction columns added. The first query excludes nearly all items."""
    rng = np.random.default_rng(0)
    ids = np.asarray(items["id"])
    if "cell" in restrictions:
        items = items.append_column(
            "cell", pa.array(rng.choice([0, 0, 0, 1, 2], len(items)))
        )
        queries = queries.append_column(
            "cells", pa.array([rng.permutation(4)[:2] for _ in range(len(queries))])
        )
    if "group" in restrictions:
        items = items.append_column(
            "group", pa.array(rng.integers(0, 1 + len(items) // 4, len(items)))
        )
    if "excluded" in restrictions:
        exclusions = [
            ids[2:],
            *(
                [-99, *rng.choice(ids, 1 + len(ids) // 3)]
                for _ in range(len(queries) - 1)
            ),
        ]
        queries = queries.append_column("excluded", pa.array(exclusions, pa.list_(ID)))
    return queries, items


def assert_exact(hits, queries, items, k):
    query_vectors = directions(queries, WIDTH)
    item_vectors = directions(items, WIDTH)
    items_by_id = {row["id"]: row for row in items.to_pylist()}
    hits_by_query = {row["id"]: row["hits"] for row in hits}
    assert (
        len(hits_by_query) == len(hits) and hits_by_query.keys() <= query_vectors.keys()
    )
    for query in (row for row in queries.to_pylist() if row["id"] in query_vectors):
        query_vector, excluded, best_by_group = (
            query_vectors[query["id"]],
            set(query.get("excluded", ())),
            {},
        )
        for item in ranking(query_vector, item_vectors):
            if item not in excluded and items_by_id[item].get("cell") in query.get(
                "cells", [None]
            ):
                best_by_group.setdefault(items_by_id[item].get("group", item), item)
        expected = [
            {
                "item": item,
                "cosine": pytest.approx(query_vector @ item_vectors[item], abs=1e-14),
            }
            for item in list(best_by_group.values())[:k]
        ]
        assert hits_by_query.get(query["id"], []) == expected


def search_block(queries, items, k):
    (batch,) = queries.combine_chunks().to_batches()
    return [
        row
        for hits in SearchBlock(items, WIDTH).search(batch, k)
        for row in hits.to_pylist()
    ]


small_vectors = st.lists(
    st.lists(st.integers(-1, 2), min_size=WIDTH, max_size=WIDTH),
    min_size=1,
    max_size=60,
)


@settings(deadline=None, database=None)
@given(small_vectors, small_vectors, st.integers(1, 12), st.sampled_from(RESTRICTIONS))
def test_block_search_is_exact_with_many_ties(
    query_vectors, item_vectors, k, restrictions
):
    queries = table({"id": ID, "vector": VECTOR}, enumerate(query_vectors))
    items = table(
        {"id": ID, "vector": VECTOR},
        ((-i, vector) for i, vector in enumerate(item_vectors)),
    )
    queries, items = add_restriction_columns(queries, items, restrictions)
    assert_exact(search_block(queries, items, k), queries, items, k)


@pytest.mark.parametrize("restrictions", RESTRICTIONS)
@pytest.mark.parametrize(("query_count", "item_count"), [(25, 5_000), (600, 150)])
def test_block_search_is_exact_across_tiles(restrictions, query_count, item_count):
    queries = make_edge_case_points(range(query_count), WIDTH)
    items = make_edge_case_points(range(item_count, 0, -1), WIDTH)
    queries, items = add_restriction_columns(queries, items, restrictions)
    assert_exact(search_block(queries, items, 20), queries, items, 20)


def test_block_search_resolves_score_differences_below_float32_precision():
    near_duplicates = 1 + np.random.default_rng(0).normal(size=(300, WIDTH)) * 1e-4
    items = table({"id": ID, "vector": VECTOR}, enumerate(near_duplicates.tolist()))
    assert_exact(search_block(items[:20], items, 5), items[:20], items, 5)


def test_block_search_handles_extreme_float32_magnitudes():
    base = np.random.default_rng(0).uniform(-1, 1, size=(90, WIDTH))
    items = table(
        {"id": ID, "vector": VECTOR},
        enumerate((base * np.tile([1e-42, 1, 3e38], 30)[:, None]).tolist()),
    )
    assert_exact(search_block(items, items, 5), items, items, 5)


@pytest.mark.parametrize("restrictions", RESTRICTIONS)
@pytest.mark.parametrize(
    "block_rows", [1_000, 50, 20], ids=["few items", "few queries", "blocks"]
)
def test_all_search_plans_return_exact_hits(spark, restrictions, block_rows):
    queries, items = add_restriction_columns(
        make_edge_case_points(range(40), WIDTH),
        make_edge_case_points(range(200, 80, -1), WIDTH),
        restrictions,
    )
    queries_df = spark.createDataFrame(queries)
    exclusions_df = (
        queries_df.selectExpr("id", "explode(excluded) AS item")
        if "excluded" in restrictions
        else None
    )
    item_set = VectorSet(spark.createDataFrame(items), WIDTH, block_rows)
    assert_exact(
        nearest(queries_df, item_set, 7, exclusions_df).toArrow().to_pylist(),
        queries,
        items,
        7,
    )
    assert (item_set.shared is not None) == (block_rows >= len(items))


@pytest.mark.parametrize("restrictions", RESTRICTIONS)
@pytest.mark.parametrize("spread", [0, 1e-4, 10])
def test_top_k_is_exact_when_merged_across_blocks(restrictions, spread):
    vectors = 1 + np.random.default_rng(0).normal(size=(400, WIDTH)) * spread
    points = table(
        {"id": ID, "vector": VECTOR}, zip(range(400, 0, -1), vectors.tolist())
    )
    queries, items = add_restriction_columns(points[:20], points, restrictions)
    blocks = (
        SearchBlock(items[start : start + 70], WIDTH) for start in range(0, 400, 70)
    )
    hit_batches = search_blocks(queries.to_batches(), blocks, WIDTH, 5)
    assert_exact(
        [row for batch in hit_batches for row in batch.to_pylist()], queries, items, 5
    )


def test_cell_search_is_exact_above_streaming_limit(spark, monkeypatch):
    monkeypatch.setattr(vector_set, "MAX_STREAMED_BLOCKS", 2)
    queries, items = add_restriction_columns(
        make_edge_case_points(range(40), WIDTH),
        make_edge_case_points(range(200, 80, -1), WIDTH),
        RESTRICTIONS[-1],
    )
    queries_df = spark.createDataFrame(queries)
    exclusions_df = queries_df.selectExpr("id", "explode(excluded) AS item")
    hits_df = nearest(
        queries_df, VectorSet(spark.createDataFrame(items), WIDTH, 20), 7, exclusions_df
    )
    assert_exact(hits_df.toArrow().to_pylist(), queries, items, 7)


@pytest.mark.parametrize("restrictions", [RESTRICTIONS[0], RESTRICTIONS[-1]])
@pytest.mark.parametrize("broadcast_keys", [0, 100], ids=["many ids", "few ids"])
def test_query_subset_search_avoids_shuffle_join_of_vectors(
    spark, monkeypatch, plans, restrictions, broadcast_keys
):
    monkeypatch.setattr(search, "BROADCAST_KEYS", broadcast_keys)
    queries, items = add_restriction_columns(
        make_edge_case_points(range(40), WIDTH),
        make_edge_case_points(range(200, 80, -1), WIDTH),
        restrictions,
    )
    queries_df = spark.createDataFrame(queries)
    query_subset = queries.take([i for i in range(40) if i % 4 != 1])
    exclusions_df = (
        queries_df.selectExpr("id", "explode(excluded) AS item")
        if restrictions
        else None
    )
    ids_df = spark.createDataFrame(query_subset).drop("vector", "excluded")
    duplicate_and_unknown_ids_df = ids_df.union(
        ids_df.withColumn("id", ids_df.id + 500)
    ).union(ids_df.replace(0, None, "id"))
    item_set = VectorSet(spark.createDataFrame(items), WIDTH, 20)
    hits_df = nearest(
        queries_df.select("id", "vector"),
        item_set,
        7,
        exclusions_df,
        duplicate_and_unknown_ids_df,
    )
    assert_exact(hits_df.toArrow().to_pylist(), query_subset, items, 7)
    assert not re.search(r"\) Exchange\nInput \[\d+\]: .*vector#", plans[-1])


def test_hits_are_not_shuffled_for_many_queries_with_large_k(spark, plans):
    queries = make_edge_case_points(range(300), WIDTH)
    items = make_edge_case_points(range(500), WIDTH, seed=1)
    hits_df = nearest(
        spark.createDataFrame(queries),
        VectorSet(spark.createDataFrame(items), WIDTH, 400),
        100,
    )
    assert_exact(hits_df.toArrow().to_pylist(), queries, items, 100)
    assert not re.search(r"\) Exchange\nInput \[\d+\]: .*hits", "".join(plans))


def test_validate_k_applies_default_and_enforces_bounds():
    assert [validate_k(k) for k in (None, 1, 100)] == [20, 1, 100]
    for k in (0, -1, 101):
        with pytest.raises(ValueError, match="between 1 and 100"):
            validate_k(k)


@pytest.mark.parametrize(
    "user_id", [None, 999, 13, 16], ids=["null", "unknown", "no vector", "zero vector"]
)
def test_user_without_valid_vector_gets_no_recommendations(spark, user_id):
    points_df = spark.createDataFrame(make_edge_case_points(range(20), WIDTH))
    assert (
        recommend_for_user(points_df, VectorSet(points_df, WIDTH), user_id).collect()
        == []
    )


def test_diverse_recommendations_follow_maximal_marginal_relevance(spark, any_shop):
    users = read_unit_vectors(any_shop, "user_collection")
    books = read_unit_vectors(any_shop, "book_collection")
    rankings = group_ranked_rows(recommend_diverse(spark, any_shop))
    assert rankings.keys() == users.keys()
    for user, profile in users.items():
        candidates = ranking(profile, books)[:100]
        selected, remaining = candidates[:1], set(candidates[1:])
        while remaining and len(selected) < 20:
            mmr_scores = {
                book: round(
                    0.7 * profile @ books[book]
                    - 0.3 * max(books[book] @ books[other] for other in selected),
                    10,
                )
                for book in remaining
            }
            selected.append(max(sorted(remaining), key=mmr_scores.get))
            remaining.remove(selected[-1])
        assert [row.book_id for row in rankings[user]] == selected
        assert [row.score for row in rankings[user]] == pytest.approx(
            [profile @ books[book] for book in selected], abs=5e-5
        )
