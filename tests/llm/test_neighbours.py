"""Test the partitioned nearest-neighbour index against a brute-force search."""

import math

import numpy as np
import pytest

from nextread.llm import queries
from nextread.llm.neighbours import IndexSettings, build_index, measure_recall, search
from nextread.llm.partitioning import balanced_partition
from tests.brute_force import group_ranked_rows
from tests.llm.corpus import read_values_by_id, with_conflicting_columns

VECTORS = "vec_id long, embedding array<float>"


def exact_neighbours(vectors, query_id, k=10):
    return sorted(
        (math.dist(vectors[query_id], vector), vec_id)
        for vec_id, vector in vectors.items()
        if vec_id != query_id
    )[:k]


def test_sample_embeddings_meet_recall_target(spark, data_dir):
    corpus_dir = data_dir / "sf0.1"
    vectors = read_values_by_id(corpus_dir, "embeddings")
    rows_by_query = group_ranked_rows(queries.nearest_neighbours(spark, corpus_dir))
    recall_hits = []
    assert rows_by_query.keys() == {vec_id for vec_id in vectors if vec_id % 100 == 0}
    for query_id, rows in rows_by_query.items():
        retrieved = sorted(
            (math.dist(vectors[query_id], vectors[row.vec_id]), row.vec_id)
            for row in rows
        )
        assert [row.score for row in rows] == pytest.approx(
            [distance for distance, _ in retrieved], rel=1e-12
        )
        assert len(set(retrieved)) == 10
        recall_hits += [
            neighbour in retrieved for neighbour in exact_neighbours(vectors, query_id)
        ]
    assert np.mean(recall_hits) >= 0.9


def test_index_trained_on_sample_probes_few_partitions_for_clustered_vectors(spark):
    rng = np.random.default_rng(0)
    matrix = np.repeat(rng.normal(size=(40, 16)), 100, axis=0) + rng.normal(
        0, 0.2, (4000, 16)
    )
    vectors_df = spark.createDataFrame(list(enumerate(matrix.tolist())), VECTORS)
    index = build_index(vectors_df, IndexSettings(sample_rows=1024))
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    assert index.rows.count() == 4000
    assert measure_recall(index, queries_df) >= 0.9
    probed_partitions = index.router.route(
        queries_df.toArrow()["embedding"], 0.95, np.full(32, 125), 11
    )
    assert len(probed_partitions.values) / len(probed_partitions) < 32 / 4


@pytest.mark.parametrize("block_cells", [1 << 22, 60])
def test_full_coverage_is_exact_with_duplicate_and_malformed_rows(spark, block_cells):
    points = np.random.default_rng(0).integers(1, 6, (200, 3)).astype(float).tolist()
    vectors = dict(enumerate([*points, *[[2.0, 2.0, 2.0]] * 100, [2.0**120, 0.0, 0.0]]))
    malformed = [
        None,
        [],
        [0.0] * 3,
        [1.0, None, 1.0],
        [1.0, math.nan, 1.0],
        [1.0, -math.inf, 1.0],
        [1.0],
    ]
    rows = [
        *vectors.items(),
        (0, vectors[0]),
        (10, [9.0] * 3),
        (None, [1.0] * 3),
        *zip(range(400, 470, 10), malformed),
    ]
    df = with_conflicting_columns(spark.createDataFrame(rows, VECTORS))
    rows_by_query = group_ranked_rows(
        search(
            build_index(df),
            df.filter("vec_id % 10 = 0"),
            coverage=1,
            block_cells=block_cells,
        )
    )
    assert rows_by_query.keys() == set(range(0, 301, 10))
    for query_id, retrieved in rows_by_query.items():
        assert [row.vec_id for row in retrieved] == [
            vec_id for _, vec_id in exact_neighbours(vectors, query_id)
        ]


def test_handles_fewer_than_k_vectors_and_empty_input(spark):
    vectors_df = spark.createDataFrame([(1, [3.0, 4.0]), (2, [6.0, 8.0])], VECTORS)
    index = build_index(vectors_df)
    assert sorted(search(index, vectors_df).collect()) == [(1, 1, 2, 5), (2, 1, 1, 5)]
    assert (
        search(index, vectors_df.limit(0)).collect()
        == search(build_index(vectors_df.limit(0)), vectors_df).collect()
        == []
    )


def test_partitions_are_balanced_with_low_edge_cut():
    points = np.random.default_rng(0).random((600, 2))
    knn_graph = np.linalg.norm(points[:, None] - points, axis=2).argsort(axis=1)[:, :8]
    partition_ids = balanced_partition(knn_graph, 6, np.random.default_rng(0))
    assert np.bincount(partition_ids).tolist() == [100] * 6
    assert np.mean(partition_ids[knn_graph] != partition_ids[:, None]) < 0.15
