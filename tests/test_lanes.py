"""Serialized batches and task-local processing preserve rows exactly and stay close to the source data size."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from nextread.kernels.matrices import to_vector_array
from nextread.kernels.packs import deserialize_batches, serialize_rows
from nextread.operators import recommend
from nextread.operators.vector_set import VectorSet

COUNT, WIDTH = 2_000, 384


@pytest.fixture
def quantized(spark):
    """Return quantized vectors whose elements take one byte each in Parquet."""
    rng = np.random.default_rng(0)
    matrix = rng.choice(rng.normal(size=256).astype(np.float32), (COUNT, WIDTH))
    return VectorSet(
        spark.createDataFrame(
            pa.table({"id": range(COUNT), "vector": to_vector_array(matrix)})
        ),
        WIDTH,
        1_000,
    )


@pytest.fixture
def shuffled_bytes(spark):
    """Return a function that reports the total size of the shuffle files written since the test started."""
    local_dirs = [
        Path(str(path))
        for path in spark._jsc.sc().env().blockManager().diskBlockManager().localDirs()
    ]

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in local_dir.glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    return lambda: sum(
        file.stat().st_size for file in list_shuffle_files() - existing_files
    )


def test_quantized_vectors_serialize_to_about_one_byte_per_element(quantized):
    assert quantized.packs.agg(F.sum(F.length("pack"))).first()[0] < 1.1 * COUNT * WIDTH


@pytest.mark.parametrize("levels", [1, 252, 253, 65_532, 65_533])
@pytest.mark.parametrize("zeros", [0, 70_000])
def test_serialization_round_trip_is_lossless(levels, zeros):
    vectors = [
        [9.0],
        [0.0] * zeros,
        None,
        [],
        [None, 0.0, -0.0, np.nan, np.inf],
        np.arange(1.0, levels + 1).tolist(),
    ]
    rows = pa.table(
        {"id": range(6), "vector": pa.array(vectors, pa.list_(pa.float32()))}
    )[1:]
    (deserialized,) = deserialize_batches(pa.array([None, serialize_rows(rows)]))
    assert deserialized.schema == rows.schema
    assert repr(deserialized.to_pylist()) == repr(rows.to_pylist())


@pytest.mark.parametrize("vector", [None, [], [None] * 8])
def test_serialization_handles_null_and_empty_vectors(vector):
    rows = pa.table({"vector": pa.array([vector], pa.list_(pa.float32()))})
    assert (
        pa.Table.from_batches(deserialize_batches(pa.array([serialize_rows(rows)])))
        == rows
    )


def test_quantized_queries_shuffle_about_one_byte_per_element(
    quantized, shuffled_bytes
):
    ranked_df = recommend.recommend(quantized.frame, quantized, 1)
    assert sorted(ranked_df.collect()) == [
        (user, 1, user, 1.0) for user in range(COUNT)
    ]
    assert 0 < shuffled_bytes() < 1.25 * COUNT * WIDTH


def test_similar_books_does_not_shuffle_vectors(quantized, shuffled_bytes):
    ranked_df = recommend.similar_books(quantized, 2)
    rows = sorted(ranked_df.collect())
    assert shuffled_bytes() < 0.1 * COUNT * WIDTH
    assert rows == sorted(
        recommend.similar_books(VectorSet(quantized.rows), 2).collect()
    )


def test_profiles_are_not_shuffled_between_aggregation_and_search(
    spark, quantized, shuffled_bytes
):
    weights_df = spark.range(2 * COUNT).selectExpr(
        "id div 2 AS user_id", f"id * 7 % {COUNT} AS book_id", "id + 1 weight"
    )
    hot_user_df = spark.range(COUNT).selectExpr("-1", "id", "1")
    ranked_df = recommend.recommend_within_collection(
        weights_df.union(hot_user_df), quantized, 3
    )
    rows = sorted(ranked_df.collect())
    assert shuffled_bytes() < 0.25 * COUNT * WIDTH
    expected_df = recommend.recommend_within_collection(
        weights_df.union(hot_user_df), VectorSet(quantized.rows), 3
    )
    assert rows == sorted(expected_df.collect())
