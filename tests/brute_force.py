"""Brute-force reference implementations for verifying the distributed vector operations."""

import hashlib
import math
from collections import defaultdict
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import regex
from pyspark.sql import DataFrame, Row

Vectors = Mapping[int, np.ndarray]


def get_valid_vectors(points: pa.Table, dim: int = 384) -> dict[int, np.ndarray]:
    """Return the valid vectors by id from a table whose first two columns are an id and a vector."""
    return {
        point_id: np.array(vector)
        for point_id, vector in zip(points[0].to_pylist(), points[1].to_pylist())
        if vector
        and len(vector) == dim
        and all(x is not None and math.isfinite(x) for x in vector)
    }


def directions(points: pa.Table, dim: int = 384) -> dict[int, np.ndarray]:
    """Return the valid, non-zero vectors, normalised to unit length."""
    return {
        point_id: unit(vector)
        for point_id, vector in get_valid_vectors(points, dim).items()
        if vector.any()
    }


def read_unit_vectors(folder: str, table_name: str) -> dict[int, np.ndarray]:
    """Read the valid, non-zero vectors from a Parquet table, normalised to unit length."""
    return directions(pq.read_table(f"{folder}/{table_name}.parquet"))


def unit(vector: np.ndarray) -> np.ndarray:
    return vector / (np.linalg.norm(vector) or 1)


def ranking(query: np.ndarray, items: Vectors) -> list[int]:
    """Rank all item ids by descending cosine similarity rounded to 10 decimals, breaking ties by id."""
    return sorted(
        items, key=lambda item_id: (-round(float(query @ items[item_id]), 10), item_id)
    )


def hash_text_features(text: str, dim: int = 384) -> list[float]:
    """Encode a text using signed feature hashing."""
    vector = [0.0] * dim
    for token in regex.findall(r"[\p{L}\p{N}]+", text.lower()):
        quotient, bucket = divmod(
            int(hashlib.md5(token.encode()).hexdigest()[:8], 16), dim
        )
        vector[bucket] += -1 if quotient % 2 else 1
    return vector


def group_ranked_rows(ranked_df: DataFrame) -> dict[int, list[Row]]:
    """Group rows by the first column in rank order, asserting that each group's ranks are consecutive from 1."""
    rows_by_key = defaultdict(list)
    for row in sorted(ranked_df.collect(), key=lambda row: row.rank):
        rows_by_key[row[0]].append(row)
        assert row.rank == len(rows_by_key[row[0]])
    return dict(rows_by_key)
