"""Tests that upper-bound pruning skips most scoring without changing search results."""

import numpy as np
import pyarrow as pa
import pytest

from nextread.kernels.matrices import to_vector_array, normalize_rows
from nextread.kernels.ranking import SearchBlock, search_blocks

QUERIES = 1_100
BLOCKS = 4
BLOCK_ROWS = 2_000
WIDTH = 48
K = 5


def make_low_rank_vectors(count, rank=8, noise=0.05):
    rng = np.random.default_rng(0)
    basis = np.linalg.qr(rng.normal(size=(WIDTH, WIDTH)))[0][:rank]
    return rng.normal(size=(count, rank)) @ basis + noise * rng.normal(
        size=(count, WIDTH)
    )


def assert_exact(queries, items):
    """Assert that the search matches brute force. Later blocks have lower IDs, so they must win every tie."""
    queries = queries.astype(np.float32)
    items = items.astype(np.float32)
    points = pa.table({"id": np.arange(len(items)), "vector": to_vector_array(items)})
    blocks = [
        SearchBlock(batch, WIDTH) for batch in reversed(points.to_batches(BLOCK_ROWS))
    ]
    query_batch = pa.record_batch(
        {"id": np.arange(len(queries)), "vector": to_vector_array(queries)}
    )
    (result,) = search_blocks([query_batch], blocks, WIDTH, K)
    expected = np.argsort(
        -(normalize_rows(queries) @ normalize_rows(items).T).round(10), kind="stable"
    )[:, :K]
    np.testing.assert_array_equal(
        result["hits"].flatten().field("item"), expected.ravel()
    )


def test_pruning_skips_most_scoring_in_later_blocks(monkeypatch):
    score_counts = []
    original_tiles = SearchBlock._tiles

    def tiles_spy(*args):
        for rows, members, scores in original_tiles(*args):
            score_counts.append(scores.size)
            yield rows, members, scores

    monkeypatch.setattr(SearchBlock, "_tiles", tiles_spy)
    assert_exact(
        *np.split(make_low_rank_vectors(QUERIES + BLOCKS * BLOCK_ROWS), [QUERIES])
    )
    assert sum(score_counts) < 1.1 * QUERIES * BLOCK_ROWS


@pytest.mark.parametrize("noise", [0, 0.05, 1])
@pytest.mark.parametrize("copies", [8, 80, 800])
def test_ties_between_duplicate_items_are_broken_by_id(noise, copies):
    items = make_low_rank_vectors(BLOCKS * BLOCK_ROWS, noise=noise)
    items[:: len(items) // copies] = items[0]
    assert_exact(items[:QUERIES], items)


def test_finds_neighbors_outside_principal_subspace():
    items = make_low_rank_vectors(BLOCKS * BLOCK_ROWS, noise=0)
    items[::100] = np.random.default_rng(1).normal(size=items[::100].shape)
    assert_exact(np.random.default_rng(2).normal(size=(QUERIES, WIDTH)), items)


def test_bounds_hold_for_negative_cosines_and_extreme_magnitudes():
    vectors = make_low_rank_vectors(QUERIES + BLOCKS * BLOCK_ROWS) + 0.6
    vectors *= np.resize([1e-40, 1, 1e37], (len(vectors), 1))
    assert_exact(-vectors[:QUERIES], vectors[QUERIES:])
