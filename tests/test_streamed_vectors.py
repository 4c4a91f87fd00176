"""Built-in queries return the same rows when vectors span multiple blocks, without shuffling a copy per task."""

import pytest

from nextread.queries import models, recommendations, refresh, reports, vectors
from tests.small_blocks import assert_correct_in_small_blocks

QUERIES = [
    models.approximate_recall_curve,
    models.approximate_similar_books,
    models.approximate_top_k,
    reports.catalog_exposure,
    reports.compare_ranking_methods,
    recommendations.explain_recommendations,
    reports.holdout_evaluation,
    models.predict_book_categories,
    reports.profile_drift,
    recommendations.recommend_distinct_titles,
    recommendations.recommend_diverse,
    recommendations.recommend_from_facts,
    recommendations.recommend_from_last_session,
    models.recommend_from_reduced_vectors,
    models.recommend_from_stored_index,
    recommendations.recommend_in_favorite_category,
    recommendations.recommend_unbought,
    reports.recommendation_conversion,
    recommendations.recommendation_lists,
    recommendations.similar_books,
    recommendations.similarity_join,
    recommendations.recommend_with_fallback,
    recommendations.serve_recommendation_requests,
    vectors.refresh_affected_profiles,
    refresh.recommend_end_to_end,
    vectors.user_embeddings,
    refresh.users_refresh,
    vectors.infer_missing_book_vectors,
    recommendations.bought_together,
    refresh.full_refresh_restart,
    recommendations.cosine_score,
    refresh.keep_one_vector_space,
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_vectors_are_not_replicated_per_task(
    spark, odd_shop, monkeypatch, plans, query
):
    assert_correct_in_small_blocks(spark, query, odd_shop, monkeypatch, plans)


@pytest.mark.parametrize(
    "query",
    [reports.recommendation_conversion, recommendations.serve_recommendation_requests],
)
def test_requests_spanning_user_blocks_do_not_replicate_vectors(
    spark, odd_shop, monkeypatch, plans, query
):
    assert_correct_in_small_blocks(
        spark, query, odd_shop, monkeypatch, plans, block_rows=3
    )
