"""Compare queries with their equivalent SQL on a mix of typical and edge-case rows."""

import pytest

from starphrase.plans.catalog import QUERIES, equivalent_sql
from starphrase.settings import scoped_settings
from tests.comparison import assert_matches_sql

QUERIES_WITH_SQL = [name for name in QUERIES if equivalent_sql(name)]
# Queries whose plan depends on a size check.
SIZE_DEPENDENT_QUERIES = [
    "app_distinctive_phrases",
    "fill_missing_ratings",
    "issue_theme_breakdown",
    "maximal_phrases",
    "negated_phrases",
    "phrase_cooccurrence",
    "upsert_reviews",
]
# Queries that collect aggregates or models to the driver, or read back their own output.
EMPTY_INPUT_SENSITIVE_QUERIES = [
    "app_distinctive_phrases",
    "app_review_digest",
    "app_segments",
    "backfill_monthly_counts",
    "complaint_clusters",
    "complaint_topics",
    "feature_opinions",
    "maximal_phrases",
    "phrase_cardinality",
    "phrase_rating_effects",
    "polarity_classifier",
    "rating_text_mismatch",
    "related_words",
    "release_complaint_waves",
    "search_reviews",
    "stream_ingest_exports",
    "stream_issue_routing",
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_equivalent_sql(spark, odd_dir, name):
    assert_matches_sql(QUERIES[name](spark, odd_dir), name, odd_dir)


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_query_matches_sql_with_broadcast_disabled(
    spark, odd_dir, nothing_is_small, name
):
    assert_matches_sql(QUERIES[name](spark, odd_dir), name, odd_dir)


@pytest.mark.parametrize(
    "name", ["score_audit", "review_funnel", "top_ngrams_by_rating"]
)
def test_query_matches_sql_with_ansi_mode_disabled(spark, odd_dir, name):
    with scoped_settings(spark, {"spark.sql.ansi.enabled": False}):
        assert_matches_sql(QUERIES[name](spark, odd_dir), name, odd_dir)


@pytest.mark.parametrize("name", EMPTY_INPUT_SENSITIVE_QUERIES)
def test_query_accepts_empty_tables(spark, empty_dir, name):
    result_df = QUERIES[name](spark, empty_dir)
    if name in QUERIES_WITH_SQL:
        assert_matches_sql(result_df, name, empty_dir)
    else:
        assert result_df.collect() == []


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in QUERIES.values())
