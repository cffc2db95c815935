"""Data quality and profiling queries for the stored reviews and the watchlist."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starphrase.analyses import audits, highlights
from starphrase.sources.tables import Tables, replace_table
from starphrase.workspace import new_folder


def audit_scores(reviews: DataFrame, quarantine_path: str) -> DataFrame:
    """Write reviews without a valid rating to ``quarantine_path`` and return the score-to-rating mapping."""
    replace_table(audits.find_invalid_scores(reviews), quarantine_path)
    return audits.count_score_values(reviews)


def score_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how raw scores map to ratings, and quarantine reviews without a valid rating."""
    return audit_scores(
        Tables(spark, data_dir).read("reviews"), new_folder(spark, "score_audit")
    )


def review_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reviews remaining after each cleaning stage, per app."""
    tables = Tables(spark, data_dir)
    return audits.compute_review_funnel(tables.reviews(), tables.stop_words())


def app_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the reviewed apps with their display names, review counts and catalogue entries."""
    tables = Tables(spark, data_dir)
    return audits.build_app_directory(tables.read("reviews"), tables.read("apps"))


def app_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each app's rating distribution, mean rating and share of one-star reviews."""
    return audits.summarize_ratings(Tables(spark, data_dir).read("reviews"))


def watchlist_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all apps matching each watchlist entry, to expose ambiguous and unmatched entries."""
    tables = Tables(spark, data_dir)
    return highlights.all_watchlist_matches(
        tables.read("reviews"), tables.read("watchlist")
    )
