"""Queries that compare apps and track their trends over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starphrase.analyses import apps, counts, ratings, trends
from starphrase.operators.stop_words import english_stop_words
from starphrase.sources.tables import Tables


def app_distinctive_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find complaint and praise phrases that are specific to each app rather than common to all apps."""
    tables = Tables(spark, data_dir)
    return apps.find_distinctive_phrases(tables.reviews(), tables.stop_words())


def cross_app_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find top complaint and praise phrases shared by many apps, and whether one app dominates each."""
    tables = Tables(spark, data_dir)
    return apps.find_shared_phrases(tables.reviews(), tables.app_stop_words())


def category_top_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top complaint and praise phrases for each catalogue category."""
    tables = Tables(spark, data_dir)
    return apps.rank_phrases_by_category(
        tables.reviews(), tables.read("apps"), tables.stop_words()
    )


def similar_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each app, find the five apps with the most similar complaints."""
    tables = Tables(spark, data_dir)
    return apps.find_similar_apps(tables.reviews(), tables.stop_words())


def phrase_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each app's top ten phrases cover its reviews and their phrases."""
    tables = Tables(spark, data_dir)
    return apps.compute_coverage(tables.reviews(), tables.app_stop_words())


def monthly_phrase_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top complaint and praise phrases per month, with month-over-month changes."""
    tables = Tables(spark, data_dir)
    return trends.get_monthly_top_phrases(tables.reviews(), tables.stop_words())


def emerging_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect weekly complaint spikes per app, using the previous four weeks as the baseline."""
    tables = Tables(spark, data_dir)
    return trends.detect_weekly_spikes(tables.reviews(), tables.stop_words())


def release_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each app version with the previous one: mean rating and the complaint that increased most."""
    tables = Tables(spark, data_dir)
    return trends.compare_releases(tables.reviews(), tables.stop_words())


def rating_edit_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find phrases added by review edits that raise or lower the rating."""
    tables = Tables(spark, data_dir)
    return trends.find_phrases_added_in_edits(
        tables.read("reviews"), tables.read("review_feed"), tables.stop_words()
    )


def report_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored reviews' report with the feed's to find phrases that were added, removed or moved."""
    tables = Tables(spark, data_dir)
    stop_words = tables.stop_words()
    deliveries = (
        tables.read("review_feed").select("delivery_id", "content", "score").distinct()
    )
    return counts.compare_reports(
        counts.count_bigrams_by_rating(tables.reviews(), stop_words),
        counts.count_bigrams_by_rating(deliveries, stop_words),
    )


def rating_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the week of the strongest change point in each app's mean rating."""
    return ratings.detect_change_points(Tables(spark, data_dir).read("reviews"))


def author_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the effect of high-volume authors on each app's mean rating."""
    return ratings.compute_author_mean_ratings(Tables(spark, data_dir).read("reviews"))


def release_complaint_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each complaint spike with its duration and the app's latest release as of the spike."""
    tables = Tables(spark, data_dir)
    return trends.track_complaint_spikes(
        tables.reviews(), tables.read("app_releases"), tables.stop_words()
    )


def rival_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find competitors mentioned in each app's reviews, and whether reviewers describe switching to or from them."""
    tables = Tables(spark, data_dir)
    return apps.find_competitor_mentions(
        tables.reviews(),
        tables.read("apps"),
        english_stop_words(tables.read("stop_words")),
    )
