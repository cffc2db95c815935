"""Queries for complaint analysis and review retrieval."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starphrase.analyses import associations, issues, long_phrases, reading, sentences
from starphrase.sources.tables import Tables


def issue_theme_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each app's one-star reviews by technical and business issue theme."""
    tables = Tables(spark, data_dir)
    return issues.count_complaints_by_theme(
        tables.reviews(), tables.read("issue_terms")
    )


def theme_rating_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how much each issue theme lowers each app's mean rating."""
    tables = Tables(spark, data_dir)
    return issues.estimate_theme_rating_impact(
        tables.reviews(), tables.read("issue_terms")
    )


def feature_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent feature requests for each app."""
    tables = Tables(spark, data_dir)
    return issues.extract_feature_requests(tables.reviews(), tables.stop_words())


def expand_issue_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iteratively expand each theme's terms with strongly co-occurring words until convergence."""
    tables = Tables(spark, data_dir)
    return issues.expand_terms(
        tables.reviews(), tables.read("issue_terms"), tables.stop_words()
    )


def phrase_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of complaint phrases that co-occur in one-star reviews."""
    tables = Tables(spark, data_dir)
    return associations.find_cooccurring_phrases(tables.reviews(), tables.stop_words())


def complaint_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster complaint phrases that frequently co-occur in reviews."""
    tables = Tables(spark, data_dir)
    return associations.cluster_phrases(tables.reviews(), tables.stop_words())


def frequent_word_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent word sets in one-star reviews, with each set's confidence as a one-star predictor."""
    tables = Tables(spark, data_dir)
    return associations.find_frequent_word_sets(tables.reviews(), tables.stop_words())


def keyword_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank complaint and praise keywords by TextRank centrality in the phrase graph."""
    tables = Tables(spark, data_dir)
    return associations.extract_textrank_keywords(tables.reviews(), tables.stop_words())


def maximal_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the maximal frequent phrases in one-star and five-star reviews."""
    tables = Tables(spark, data_dir)
    return long_phrases.find_maximal_frequent_phrases(
        tables.reviews(), tables.stop_words()
    )


def phrase_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most helpful distinct reviews for each top complaint and praise phrase."""
    tables = Tables(spark, data_dir)
    return reading.get_helpful_examples(tables.reviews(), tables.stop_words())


def search_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty most relevant reviews for each issue theme."""
    tables = Tables(spark, data_dir)
    return reading.search_by_theme(
        tables.reviews(), tables.read("issue_terms"), tables.stop_words()
    )


def sample_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible stratified sample of twenty reviews per app and star rating."""
    return reading.stratified_sample(Tables(spark, data_dir).read("reviews"))


def app_review_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each app's complaints and praise with five sentences each, selected for coverage."""
    tables = Tables(spark, data_dir)
    return sentences.digest(tables.reviews(), tables.stop_words())


def mixed_review_pros_cons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each app's top pros and cons from the sentences of its two- to four-star reviews."""
    tables = Tables(spark, data_dir)
    return sentences.extract_pros_and_cons(tables.reviews(), tables.stop_words())


def feature_opinions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sentiment per app and feature: positive and negative mentions, and the opinion words used."""
    tables = Tables(spark, data_dir)
    return sentences.feature_opinions(tables.reviews(), tables.stop_words())
