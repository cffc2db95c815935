"""Queries on phrases and words across all apps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starphrase.analyses import counts, phrase_stats, vocabulary, wording
from starphrase.sources.tables import Tables, replace_table
from starphrase.workspace import new_folder


def tokenize_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each review's cleaned text, tokens and bigrams for reuse by downstream jobs."""
    tables = Tables(spark, data_dir)
    tokenized = counts.tokenized_reviews(tables.reviews(), tables.stop_words())
    return replace_table(tokenized, new_folder(spark, "tokenize_reviews"))


def phrase_counts_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full table of bigram counts per star rating."""
    tables = Tables(spark, data_dir)
    bigram_counts = counts.count_bigrams_by_rating(
        tables.reviews(), tables.stop_words()
    )
    return replace_table(bigram_counts, new_folder(spark, "phrase_counts_by_rating"))


def phrase_counts_by_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full table of bigram counts per app and star rating."""
    tables = Tables(spark, data_dir)
    bigram_counts = counts.count_bigrams_by_app(
        tables.reviews(), tables.app_stop_words()
    )
    return replace_table(bigram_counts, new_folder(spark, "phrase_counts_by_app"))


def phrase_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count table's cardinality per rating and overall, and the share covered by the top 1000."""
    tables = Tables(spark, data_dir)
    return counts.summarize_cardinality(
        counts.count_bigrams_by_rating(tables.reviews(), tables.stop_words())
    )


def top_ngrams_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most frequent n-grams of one to four words for each star rating."""
    tables = Tables(spark, data_dir)
    return counts.get_top_ngrams(tables.reviews(), tables.stop_words())


def phrase_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank phrases by distinct review count, with author, app and helpful vote counts."""
    tables = Tables(spark, data_dir)
    return phrase_stats.reach(tables.reviews(), tables.stop_words())


def phrase_rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of each common phrase's occurrences across the five star ratings."""
    tables = Tables(spark, data_dir)
    return phrase_stats.compute_rating_distribution(
        tables.reviews(), tables.stop_words()
    )


def phrase_polarity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score phrases by how well they distinguish one-star from five-star reviews."""
    tables = Tables(spark, data_dir)
    return phrase_stats.compute_polarity_scores(tables.reviews(), tables.stop_words())


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find collocations using pointwise mutual information."""
    tables = Tables(spark, data_dir)
    return phrase_stats.find_collocations(tables.reviews(), tables.stop_words())


def negated_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count phrases whose negation is lost in stop word removal, e.g. "not a good tool" becoming "good tool"."""
    tables = Tables(spark, data_dir)
    return wording.count_negated_bigrams(tables.reviews(), tables.stop_words())


def bridged_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each phrase occurs contiguously and how often it spans removed words or sentence boundaries."""
    tables = Tables(spark, data_dir)
    return wording.count_gapped_bigrams(tables.reviews(), tables.stop_words())


def stop_word_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much text each stop word removes, including entries that never match."""
    tables = Tables(spark, data_dir)
    return vocabulary.compute_stop_word_impact(
        tables.reviews(), tables.read("stop_words")
    )


def stop_word_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest stop words: common words that do not predict the rating, and apps' own names."""
    tables = Tables(spark, data_dir)
    return vocabulary.suggest_stop_words(tables.reviews(), tables.stop_words())


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map misspelled words to their common spelling, to show which counts are fragmented by typos."""
    tables = Tables(spark, data_dir)
    return vocabulary.find_misspellings(tables.reviews(), tables.stop_words())
