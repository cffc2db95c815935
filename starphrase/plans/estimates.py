"""Approximate queries that use fixed-size sketches instead of exact count tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starphrase.analyses import sketches
from starphrase.operators.phrases import extract_phrase_mentions
from starphrase.sources.tables import Tables, replace_table
from starphrase.workspace import new_folder


def approx_distinct_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct phrases per app and rating, per app and overall."""
    tables = Tables(spark, data_dir)
    return sketches.estimate_distinct_phrases(tables.reviews(), tables.stop_words())


def approx_frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter phrases for each rating, with memory usage independent of vocabulary size."""
    tables = Tables(spark, data_dir)
    return sketches.find_heavy_hitters(tables.reviews(), tables.stop_words())


def approx_phrase_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one count-min sketch per rating, then estimate issue term phrase counts from the stored sketches."""
    tables = Tables(spark, data_dir)
    stop_words = tables.stop_words()
    rating_sketches = sketches.build_count_min_sketches(
        tables.reviews(), stop_words
    ).repartition("rating")
    stored_sketches = replace_table(
        rating_sketches,
        new_folder(spark, "approx_phrase_lookup"),
        partition_by=["rating"],
    )
    lookup_phrases = extract_phrase_mentions(
        tables.read("issue_terms").withColumnRenamed("term", "content"), stop_words, []
    )
    return sketches.estimate_phrase_counts(stored_sketches, lookup_phrases)


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate review length quantiles per app and rating."""
    return sketches.compute_length_quantiles(Tables(spark, data_dir).reviews())


def approx_app_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the pairwise overlap of apps' complaint phrase sets from per-app sketches."""
    tables = Tables(spark, data_dir)
    return sketches.estimate_complaint_overlap(tables.reviews(), tables.stop_words())
