"""Queries that initialize a store from the stored reviews and then update it incrementally from the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starphrase.analyses.counts import find_changed_counts
from starphrase.sources.tables import Tables
from starphrase.stores.monthly_counts import MonthlyCountStore
from starphrase.stores.phrase_counts import PhraseCountStore
from starphrase.stores.reviews import ReviewStore
from starphrase.workspace import new_folder


def upsert_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and edited reviews into the store and return the latest version of each review."""
    tables = Tables(spark, data_dir)
    store = ReviewStore(spark, new_folder(spark, "upsert_reviews"))
    store.load(tables.read("reviews"))
    store.merge(tables.read("review_feed"))
    return store.read()


def refresh_phrase_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update stored phrase counts from new and edited reviews; return the counts that changed."""
    tables = Tables(spark, data_dir)
    store = PhraseCountStore(
        spark, new_folder(spark, "refresh_phrase_counts"), tables.stop_words()
    )
    store.load(tables.read("reviews"))
    previous_counts = store.read()
    store.merge(tables.read("review_feed"))
    return find_changed_counts(previous_counts, store.read())


def backfill_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill monthly counts with late reviews, rewriting only the affected months; return one row per month."""
    tables = Tables(spark, data_dir)
    store = MonthlyCountStore(
        spark, new_folder(spark, "backfill_monthly_counts"), tables.stop_words()
    )
    store.load(tables.reviews())
    store.merge(tables.read("review_feed"))
    return store.summary()
