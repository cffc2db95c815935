"""Each step of the report jobs as a standalone query, for tracing unexpected results to their source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starphrase.analyses import counts, highlights
from starphrase.functions import names, text
from starphrase.functions.ratings import EXTREME_RATINGS, NEGATIVE
from starphrase.operators import distribution, phrases, reviews
from starphrase.plans.ingest import unpack_exports
from starphrase.sources import exports, reports, tables
from starphrase.sources.tables import Tables
from starphrase.workspace import materialize, new_folder


def read_review_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all CSV export records as raw text, before header validation and type casting."""
    return exports.read_review_csv(
        spark, unpack_exports(spark, data_dir, new_folder(spark, "steps"))
    )


def tag_source_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw records per app, deriving app names from the export file names."""
    raw_exports = exports.read_exports(
        spark, unpack_exports(spark, data_dir, new_folder(spark, "steps"))
    )
    tagged = exports.tag_source_file(raw_exports.records)
    return tagged.groupBy("app_name").agg(F.count("*").alias("n_records"))


def read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the three review columns used by the report jobs."""
    return tables.read_reviews(
        spark, Tables(spark, data_dir).path("reviews"), ["app_name", "content", "score"]
    )


def write_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the reviews to a new Parquet dataset, and return the copy."""
    return tables.replace_table(
        Tables(spark, data_dir).read("reviews"), new_folder(spark, "steps")
    )


def write_report_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full counts per rating as a sorted CSV report and read it back."""
    path = new_folder(spark, "steps")
    reports.write_report_csv(
        _counts_by_rating(spark, data_dir), path, counts.get_global_sort_order()
    )
    return reports.read_report_csv(spark, path, reports.GLOBAL_REPORT)


def read_report_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the per-app report to CSV and read it back."""
    path = new_folder(spark, "steps")
    reports.write_report_csv(
        top_n_per_group(spark, data_dir), path, [*counts.APP_GROUP_KEYS, "rank"]
    )
    return reports.read_report_csv(spark, path, reports.APP_REPORT)


def project_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each review's text and the rating parsed from its score."""
    return reviews.project_reviews(
        Tables(spark, data_dir).read("reviews"), keys=["unique_id", "app_name"]
    )


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop reviews with a missing text or app name. A missing rating is allowed."""
    return reviews.drop_incomplete(
        project_reviews(spark, data_dir), ["review_text", "app_name"]
    )


def drop_short_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep reviews whose cleaned text has at least two characters."""
    return reviews.drop_short_text(project_reviews(spark, data_dir), "review_text")


def replicate_to_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate the reviews to more than twice their row count, as in a load test, and count rows per app."""
    stored_reviews = Tables(spark, data_dir).read("reviews")
    n_rows = stored_reviews.count()
    replicated = distribution.replicate_to_target(stored_reviews, 2 * n_rows, n_rows)
    return replicated.groupBy("app_name").agg(
        F.count("*").alias("n_rows"), F.count("content").alias("n_texts")
    )


def add_row_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row ids to feed deliveries, including duplicates, and count rows and distinct ids per app."""
    feed_with_ids = distribution.add_row_id(Tables(spark, data_dir).read("review_feed"))
    n_ids = F.count_distinct("unique_id").alias("n_ids")
    return feed_with_ids.groupBy("app_name").agg(F.count("*").alias("n_rows"), n_ids)


def spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review ids and texts, repartitioned as needed to parallelize text processing across all cores."""
    return distribution.repartition_small_scan(
        Tables(spark, data_dir).read("reviews").select("unique_id", "content")
    )


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all stored reviews and those with text."""
    return reviews.row_count(Tables(spark, data_dir).read("reviews"))


def distinct_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct app names in the stored reviews."""
    return reviews.distinct_apps(Tables(spark, data_dir).read("reviews"))


def decode_app_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored app name with its decoded display name."""
    return distinct_apps(spark, data_dir).withColumn(
        "display_name", names.decode_app_name("app_name")
    )


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each review's text to lowercase letters and single spaces."""
    return spread(spark, data_dir).select(
        "unique_id", text.normalize_text("content").alias("clean_text")
    )


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's words, joined by ``|``."""
    return spread(spark, data_dir).select(
        "unique_id", F.array_join(text.tokenize("content"), "|").alias("words")
    )


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's tokens after stop word removal, joined by ``|``."""
    return _read_tokenized_reviews(spark, data_dir).select(
        "unique_id", F.array_join("tokens", "|").alias("tokens")
    )


def ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's bigrams and trigrams, joined by ``|``."""
    return _read_tokenized_reviews(spark, data_dir).select(
        "unique_id",
        F.array_join(text.ngrams("tokens", 2), "|").alias("bigrams"),
        F.array_join(text.ngrams("tokens", 3), "|").alias("trigrams"),
    )


def explode_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each review into one row per bigram."""
    return phrases.explode_phrases(
        _read_tokenized_reviews(spark, data_dir), ["unique_id"]
    )


def filter_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bigrams in each review that meet the minimum length."""
    valid_bigrams = phrases.filter_phrases(explode_phrases(spark, data_dir))
    return valid_bigrams.groupBy("unique_id").agg(F.count("*").alias("n_bigrams"))


def result_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct (rating, bigram) pairs and their total occurrences."""
    return counts.compute_result_cardinality(_counts_by_rating(spark, data_dir))


def reuse_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cardinality of the full counts and the global report from one materialized count table."""
    counts_df = materialize(_counts_by_rating(spark, data_dir))
    totals = counts.compute_result_cardinality(counts_df).withColumn(
        "part", F.lit("all")
    )
    return totals.union(
        counts.compute_result_cardinality(
            counts.build_global_report(counts_df)
        ).withColumn("part", F.lit("report"))
    )


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the global report without writing it."""
    return counts.build_global_report(_counts_by_rating(spark, data_dir))


def top_n_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the per-app report without writing it."""
    source_tables = Tables(spark, data_dir)
    return counts.build_app_report(
        counts.count_bigrams_by_app(
            source_tables.reviews(), source_tables.app_stop_words()
        )
    )


def order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the per-app report for display."""
    return highlights.order_report(top_n_per_group(spark, data_dir))


def slice_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the global report to one-star rows."""
    return highlights.slice_report(top_k(spark, data_dir), NEGATIVE)


def top_for_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each app's top five complaints from the per-app report."""
    return highlights.top_for_app(top_n_per_group(spark, data_dir), None, NEGATIVE)


def top_by_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten one-star and five-star rows of the global report."""
    return highlights.top_by_polarity(top_k(spark, data_dir))


def signed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top rows of both polarities, with one-star counts negated."""
    return highlights.signed_counts(top_by_polarity(spark, data_dir))


def union_polarities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the top rows of both polarities and number them for a diverging bar chart."""
    signed = materialize(signed_counts(spark, data_dir))
    return highlights.union_polarities(
        *[highlights.slice_report(signed, rating) for rating in EXTREME_RATINGS]
    )


def select_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first four watchlist entries that match a reviewed app."""
    watchlist = Tables(spark, data_dir).read("watchlist")
    return highlights.select_watchlist(
        watchlist, distinct_apps(spark, data_dir)
    ).select("priority", "pattern")


def resolve_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each matching watchlist entry to a reviewed app."""
    watchlist = Tables(spark, data_dir).read("watchlist")
    return highlights.resolve_watchlist(watchlist, distinct_apps(spark, data_dir))


def _read_tokenized_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    source_tables = Tables(spark, data_dir)
    return phrases.remove_stopwords(
        source_tables.reviews(), text.tokenize("content"), source_tables.stop_words()
    )


def _counts_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    source_tables = Tables(spark, data_dir)
    return counts.count_bigrams_by_rating(
        source_tables.reviews(), source_tables.stop_words()
    )
