"""Data quality audits of stored reviews, including those excluded from the phrase reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starphrase.functions.names import decode_app_name
from starphrase.functions.ratings import (
    NEGATIVE,
    STARS,
    is_valid_rating,
    valid_rating_or_null,
)
from starphrase.functions.text import bigrams, tokenize
from starphrase.operators.phrases import remove_stopwords
from starphrase.operators.reviews import MIN_TEXT_CHARS, drop_incomplete, with_rating
from starphrase.operators.terms import TermSet


def compute_review_funnel(reviews: DataFrame, stop: TermSet) -> DataFrame:
    """Count the reviews per app that have text, retain enough text after cleaning, and produce a bigram."""
    tokenized = reviews.select(
        "app_name", "content", tokenize("content").alias("words")
    )
    review_metrics = remove_stopwords(tokenized, "words", stop).select(
        "app_name",
        F.col("content").isNotNull().alias("has_text"),
        (F.octet_length("content") > F.length("content")).alias("is_non_ascii"),
        (F.length(F.array_join(F.slice("words", 1, 2), " ")) >= MIN_TEXT_CHARS).alias(
            "is_clean"
        ),
        F.size(bigrams("tokens")).alias("n_bigrams"),
    )
    return review_metrics.groupBy("app_name").agg(
        F.count("*").alias("n_rows"),
        F.count_if("has_text").alias("n_with_text"),
        F.count_if("is_clean").alias("n_clean"),
        F.count_if(F.col("n_bigrams") > 0).alias("n_with_bigram"),
        F.sum("n_bigrams").alias("n_occurrences"),
        F.count_if("is_non_ascii").alias("n_non_ascii"),
    )


def build_app_directory(reviews: DataFrame, catalogue: DataFrame) -> DataFrame:
    """List each app with its display name, review count and catalogue metadata."""
    apps = (
        drop_incomplete(reviews, ["app_name"])
        .groupBy("app_name")
        .agg(F.count("*").alias("n_rows"))
    )
    decoded_apps = apps.withColumn("display_name", decode_app_name("app_name"))
    return decoded_apps.join(
        catalogue, F.col("display_name") == F.col("title"), "left"
    ).select(
        "app_name",
        "display_name",
        "n_rows",
        F.col("title").isNotNull().alias("in_catalogue"),
        "category",
    )


def with_score_status(df: DataFrame) -> DataFrame:
    """Add ``rating`` and a ``status`` of ``ok``, ``missing``, ``unparsable`` or ``out_of_range``."""
    status = (
        F.when(is_valid_rating("rating"), "ok")
        .when(F.col("score").isNull(), "missing")
        .when(F.col("rating").isNull(), "unparsable")
        .otherwise("out_of_range")
    )
    return with_rating(df).withColumn("status", status)


def find_invalid_scores(reviews: DataFrame) -> DataFrame:
    """Return reviews without a valid rating from 1 to 5, with the reason in ``status``."""
    return with_score_status(reviews).filter(F.col("status") != "ok")


def count_score_values(reviews: DataFrame) -> DataFrame:
    """Return each distinct raw score with its parsed rating and review count."""
    score_counts = reviews.groupBy("score").agg(
        F.count("*").alias("n_rows"), F.count("content").alias("n_with_text")
    )
    return with_score_status(score_counts).select(
        "score", "rating", "status", "n_rows", "n_with_text"
    )


def summarize_ratings(reviews: DataFrame) -> DataFrame:
    """Return each app's rating distribution, plus the mean and one-star share of its valid ratings (1 to 5)."""
    valid_rating = valid_rating_or_null("rating")
    return (
        with_rating(reviews)
        .groupBy("app_name")
        .agg(
            F.count("*").alias("n_rows"),
            *[
                F.count_if(F.col("rating") == rating).alias(f"n{rating}")
                for rating in STARS
            ],
            F.count_if(valid_rating.isNull()).alias("n_other"),
            F.avg(valid_rating).alias("mean_rating"),
            F.avg((valid_rating == NEGATIVE).cast("int")).alias("negative_share"),
        )
    )
