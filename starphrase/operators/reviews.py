"""Filter and preprocess reviews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starphrase.functions.ratings import NEGATIVE, parse_rating
from starphrase.functions.text import normalize_text

MIN_TEXT_CHARS = 2


def with_rating(
    reviews: DataFrame, ratings: Sequence[int] = (), required: Sequence[str] = ()
) -> DataFrame:
    """Add a ``rating`` column parsed from ``score``.

    Args:
        ratings: keep only these ratings. By default all are kept, including missing and out-of-range ones.
        required: keep only rows in which these columns are not null.
    """
    df = drop_incomplete(reviews, required).withColumn("rating", parse_rating("score"))
    return df.filter(F.col("rating").isin(*ratings)) if ratings else df


def filter_complaints(reviews: DataFrame, required: Sequence[str] = ()) -> DataFrame:
    """Return the one-star reviews."""
    return with_rating(reviews, [NEGATIVE], required)


def project_reviews(
    reviews: DataFrame,
    text_col: str = "content",
    score_col: str = "score",
    keys: Sequence[str] = (),
) -> DataFrame:
    """Project a DataFrame with arbitrary column names to ``keys``, ``review_text`` and ``rating``."""
    return reviews.select(
        *keys,
        F.col(text_col).alias("review_text"),
        parse_rating(score_col).alias("rating"),
    )


def drop_incomplete(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any required column. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    for name in required:
        df = df.filter(F.col(name).isNotNull())
    return df


def drop_short_text(
    df: DataFrame, text_col: str = "content", min_chars: int = MIN_TEXT_CHARS
) -> DataFrame:
    """Keep rows whose normalized text has at least ``min_chars`` characters."""
    if min_chars == 2:
        # Fast path: any two letters suffice and the regex stops at the second, which avoids normalizing twice.
        return df.filter(F.lower(text_col).rlike("[a-z][^a-z]*+[a-z]"))
    return df.filter(F.length(normalize_text(text_col)) >= min_chars)


def row_count(df: DataFrame, text_col: str = "content") -> DataFrame:
    """Return a single row with the total row count and the count of rows with non-null text."""
    return df.agg(F.count("*").alias("n_rows"), F.count(text_col).alias("n_with_text"))


def distinct_apps(df: DataFrame, limit: int | None = None) -> DataFrame:
    """Return the distinct non-null app names, or the first ``limit`` in sorted order as a preview."""
    apps = drop_incomplete(df, ["app_name"]).select("app_name").distinct()
    return apps if limit is None else apps.orderBy("app_name").limit(limit)
