"""Per-app rating analyses: change point detection and the effect of prolific authors on the mean rating."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starphrase.functions.ratings import STARS
from starphrase.operators.ranking import first_per_group
from starphrase.operators.reviews import with_rating


def detect_change_points(reviews: DataFrame, min_rows: int = 10) -> DataFrame:
    """Return the week of the most significant change in mean rating for each app.

    ``z`` is the change in mean rating divided by its standard error, and the week with the largest absolute ``z``
    is selected. Taking the maximum over many splits inflates it, so treat only values beyond about 3.5 as
    significant. Each side of a split needs at least ``min_rows`` reviews.
    """
    weekly = (
        with_rating(reviews, STARS, required=["app_name", "posted_at"])
        .groupBy("app_name", F.trunc("posted_at", "week").alias("week"))
        .agg(
            F.count("*").alias("n"),
            F.sum("rating").alias("stars"),
            F.sum(F.col("rating") ** 2).alias("squares"),
        )
    )
    app_window = Window.partitionBy("app_name")
    preceding_window = app_window.orderBy("week").rowsBetween(
        Window.unboundedPreceding, -1
    )
    n_total = F.sum("n").over(app_window)
    sum_total = F.sum("stars").over(app_window)
    n_before = F.sum("n").over(preceding_window)
    sum_before = F.sum("stars").over(preceding_window)
    splits = weekly.select(
        "app_name",
        "week",
        n_before.alias("n_before"),
        (n_total - n_before).alias("n_after"),
        (sum_before / n_before).alias("mean_before"),
        ((sum_total - sum_before) / (n_total - n_before)).alias("mean_after"),
        (
            F.sum("squares").over(app_window) / n_total - (sum_total / n_total) ** 2
        ).alias("variance"),
    )
    std_error = F.sqrt(
        F.col("variance") * (1 / F.col("n_before") + 1 / F.col("n_after"))
    )
    valid_splits = splits.filter(
        (F.least("n_before", "n_after") >= min_rows) & (F.col("variance") > 0)
    )
    scored = valid_splits.withColumn(
        "z", (F.col("mean_after") - F.col("mean_before")) / std_error
    ).drop("variance")
    return first_per_group(
        scored, ["app_name"], [F.round(F.abs("z"), 9).desc(), "week"]
    )


def compute_author_mean_ratings(reviews: DataFrame) -> DataFrame:
    """Return each app's mean rating by review and with authors weighted equally, excluding anonymous reviews."""
    author_totals = (
        with_rating(reviews, STARS, required=["app_name", "author_id"])
        .groupBy("app_name", "author_id")
        .agg(F.count("*").alias("n"), F.sum("rating").alias("stars"))
    )
    return author_totals.groupBy("app_name").agg(
        F.sum("n").alias("n_rows"),
        F.count("*").alias("n_authors"),
        (F.max("n") / F.sum("n")).alias("top_author_share"),
        (F.sum("stars") / F.sum("n")).alias("mean_by_review"),
        F.avg(F.col("stars") / F.col("n")).alias("mean_by_author"),
    )
