"""Streaming jobs for star ratings: daily aggregates, alerts against a baseline and per-review rating changes."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starphrase.functions.numbers import exact_product
from starphrase.functions.ratings import NEGATIVE, POSITIVE, STARS, valid_rating_or_null
from starphrase.operators.joins import broadcast_if_small
from starphrase.operators.reviews import with_rating
from starphrase.streaming.job import TableJob
from starphrase.streaming.repeats import deduplicate_deliveries, with_first_occurrences

LATENESS_THRESHOLD = "INTERVAL 24 HOURS"
ALERT_WINDOW = "24 hours"
ALERT_SLIDE = "6 hours"


class DailyRatings(TableJob):
    """Aggregates deliveries and ratings by app and posting date. Late deliveries update the day they were posted."""

    keys = ("app_name", "day")

    def _transform(self, source: DataFrame) -> DataFrame:
        deliveries = with_rating(source, required=["app_name", "posted_at"]).select(
            "delivery_id",
            "app_name",
            "rating",
            F.to_date("posted_at").alias("day"),
            (
                F.col("fetched_at") > F.col("posted_at") + F.expr(LATENESS_THRESHOLD)
            ).alias("is_late"),
        )
        return (
            deduplicate_deliveries(deliveries)
            .groupBy(*self.keys)
            .agg(
                F.count("*").alias("n_rows"),
                F.count_if(F.col("rating") == NEGATIVE).alias("n_negative"),
                F.count_if(F.col("rating") == POSITIVE).alias("n_positive"),
                F.count_if("is_late").alias("n_late"),
                F.avg(valid_rating_or_null("rating")).alias("mean_rating"),
            )
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df, batch_id)


class ComplaintAlerts(TableJob):
    """Flags 24-hour sliding windows where an app's one-star share is at least ``ratio`` times its ``history`` baseline.

    An alert also requires ``min_negative`` one-star deliveries, and is retracted if the share falls below the threshold.
    """

    keys = ("app_name", "window_start")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        history: DataFrame,
        ratio: Fraction = Fraction(3, 2),
        min_negative: int = 3,
    ):
        super().__init__(spark, folder)
        self._ratio = ratio
        self._min_negative = min_negative
        self._usual = broadcast_if_small(
            with_rating(history, STARS, required=["app_name"])
            .groupBy("app_name")
            .agg(
                F.count("*").alias("usual_rows"),
                F.count_if(F.col("rating") == NEGATIVE).alias("usual_negative"),
            )
        )

    def _transform(self, source: DataFrame) -> DataFrame:
        deliveries = with_rating(source, STARS, required=["app_name", "posted_at"])
        return (
            deduplicate_deliveries(
                deliveries.select("delivery_id", "app_name", "rating", "posted_at")
            )
            .groupBy("app_name", F.window("posted_at", ALERT_WINDOW, ALERT_SLIDE))
            .agg(
                F.count("*").alias("n_rows"),
                F.count_if(F.col("rating") == NEGATIVE).alias("n_negative"),
            )
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        # One-star counts never decrease, so a window below the minimum has no earlier alert to retract.
        windows = batch_df.filter(F.col("n_negative") >= self._min_negative).join(
            self._usual, "app_name"
        )
        observed = exact_product(
            F.col("n_negative") * self._ratio.denominator, "usual_rows"
        )
        threshold = exact_product(
            F.col("usual_negative") * self._ratio.numerator, "n_rows"
        )
        updates = windows.withColumn("window_start", F.col("window.start")).drop(
            "window"
        )
        self.table.upsert(updates, batch_id, delete_where=observed < threshold)

    def result(self) -> DataFrame:
        baseline_share = (F.col("usual_negative") / F.col("usual_rows")).alias(
            "usual_share"
        )
        return self.table.read().select(
            *self.keys, "n_rows", "n_negative", baseline_share
        )


class RatingChanges(TableJob):
    """Tracks reviews whose latest rating differs from their first, ordered by posting time."""

    keys = ("review_id",)

    def _transform(self, source: DataFrame) -> DataFrame:
        version = F.struct("posted_at", "delivery_id", "rating", "app_name").alias(
            "version"
        )
        versions = with_rating(source, STARS, required=["posted_at"]).select(
            "review_id", "posted_at", version
        )
        first, last = F.min("version"), F.max("version")
        return (
            with_first_occurrences(versions, ["review_id", "posted_at"], "is_new")
            .groupBy("review_id")
            .agg(
                last["app_name"].alias("app_name"),
                first["rating"].alias("first_rating"),
                last["rating"].alias("last_rating"),
                F.count_if("is_new").alias("n_versions"),
                last["posted_at"].alias("last_posted_at"),
                (first != last).alias("was_fetched_again"),
            )
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        refetched = batch_df.filter("was_fetched_again").drop("was_fetched_again")
        self.table.upsert(
            refetched,
            batch_id,
            delete_where=F.col("first_rating") == F.col("last_rating"),
        )
