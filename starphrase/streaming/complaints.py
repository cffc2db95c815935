"""Streaming jobs for one-star reviews: burst detection, new complaint detection and issue routing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starphrase.operators.joins import broadcast_if_small, prefilter_by_changes
from starphrase.operators.matching import TermMatcher, WatchlistMatcher
from starphrase.operators.phrases import count_phrases, extract_phrase_mentions
from starphrase.operators.reviews import filter_complaints
from starphrase.operators.terms import TermSet
from starphrase.sources import filesystem
from starphrase.sources.keyed_table import KeyedTable
from starphrase.streaming.job import StreamJob, TableJob
from starphrase.streaming.repeats import deduplicate_deliveries
from starphrase.workspace import materialize

EPISODE_GAP = "INTERVAL 24 HOURS"
SPAN_TYPE = "struct<first_at: timestamp_ntz, last_at: timestamp_ntz, n_rows: bigint>"


class ComplaintBursts(TableJob):
    """Sessionizes one-star deliveries into episodes per app and bigram, with a maximum gap of 24 hours.

    Each batch's mentions are pre-aggregated into one span per calendar day, so even a hot key yields only
    a few rows. The spans are merged with the stored episodes for the same key, so a late delivery can
    bridge two episodes. Single mentions are also stored, because later batches may extend them.
    """

    keys = ("app_name", "bigram")
    output_mode = "append"

    def __init__(
        self, spark: SparkSession, folder: str, stop: TermSet, min_rows: int = 2
    ):
        super().__init__(spark, folder)
        self._stop = stop
        self._min_rows = min_rows

    def result(self) -> DataFrame:
        return (
            self.table.read()
            .select(*self.keys, F.inline("episodes"))
            .filter(F.col("n_rows") >= self._min_rows)
        )

    def _transform(self, source: DataFrame) -> DataFrame:
        complaints = filter_complaints(
            source, required=["app_name", "posted_at", "content"]
        )
        return deduplicate_deliveries(
            complaints.select("delivery_id", "app_name", "posted_at", "content")
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        daily_spans = (
            extract_phrase_mentions(
                batch_df, self._stop, ["app_name", "posted_at"], once_per_row=True
            )
            .groupBy(*self.keys, F.to_date("posted_at"))
            .agg(
                F.struct(F.min("posted_at"), F.max("posted_at"), F.count("*"))
                .cast(SPAN_TYPE)
                .alias("span")
            )
        )
        updates = daily_spans.groupBy(*self.keys).agg(
            F.collect_list("span").alias("spans")
        )
        if self.table.latest_version() is not None:
            stored_spans = F.coalesce("stored.episodes", F.array())
            updates = self.table.with_stored(updates, "stored").withColumn(
                "spans", F.concat("spans", stored_spans)
            )
        self.table.upsert(
            updates.select(*self.keys, _merge_spans("spans").alias("episodes")),
            batch_id,
        )


def _merge_spans(spans_col: str) -> Column:
    """Merge spans that overlap or are within ``EPISODE_GAP`` of each other. At most one per day remains."""

    def merge_span(episodes: Column, span: Column) -> Column:
        last = F.try_element_at(episodes, F.lit(-1))
        merged = F.struct(
            last["first_at"].alias("first_at"),
            F.greatest(last["last_at"], span["last_at"]).alias("last_at"),
            (last["n_rows"] + span["n_rows"]).alias("n_rows"),
        )
        is_within_gap = span["first_at"] <= last["last_at"] + F.expr(EPISODE_GAP)
        preceding = F.slice(episodes, 1, F.size(episodes) - 1)
        return F.when(is_within_gap, F.array_append(preceding, merged)).otherwise(
            F.array_append(episodes, span)
        )

    return F.aggregate(
        F.sort_array(spans_col), F.array().cast(f"array<{SPAN_TYPE}>"), merge_span
    )


class NewComplaints(TableJob):
    """Detects bigrams found in several incoming one-star reviews of an app but in none of those in ``history``.

    Each (app, bigram, review) occurrence is stored alongside the result, so edited reviews are not double-counted.
    """

    keys = ("app_name", "bigram")
    output_mode = "append"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        history: DataFrame,
        stop: TermSet,
        min_reviews: int = 2,
    ):
        super().__init__(spark, folder)
        self._stop = stop
        self._min_reviews = min_reviews
        self._known = materialize(
            count_phrases(
                filter_complaints(history, required=["app_name"]), stop, ["app_name"]
            )
        )
        self._sightings = KeyedTable(
            spark, f"{folder}/sightings", [*self.keys, "review_id"]
        )

    def result(self) -> DataFrame:
        return self.table.read().filter(F.col("n_reviews") >= self._min_reviews)

    def _transform(self, source: DataFrame) -> DataFrame:
        return filter_complaints(source, required=["app_name", "content"]).select(
            "app_name", "review_id", "fetched_at", "content"
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        mentions = extract_phrase_mentions(
            batch_df,
            self._stop,
            ["app_name", "review_id", "fetched_at"],
            once_per_row=True,
        )
        mentions = mentions.groupBy(*self.keys, "review_id").agg(
            F.min("fetched_at").alias("fetched_at")
        )
        known_phrases, mentions = prefilter_by_changes(self._known, mentions, self.keys)
        occurrences = mentions.join(known_phrases, list(self.keys), "left_anti")
        if self._sightings.latest_version() is None:
            occurrences = materialize(occurrences.withColumn("is_new", F.lit(True)))
        else:
            occurrences = self._sightings.with_stored(occurrences, "seen").withColumn(
                "is_new", F.isnull("seen")
            )

        totals = occurrences.groupBy(*self.keys).agg(
            F.count_if("is_new").alias("n_reviews"),
            F.min("fetched_at").alias("first_seen_at"),
        )
        if self.table.latest_version() is not None:
            totals = self.table.with_stored(totals, "stored").select(
                *self.keys,
                (F.col("n_reviews") + F.coalesce("stored.n_reviews", F.lit(0))).alias(
                    "n_reviews"
                ),
                F.least("first_seen_at", "stored.first_seen_at").alias("first_seen_at"),
            )
        # Upsert the totals first, so a replayed batch cannot treat its own uncounted occurrences as already seen.
        self.table.upsert(totals, batch_id)
        self._sightings.upsert(
            occurrences.filter("is_new").select(*self.keys, "review_id"), batch_id
        )


class IssueRouting(StreamJob):
    """Appends one-star deliveries for watchlist apps to a queue directory for each matching theme.

    Queues are partitioned by micro-batch, so a replayed batch overwrites its own output.
    """

    output_mode = "append"
    schema = "delivery_id bigint, theme string, review_id bigint, display_name string, priority bigint"

    def __init__(
        self, spark: SparkSession, folder: str, watchlist: DataFrame, terms: DataFrame
    ):
        super().__init__(spark, folder)
        self.queues_path = f"{folder}/queues"
        self._watchlist = WatchlistMatcher(watchlist)
        self._terms = TermMatcher(terms.select("term", "theme"))

    def result(self) -> DataFrame:
        if not filesystem.exists(self.spark, self.queues_path):
            return self.spark.createDataFrame([], self.schema)
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.queues_path)
            .drop("queue", "batch")
        )

    def _transform(self, source: DataFrame) -> DataFrame:
        complaints = filter_complaints(source, required=["app_name", "content"])
        return deduplicate_deliveries(
            complaints.select("delivery_id", "review_id", "app_name", "content")
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        matches = self._watchlist.match(batch_df.select("app_name").distinct())
        watched_apps = matches.groupBy("app_name", "display_name").agg(
            F.min("priority").alias("priority")
        )
        deliveries = batch_df.join(broadcast_if_small(watched_apps), "app_name")
        themes = self._terms.match(deliveries, ["delivery_id"]).drop("term").distinct()
        routed = deliveries.join(themes, "delivery_id").withColumns(
            {"queue": F.col("theme"), "batch": F.lit(batch_id)}
        )
        writer = routed.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy("queue", "batch").parquet(self.queues_path)
