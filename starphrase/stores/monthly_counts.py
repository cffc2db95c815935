"""Phrase counts partitioned by month, in a layout compatible with any Parquet reader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starphrase.operators.joins import materialize_with_size, prefilter_by_changes
from starphrase.operators.phrases import count_phrases
from starphrase.operators.reviews import with_rating
from starphrase.operators.terms import TermSet
from starphrase.sources import filesystem
from starphrase.sources.tables import replace_table
from starphrase.workspace import materialize_with_totals

SCHEMA = "month date, rating int, bigram string, count bigint, n_added bigint"
PUBLISHED_MARKER = "_PUBLISHED"


class MonthlyCountStore:
    """Occurrence counts per month, rating and bigram, partitioned by month under ``counts_path``.

    ``n_added`` is the portion of a count that came from backfills. Each backfill stages the affected months in
    full, commits by writing its delivery IDs, and only then publishes by overwriting the live partitions.
    Publishing is idempotent, and the IDs prevent a delivery from being counted twice.
    """

    def __init__(self, spark: SparkSession, path: str, stop: TermSet):
        self.counts_path = f"{path}/counts"
        self._spark = spark
        self._stop = stop
        self._backfills_path = f"{path}/backfills"

    def load(self, reviews: DataFrame) -> None:
        """Initialize an empty store from all stored reviews, including duplicates."""
        if not filesystem.is_write_complete(self._spark, self.counts_path):
            counts = self._count(reviews).withColumn("n_added", F.lit(0).cast("bigint"))
            replace_table(
                counts.hint("rebalance", "month"),
                self.counts_path,
                partition_by=["month"],
            )

    def merge(self, feed: DataFrame) -> None:
        """Add counts from unprocessed deliveries, overwriting only the affected month partitions."""
        committed = self._committed_backfills()
        deliveries = feed.select(
            "delivery_id", "content", "score", "posted_at"
        ).distinct()
        if committed:
            self._publish(committed[-1])
            processed_ids = self._spark.read.parquet(
                *[f"{folder}/deliveries" for folder in committed]
            )
            processed_ids, deliveries = prefilter_by_changes(
                processed_ids, deliveries, ["delivery_id"]
            )
            deliveries = deliveries.join(processed_ids, "delivery_id", "left_anti")
        new_deliveries = materialize_with_size(deliveries)
        if new_deliveries.n_rows:
            folder = f"{self._backfills_path}/{len(committed):08d}"
            replace_table(self._new_months(new_deliveries.rows), f"{folder}/months")
            replace_table(
                new_deliveries.rows.select("delivery_id"), f"{folder}/deliveries"
            )
            self._publish(folder)

    def read(self) -> DataFrame:
        """Read the stored counts. Reviews without a timestamp are counted under a null month."""
        return self._spark.read.schema(SCHEMA).parquet(self.counts_path)

    def summary(self) -> DataFrame:
        """Return each month's pair count, total and backfilled occurrences, and whether it was backfilled."""
        return (
            self.read()
            .groupBy("month")
            .agg(
                F.count("*").alias("n_pairs"),
                F.sum("count").alias("n_occurrences"),
                F.sum("n_added").alias("n_added"),
                (F.sum("n_added") > 0).alias("rewritten"),
            )
        )

    def _count(self, reviews: DataFrame) -> DataFrame:
        with_month = with_rating(reviews, required=["content"]).withColumn(
            "month", F.trunc("posted_at", "month")
        )
        return count_phrases(with_month, self._stop, ["month", "rating"])

    def _new_months(self, deliveries: DataFrame) -> DataFrame:
        """Return the full updated counts for the months the deliveries affect. Other partitions are pruned."""
        deltas, stats = materialize_with_totals(
            self._count(deliveries).withColumn("n_added", F.col("count")),
            months=F.collect_set(F.col("month").cast("string")),
            n_undated=F.count_if(F.col("month").isNull()),
        )
        is_affected = F.coalesce(
            F.col("month").cast("string").isin(stats["months"]), F.lit(False)
        )
        if stats["n_undated"]:
            is_affected |= F.col("month").isNull()
        grouped = (
            self.read()
            .filter(is_affected)
            .unionByName(deltas)
            .groupBy("month", "rating", "bigram")
        )
        return grouped.agg(
            F.sum("count").alias("count"), F.sum("n_added").alias("n_added")
        )

    def _committed_backfills(self) -> list[str]:
        names = sorted(filesystem.list_child_names(self._spark, self._backfills_path))
        folders = [f"{self._backfills_path}/{name}" for name in names]
        return [
            folder
            for folder in folders
            if filesystem.is_write_complete(self._spark, f"{folder}/deliveries")
        ]

    def _publish(self, folder: str) -> None:
        if not filesystem.exists(self._spark, f"{folder}/{PUBLISHED_MARKER}"):
            staged_counts = (
                self._spark.read.schema(SCHEMA)
                .parquet(f"{folder}/months")
                .hint("rebalance", "month")
            )
            writer = staged_counts.write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            )
            writer.partitionBy("month").parquet(self.counts_path)
            filesystem.write_text(self._spark, f"{folder}/{PUBLISHED_MARKER}", "")
