"""Global and per-app top phrase reports, updated incrementally from the review feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starphrase.analyses import counts
from starphrase.operators.ranking import first_per_group
from starphrase.operators.terms import TermSet
from starphrase.sources.keyed_table import KeyedTable
from starphrase.stores.phrase_counts import PhraseCountStore
from starphrase.streaming.job import TableJob
from starphrase.streaming.repeats import deduplicate_deliveries
from starphrase.workspace import materialize


class GlobalTopPhrases(TableJob):
    """Maintains the ``k`` most frequent (rating, bigram) pairs across all deliveries.

    Counts only increase, so the only candidates are pairs in the previous report and pairs updated by this batch.
    This avoids re-ranking the full counts table.
    """

    keys = ("rating", "bigram")
    bucket_by = ("rating",)
    output_mode = "append"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        stop: TermSet,
        k: int = counts.GLOBAL_REPORT_ROWS,
    ):
        super().__init__(spark, folder)
        self._stop = stop
        self._k = k
        self._counts = KeyedTable(spark, f"{folder}/counts", self.keys)

    def _transform(self, source: DataFrame) -> DataFrame:
        return deduplicate_deliveries(source.select("delivery_id", "content", "score"))

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        updates = counts.count_bigrams_by_rating(batch_df, self._stop)
        if self._counts.latest_version() is not None:
            total = F.col("count") + F.coalesce("stored.count", F.lit(0))
            updates = self._counts.with_stored(updates, "stored").select(
                *self.keys, total.alias("count")
            )
        self._counts.upsert(updates, batch_id)

        candidates = counts.build_global_report(
            self._counts.written_at(batch_id), self._k
        )
        if self.table.latest_version() is not None:
            combined = candidates.unionByName(self.table.read())
            candidates = combined.groupBy(*self.keys).agg(F.max("count").alias("count"))
        self.table.replace(counts.build_global_report(candidates, self._k), batch_id)


class AppTopPhrases(TableJob):
    """Maintains the ``n`` most frequent bigrams per app and rating, counting only each review's current version.

    An edit retracts the previous version's counts, so counts can decrease and any phrase may rise in rank. The
    full counts are therefore stored alongside the report, and each batch re-ranks the groups it affects.
    """

    keys = (*counts.APP_GROUP_KEYS, "rank")
    bucket_by = counts.APP_GROUP_KEYS
    output_mode = "append"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        stop: TermSet,
        n: int = counts.APP_REPORT_RANKS,
    ):
        super().__init__(spark, folder)
        self._counts = PhraseCountStore(spark, folder, stop, per_app=True)
        self._n = n

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._counts.merge(batch_df)
        if self.table.latest_version() is None:
            self.table.replace(
                counts.build_app_report(self._counts.read(), self._n), batch_id
            )
            return
        groups = materialize(self._counts.last_changed_groups())
        new_ranks = counts.build_app_report(self._counts.read_groups(groups), self._n)
        old_ranks = self.table.read_matching(groups)
        combined = new_ranks.withColumn("is_old", F.lit(False)).unionByName(
            old_ranks.withColumn("is_old", F.lit(True))
        )
        # Mark ranks that exist only in the old report with a zero count, so the upsert deletes them.
        updates = first_per_group(combined, self.keys, ["is_old"]).withColumn(
            "count", F.when(F.col("is_old"), 0).otherwise(F.col("count"))
        )
        self.table.upsert(
            updates.drop("is_old"), batch_id, delete_where=F.col("count") == 0
        )
