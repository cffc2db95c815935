"""Phrase counts over the current version of every review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starphrase.analyses.counts import APP_GROUP_KEYS
from starphrase.operators.joins import materialize_with_size
from starphrase.operators.phrases import extract_phrase_mentions
from starphrase.operators.reviews import with_rating
from starphrase.operators.terms import TermSet
from starphrase.operators.versions import (
    get_latest_fetched_versions,
    get_latest_stored_versions,
)
from starphrase.sources.keyed_table import KeyedTable

COUNTED_COLUMNS = ("app_name", "score", "content")


class PhraseCountStore:
    """Counts per rating and bigram, and also per app if ``per_app`` is set. Each review is counted once.

    An update has two steps. First, each new review version is stored alongside the version it replaces. Those
    changes are then applied to the counts, adding the new version and retracting the old one. Only changed
    reviews are tokenized, and the next update recovers from an interruption between the two steps.
    """

    def __init__(
        self, spark: SparkSession, path: str, stop: TermSet, per_app: bool = False
    ):
        self._stop = stop
        self._group = APP_GROUP_KEYS if per_app else ("rating",)
        self._required = ["app_name"] if per_app else []
        self._reviews = KeyedTable(spark, f"{path}/reviews", ["review_id"])
        bucket_by = APP_GROUP_KEYS if per_app else ()
        self._counts = KeyedTable(
            spark, f"{path}/counts", [*self._group, "bigram"], bucket_by=bucket_by
        )

    def load(self, reviews: DataFrame) -> None:
        """Count phrases in the latest version of each stored review."""
        self._update(get_latest_stored_versions(reviews, COUNTED_COLUMNS))

    def merge(self, feed: DataFrame) -> None:
        """Update the counts with new and edited reviews, ignoring versions older than the one already counted."""
        self._update(get_latest_fetched_versions(feed, COUNTED_COLUMNS))

    def read(self) -> DataFrame:
        """Read the stored counts, all of which are non-zero."""
        return self._counts.read()

    def read_groups(self, groups: DataFrame) -> DataFrame:
        """Read the per-app counts for the given (app, rating) groups, scanning only their buckets."""
        return self._counts.read_matching(groups)

    def last_changed_groups(self) -> DataFrame:
        """Return the groups that gained or lost a review in the latest non-empty update."""
        return (
            self._signed_changes(self._reviews.latest_version())
            .select(*self._group)
            .distinct()
        )

    def _signed_changes(self, version: int) -> DataFrame:
        """Return the reviews written at ``version`` with ``sign`` 1, and the rows they replaced with ``sign`` -1."""
        signs = {"counted": 1, "replaced": -1}
        structs = [
            F.struct(F.col(name).alias("row"), F.lit(sign).alias("sign"))
            for name, sign in signs.items()
        ]
        changes = (
            self._reviews.written_at(version)
            .select(F.inline(F.array(*structs)))
            .select("row.*", "sign")
        )
        return with_rating(changes, required=["content", *self._required])

    def _update(self, review_versions: DataFrame) -> None:
        self._catch_up()
        latest_version = self._reviews.latest_version()
        incoming = review_versions.select(
            "review_id", "recency", F.struct(*COUNTED_COLUMNS).alias("counted")
        )
        if latest_version is None:
            null_struct = F.lit(None).cast(incoming.schema["counted"].dataType)
            self._reviews.replace(incoming.withColumn("replaced", null_struct), 0)
        else:
            changes = materialize_with_size(
                self._reviews.with_stored(incoming, "stored")
                .filter(
                    F.col("stored").isNull()
                    | (F.col("recency") > F.col("stored.recency"))
                )
                .withColumn("replaced", F.col("stored.counted"))
                .drop("stored")
            )
            if changes.n_rows:
                self._reviews.upsert(changes.rows, latest_version + 1)
        self._catch_up()

    def _catch_up(self) -> None:
        version = self._reviews.latest_version()
        if version == self._counts.latest_version():
            return
        deltas = (
            extract_phrase_mentions(
                self._signed_changes(version), self._stop, [*self._group, "sign"]
            )
            .groupBy(*self._group, "bigram")
            .agg(F.sum("sign").alias("count"))
            .filter(F.col("count") != 0)
        )
        if version > 0:
            joined = self._counts.with_stored(deltas, "stored")
            deltas = joined.withColumn(
                "count", F.col("count") + F.coalesce("stored.count", F.lit(0))
            ).drop("stored")
        self._counts.upsert(deltas, version, delete_where=F.col("count") == 0)
