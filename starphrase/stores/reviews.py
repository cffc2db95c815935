"""Store for the current version of every review."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from starphrase.operators.joins import materialize_with_size
from starphrase.operators.versions import (
    get_latest_fetched_versions,
    get_latest_stored_versions,
    deduplicate_hot_ids,
)
from starphrase.sources.keyed_table import KeyedTable
from starphrase.sources.tables import replace_table
from starphrase.workspace import Scratch

FIELDS = (
    "app_name",
    "author_id",
    "content",
    "score",
    "thumbs_up",
    "app_version",
    "posted_at",
)
# At or above this ratio of fetched reviews to stored rows, a full rewrite is cheaper than writing and reading deltas.
REWRITE_SHARE = 0.1
LOADED_VERSION = 0


class ReviewStore:
    """One row per ``review_id``, with an ``outcome`` column recording the result of merging the feed.

    The outcome is ``unchanged`` for a review that was never refetched, ``inserted`` for one that appears only
    in the feed, and otherwise ``updated`` or, if no fetched version was newer, ``stale_ignored``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.quarantine_path = f"{path}/quarantine"
        self._table = KeyedTable(spark, f"{path}/current", ["review_id"])

    def load(self, reviews: DataFrame) -> None:
        """Initialize an empty store. Rows with a null ``review_id`` cannot be matched and are quarantined."""
        if self._table.latest_version() is None:
            replace_table(
                reviews.filter(F.col("review_id").isNull()), self.quarantine_path
            )
            rows, n_rows = deduplicate_hot_ids(reviews)
            self._table.replace_folded(
                rows, n_rows, _prepare_initial_load, LOADED_VERSION
            )

    def merge(self, feed: DataFrame) -> int:
        """Merge fetched reviews into an initialized store, and return the number of changed rows."""
        with Scratch(feed.sparkSession, "feed") as scratch:
            observation = Observation()
            fetched = scratch.store(
                get_latest_fetched_versions(feed, FIELDS).observe(
                    observation, F.count("*").alias("n_rows")
                )
            )
            n_fetched = observation.get["n_rows"]
            n_stored = self._table.size()
            if n_fetched < REWRITE_SHARE * n_stored:
                return self._write_changes(fetched)
            return self._rewrite(fetched, n_fetched, n_stored)

    def read(self) -> DataFrame:
        """Read the current version and outcome of each review."""
        return self._table.read().select("review_id", "outcome", *FIELDS)

    def _rewrite(self, fetched: DataFrame, n_fetched: int, n_stored: int) -> int:
        stored = self._table.read()
        version = self._table.latest_version()
        if version == LOADED_VERSION:
            # Every outcome is still "unchanged", so each fetched review inserts a row or changes an outcome.
            n_changed = n_fetched
        else:
            stored_states = stored.select(
                "review_id", F.struct("recency", "outcome").alias("stored")
            )
            n_changed = (
                fetched.join(stored_states, "review_id", "left")
                .filter(_is_change())
                .count()
            )
        if n_changed:
            candidates = stored.unionByName(
                fetched.withColumn("outcome", F.lit("fetched"))
            )
            self._table.replace_folded(
                candidates, n_fetched + n_stored, _merge_versions, version + 1
            )
        return n_changed

    def _write_changes(self, fetched: DataFrame) -> int:
        joined = self._table.with_stored(fetched, "stored")
        is_newer = _is_newer()
        outcome = (
            F.when(
                F.col("stored").isNull() | (F.col("stored.outcome") == "inserted"),
                "inserted",
            )
            .when(is_newer, "updated")
            .otherwise("stale_ignored")
        )
        latest_cols = [
            F.when(is_newer, F.col(name)).otherwise(F.col(f"stored.{name}")).alias(name)
            for name in ("recency", *FIELDS)
        ]
        changes = materialize_with_size(
            joined.filter(_is_change()).select(
                "review_id", *latest_cols, outcome.alias("outcome")
            )
        )
        if changes.n_rows:
            self._table.upsert(changes.rows, self._table.latest_version() + 1)
        return changes.n_rows


def _is_newer() -> Column:
    return F.col("stored").isNull() | (F.col("recency") > F.col("stored.recency"))


def _is_change() -> Column:
    return _is_newer() | (F.col("stored.outcome") == "unchanged")


def _prepare_initial_load(reviews: DataFrame, keys: list[str]) -> DataFrame:
    return get_latest_stored_versions(reviews, FIELDS, keys).withColumn(
        "outcome", F.lit("unchanged")
    )


def _merge_versions(rivals: DataFrame, keys: list[str]) -> DataFrame:
    """Keep the newer of a review's stored and fetched rows and set its outcome. Redeliveries keep the stored row."""
    is_fetched = F.col("outcome") == "fetched"
    recency_window = Window.partitionBy(*keys).orderBy(F.desc("recency"), is_fetched)
    rank_cols = {
        "place": F.row_number().over(recency_window),
        "beaten": F.lead("outcome").over(recency_window),
    }
    superseded_outcome = F.col("beaten")
    outcome = (
        F.when(
            is_fetched
            & (superseded_outcome.isNull() | (superseded_outcome == "inserted")),
            "inserted",
        )
        .when(is_fetched, "updated")
        .when(
            (F.col("outcome") == "unchanged") & superseded_outcome.isNotNull(),
            "stale_ignored",
        )
        .otherwise(F.col("outcome"))
    )
    return (
        rivals.withColumns(rank_cols)
        .filter(F.col("place") == 1)
        .withColumn("outcome", outcome)
        .drop(*rank_cols)
    )
