"""Parquet table schemas and I/O. Timestamps are UTC ``timestamp_ntz``, so the session time zone has no effect."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starphrase.operators.distribution import repartition_small_scan
from starphrase.operators.stop_words import global_stop_words, per_app_stop_words
from starphrase.operators.terms import TermSet
from starphrase.sources import filesystem

REVIEW_FIELDS = (
    "review_id bigint, app_name string, author_id bigint, content string, score string, "
    "thumbs_up int, app_version string, posted_at timestamp_ntz"
)
SCHEMAS = {
    "reviews": f"unique_id bigint, {REVIEW_FIELDS}",
    "review_feed": f"delivery_id bigint, {REVIEW_FIELDS}, fetched_at timestamp_ntz",
    "review_files": "file_path string, arrived_at timestamp_ntz, body string",
    "stop_words": "word string, list_name string",
    "watchlist": "priority bigint, pattern string",
    "apps": "title string, category string",
    "issue_terms": "term string, theme string, kind string",
    "app_releases": "app_name string, app_version string, released_at timestamp_ntz",
}


@dataclass(frozen=True)
class Tables:
    """Reader for a folder that stores each table as ``<name>.parquet``, either a file or a folder of files."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table by name."""
        return read_table(self.spark, name, self.path(name))

    def reviews(self) -> DataFrame:
        """Read the reviews with enough partitions to use every core for text processing."""
        return repartition_small_scan(self.read("reviews"), by=["unique_id"])

    def stop_words(self) -> TermSet:
        """Return the stop words for reports across all apps."""
        return global_stop_words(self.read("stop_words"))

    def app_stop_words(self) -> TermSet:
        """Return the stop words for per-app reports."""
        return per_app_stop_words(self.read("stop_words"))


def read_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read a known table from any path. The explicit schema avoids a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_reviews(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read the given columns of a Parquet review dataset, inferring their types from the files."""
    return spark.read.parquet(path).select(*columns)


def replace_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as Parquet, overwriting any existing table at ``path``, and return the stored table."""
    filesystem.check_replaceable(df.sparkSession, path)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    filesystem.mark_finished(df.sparkSession, path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
