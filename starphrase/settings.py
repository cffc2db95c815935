"""Spark session settings that the library reads or temporarily overrides."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

AQE_ENABLED = "spark.sql.adaptive.enabled"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
SHUFFLE_CLEANUP_ENABLED = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
WHOLE_STAGE_CODEGEN = "spark.sql.codegen.wholeStage"
OBJECT_HASH_FALLBACK_THRESHOLD = (
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"
)
PARQUET_DICTIONARY_ENABLED = "parquet.enable.dictionary"
BROADCAST_BYTES = "spark.starphrase.broadcastBytes"
INLINE_TERMS = "spark.starphrase.inlineTerms"
STORE_BUCKETS = "spark.starphrase.storeBuckets"


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, of a table that may be broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES, str(32 * 2**20)))


def inline_limit(spark: SparkSession) -> int:
    """Return the maximum number of words or phrases that may be inlined in a query as literals."""
    return int(spark.conf.get(INLINE_TERMS, "20000"))


def store_buckets(spark: SparkSession) -> int:
    """Return the bucket count for new stored tables. A table's bucket count is fixed at creation."""
    return int(
        spark.conf.get(STORE_BUCKETS, str(spark.sparkContext.defaultParallelism))
    )


def filter_unset_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> dict[str, object]:
    """Return the entries of ``settings`` that are not explicitly set in the session."""
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }


@contextmanager
def scoped_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Apply settings within a ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
