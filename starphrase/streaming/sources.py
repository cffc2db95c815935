"""Streaming file sources that read from landing directories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from starphrase.sources.exports import LISTING_OPTIONS
from starphrase.sources.tables import SCHEMAS

FILES_PER_BATCH = 1000
# By default Spark ignores files over a week older than the newest one, which could skip copied files.
MAX_FILE_AGE = "36500d"
FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def read_feed_stream(
    spark: SparkSession, landing_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream deliveries of fetched reviews from Parquet files."""
    return (
        _file_reader(spark, files_per_batch)
        .schema(SCHEMAS["review_feed"])
        .parquet(landing_dir)
    )


def read_export_stream(
    spark: SparkSession, landing_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the ``path`` of each CSV export under ``landing_dir``. Incomplete ``.csv.tmp`` uploads are ignored.

    The stream does not read file contents, so each batch can split its files, however large, across many tasks.
    """
    reader = _file_reader(spark, files_per_batch).options(**LISTING_OPTIONS)
    return reader.load(landing_dir, "binaryFile", FILE_SCHEMA).select("path")


def _file_reader(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=MAX_FILE_AGE
    )
