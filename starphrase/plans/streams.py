"""Replay a stored table through each streaming job in micro-batches and return the final result.

A replay shows what a job would have produced, without touching a live job's directories.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starphrase.operators.distribution import choose_task_count
from starphrase.plans.ingest import text_volume
from starphrase.sources.archive import unpack_files
from starphrase.sources.filesystem import batched_listing
from starphrase.sources.tables import Tables, read_table
from starphrase.streaming.complaints import ComplaintBursts, IssueRouting, NewComplaints
from starphrase.streaming.ingest import ExportIngestion
from starphrase.streaming.job import StreamJob
from starphrase.streaming.ratings import ComplaintAlerts, DailyRatings, RatingChanges
from starphrase.streaming.sources import (
    FILES_PER_BATCH,
    read_export_stream,
    read_feed_stream,
)
from starphrase.streaming.top_phrases import AppTopPhrases, GlobalTopPhrases
from starphrase.workspace import new_folder

BATCHES = 3

# Factories for the jobs that consume the feed. Each takes the reference tables and the job's working directory.
FEED_JOBS: dict[str, Callable[[Tables, str], StreamJob]] = {
    "global_top_phrases": lambda tables, folder: GlobalTopPhrases(
        tables.spark, folder, tables.stop_words()
    ),
    "app_top_phrases": lambda tables, folder: AppTopPhrases(
        tables.spark, folder, tables.app_stop_words()
    ),
    "daily_ratings": lambda tables, folder: DailyRatings(tables.spark, folder),
    "complaint_alerts": lambda tables, folder: ComplaintAlerts(
        tables.spark, folder, tables.read("reviews")
    ),
    "complaint_bursts": lambda tables, folder: ComplaintBursts(
        tables.spark, folder, tables.stop_words()
    ),
    "rating_changes": lambda tables, folder: RatingChanges(tables.spark, folder),
    "issue_routing": lambda tables, folder: IssueRouting(
        tables.spark, folder, tables.read("watchlist"), tables.read("issue_terms")
    ),
    "new_complaints": lambda tables, folder: NewComplaints(
        tables.spark, folder, tables.reviews(), tables.stop_words()
    ),
}


def replay_feed(job: StreamJob, feed: DataFrame, batches: int = BATCHES) -> DataFrame:
    """Write the feed to files, run the job over them in micro-batches, and return its stored result."""
    n_rows = feed.count()
    n_partitions = choose_task_count(job.spark, n_rows // batches)
    input_dir = f"{job.folder}/inbox"
    feed.write.option(
        "maxRecordsPerFile", math.ceil(n_rows / (batches * n_partitions))
    ).parquet(input_dir)
    n_files = len(read_table(job.spark, "review_feed", input_dir).inputFiles())
    source = read_feed_stream(
        job.spark, input_dir, files_per_batch=math.ceil(n_files / batches)
    )
    job.start(source, state_partitions=n_partitions).awaitTermination()
    return job.result()


def stream_ingest_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV exports as a stream and return the file count, row count and text volume per app."""
    files = Tables(spark, data_dir).read("review_files")
    folder = new_folder(spark, "stream_ingest_exports")
    input_dir = unpack_files(files, f"{folder}/inbox")
    job = ExportIngestion(spark, folder, input_dir)
    files_per_batch = min(FILES_PER_BATCH, max(1, math.ceil(files.count() / BATCHES)))
    with batched_listing(spark):
        job.start(
            read_export_stream(spark, input_dir, files_per_batch)
        ).awaitTermination()
    n_files = F.count_distinct("file_path").alias("n_files")
    return (
        job.result()
        .groupBy("app_name")
        .agg(n_files, *[expr.alias(name) for name, expr in text_volume().items()])
    )


def stream_global_top_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the 1000 most frequent (rating, bigram) pairs in the feed."""
    return _replay_job("global_top_phrases", Tables(spark, data_dir))


def stream_app_top_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the top ten bigrams per app and rating in the feed, with edits replacing earlier versions."""
    return _replay_job("app_top_phrases", Tables(spark, data_dir))


def stream_daily_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate deliveries and ratings by app and posting date, updating past days when late data arrives."""
    return _replay_job("daily_ratings", Tables(spark, data_dir))


def stream_complaint_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag one-day sliding windows where an app's one-star share is well above its stored review baseline."""
    return _replay_job("complaint_alerts", Tables(spark, data_dir))


def stream_complaint_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of a repeated complaint about an app in the feed, with their start and end times."""
    return _replay_job("complaint_bursts", Tables(spark, data_dir))


def stream_rating_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reviews in the feed whose rating changed between their first and latest versions."""
    return _replay_job("rating_changes", Tables(spark, data_dir))


def stream_issue_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route one-star deliveries for watchlist apps to a queue for each issue theme they mention."""
    return _replay_job("issue_routing", Tables(spark, data_dir))


def stream_new_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find complaints in the feed that do not appear in the app's stored one-star reviews."""
    return _replay_job("new_complaints", Tables(spark, data_dir))


def _replay_job(name: str, tables: Tables) -> DataFrame:
    job = FEED_JOBS[name](tables, new_folder(tables.spark, f"stream_{name}"))
    return replay_feed(job, tables.read("review_feed"))
