"""Tests for how streaming jobs handle late data, crashes and restarts."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from starphrase.plans.streams import FEED_JOBS, replay_feed
from starphrase.sources.tables import Tables
from starphrase.streaming.ingest import ExportIngestion
from starphrase.streaming.job import STATE_DEFAULTS
from starphrase.streaming.ratings import ComplaintAlerts, RatingChanges
from starphrase.streaming.repeats import WIDE_STREAM_PARTITIONS
from starphrase.streaming.sources import read_export_stream, read_feed_stream
from starphrase.streaming.top_phrases import AppTopPhrases
from starphrase.workspace import shared_root
from tests.comparison import assert_matches_sql
from tests.sample_data import HEADER, NOON, feed, review, reviews


def crash_before_checkpoint_commit(job, stream_df):
    """Write one micro-batch, then fail before Spark commits it so that it is replayed on restart."""
    original_store = job._store

    def store_and_crash(batch_df, batch_id):
        original_store(batch_df, batch_id)
        raise RuntimeError("crashed")

    job._store = store_and_crash
    with pytest.raises(StreamingQueryException, match="crashed"):
        job.start(stream_df, state_partitions=2).awaitTermination()


@pytest.mark.parametrize("name", FEED_JOBS)
def test_job_recovers_from_crash_with_late_and_duplicate_rows(
    spark, odd_dir, tmp_path, name
):
    tables = Tables(spark, odd_dir)
    deliveries = pq.read_table(tables.path("review_feed"))
    input_dir = tmp_path / "inbox"
    job_dir = str(tmp_path / "job")
    input_dir.mkdir()

    pq.write_table(deliveries[::-2], input_dir / "every_other.parquet")
    crash_before_checkpoint_commit(
        FEED_JOBS[name](tables, job_dir), read_feed_stream(spark, str(input_dir))
    )
    pq.write_table(deliveries, input_dir / "all.parquet")
    job = FEED_JOBS[name](tables, job_dir)
    job.start(
        read_feed_stream(spark, str(input_dir)), state_partitions=WIDE_STREAM_PARTITIONS
    ).awaitTermination()

    assert_matches_sql(job.result(), f"stream_{name}", odd_dir)


def test_stream_with_many_partitions_deduplicates_before_shuffle(spark, tmp_path):
    versions = [
        review("x", score, delivery_id=score, review_id=7, posted_at=NOON)
        for score in (1, 5)
    ]
    feed(spark, versions * 500).coalesce(1).write.parquet(str(tmp_path / "inbox"))
    job = RatingChanges(spark, str(tmp_path / "job"))
    query = job.start(
        read_feed_stream(spark, str(tmp_path / "inbox")),
        state_partitions=WIDE_STREAM_PARTITIONS,
    )
    query.awaitTermination()

    assert job.result().collect() == [(7, "Notes", 1, 5, 1, NOON)]
    [dedupe_operator] = [
        op
        for op in query.recentProgress[0].stateOperators
        if op.operatorName == "dedupe"
    ]
    assert dedupe_operator.customMetrics["numDroppedDuplicateRows"] == 0


@pytest.mark.parametrize("name", ["complaint_bursts", "new_complaints"])
def test_job_handles_large_stop_list_without_leaking_checkpoints(
    spark, odd_dir, tmp_path, nothing_is_small, name
):
    tables = Tables(spark, odd_dir)
    job = FEED_JOBS[name](tables, str(tmp_path))
    checkpoints_before = set(Path(shared_root(spark)).glob("*/rdd-*"))
    assert_matches_sql(
        replay_feed(job, tables.read("review_feed"), batches=2),
        f"stream_{name}",
        odd_dir,
    )
    assert (
        checkpoints_before
        and set(Path(shared_root(spark)).glob("*/rdd-*")) <= checkpoints_before
    )


def test_report_deletes_rankings_for_group_emptied_by_edit(spark, stop, tmp_path):
    job = AppTopPhrases(spark, str(tmp_path / "job"), stop)
    input_dir = str(tmp_path / "inbox")
    initial_rows = [
        review("slow sync", review_id=1),
        review("ugly icons", app="Chess", review_id=2),
    ]
    for rows in (
        initial_rows,
        [review("fast sync", 5, review_id=1, delivery_id=9, posted_at=NOON)],
    ):
        feed(spark, rows).write.mode("append").parquet(input_dir)
        job.start(
            read_feed_stream(spark, input_dir), state_partitions=1
        ).awaitTermination()
    assert sorted(job.result().collect()) == [
        ("Chess", 1, 1, "ugly icons", 1),
        ("Notes", 5, 1, "fast sync", 1),
    ]


def test_alert_is_retracted_when_new_reviews_lower_complaint_rate(spark, tmp_path):
    job = ComplaintAlerts(
        spark, str(tmp_path / "job"), reviews(spark, [review("x", 1), review("x", 5)])
    )
    input_dir = str(tmp_path / "inbox")
    alert_counts = []
    for first_id, scores in ((0, [1, 1, 1, 5]), (10, [5])):
        rows = [
            review("x", score, delivery_id=i, posted_at=NOON)
            for i, score in enumerate(scores, first_id)
        ]
        feed(spark, rows).write.mode("append").parquet(input_dir)
        job.start(
            read_feed_stream(spark, input_dir), state_partitions=1
        ).awaitTermination()
        alert_counts.append(job.result().count())
    assert alert_counts == [4, 0]
    assert spark.conf.get("spark.sql.shuffle.partitions") == "4"
    assert all(spark.conf.get(key, None) is None for key in STATE_DEFAULTS)


def test_exports_are_ingested_exactly_once_and_invalid_files_quarantined(
    spark, tmp_path
):
    inbox = tmp_path / "inbox"
    job_dir = str(tmp_path / "job")
    inbox.mkdir()
    (inbox / "First [1] 100%.csv").write_text(f"{HEADER}\n1,2,text,5,,,\n")
    (inbox / "Wrong.csv").write_text("score,content\n5,text\n")
    crash_before_checkpoint_commit(
        ExportIngestion(spark, job_dir, str(inbox)),
        read_export_stream(spark, str(inbox)),
    )

    (inbox / "Second.csv").write_text(f"{HEADER}\n2,2,text,5,,,\n")
    (inbox / "Bare.csv").write_text("score,content\n")
    (inbox / "Third.csv.tmp").write_text(f"{HEADER}\n3,2,text,5,,,\n")
    job = ExportIngestion(spark, job_dir, str(inbox))
    job.start(read_export_stream(spark, str(inbox))).awaitTermination()

    ingested_rows = job.result().select("review_id", "file_path").collect()
    assert sorted(ingested_rows) == [(1, "First [1] 100%.csv"), (2, "Second.csv")]
    assert {
        row.file_path for row in spark.read.parquet(job.rejected_path).collect()
    } == {"Wrong.csv", "Bare.csv"}
