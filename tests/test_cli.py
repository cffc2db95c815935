"""CLI tests that run in the shared Spark test session."""

import pytest

from starphrase.cli import main
from starphrase.stores.reviews import ReviewStore
from starphrase.streaming.ratings import DailyRatings
from tests.sample_data import HEADER, NOON, feed, review, reviews


def run(*args):
    return main([str(arg) for arg in args])


@pytest.fixture
def exports(tmp_path):
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    (export_dir / "Chess Club.csv").write_text(
        f"{HEADER}\n1,1,The app keeps crashing,1,,,\n2,2,Lovely puzzles,5.0,,,\n"
    )
    return export_dir


def test_validate_watch_and_run_all_process_exports(spark, exports, tmp_path, capsys):
    assert (
        run("validate", "--exports", exports, "--output", tmp_path / "quarantine") == 0
    )
    assert "ok|" in capsys.readouterr().out
    assert (
        run("watch-exports", "--exports", exports, "--output", tmp_path / "stream") == 0
    )
    assert spark.read.parquet(f"{tmp_path}/stream/reviews").count() == 2
    assert (
        run(
            "run-all",
            "--exports",
            exports,
            "--output",
            tmp_path / "all",
            "--watch",
            "chess",
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/all/watchlist_drilldown").count() == 2


def test_feed_can_be_upserted_and_streamed(spark, tmp_path, capsys):
    base_dir = f"{tmp_path}/reviews.parquet"
    feed_dir = f"{tmp_path}/feed"
    reviews(spark, [review("before")]).write.parquet(base_dir)
    feed(spark, [review("after", posted_at=NOON)]).write.parquet(feed_dir)
    assert (
        run(
            "update",
            "reviews",
            "--load",
            base_dir,
            "--feed",
            feed_dir,
            "--output",
            tmp_path / "store",
        )
        == 0
    )
    assert [
        row.content for row in ReviewStore(spark, f"{tmp_path}/store").read().collect()
    ] == ["after"]
    assert (
        run(
            "watch-feed",
            "daily_ratings",
            "--feed",
            feed_dir,
            "--data",
            tmp_path,
            "--output",
            tmp_path / "job",
        )
        == 0
    )
    assert DailyRatings(spark, f"{tmp_path}/job").result().first().n_negative == 1
    stdout = capsys.readouterr().out
    assert "updated" in stdout and "2025-07-10" in stdout


@pytest.mark.parametrize("store", ["phrase-counts", "monthly-counts"])
def test_count_store_can_be_saved_as_plain_parquet(spark, tmp_path, store):
    base_dir, feed_dir, store_dir, save_dir = (
        f"{tmp_path}/{name}" for name in ("reviews", "feed", "kept", "saved")
    )
    reviews(spark, [review("slow sync")]).write.parquet(base_dir)
    feed(spark, [review("slow sync", review_id=9)]).write.parquet(feed_dir)
    assert (
        run(
            "update",
            store,
            "--load",
            base_dir,
            "--feed",
            feed_dir,
            "--output",
            store_dir,
            "--save",
            save_dir,
        )
        == 0
    )
    assert spark.read.parquet(save_dir).select(
        "rating", "bigram", "count"
    ).collect() == [(1, "slow sync", 2)]


def test_query_is_run_by_name(spark, odd_dir, capsys):
    assert run("query", "row_count", "--data", odd_dir) == 0
    assert "n_with_text" in capsys.readouterr().out


def test_missing_input_fails_and_preserves_existing_output(spark, tmp_path):
    missing_path = tmp_path / "missing"
    existing_file = tmp_path / "dataset" / "earlier.parquet"
    existing_file.parent.mkdir()
    existing_file.touch()
    assert (
        run("prepare", "--exports", missing_path, "--output", existing_file.parent) == 1
    )
    assert run("sentiment-drivers", "--report", missing_path) == 1
    assert run("drilldown", "--report", missing_path, "--watch", "chess") == 1
    assert existing_file.exists()


def test_prepare_refuses_to_overwrite_non_output_directory(spark, exports):
    assert (
        run("prepare", "--exports", exports, "--output", exports, "--target-rows", 0)
        == 1
    )
    assert (exports / "Chess Club.csv").exists()
