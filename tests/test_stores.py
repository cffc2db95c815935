"""Tests for how stored tables handle duplicate, out-of-order and interrupted updates."""

from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from starphrase.settings import STORE_BUCKETS, scoped_settings
from starphrase.sources.keyed_table import KeyedTable
from starphrase.sources.tables import replace_table
from starphrase.stores.monthly_counts import MonthlyCountStore
from starphrase.stores.phrase_counts import PhraseCountStore
from starphrase.stores.reviews import ReviewStore
from tests.comparison import assert_same_rows
from tests.sample_data import feed, review, reviews, table

JANUARY, FEBRUARY, MARCH = (datetime(2025, month, 15) for month in (1, 2, 3))
STORED_REVIEWS = [
    review("slow sync", review_id=1, posted_at=JANUARY),
    review("slow sync", review_id=2, posted_at=FEBRUARY),
    review("ugly icons", review_id=3, posted_at=JANUARY),
    review("lost notes", review_id=None),
]
FETCHED_REVIEWS = [
    review("fast sync", 5, review_id=3, posted_at=MARCH, delivery_id=10),
    review("old words", review_id=2, delivery_id=11),
    review("slow sync", review_id=4, posted_at=FEBRUARY, delivery_id=12),
]
CURRENT_COUNTS = [(1, "slow sync", 3), (5, "fast sync", 1)]


class SimulatedJobFailure(Exception):
    """Raised to simulate the job being killed."""


def stop_here(*_, **__):
    raise SimulatedJobFailure


def get_parquet_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*.parquet")}


def test_keyed_table_upserts_deletes_and_compacts(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), ["key"], compact_after=2)
    updates = [
        {None: 1, 1: 1, 2: 1},
        {1: 2},
        {None: 0, 1: 3},
        {3: 4},
        {None: 5},
        {2: 0},
        {9: 0},
    ]
    expected = {}
    for version, update in enumerate(updates):
        with scoped_settings(spark, {STORE_BUCKETS: 1}):
            keyed_table.upsert(
                table(spark, "key int, n int", update.items()),
                version,
                delete_where=F.col("n") == 0,
            )
        expected = {key: n for key, n in (expected | update).items() if n}
        assert_same_rows(
            KeyedTable(spark, str(tmp_path), ["key"]).read().collect(), expected.items()
        )
    assert min(path.name for path in tmp_path.iterdir()) == "00000003-full"
    assert dict(keyed_table.read(as_of=4).collect()) == {None: 5, 1: 3, 2: 1, 3: 4}


def test_keyed_table_reads_and_rewrites_only_affected_buckets(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), ["id"], compact_after=1)
    keyed_table.replace(spark.range(40).withColumn("n", F.lit(0)), 0)
    for version in (1, 2, 3):
        joined_df = keyed_table.with_stored(spark.range(7, 8), "stored")
        assert len({path.split("/")[-2] for path in joined_df.inputFiles()}) == 1
        keyed_table.upsert(
            joined_df.select("id", (F.col("stored.n") + 1).alias("n")), version
        )
    assert len(list(tmp_path.glob("*-full/bucket=*"))) == 4
    assert len({path.name for path in tmp_path.glob("*-changes/bucket=*")}) == 1
    assert dict(keyed_table.read().collect()) == dict.fromkeys(range(40), 0) | {7: 3}
    assert keyed_table.written_at(2).collect() == [(7, 2)]


def test_keyed_table_ignores_duplicate_and_uncommitted_versions(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), ["id"])
    keyed_table.replace(spark.range(2), 0)
    keyed_table.replace(spark.range(9), 0)
    with pytest.raises(Exception, match="lost executor"):
        keyed_table.upsert(
            spark.range(5).filter(
                F.assert_true(F.col("id") < 4, "lost executor").isNull()
            ),
            1,
        )
    assert (keyed_table.latest_version(), keyed_table.read().count()) == (0, 2)
    keyed_table.upsert(spark.range(5), 1)
    assert keyed_table.read().count() == 5


def test_keyed_table_retains_versions_from_previous_runs(spark, tmp_path):
    KeyedTable(spark, str(tmp_path), ["id"]).replace(spark.range(1), 0)
    reopened_table = KeyedTable(spark, str(tmp_path), ["id"])
    for version in (1, 2, 3):
        reopened_table.replace(spark.range(1), version)
    assert sorted(int(path.name[:8]) for path in tmp_path.iterdir()) == [0, 2, 3]


def test_review_merge_is_idempotent_and_independent_of_batching(spark, tmp_path):
    store = ReviewStore(spark, str(tmp_path))
    store.load(reviews(spark, STORED_REVIEWS))
    stale_rows = [
        review("older", review_id=key, posted_at=JANUARY, delivery_id=20 + key)
        for key in (3, 4)
    ]
    for batch in (FETCHED_REVIEWS[1:], FETCHED_REVIEWS[:1], stale_rows):
        store.merge(feed(spark, batch))

    mtimes_before = get_parquet_mtimes(tmp_path)
    assert store.merge(feed(spark, FETCHED_REVIEWS * 2)) == 0
    assert get_parquet_mtimes(tmp_path) == mtimes_before
    assert sorted(store.read().select("review_id", "outcome", "content").collect()) == [
        (1, "unchanged", "slow sync"),
        (2, "stale_ignored", "slow sync"),
        (3, "updated", "fast sync"),
        (4, "inserted", "slow sync"),
    ]
    assert [
        row.content for row in spark.read.parquet(store.quarantine_path).collect()
    ] == ["lost notes"]


def test_large_merge_shuffles_once_and_read_has_no_shuffle(
    spark, tmp_path, nothing_is_small, monkeypatch, capsys
):
    dataframe_cls = type(spark.range(0))
    write = dataframe_cls.write
    monkeypatch.setattr(
        dataframe_cls, "write", property(lambda df: df.explain() or write.fget(df))
    )
    store = ReviewStore(spark, str(tmp_path))
    store.load(reviews(spark, STORED_REVIEWS))
    assert store.merge(feed(spark, FETCHED_REVIEWS)) == 3
    assert (
        max(
            plan.count("Exchange")
            for plan in capsys.readouterr().out.split("== Physical Plan ==")
        )
        == 1
    )
    store.read().explain()
    assert "Exchange" not in capsys.readouterr().out


def test_load_and_first_merge_avoid_extra_scans_for_row_counts(
    spark, tmp_path, monkeypatch
):
    input_df = replace_table(reviews(spark, STORED_REVIEWS), f"{tmp_path}/reviews")
    dataframe_cls = type(input_df)
    scan_counts = Counter()

    def track_scans(action):
        return lambda df: scan_counts.update(df.inputFiles()) or action(df)

    monkeypatch.setattr(
        dataframe_cls, "write", property(track_scans(dataframe_cls.write.fget))
    )
    for action in ("count", "checkpoint"):
        monkeypatch.setattr(
            dataframe_cls, action, track_scans(getattr(dataframe_cls, action))
        )
    store = ReviewStore(spark, f"{tmp_path}/store")
    store.load(input_df)
    assert store.merge(feed(spark, FETCHED_REVIEWS)) == 3
    # The input is scanned three times (quarantine, IDs and load); files written by the store are scanned once.
    assert {scan_counts.pop(path) for path in input_df.inputFiles()} == {3}
    assert set(scan_counts.values()) == {1}


@pytest.mark.parametrize(
    ("stored", "fetched", "n_changed", "n_current", "n_quarantined"),
    [
        ([], [], 0, 0, 0),
        ([], FETCHED_REVIEWS, 3, 3, 0),
        (STORED_REVIEWS, [], 0, 3, 1),
        (STORED_REVIEWS[3:] * 3, FETCHED_REVIEWS + STORED_REVIEWS[3:], 3, 3, 3),
        (STORED_REVIEWS * 3, FETCHED_REVIEWS * 2, 3, 4, 3),
    ],
)
def test_row_counts_with_empty_tables_and_null_or_duplicate_ids(
    spark, tmp_path, monkeypatch, stored, fetched, n_changed, n_current, n_quarantined
):
    monkeypatch.setattr("starphrase.operators.versions.MANY_VERSIONS", 2)
    store = ReviewStore(spark, str(tmp_path))
    store.load(reviews(spark, stored))
    assert [store.merge(feed(spark, fetched)) for _ in range(2)] == [n_changed, 0]
    assert store.read().count() == n_current
    assert spark.read.parquet(store.quarantine_path).count() == n_quarantined


@pytest.mark.parametrize("shares", [(0, 0, 0), (9, 9, 9), (9, 0, 9)])
def test_full_rewrite_and_incremental_write_produce_same_reviews(
    spark, tmp_path, monkeypatch, shares
):
    monkeypatch.setattr("starphrase.operators.versions.MANY_VERSIONS", 2)
    monkeypatch.setattr("starphrase.sources.keyed_table.ROWS_PER_PART", 1)
    store = ReviewStore(spark, str(tmp_path))
    store.load(
        reviews(
            spark,
            [
                *STORED_REVIEWS,
                *[review("undated", review_id=key) for key in (1, 1, 2, 5)],
            ],
        )
    )
    updates = [
        review("edited", review_id=key, posted_at=MARCH, delivery_id=20 + key)
        for key in (2, 4)
    ]
    updates.append(review("fetched", review_id=5, delivery_id=0))
    for threshold, batch, n_changed in zip(
        shares, (FETCHED_REVIEWS, FETCHED_REVIEWS + updates, updates), (3, 3, 0)
    ):
        monkeypatch.setattr("starphrase.stores.reviews.REWRITE_SHARE", threshold)
        assert store.merge(feed(spark, batch)) == n_changed
    assert sorted(store.read().select("review_id", "outcome", "content").collect()) == [
        (1, "unchanged", "slow sync"),
        (2, "updated", "edited"),
        (3, "updated", "fast sync"),
        (4, "inserted", "edited"),
        (5, "updated", "fetched"),
    ]


def test_failed_rewrite_preserves_existing_reviews(spark, tmp_path, monkeypatch):
    store = ReviewStore(spark, str(tmp_path))
    store.load(reviews(spark, STORED_REVIEWS))
    rows_before = store.read().collect()
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr("starphrase.sources.filesystem.mark_finished", stop_here)
        store.merge(feed(spark, FETCHED_REVIEWS))
    assert_same_rows(store.read().collect(), rows_before)
    assert store.merge(feed(spark, FETCHED_REVIEWS)) == 3


def test_counts_retract_superseded_versions_exactly_once(spark, stop, tmp_path):
    store = PhraseCountStore(spark, str(tmp_path), stop)
    store.load(reviews(spark, STORED_REVIEWS))
    store.merge(feed(spark, FETCHED_REVIEWS))
    mtimes_before = get_parquet_mtimes(tmp_path)
    store.merge(feed(spark, FETCHED_REVIEWS))
    assert get_parquet_mtimes(tmp_path) == mtimes_before
    assert_same_rows(store.read().collect(), CURRENT_COUNTS)


def test_counts_recover_after_failure_even_if_next_feed_differs(
    spark, stop, tmp_path, monkeypatch
):
    store = PhraseCountStore(spark, str(tmp_path), stop)
    store.load(reviews(spark, STORED_REVIEWS))
    monkeypatch.setattr(store._counts, "upsert", stop_here)
    with pytest.raises(SimulatedJobFailure):
        store.merge(feed(spark, FETCHED_REVIEWS[:1]))

    restarted_store = PhraseCountStore(spark, str(tmp_path), stop)
    assert_same_rows(
        restarted_store.read().collect(), [(1, "slow sync", 2), (1, "ugly icons", 1)]
    )
    restarted_store.merge(feed(spark, FETCHED_REVIEWS[1:]))
    assert_same_rows(restarted_store.read().collect(), CURRENT_COUNTS)


@pytest.mark.parametrize("stopped_in", [None, "_new_months", "_publish"])
def test_backfill_is_idempotent_and_rewrites_only_affected_months(
    spark, stop, tmp_path, monkeypatch, stopped_in
):
    store = MonthlyCountStore(spark, str(tmp_path), stop)
    store.load(reviews(spark, STORED_REVIEWS))
    january_mtimes = get_parquet_mtimes(tmp_path / "counts" / "month=2025-01-01")
    if stopped_in:
        with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
            patch.setattr(store, stopped_in, stop_here)
            store.merge(feed(spark, FETCHED_REVIEWS[:2]))
    else:
        store.merge(feed(spark, FETCHED_REVIEWS))
    store.load(reviews(spark, STORED_REVIEWS))
    store.merge(feed(spark, FETCHED_REVIEWS * 2))

    assert (
        january_mtimes
        and get_parquet_mtimes(tmp_path / "counts" / "month=2025-01-01")
        == january_mtimes
    )
    assert_same_rows(
        store.summary().collect(),
        [
            (None, 2, 2, 1, True),
            (date(2025, 1, 1), 2, 2, 0, False),
            (date(2025, 2, 1), 1, 2, 1, True),
            (date(2025, 3, 1), 1, 1, 1, True),
        ],
    )
