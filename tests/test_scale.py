"""Scalability checks on physical plans and working directory management."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest

from starphrase.operators.joins import broadcast_if_small
from starphrase.plans.catalog import QUERIES
from starphrase.settings import BROADCAST_BYTES, scoped_settings
from starphrase.workspace import (
    CHECKPOINT_DIR,
    Scratch,
    keep,
    materialize,
    new_folder,
    shared_root,
    temporary_results,
)

SINGLE_PASS_QUERIES = [
    "app_distinctive_phrases",
    "approx_app_overlap",
    "approx_frequent_phrases",
    "bridged_phrases",
    "category_top_phrases",
    "emerging_complaints",
    "issue_theme_breakdown",
    "monthly_phrase_trends",
    "negated_phrases",
    "phrase_cardinality",
    "phrase_rating_profile",
    "review_funnel",
    "search_reviews",
    "stop_word_candidates",
    "stop_word_impact",
    "top_k",
    "top_n_per_group",
    "top_ngrams_by_rating",
]


@pytest.fixture
def plans_of(spark, odd_dir, capsys, monkeypatch):
    """Return a function that runs a query and captures the executed plans of its checkpoints and result."""
    checkpointed_dfs = []
    dataframe_cls = type(spark.range(0))
    checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df: checkpointed_dfs.append(df) or checkpoint(df),
    )

    def get_final_plan(df):
        with scoped_settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
            df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    def capture_plans(query):
        result_df = query(spark, odd_dir)
        result_df.collect()
        return "".join(map(get_final_plan, [*checkpointed_dfs, result_df]))

    return capture_plans


@pytest.mark.parametrize("name", SINGLE_PASS_QUERIES)
def test_text_is_tokenized_once_without_python_udfs(plans_of, name):
    plans = plans_of(QUERIES[name])
    assert (
        len(re.findall(r"regexp_extract_all\(lower\((?:coalesce\()?content", plans))
        == 1
    )
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plans)


def test_window_group_limit_is_applied_before_shuffle(plans_of):
    shuffle_by_group = r"Exchange hashpartitioning\(app_name#\d+, rating#\d+, \d+\)"
    assert re.search(
        rf"{shuffle_by_group}.*\n.*WindowGroupLimit.*Partial",
        plans_of(QUERIES["top_n_per_group"]),
    )


def test_watchlist_matching_uses_equi_join(plans_of):
    assert not re.search("Cartesian|NestedLoop", plans_of(QUERIES["watchlist_matches"]))


@pytest.mark.parametrize(("limit", "is_broadcast"), [(10_000, True), (100, False)])
def test_broadcast_respects_size_threshold(spark, plans_of, limit, is_broadcast):
    with scoped_settings(
        spark, {BROADCAST_BYTES: limit, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        plans = plans_of(
            lambda *_: spark.range(500).join(broadcast_if_small(spark.range(50)), "id")
        )
    assert ("BroadcastHashJoin" in plans) == is_broadcast


def test_work_dirs_are_unique_and_under_session_checkpoint_dir(spark):
    assert new_folder(spark, "job").startswith(spark.conf.get(CHECKPOINT_DIR))
    assert new_folder(spark, "job") != new_folder(spark, "job")


def test_cleanup_removes_only_temporary_results(spark):
    def list_part_files():
        return set(Path(shared_root(spark)).rglob("part-*"))

    retained_df = materialize(spark.range(3))
    files_before = list_part_files()
    with temporary_results(), Scratch(spark, "job") as scratch:
        assert scratch.store(keep(materialize(retained_df), "job")).count() == 3
    assert list_part_files() <= files_before and retained_df.count() == 3


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=CHECKPOINT_DIR):
        shared_root(SimpleNamespace(conf={}, sparkContext=context))
