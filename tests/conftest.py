"""Shared fixtures: the Spark session and test data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from hypothesis import settings
from pyspark.sql import SparkSession

from starphrase.operators.terms import TermSet
from starphrase.settings import BROADCAST_BYTES, INLINE_TERMS, scoped_settings
from tests import sample_data

settings.register_profile(
    "spark", max_examples=5, deadline=None, database=None, derandomize=True
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[4]")
        .appName("starphrase tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        # Use a time zone far from UTC, with daylight saving, to expose results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "Australia/Adelaide")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(data_root, tmp_path_factory) -> str:
    """Directory containing the smallest dataset, with edge-case rows added to each table."""
    return sample_data.write_edge_case_tables(
        data_root / "sf0.001", tmp_path_factory.mktemp("odd")
    )


@pytest.fixture(scope="session")
def empty_dir(data_root, tmp_path_factory) -> str:
    """Directory containing an empty copy of every table."""
    return sample_data.write_empty_tables(
        data_root / "sf0.001", tmp_path_factory.mktemp("empty")
    )


@pytest.fixture(scope="session")
def stop() -> TermSet:
    return TermSet(
        ["a", "and", "app", "fix", "is", "it", "no", "not", "please", "s", "t", "the"]
    )


@pytest.fixture
def nothing_is_small(spark):
    """Disable broadcasting and term inlining to force the large-table code paths."""
    with scoped_settings(
        spark,
        {
            BROADCAST_BYTES: 0,
            INLINE_TERMS: 0,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        },
    ):
        yield
