"""Tests for reading, validating and loading CSV exports, using synthetic valid and malformed files."""

import csv
import io
import logging
import shutil

import pytest
from hypothesis import strategies as st
from starphrase.plans.audits import audit_scores
from tests.comparison import connect
from tests.sample_data import HEADER, review, reviews, table

SAMPLE_CSV_RECORD = "1,2,slow sync,1,3,1.0.0,2024-03-01 12:00:00"
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
FIELD_STRATEGY = st.lists(st.sampled_from([*'a ,"\n\r\\#é\t', "\r\n"]), max_size=4).map(
    "".join
)
RECORDS_STRATEGY = st.lists(
    st.lists(FIELD_STRATEGY, min_size=1, max_size=9), min_size=25, max_size=25
)


def write_files(directory, bodies):
    for name, body in bodies.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(body.encode())
    return str(directory)


@pytest.fixture
def exports(tmp_path):
    bodies = {
        "a/My App.csv": f"{HEADER}\n{SAMPLE_CSV_RECORD}\n2,3,short\n",
        "b/Notes.csv": f"{HEADER}\n{SAMPLE_CSV_RECORD}",
        "b/Swapped.csv": "score,content\n5,fine",
        "b/Notes.csv.tmp": f"{HEADER}\n{SAMPLE_CSV_RECORD}",
    }
    return write_files(tmp_path / "in box", bodies)


def test_score_audit_quarantines_invalid_rows(spark, tmp_path):
    audit_scores(
        reviews(spark, [review("x", score) for score in (5, None, "n/a", 0)]),
        str(tmp_path / "bad"),
    )
    quarantined_df = spark.read.parquet(str(tmp_path / "bad")).select(
        "unique_id", "status"
    )
    assert sorted(quarantined_df.collect()) == [
        (1, "missing"),
        (2, "unparsable"),
        (3, "out_of_range"),
    ]
