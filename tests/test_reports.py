"""Tests for the four reports and their CSV output on a small set of reviews."""

import csv
import logging

import pytest

from starphrase.analyses import counts
from tests.sample_data import review, reviews, table

REVIEWS = [
    review("Great game, GREAT game!", 5, "Chess%20Club"),
    review("Not a good game", 1, "Chess%20Club"),
    review("It doesn't work", 1, "Chess%20Club"),
    review("Crashes. Please fix the app. Terrible support", "1.0"),
    review("Café très bon 10/10", "4.7"),
    review("!!! 5", 5),
    review("x y ok", 3),
    review(None, 2),
    review("great game", 5, None),
    review("slow sync", "n/a"),
    review("wonderful", 17),
]
EXPECTED_GLOBAL_CSV = """rating,bigram,count
5,great game,3
,slow sync,1
1,crashes terrible,1
1,doesn work,1
1,good game,1
1,terrible support,1
3,y ok,1
4,caf tr,1
4,tr bon,1
5,game great,1
"""
EXPECTED_APP_CSV = """app_name,rating,rank,bigram,count
Chess%20Club,1,1,doesn work,1
Chess%20Club,1,2,good game,1
Chess%20Club,5,1,great game,2
Chess%20Club,5,2,game great,1
Notes,,1,slow sync,1
Notes,1,1,crashes terrible,1
Notes,1,2,terrible support,1
Notes,3,1,y ok,1
Notes,4,1,caf tr,1
Notes,4,2,tr bon,1
"""


@pytest.fixture(scope="module")
def dataset(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("dataset") / "reviews")
    reviews(spark, REVIEWS).write.parquet(path)
    return path


def watchlist(spark, *patterns):
    return table(spark, "priority bigint, pattern string", enumerate(patterns, 1))


def read_csv_text(directory):
    return "".join(
        part_file.read_text() for part_file in sorted(directory.glob("*.csv"))
    )


def test_duplicating_input_multiplies_bigram_counts(spark, stop):
    base_counts = counts.count_bigrams_by_rating(
        reviews(spark, REVIEWS), stop
    ).collect()
    tripled_counts = counts.count_bigrams_by_rating(
        reviews(spark, REVIEWS[::-1] * 3), stop
    ).collect()
    assert set(tripled_counts) == {
        (rating, bigram, 3 * count) for rating, bigram, count in base_counts
    }
