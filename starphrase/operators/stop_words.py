"""Stop word lists, stored as a table of ``word`` and ``list_name``."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starphrase.operators.terms import TermSet

# The list of words that are noise in cross-app reports but informative in per-app reports.
GLOBAL_ONLY = "global_only"

# Words that are common in app-store reviews and say nothing about an app's quality, by category.
APP_REVIEW_WORDS = {
    "brands": (
        "candy crush saga king dropbox box facebook lite fb meta messenger message messaging flipboard flip "
        "instagram insta ig reel reels line lineapp microsoft powerpoint ppt pptx word doc docx office whatsapp "
        "slide slides document file"
    ),
    "devices": "app apps application apk android ios google play store phone mobile cell device tablet screen",
    GLOBAL_ONLY: "subway surfer",
    "usage": (
        "install installed uninstall download downloading update updating updated version internet wifi data "
        "connection account login log sign use using used user open opening start load loading working works"
    ),
    "filler": (
        "just really very much many lot bit little get got getting make made making try tried trying want wanted "
        "wants know think say said way thing things stuff also even still back well one two first"
    ),
    "time": (
        "time times day days today yesterday tomorrow week weeks month months year years now minute minutes hour "
        "hours since ago long"
    ),
    "courtesy": "please plz pls help fix fixed fixing issue problem thanks thank thx",
}


def default_stop_lists(spark: SparkSession, extra: Iterable[str] = ()) -> DataFrame:
    """Build the default stop lists: Spark's English stop words, the app-review words and ``extra``."""
    stop_lists = {name: words.split() for name, words in APP_REVIEW_WORDS.items()}
    stop_lists |= {
        "english": StopWordsRemover.loadDefaultStopWords("english"),
        "extra": list(extra),
    }
    rows = [
        {"word": word, "list_name": name}
        for name, words in stop_lists.items()
        for word in words
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def global_stop_words(stop_lists: DataFrame) -> TermSet:
    """Return the lowercased stop words from all lists."""
    return TermSet.from_table(stop_lists, F.lower("word"))


def per_app_stop_words(stop_lists: DataFrame) -> TermSet:
    """Return the stop words from every list except ``GLOBAL_ONLY``, which is for cross-app reports."""
    return global_stop_words(stop_lists.filter(F.col("list_name") != GLOBAL_ONLY))


def english_stop_words(stop_lists: DataFrame) -> TermSet:
    """Return only the general English stop words, so brand names are not filtered out."""
    return global_stop_words(stop_lists.filter(F.col("list_name") == "english"))
