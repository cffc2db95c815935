"""Match watchlist patterns in app names, and issue terms in review text.

Both are "contains" predicates, which Spark would run as nested loop joins. Each is rewritten as an equi-join
on the pattern's prefix, followed by the full predicate, so neither side has to be small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starphrase.functions.names import decode_app_name
from starphrase.functions.text import sliding_window, tokenize
from starphrase.operators.joins import (
    broadcast_if_small,
    join_lookup,
    materialize_with_size,
)

ANCHOR_CHARS = 3


class WatchlistMatcher:
    """Matches watchlist patterns in decoded app names. Patterns are literal and case-insensitive."""

    def __init__(self, watchlist: DataFrame):
        prefix = F.left(F.lower("pattern"), F.lit(ANCHOR_CHARS)).alias("_anchor")
        self._entries = broadcast_if_small(
            watchlist.select("priority", "pattern", prefix)
        )

    def match(self, apps: DataFrame) -> DataFrame:
        """Join each row to the entries in its ``app_name``, adding ``display_name``, ``priority`` and ``pattern``."""
        name = F.lower("display_name")
        substrings = [
            F.regexp_extract_all(name, F.lit(f"(?s)(?=(.{{{length}}}))"), 1)
            for length in range(ANCHOR_CHARS + 1)
        ]
        return (
            apps.withColumn("display_name", decode_app_name("app_name"))
            .withColumn("_anchor", F.explode(F.array_distinct(F.concat(*substrings))))
            .join(self._entries, "_anchor")
            .filter(F.contains(name, F.lower("pattern")))
            .drop("_anchor")
        )


class TermMatcher:
    """Matches each ``term`` in review text as a sequence of consecutive words.

    Stop words are not removed, and a term without words matches nothing.
    """

    def __init__(self, terms: DataFrame):
        words = tokenize("term")
        normalized = F.concat(F.array_join(words, " "), F.lit(" "))
        self._columns = terms.columns
        self._terms = materialize_with_size(
            terms.withColumns({"_word_0": F.get(words, 0), "_wording": normalized})
        )
        self._longest = self._terms.rows.agg(F.max(F.size(words))).first()[0] or 1

    def match(self, reviews: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return one row per match in ``content``, with the review's ``keys`` and all the columns of the term."""
        word_cols = [f"_word_{offset}" for offset in range(self._longest)]
        windows = reviews.select(*keys, tokenize("content").alias("_words"))
        windows = windows.select(*keys, sliding_window("_words", word_cols))
        if self._terms.is_small:
            candidates = windows.join(self._terms.join_side(), "_word_0")
        else:
            word_counts = windows.groupBy("_word_0").agg(F.count("*").alias("_uses"))
            candidates = join_lookup(
                windows,
                self._terms.rows.join(word_counts, "_word_0"),
                ["_word_0"],
                "_uses",
            )
        return candidates.filter(
            F.startswith(F.concat_ws(" ", *word_cols, F.lit("")), "_wording")
        ).select(*keys, *self._columns)
