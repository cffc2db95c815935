"""Test the elements of an array column for membership in a set of words or phrases."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starphrase.functions import ColumnOrName, as_column
from starphrase.functions.fields import matches
from starphrase.operators.joins import SizedTable, join_lookup, materialize_with_size
from starphrase.operators.ranking import top_k
from starphrase.settings import inline_limit
from starphrase.workspace import materialize

# The format of words, phrases and their hashes. Entries in any other format, such as "don't", can never match.
TERM_PATTERN = "[a-z0-9 ]+"
MAX_INLINE_CHARS = 1000


class TermSet:
    """A set of words or phrases, such as a stop list or the phrases above some frequency.

    A small set is inlined into the query as a hash lookup, which needs no join or shuffle.
    A set that exceeds the session's inline limit is kept as a table and joined instead.
    """

    def __init__(
        self, inline_terms: Iterable[str] = (), table: SizedTable | None = None
    ):
        self._inline = sorted(
            {term for term in inline_terms if re.fullmatch(TERM_PATTERN, term)}
        )
        self._table = table

    @classmethod
    def from_table(cls, df: DataFrame, term_col: ColumnOrName) -> TermSet:
        """Build a set from a column's values. The inline limit bounds how many are collected to the driver."""
        terms = df.select(as_column(term_col).alias("_term")).filter(
            matches("_term", TERM_PATTERN)
        )
        limit = inline_limit(df.sparkSession)
        inlinable_term = F.when(
            F.octet_length("_term") <= MAX_INLINE_CHARS, F.col("_term")
        ).alias("_term")
        # Deduplication requires a shuffle, so try it only if the raw list cannot be inlined.
        for candidates in (terms, terms.distinct()):
            collected = [
                row[0]
                for row in top_k(
                    candidates.select(inlinable_term), ["_term"], limit + 1
                ).collect()
            ]
            if len(collected) <= limit and None not in collected:
                return cls(collected)
        return cls(table=materialize_with_size(terms.distinct()))

    def keep(self, df: DataFrame, items: ColumnOrName, out: str) -> DataFrame:
        """Add the array column ``out`` with the items that are in the set, preserving order and duplicates."""
        return self._apply(df, "filter", items, "{}", out)

    def drop(self, df: DataFrame, items: ColumnOrName, out: str) -> DataFrame:
        """Add the array column ``out`` with the items that are not in the set, preserving order and duplicates."""
        return self._apply(df, "filter", items, "NOT ({})", out)

    def flag(self, df: DataFrame, items: ColumnOrName, out: str) -> DataFrame:
        """Add the boolean array column ``out``, indicating whether each item is in the set."""
        return self._apply(df, "transform", items, "{}", out)

    def _apply(
        self,
        df: DataFrame,
        function_name: str,
        items: ColumnOrName,
        body_template: str,
        out: str,
    ) -> DataFrame:
        if self._table is None:
            # A SQL string takes a single JVM call, whereas Column.isin makes several per term.
            literals = ", ".join(f"'{term}'" for term in self._inline)
            is_member = f"item IN ({literals})" if literals else "false"
        else:
            df = self._with_members(df, items)
            items = "_items"
            is_member = "coalesce(array_contains(_members, item), false)"
        result = F.call_function(
            function_name, items, F.expr(f"item -> {body_template.format(is_member)}")
        )
        return df.withColumn(out, result).drop("_items", "_members")

    def _with_members(self, df: DataFrame, items: ColumnOrName) -> DataFrame:
        """Add each row's matching items as ``_members``. Identical arrays are looked up once; hot keys are salted."""
        df = df.withColumn("_items", as_column(items))
        unique_arrays = materialize(
            df.groupBy("_items").agg(F.count("*").alias("_n_rows"))
        )
        mentions = unique_arrays.select(
            _digest("_items").alias("_digest"), "_n_rows", "_items"
        ).select(
            "_digest", "_n_rows", F.explode(F.array_distinct("_items")).alias("_term")
        )
        matched_terms = (
            mentions.groupBy("_term")
            .count()
            .join(self._table.join_side(), "_term", "left_semi")
        )
        members = join_lookup(mentions, matched_terms, ["_term"], "count").groupBy(
            "_digest", "_n_rows"
        )
        members = members.agg(F.collect_list("_term").alias("_members"))
        joined = join_lookup(
            df.withColumn("_digest", _digest("_items")),
            members,
            ["_digest"],
            "_n_rows",
            "left",
        )
        return joined.drop("_digest", "_n_rows")


def _digest(array_col: str) -> Column:
    return F.unhex(F.sha2(F.array_join(array_col, "|"), 256))
