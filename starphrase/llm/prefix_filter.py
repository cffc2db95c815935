"""Prefix filtering for similarity joins on text units (Xiao, Wang, Lin and Yu, 2008).

Sort each unit's tokens in one global order, rarest first, and consider the first token two units share. Every earlier
token in either unit is missing from the other, and the similarity threshold allows only a few such tokens. Similar
units must therefore share a prefix token, whereas units that only have a template in common share none.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starphrase.operators.joins import join_salted
from starphrase.workspace import Scratch


def select_prefix_tokens(
    units: DataFrame,
    may_be_similar: Callable[[Column, Column, Column], Column],
    scratch: Scratch,
) -> DataFrame:
    """Return distinct rows of ``node`` and hashed prefix ``token``, such that any two similar units share a token.

    Args:
        units: ``node`` and its ``content``, an array of tokens.
        may_be_similar: predicate for whether a unit can match another, given its length, a lower bound on its
            unmatched tokens, and a lower bound on the other unit's unmatched tokens.
    """
    tokens = units.select(
        "node", F.size("content").alias("length"), F.explode("content").alias("token")
    )
    tokens = tokens.withColumn("token", F.xxhash64("token"))
    is_shared = F.min("node") < F.max("node")
    token_counts = tokens.groupBy("token").agg(
        F.count("*").alias("count"), is_shared.alias("is_shared")
    )
    shared_tokens = scratch.store(token_counts.filter("is_shared").drop("is_shared"))

    tokens_by_frequency = F.sort_array(F.collect_list(F.struct("count", "token")))[
        "token"
    ].alias("tokens")
    sorted_tokens = (
        join_salted(tokens, shared_tokens, ["token"], "count")
        .groupBy("node", "length")
        .agg(tokens_by_frequency)
    )
    # Tokens exclusive to one unit come first in the ordering, so only their count matters.
    n_exclusive = (F.col("length") - F.size("tokens")).alias("n_private")
    ranked_tokens = sorted_tokens.select(
        "node", "length", n_exclusive, F.posexplode("tokens").alias("place", "token")
    )
    ranked_tokens = ranked_tokens.select(
        "node",
        "length",
        "token",
        (F.col("n_private") + F.col("place")).alias("n_before"),
    )
    prefix_tokens = scratch.store(
        ranked_tokens.filter(
            may_be_similar(F.col("length"), F.col("n_before"), F.lit(0))
        )
    )

    prefix_stats = prefix_tokens.groupBy("token").agg(
        F.count("*").alias("count"), F.min("n_before").alias("fewest")
    )
    candidates = join_salted(
        prefix_tokens,
        scratch.store(prefix_stats.filter(F.col("count") > 1)),
        ["token"],
        "count",
    )
    may_match = may_be_similar(F.col("length"), F.col("n_before"), F.col("fewest"))
    return candidates.filter(may_match).select("node", "token").distinct()
