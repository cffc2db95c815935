"""Exact cosine nearest neighbours for sparse count vectors, avoiding an all-pairs join on hot features.

Candidate pairs are generated from every low-frequency feature. For a hot feature, an item is paired only with the
feature's top items by normalized weight. Those pairs give each item a lower bound on its n-th highest cosine, and
the next-highest weights give an upper bound for all unscored pairs. An item is compared with every item that shares
one of its hot features only when these bounds are inconclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starphrase.functions.numbers import exact_product
from starphrase.operators.graph import symmetrize_edges
from starphrase.operators.joins import SizedTable, join_lookup, materialize_with_size
from starphrase.operators.products import dot_products
from starphrase.operators.ranking import top_n_per_group
from starphrase.workspace import keep, materialize

HOT_FEATURE_THRESHOLD = 500
# Cosines that are equal when rounded to this many decimal places are treated as ties.
COSINE_DECIMALS = 9
ROUNDING_TOLERANCE = 1e-14


def nearest_by_cosine(
    entries: DataFrame, n: int, hot_threshold: int = HOT_FEATURE_THRESHOLD
) -> DataFrame:
    """Return the top ``n`` ``other`` items by ``cosine`` for each ``item``, with ``rank`` and ``n_shared``.

    Ties are broken by ascending name. Items that share no feature are not neighbours.

    Args:
        entries: one row per ``item`` and ``feature``, with a positive ``count``.
        hot_threshold: a feature is hot if it occurs in more than this many items.
    """
    return _select_nearest(score_candidate_pairs(entries, n, hot_threshold), n).select(
        "item", "rank", "other", "cosine", "n_shared"
    )


def score_candidate_pairs(
    entries: DataFrame, n: int, hot_threshold: int = HOT_FEATURE_THRESHOLD
) -> DataFrame:
    """Compute the exact ``cosine`` and ``n_shared`` for a superset of every item's ``n`` nearest neighbours."""
    entries = materialize(entries)
    norms = materialize_with_size(
        entries.groupBy("item").agg(
            F.sqrt(F.sum(exact_product("count", "count"))).alias("norm")
        )
    )
    hot_features = materialize_with_size(
        entries.groupBy("feature")
        .agg(F.count("*").alias("holders"))
        .filter(F.col("holders") > hot_threshold)
    )

    cold_entries = entries.join(hot_features.join_side(), "feature", "left_anti")
    products = dot_products(
        cold_entries, "item", "feature", "count", norms.n_rows
    ).toDF("source", "target", "n_shared", "dot")
    products = symmetrize_edges(products).withColumnsRenamed(
        {"source": "item", "target": "other"}
    )
    if not hot_features.n_rows:
        return _with_cosine(products, norms)

    hot_entries = entries.join(hot_features.join_side(), "feature").join(
        norms.join_side(), "item"
    )
    hot_entries = keep(
        hot_entries.withColumn("weight", F.col("count") / F.col("norm")).drop("norm"),
        "hot-features",
    )
    products = keep(products, "products")
    ranked = materialize(
        top_n_per_group(hot_entries, ["feature"], [F.desc("weight"), "item"], n + 2)
    )

    def score_pairs(
        queries: DataFrame, candidates: DataFrame, cold_products: DataFrame
    ) -> DataFrame:
        candidates = candidates.select(
            "feature", "holders", F.col("item").alias("other")
        )
        pairs = join_lookup(
            queries.select("item", "feature"), candidates, ["feature"], "holders"
        ).filter("item != other")
        return _with_cosine(
            _add_hot_feature_products(
                cold_products, pairs.select("item", "other"), hot_entries
            ),
            norms,
        )

    scored = keep(
        score_pairs(hot_entries, ranked.filter(F.col("rank") <= n + 1), products),
        "pairs",
    )
    unresolved = keep(
        _find_unresolved_items(
            hot_entries,
            ranked.filter(F.col("rank") == n + 2),
            _select_nearest(scored, n),
            n,
        ),
        "items",
    )
    if unresolved.isEmpty():
        return scored
    rescored = score_pairs(
        hot_entries.join(unresolved, "item"),
        hot_entries,
        products.join(unresolved, "item"),
    )
    return scored.join(unresolved, "item", "left_anti").unionByName(rescored)


def _select_nearest(pairs: DataFrame, n: int) -> DataFrame:
    return top_n_per_group(
        pairs, ["item"], [F.round("cosine", COSINE_DECIMALS).desc(), "other"], n
    )


def _with_cosine(pairs: DataFrame, norms: SizedTable) -> DataFrame:
    with_norms = pairs.join(norms.join_side(), "item").join(
        norms.join_side().toDF("other", "other_norm"), "other"
    )
    cosine = F.col("dot") / (F.col("norm") * F.col("other_norm"))
    return with_norms.select("item", "other", cosine.alias("cosine"), "n_shared")


def _add_hot_feature_products(
    products: DataFrame, extra_pairs: DataFrame, hot_entries: DataFrame
) -> DataFrame:
    """Add hot-feature contributions to ``dot`` and ``n_shared`` for the pairs in ``products`` and ``extra_pairs``."""
    pairs = products.select("item", "other").unionByName(extra_pairs).distinct()
    other_entries = hot_entries.select(
        F.col("item").alias("other"),
        "feature",
        F.col("count").alias("other_count"),
        "holders",
    )
    shared_features = join_lookup(
        pairs.join(hot_entries.select("item", "feature", "count"), "item"),
        other_entries,
        ["other", "feature"],
        "holders",
    )
    dot = F.col("count").cast("double") * F.col("other_count")
    partial_sums = products.unionByName(
        shared_features.select(
            "item", "other", F.lit(1).alias("n_shared"), dot.alias("dot")
        )
    )
    return partial_sums.groupBy("item", "other").agg(
        F.sum("n_shared").alias("n_shared"), F.sum("dot").alias("dot")
    )


def _find_unresolved_items(
    hot_entries: DataFrame, cutoff_entries: DataFrame, nearest: DataFrame, n: int
) -> DataFrame:
    """Return the items whose current n-th neighbour could be outranked by an unscored candidate.

    In each hot feature, such a candidate's weight is at most that of the cutoff item (``follower``), the first
    one after the feature's top items. If the weights are equal, its name does not sort before the cutoff item's.
    Otherwise its weight is lower by at least ``step``.
    """
    caps = cutoff_entries.select(
        "feature",
        "holders",
        F.col("weight").alias("cap"),
        F.col("item").alias("follower"),
    )
    with_caps = materialize(
        join_lookup(hot_entries.drop("holders"), caps, ["feature"], "holders")
    )
    max_below_cap = F.max(
        F.when(F.col("weight") < F.col("cap"), F.col("weight")).otherwise(0.0)
    )
    weight_gaps = with_caps.groupBy("feature", "holders").agg(
        (F.max("cap") - max_below_cap).alias("step")
    )
    bounds = (
        join_lookup(with_caps.drop("holders"), weight_gaps, ["feature"], "holders")
        .groupBy("item")
        .agg(
            F.sum(F.col("weight") * F.col("cap")).alias("at_most"),
            F.min(F.col("weight") * F.col("step")).alias("step"),
            F.sqrt(F.sum(F.col("weight") ** 2)).alias("hot_norm"),
            F.max("follower").alias("follower"),
        )
    )

    def margin_over(bound: Column) -> Column:
        return F.round("cosine", COSINE_DECIMALS) - F.round(
            bound + ROUNDING_TOLERANCE, COSINE_DECIMALS
        )

    wins_tiebreak = (F.col("other") < F.col("follower")) & (
        margin_over(F.col("at_most") - F.col("step")) > 0
    )
    is_resolved = (margin_over(F.least("at_most", "hot_norm")) > 0) | (
        (margin_over(F.col("at_most")) == 0) & wins_tiebreak
    )
    return (
        bounds.join(nearest.filter(F.col("rank") == n), "item")
        .filter(~is_resolved)
        .select("item")
    )
