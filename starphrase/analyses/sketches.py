"""Sketch-based estimates for tables whose exact phrase counts are too large to compute.

Each task builds fixed-size sketches from its own rows, and only the sketches are shuffled and merged.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starphrase.analyses.counts import APP_GROUP_KEYS
from starphrase.functions.ratings import STARS
from starphrase.functions.text import tokenize
from starphrase.operators.joins import SizedTable, materialize_with_size
from starphrase.operators.phrases import extract_phrase_mentions
from starphrase.operators.reviews import filter_complaints, with_rating
from starphrase.operators.terms import TermSet
from starphrase.settings import scoped_settings, filter_unset_settings

# HyperLogLog with 2**14 registers has a standard error of 0.8%.
HLL_BITS = 14
# A theta sketch of 2**13 hashes is exact for smaller sets; otherwise Jaccard is within 0.006 (one sigma).
THETA_BITS = 13
# With these count-min dimensions, the probability of overestimating by 1/10,000 of the total is below 0.1%.
COUNT_MIN_DEPTH = 4
COUNT_MIN_BITS = 16
PERCENTILES = (50, 90, 99)
MERGE_BRANCHES = 256
APPS_PER_TILE = 48
TILE_BYTES_PER_TASK = 64 * 2**20
# By default a task keeps only 128 sketches in memory, then falls back to sort-based aggregation.
SKETCH_SETTINGS = {"spark.sql.objectHashAggregate.sortBased.fallbackThreshold": 4096}


def estimate_distinct_phrases(reviews: DataFrame, stop: TermSet) -> DataFrame:
    """Estimate distinct bigram counts per app and rating, per app and overall, in a single pass."""
    mentions = extract_phrase_mentions(with_rating(reviews), stop, APP_GROUP_KEYS)
    sketches = _build_group_sketches(
        mentions,
        APP_GROUP_KEYS,
        F.hll_sketch_agg("bigram", HLL_BITS),
        F.hll_union_agg("sketch"),
    )
    level = F.when(F.grouping("app_name") == 1, "all").when(
        F.grouping("rating") == 1, "app"
    )
    merged = sketches.rows.rollup(*APP_GROUP_KEYS).agg(
        level.otherwise("app_rating").alias("level"),
        F.sum("count").alias("n_occurrences"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("est_bigrams"),
    )
    return merged.select("level", *APP_GROUP_KEYS, "n_occurrences", "est_bigrams")


def find_heavy_hitters(
    reviews: DataFrame, stop: TermSet, one_in: int = 1000
) -> DataFrame:
    """Find the bigrams whose share of a star rating's occurrences exceeds ``1 / one_in``.

    There are no false negatives, and no bigram with less than half that share is reported. The frequent-items
    sketch is sized for an error below a quarter of the share, so the threshold is set at three quarters.
    """
    max_items_tracked = 12 * one_in
    sketches = _build_group_sketches(
        extract_phrase_mentions(with_rating(reviews, STARS), stop, ["rating"]),
        ["rating"],
        F.expr(f"approx_top_k_accumulate(bigram, {max_items_tracked})"),
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})"),
    )
    items = F.inline(F.expr(f"approx_top_k_estimate(sketch, {2 * one_in})")).alias(
        "bigram", "est_count"
    )
    candidates = sketches.rows.select("rating", items, F.col("count").alias("n_total"))
    return candidates.filter(4 * one_in * F.col("est_count") >= 3 * F.col("n_total"))


def build_count_min_sketches(reviews: DataFrame, stop: TermSet) -> DataFrame:
    """Build a count-min sketch of bigrams per star rating, as rows of ``rating``, ``cell`` and ``count``.

    The sketch is a table of non-zero cells, so it can be queried with a join and merged with others by summing.
    """
    mentions = extract_phrase_mentions(with_rating(reviews, STARS), stop, ["rating"])
    return _with_cells(mentions).groupBy("rating", "cell").count()


def estimate_phrase_counts(sketches: DataFrame, phrases: DataFrame) -> DataFrame:
    """Estimate the count of each ``bigram`` per star rating. Counts are never underestimated."""
    query_cells = _with_cells(phrases.select("bigram").distinct()).withColumn(
        "rating", F.explode(F.lit(list(STARS)))
    )
    estimates = (
        query_cells.join(sketches, ["rating", "cell"], "left")
        .groupBy("rating", "bigram")
        .agg(F.min(F.coalesce("count", F.lit(0))).alias("est_count"))
    )
    first_sketch_row = sketches.filter(F.col("cell") < 2**COUNT_MIN_BITS)
    totals = first_sketch_row.groupBy("rating").agg(F.sum("count").alias("n_total"))
    return estimates.join(totals, "rating", "left").fillna(0, ["n_total"])


def _with_cells(phrases: DataFrame) -> DataFrame:
    """Explode each row into one ``cell`` per sketch row. All cell indices are slices of one 64-bit hash."""
    width = 2**COUNT_MIN_BITS
    cells = [
        F.shiftright("hash", row * COUNT_MIN_BITS).bitwiseAND(width - 1).cast("int")
        + row * width
        for row in range(COUNT_MIN_DEPTH)
    ]
    return phrases.withColumn("hash", F.xxhash64("bigram")).withColumn(
        "cell", F.explode(F.array(*cells))
    )


def compute_length_quantiles(reviews: DataFrame) -> DataFrame:
    """Compute the p50, p90, p99 and maximum review length in words, per app and star rating.

    Lengths are small integers, so a plain histogram is both exact and smaller than a quantile sketch.
    """
    histogram = (
        with_rating(reviews, STARS, required=["app_name", "content"])
        .groupBy(*APP_GROUP_KEYS, F.size(tokenize("content")).alias("words"))
        .count()
    )
    window = Window.partitionBy(*APP_GROUP_KEYS)
    cumulative = histogram.withColumns(
        {
            "n_rows": F.sum("count").over(window),
            "n_up_to": F.sum("count").over(window.orderBy("words")),
        }
    )
    quantiles = [
        F.min(
            F.when(100 * F.col("n_up_to") >= percent * F.col("n_rows"), F.col("words"))
        ).alias(f"p{percent}")
        for percent in PERCENTILES
    ]
    return cumulative.groupBy(*APP_GROUP_KEYS, "n_rows").agg(
        *quantiles, F.max("words").alias("max_words")
    )


def estimate_complaint_overlap(reviews: DataFrame, stop: TermSet) -> DataFrame:
    """Estimate the pairwise Jaccard similarity of apps' one-star bigram sets, using one theta sketch per app.

    The result is the upper triangle of an app-by-app matrix. It is partitioned into square tiles, and each sketch
    is replicated to the tiles in its row and column, which balances the load and avoids a broadcast.
    """
    mentions = extract_phrase_mentions(
        filter_complaints(reviews, required=["app_name"]), stop, ["app_name"]
    )
    sketches = _build_group_sketches(
        mentions,
        ["app_name"],
        F.theta_sketch_agg("bigram", THETA_BITS),
        F.theta_union_agg("sketch", THETA_BITS),
    )
    n_bands = max(1, math.ceil(sketches.n_rows / APPS_PER_TILE))
    # Each sketch is replicated to the tiles right of the diagonal in its row, and above it in its column.
    n_tasks_by_size = math.ceil(sketches.n_bytes * (n_bands + 1) / TILE_BYTES_PER_TASK)
    n_tasks = max(
        n_tasks_by_size,
        min(
            math.comb(n_bands + 1, 2),
            reviews.sparkSession.sparkContext.defaultParallelism,
        ),
    )

    def replicate_to_tiles(side: str, other_side: str, last_band: int) -> DataFrame:
        return (
            sketches.rows.select(
                F.col("app_name").alias(f"app_{side}"),
                F.col("sketch").alias(f"sketch_{side}"),
            )
            .withColumn(f"band_{side}", F.pmod(F.hash(f"app_{side}"), F.lit(n_bands)))
            .withColumn(
                f"band_{other_side}",
                F.explode(F.sequence(f"band_{side}", F.lit(last_band))),
            )
            .repartition(n_tasks, "band_a", "band_b")
        )

    tiles = replicate_to_tiles("a", "b", n_bands - 1).join(
        replicate_to_tiles("b", "a", 0), ["band_a", "band_b"]
    )
    pairs = tiles.filter(
        (F.col("band_a") < F.col("band_b")) | (F.col("app_a") < F.col("app_b"))
    )
    pairs = pairs.withColumns(
        {"app_a": F.least("app_a", "app_b"), "app_b": F.greatest("app_a", "app_b")}
    )
    # With extra capacity the union has the same sampling rate as the intersection, so the rate cancels out.
    n_union = F.theta_sketch_estimate(
        F.theta_union("sketch_a", "sketch_b", THETA_BITS + 2)
    )
    n_intersection = F.theta_sketch_estimate(
        F.theta_intersection("sketch_a", "sketch_b")
    )
    return pairs.select(
        "app_a", "app_b", (n_intersection / n_union).alias("est_jaccard")
    )


def _build_group_sketches(
    mentions: DataFrame, keys: Sequence[str], build_agg: Column, merge_agg: Column
) -> SizedTable:
    """Compute the exact row ``count`` and the ``sketch`` for each group.

    Uses a two-level tree aggregation so that no task receives a group's partial sketch from every other task.
    """
    branch = (F.spark_partition_id() % MERGE_BRANCHES).alias("branch")
    partial = (
        mentions.select("*", branch)
        .groupBy(*keys, "branch")
        .agg(F.count("*").alias("n"), build_agg.alias("sketch"))
    )
    spark = mentions.sparkSession
    with scoped_settings(spark, filter_unset_settings(spark, SKETCH_SETTINGS)):
        return materialize_with_size(
            partial.groupBy(*keys).agg(
                F.sum("n").alias("count"), merge_agg.alias("sketch")
            )
        )
