"""Unsupervised topic modeling of one-star reviews.

Reviews are too short to estimate per-document topic mixtures, so LDA separates their topics poorly. The biterm
topic model (Yan, Guo, Lan and Cheng, 2013) instead models phrase co-occurrence across the whole corpus.

The model is a table with one row per bigram. Expectation-maximization (EM) runs on it as joins and aggregations
until the likelihood converges. Only the initialization uses a bounded sample, as in k-means||, because each
iteration over the full table is expensive and random initialization would need many of them.

Pairs far outnumber bigrams, so they are partitioned once, by their rarer bigram, and the model is co-partitioned
with them. The other bigram is usually a common one, and common bigrams are broadcast up to the broadcast limit.
Each iteration then shuffles only the per-bigram sums and the pairs of two rare bigrams.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starphrase.functions.text import bigrams, sliding_window
from starphrase.operators.distribution import repartition_small_scan, choose_task_count
from starphrase.operators.graph import symmetrize_edges
from starphrase.operators.joins import FIELD_BYTES, ROW_OVERHEAD_BYTES, join_lookup
from starphrase.operators.phrases import with_tokens
from starphrase.operators.ranking import top_k, top_n_per_group
from starphrase.operators.reviews import filter_complaints
from starphrase.operators.terms import TermSet
from starphrase.settings import (
    AQE_ENABLED,
    SHUFFLE_PARTITIONS,
    broadcast_limit,
    scoped_settings,
)
from starphrase.workspace import Scratch, keep, materialize, temporary_results

# Number of following phrases each phrase is paired with. The adjacent bigram shares a token and is skipped.
COOCCURRENCE_WINDOW = 8
# EM has converged when an iteration improves the log-likelihood per pair by less than this.
TOLERANCE = 5e-3
SEED_PAIRS = 20_000
SEED_STARTS = 6
SEED_PASSES = 60
# Fraction of a phrase's initial weight that is spread uniformly, so that EM can still assign it to any topic.
SEED_SMOOTHING = 0.02
EPSILON = 1e-12
BIGRAMS_PER_TASK = 250_000
PAIRS_PER_TASK = 20_000_000
ENDPOINT_COLUMNS = ("source", "target")


def compute_topic_shares(
    reviews: DataFrame,
    stop: TermSet,
    n_topics: int = 10,
    n_phrases: int = 8,
    seed: int = 0,
) -> DataFrame:
    """Return one row per topic and app. Topics are deterministic and numbered by descending size.

    The model is fitted on all one-star reviews, including those without an app. ``leading_phrases`` lists a topic's
    most probable bigrams in rank order. ``share`` is the topic's mean weight over the app's ``n_reviews`` one-star
    reviews that contain a bigram; an app's shares sum to 1. A bigram with no co-occurrences falls back to the
    corpus-wide topic mixture.
    """
    spark = reviews.sparkSession
    topics = [f"topic_{index}" for index in range(n_topics)]
    tokenized = with_tokens(filter_complaints(reviews, required=["content"]), stop)
    texts = keep(tokenized.groupBy("app_name", "tokens").count(), "complaint-texts")
    # Reviews are so short that the average co-occurrence window is only about half full.
    n_pairs = (
        (texts.agg(F.sum(F.size("tokens"))).first()[0] or 0) * COOCCURRENCE_WINDOW // 2
    )
    texts = repartition_small_scan(
        texts, choose_task_count(spark, n_pairs), by=["app_name", "tokens"]
    )
    texts = texts.select("app_name", "count", bigrams("tokens").alias("phrases"))
    with Scratch(spark, "topics") as scratch:
        model = materialize(_fit(texts, topics, seed, scratch))

    sizes = {
        topic: size or 1.0
        for topic, size in zip(topics, model.agg(*map(F.sum, topics)).first())
    }
    topics.sort(key=lambda topic: -round(sizes[topic], 6))
    masses = model.select(
        "bigram", F.posexplode(F.array(*topics)).alias("index", "mass")
    )
    top_bigrams = (
        top_n_per_group(
            masses, ["index"], [F.round("mass", 6).desc(), "bigram"], n_phrases
        )
        .orderBy("rank")
        .collect()
    )
    labels = [
        ", ".join(row.bigram for row in top_bigrams if row["index"] == index)
        for index in range(n_topics)
    ]

    total = F.expr(" + ".join(topics))
    mixture = F.array(
        *[
            F.coalesce(F.col(topic) / total, F.lit(sizes[topic] / sum(sizes.values())))
            for topic in topics
        ]
    )
    return _compute_app_shares(
        texts.filter(F.col("app_name").isNotNull()), model, mixture
    ).select(
        (F.col("index") + 1).alias("topic"),
        F.get(F.lit(labels), "index").alias("leading_phrases"),
        "app_name",
        "n_reviews",
        "share",
    )


def _with_key(rows: DataFrame, bigram: str, out: str, ranks: DataFrame) -> DataFrame:
    """Add a numeric surrogate key for a bigram: its rank if it is common, otherwise a hash above all ranks."""
    ranked = rows.withColumn("hash", F.xxhash64(bigram)).join(
        F.broadcast(ranks), "hash", "left"
    )
    return ranked.withColumn(
        out, F.coalesce("rank", F.shiftrightunsigned("hash", 2) + 2**62)
    ).drop("hash", "rank")


def _count_cooccurrences(texts: DataFrame, ranks: DataFrame) -> DataFrame:
    """Count co-occurrences (``n``) per pair of bigram keys, with the larger key in ``source``."""
    next_cols = [f"next_{offset}" for offset in range(COOCCURRENCE_WINDOW + 1)]
    pairs = _with_key(
        texts.select("count", sliding_window("phrases", ["first", *next_cols])),
        "first",
        "key",
        ranks,
    )
    pairs = pairs.select(
        "count", "first", "key", F.explode(F.array(*next_cols[1:])).alias("second")
    ).filter("first != second")
    endpoints = [
        F.greatest("key", "other").alias("source"),
        F.least("key", "other").alias("target"),
    ]
    return (
        _with_key(pairs, "second", "other", ranks)
        .groupBy(*endpoints)
        .agg(F.sum("count").alias("n"))
    )


def _join_endpoints(
    pairs: DataFrame, table: DataFrame, n_common: int
) -> tuple[DataFrame, DataFrame]:
    """Join ``table`` to both endpoints on ``key``. Return (pairs with a common bigram, pairs of two rare ones)."""
    columns = table.drop("key").columns
    is_common = F.col("target") <= n_common
    sources, targets = (
        table.select("key", *columns).toDF(
            endpoint, *[f"{endpoint}_{name}" for name in columns]
        )
        for endpoint in ENDPOINT_COLUMNS
    )

    def join_subset(condition: Column, strategy: str) -> DataFrame:
        with_source = pairs.filter(condition).join(
            sources.hint("shuffle_hash"), "source"
        )
        return with_source.join(targets.filter(condition).hint(strategy), "target")

    return join_subset(is_common, "broadcast"), join_subset(~is_common, "shuffle_hash")


def _initialize_model(
    pairs: DataFrame, vocabulary: DataFrame, n_common: int, topics: list[str], seed: int
) -> DataFrame:
    """Return each ``bigram`` with its ``key``, ``degree`` and initial topic masses (uniform unless it was sampled)."""
    bigram_cols = ("source_bigram", "target_bigram")
    bigram_pairs = DataFrame.unionByName(*_join_endpoints(pairs, vocabulary, n_common))
    bigram_pairs = bigram_pairs.select(
        F.least(*bigram_cols).alias("source"),
        F.greatest(*bigram_cols).alias("target"),
        "n",
    )
    uniform_draw = (
        F.pmod(F.xxhash64(F.lit(seed), *ENDPOINT_COLUMNS), F.lit(2**32)) + 1
    ) / 2**32
    endpoint_hashes = [
        F.xxhash64(endpoint).alias(endpoint) for endpoint in ENDPOINT_COLUMNS
    ]
    # Frequent pairs are the most informative about topics, so weight the sample by the squared count.
    sample = top_k(
        bigram_pairs,
        [-F.log(uniform_draw) / F.col("n") ** 2, *ENDPOINT_COLUMNS],
        SEED_PAIRS,
    )
    hashes, mixtures = _fit_sample(
        sample.select(*endpoint_hashes, "n").toArrow(), len(topics), seed
    )
    seeds = F.broadcast(
        pairs.sparkSession.createDataFrame(
            pa.table([hashes, *mixtures], ["hash", *topics])
        )
    )

    totals = (
        symmetrize_edges(pairs)
        .groupBy(F.col("source").alias("key"))
        .agg(F.count("*").alias("degree"), F.sum("n").alias("n"))
    )
    masses = [
        (F.col("n") * F.coalesce(topic, F.lit(1 / len(topics)))).alias(topic)
        for topic in topics
    ]
    seeded = totals.join(vocabulary.hint("shuffle_hash"), "key").join(
        seeds, F.xxhash64("bigram") == F.col("hash"), "left"
    )
    return seeded.select("key", "bigram", "degree", *masses)


def _fit_sample(
    sample: pa.Table, n_topics: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sampled phrase hashes and their topic mixtures from the likeliest of several short EM runs."""
    keys, sources = np.unique(
        np.concatenate([sample["source"], sample["target"]]), return_inverse=True
    )
    order = np.argsort(sources, kind="stable")
    sources, targets, counts = (
        sources[order],
        np.roll(sources, len(sample))[order],
        np.tile(sample["n"], 2)[order],
    )
    group_offsets = np.searchsorted(sources, np.arange(len(keys)))

    def run_em(masses: np.ndarray) -> tuple[float, np.ndarray]:
        for _ in range(SEED_PASSES):
            scores = masses.take(sources, axis=1) * (
                masses / masses.sum(axis=1, keepdims=True)
            ).take(targets, axis=1)
            expected = scores.sum(axis=0)
            masses = (
                np.add.reduceat(scores * (counts / expected), group_offsets, axis=1)
                + EPSILON
            )
        return counts @ np.log(expected), masses

    initial_masses = np.random.default_rng(seed).uniform(
        0.1, 1.1, (SEED_STARTS, n_topics, len(keys))
    )
    _, best = max(map(run_em, initial_masses), key=lambda result: result[0])
    return (
        keys,
        (1 - SEED_SMOOTHING) * best / best.sum(axis=0) + SEED_SMOOTHING / n_topics,
    )


def _fit(texts: DataFrame, topics: list[str], seed: int, scratch: Scratch) -> DataFrame:
    """Fit and store the model: one row per co-occurring ``bigram``, with its ``degree`` and topic masses."""
    spark = texts.sparkSession
    counts = scratch.store(
        texts.select(F.explode_outer("phrases").alias("bigram"))
        .dropna()
        .groupBy("bigram")
        .count()
    )
    n_bigrams = counts.count()
    n_common = min(
        n_bigrams,
        broadcast_limit(spark)
        // (ROW_OVERHEAD_BYTES + FIELD_BYTES * (len(topics) + 1)),
    )
    hashed = counts.select(F.xxhash64("bigram").alias("hash"), "count")
    ranks = scratch.store(
        top_k(hashed, [F.desc("count"), "hash"], n_common, "rank").drop("count")
    )
    vocabulary = _with_key(counts.select("bigram"), "bigram", "key", ranks)
    pairs = scratch.store(_count_cooccurrences(texts, ranks))
    n_rows, n_pairs = pairs.agg(F.count("*"), F.sum("n")).first()

    # Use at least two partitions, since Spark does not treat a single partition as partitioned by key.
    n_tasks = max(
        2,
        choose_task_count(spark, n_bigrams),
        n_bigrams // BIGRAMS_PER_TASK,
        n_rows // PAIRS_PER_TASK,
    )
    # AQE would repartition the model on every iteration, breaking its co-partitioning with the pairs.
    with temporary_results(), scoped_settings(
        spark, {SHUFFLE_PARTITIONS: n_tasks, AQE_ENABLED: False}
    ):
        pairs = pairs.repartition("source").persist()
        try:
            initial_model = scratch.store(
                _initialize_model(pairs, vocabulary, n_common, topics, seed)
            )
            masses = _run_em_until_converged(
                pairs,
                n_pairs,
                initial_model.select("key", *topics).repartition("key"),
                n_common,
            )
            return scratch.store(
                initial_model.drop(*topics)
                .hint("shuffle_hash")
                .join(masses, "key")
                .drop("key")
            )
        finally:
            pairs.unpersist()


def _run_em_until_converged(
    pairs: DataFrame, n_pairs: int | None, masses: DataFrame, n_common: int
) -> DataFrame:
    """Run EM until convergence, which is guaranteed because the likelihood is bounded and never decreases."""
    (masses, sizes), log_likelihood = _checkpoint_with_sums(masses), -math.inf
    while n_pairs:
        masses, sizes = _checkpoint_with_sums(_improved(pairs, masses, sizes, n_common))
        prev_log_likelihood = log_likelihood
        log_likelihood = sizes.pop("fit") / (2 * n_pairs)
        if log_likelihood - prev_log_likelihood < TOLERANCE:
            break
    return masses


def _checkpoint_with_sums(masses: DataFrame) -> tuple[DataFrame, dict[str, float]]:
    """Checkpoint the masses and return them with their column sums.

    The checkpoint preserves partitioning. Caching first gives it an accurate size estimate, which joins
    would otherwise inflate.
    """
    masses.persist()
    try:
        sums = (
            masses.agg(
                *[F.sum(name).alias(name) for name in masses.drop("key").columns]
            )
            .first()
            .asDict()
        )
        return materialize(masses.drop("fit")), sums
    finally:
        masses.unpersist()


def _improved(
    pairs: DataFrame, masses: DataFrame, sizes: dict[str, float], n_common: int
) -> DataFrame:
    """Run one EM iteration: split each pair's count across topics by posterior probability, then sum by bigram."""
    score_exprs = [
        f"source_{topic} * target_{topic} / {size!r}D AS {topic}"
        for topic, size in sizes.items()
    ]
    share_exprs = [
        *[f"n * {topic} / expected AS {topic}" for topic in sizes],
        "n * ln(expected) AS fit",
    ]
    columns = [*sizes, "fit"]

    def run_e_step(rows: DataFrame) -> DataFrame:
        scored = rows.selectExpr(*ENDPOINT_COLUMNS, "n", *score_exprs).withColumn(
            "expected", F.expr(" + ".join(sizes))
        )
        return scored.selectExpr(*ENDPOINT_COLUMNS, *share_exprs)

    def sum_by_endpoint(rows: DataFrame, endpoint: str) -> DataFrame:
        return rows.groupBy(F.col(endpoint).alias("key")).agg(
            *[F.sum(name).alias(f"{endpoint}_{name}") for name in columns]
        )

    common_pairs, rare_pairs = map(run_e_step, _join_endpoints(pairs, masses, n_common))
    source_sums = sum_by_endpoint(common_pairs, "source")
    target_sums = sum_by_endpoint(
        common_pairs.unionByName(symmetrize_edges(rare_pairs)), "target"
    )
    total_exprs = [
        f"coalesce(source_{name}, 0) + coalesce(target_{name}, 0) + {EPSILON} AS {name}"
        for name in columns
    ]
    # A full outer join would lose the partitioning.
    with_source_sums = masses.select("key").join(
        source_sums.hint("shuffle_hash"), "key", "left"
    )
    return with_source_sums.join(
        target_sums.hint("shuffle_hash"), "key", "left"
    ).selectExpr("key", *total_exprs)


def _compute_app_shares(
    texts: DataFrame, model: DataFrame, mixture: Column
) -> DataFrame:
    """Compute shares per app and topic ``index`` by averaging phrase mixtures within, then across, reviews."""
    bigram_weights = (
        texts.select(
            "app_name",
            "count",
            F.size("phrases").alias("size"),
            F.posexplode("phrases").alias("place", "bigram"),
        )
        .groupBy("app_name", "bigram")
        .agg(
            F.sum(F.col("count") / F.col("size")).alias("weight"),
            F.sum(F.when(F.col("place") == 0, F.col("count"))).alias("n_reviews"),
        )
    )
    return (
        join_lookup(bigram_weights, model, ["bigram"], "degree", "left")
        .select(
            "app_name",
            "weight",
            "n_reviews",
            F.posexplode(mixture).alias("index", "part"),
        )
        .groupBy("index", "app_name")
        .agg(
            F.sum("n_reviews").alias("n_reviews"),
            (F.sum(F.col("weight") * F.col("part")) / F.sum("weight")).alias("share"),
        )
    )
