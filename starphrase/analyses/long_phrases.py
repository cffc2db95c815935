"""Maximal frequent phrase mining, with no limit on phrase length.

Growing phrases by one token per pass would take a thousand passes for a heavily duplicated text of a thousand
tokens. Instead, each start position in a review is searched for the length of its longest frequent phrase,
one base-``RADIX`` digit of that length per pass, most significant digit first. Positions that start with the
same maximal phrase take the same steps, so they all probe it in the same pass and its count is complete.

During the search a phrase is identified by its length, its first token and a 64-bit fingerprint. The fingerprint
is extended incrementally from hashes of token blocks, so the cost of a probe is independent of phrase length.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starphrase.functions.ratings import EXTREME_RATINGS, lookup_by_rating
from starphrase.functions.text import ngrams, skip
from starphrase.operators.joins import (
    SizedTable,
    broadcast_if_small,
    join_lookup,
    materialize_with_size,
)
from starphrase.operators.phrases import explode_phrases, with_tokens
from starphrase.operators.reviews import with_rating
from starphrase.operators.support import SupportThreshold
from starphrase.operators.terms import TermSet
from starphrase.workspace import Scratch, materialize, materialize_with_totals

PHRASE_SUPPORT = SupportThreshold(at_least=5, one_in=2000)
RADIX = 8


def find_maximal_frequent_phrases(
    reviews: DataFrame, stop_words: TermSet, support: SupportThreshold = PHRASE_SUPPORT
) -> DataFrame:
    """Return the frequent one-star and five-star phrases that are not contained in a longer frequent phrase.

    Support is the number of distinct ``review_id`` values, so duplicate rows of a review count once.
    """
    texts, n_reviews = _build_weighted_texts(reviews, stop_words)
    min_reviews = lookup_by_rating(
        {rating: support.rows_of(n_reviews[f"n{rating}"]) for rating in EXTREME_RATINGS}
    )
    runs, max_length = materialize_with_totals(
        _split_candidate_runs(texts, min_reviews), tokens=F.max("run_tokens")
    )

    frequent_by_pass = []
    positions = _explode_start_positions(runs.limit(0))
    with Scratch(reviews.sparkSession, "long-phrases") as scratch:
        for stride in _compute_strides(max_length["tokens"] or 0):
            # A run enters the search at the largest stride that is shorter than the run.
            eligible_runs = runs.filter(F.col("run_tokens") > stride)
            positions = positions.unionByName(
                _explode_start_positions(
                    eligible_runs.filter(F.col("run_tokens") <= stride * RADIX)
                )
            )
            probed = scratch.store(_with_probes(positions, eligible_runs, stride))
            frequent = materialize_with_size(
                _count_probes(probed, stride).filter(F.col("n_reviews") >= min_reviews)
            )
            frequent_by_pass.append(frequent.rows)
            if stride > 1:
                positions = _advance_positions(probed, stride, frequent)
    return _filter_maximal_phrases(
        _resolve_phrase_text(reduce(DataFrame.unionByName, frequent_by_pass), runs)
    )


def _build_weighted_texts(
    reviews: DataFrame, stop_words: TermSet
) -> tuple[DataFrame, dict[str, int]]:
    """Return token sequences with an ``owner`` and its ``weight``, and the review count per rating.

    Unedited reviews with identical text are deduplicated into one owner, weighted by their count, so each
    such text is searched only once. An edited review (one with several texts) is its own owner.
    """
    tokenized = with_tokens(
        with_rating(reviews, EXTREME_RATINGS, required=["review_id"]), stop_words
    )
    versions = materialize(
        tokenized.select(
            "rating",
            F.col("review_id").alias("owner"),
            F.array_join("tokens", " ").alias("text"),
        )
    )
    per_review, n_reviews = materialize_with_totals(
        versions.groupBy("rating", "owner").agg(
            F.min("text").alias("text"),
            (F.min("text") != F.max("text")).alias("is_edited"),
            F.count("*").alias("n"),
        ),
        **{
            f"n{rating}": F.count_if(F.col("rating") == rating)
            for rating in EXTREME_RATINGS
        },
    )
    unedited = (
        per_review.filter(~F.col("is_edited"))
        .groupBy("rating", "text")
        .agg(F.min("owner").alias("owner"), F.count("*").alias("weight"))
    )
    edited_ids = per_review.filter("is_edited").select("rating", "owner", "n")
    edited = (
        join_lookup(versions, edited_ids, ["rating", "owner"], "n").drop("n").distinct()
    )
    texts = unedited.unionByName(edited.withColumn("weight", F.lit(1)))
    return materialize(texts.filter(F.col("text").contains(" "))), n_reviews


def _split_candidate_runs(texts: DataFrame, min_reviews: Column) -> DataFrame:
    """Split texts into runs at infrequent bigrams, which cannot be part of any frequent phrase."""
    tokenized = texts.withColumn("tokens", F.split("text", " "))
    by_bigram = explode_phrases(tokenized, ["rating", "weight"]).groupBy(
        "rating", "bigram"
    )
    candidate_bigrams = by_bigram.agg(F.sum("weight").alias("at_most")).filter(
        F.col("at_most") >= min_reviews
    )
    flagged = TermSet.from_table(candidate_bigrams, "bigram").flag(
        tokenized, ngrams("tokens"), "holds"
    )
    delimited_tokens = F.zip_with(
        "tokens",
        "holds",
        lambda token, is_candidate: F.concat(
            token, F.when(is_candidate, " ").otherwise(",")
        ),
    )
    return (
        flagged.select(
            "rating", "owner", "weight", F.array_join(delimited_tokens, "").alias("cut")
        )
        .select(
            "rating", "owner", "weight", F.explode(F.split("cut", ",")).alias("run")
        )
        .filter(F.col("run").contains(" "))
        .withColumns(
            {
                "run_tokens": F.size(F.split("run", " ")),
                "run_id": F.monotonically_increasing_id(),
            }
        )
    )


def _compute_strides(max_run_length: int) -> list[int]:
    """Return the powers of ``RADIX`` needed to reach ``max_run_length`` from one token, in descending order."""
    strides = [1]
    while strides[0] * RADIX < max_run_length:
        strides.insert(0, strides[0] * RADIX)
    return strides


def _hash_tokens() -> Column:
    return F.transform(F.split("run", " "), lambda token: F.xxhash64(token))


def _explode_start_positions(runs: DataFrame) -> DataFrame:
    """Explode runs into one narrow row per ``start`` position, initialized with a one-token prefix."""
    positions = runs.select(
        "rating",
        "owner",
        "weight",
        "run_id",
        F.posexplode(_hash_tokens()).alias("start", "first_token"),
    )
    return positions.withColumns(
        {"n_known": F.lit(1), "known": F.xxhash64("rating", "first_token")}
    )


def _with_probes(positions: DataFrame, runs: DataFrame, stride: int) -> DataFrame:
    """Add ``probes``: the fingerprints of each position's ``known`` prefix extended by 1 to ``RADIX - 1`` strides."""
    # Hash the ``stride`` tokens at every offset by repeatedly doubling the block width, starting from single tokens.
    hashed = runs.select("run_id", _hash_tokens().alias("blocks"))
    for width in (2**power for power in range(stride.bit_length() - 1)):
        second_halves = skip("blocks", width)
        first_halves = F.slice("blocks", 1, F.size(second_halves))
        merged_blocks = F.zip_with(
            first_halves, second_halves, lambda first, second: F.xxhash64(first, second)
        )
        hashed = hashed.withColumn("blocks", merged_blocks)
    block_cols = [f"block_{step}" for step in range(RADIX - 1)]
    offsets = F.sequence(F.lit(0), F.size("blocks"))
    lookahead = F.arrays_zip(
        offsets, *[skip("blocks", step * stride) for step in range(RADIX - 1)]
    )
    next_blocks = hashed.select(
        "run_id", F.inline(lookahead).alias("position", *block_cols)
    )

    fingerprints = [
        F.when(F.col(last_col).isNotNull(), F.xxhash64("known", *block_cols[:steps]))
        for steps, last_col in enumerate(block_cols, 1)
    ]
    joined = positions.withColumn("position", F.col("start") + F.col("n_known")).join(
        next_blocks, ["run_id", "position"], "left"
    )
    return joined.select(
        *positions.columns, F.array_compact(F.array(*fingerprints)).alias("probes")
    )


def _count_probes(positions: DataFrame, stride: int) -> DataFrame:
    """Count the reviews per probed phrase, keeping the location (``run_id``, ``start``) of one occurrence."""
    phrase_keys = ["rating", "n_tokens", "first_token", "fingerprint"]
    location_aggs = [
        F.min("run_id").alias("run_id"),
        F.min_by("start", "run_id").alias("start"),
    ]
    return (
        positions.select("*", F.posexplode("probes").alias("step", "fingerprint"))
        .withColumn("n_tokens", F.col("n_known") + (F.col("step") + 1) * stride)
        .groupBy(*phrase_keys, "owner", "weight")
        .agg(*location_aggs)
        .groupBy(*phrase_keys)
        .agg(F.sum("weight").alias("n_reviews"), *location_aggs)
    )


def _advance_positions(
    positions: DataFrame, stride: int, frequent: SizedTable
) -> DataFrame:
    """Extend each position's prefix to its longest frequent probe. All shorter probes are necessarily frequent."""
    position_keys = ["run_id", "start"]
    fingerprints = replace(
        frequent, rows=frequent.rows.select("fingerprint", "n_reviews")
    )
    probes = positions.select(*position_keys, F.explode("probes").alias("fingerprint"))
    match_counts = (
        join_lookup(probes, fingerprints, ["fingerprint"], "n_reviews")
        .groupBy(*position_keys)
        .count()
    )
    steps = F.coalesce("count", F.lit(0)).cast("int")
    updates = {
        "n_known": F.col("n_known") + steps * stride,
        "known": F.coalesce(F.get("probes", steps - 1), "known"),
    }
    return (
        positions.join(match_counts, position_keys, "left")
        .withColumns(updates)
        .drop("probes", "count")
    )


def _resolve_phrase_text(frequent: DataFrame, runs: DataFrame) -> DataFrame:
    """Look up each frequent phrase's text and assign an ``id``, skipping phrases located inside another's span."""
    end = F.col("start") + F.col("n_tokens")
    preceding_window = (
        Window.partitionBy("run_id")
        .orderBy("start", end.desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = frequent.withColumn(
        "is_outermost", end > F.coalesce(F.max(end).over(preceding_window), F.lit(0))
    )
    joined = runs.select("run_id", "run").join(
        broadcast_if_small(flagged.filter("is_outermost")), "run_id"
    )
    phrase = F.array_join(
        F.slice(F.split("run", " "), F.col("start") + 1, "n_tokens"), " "
    ).alias("phrase")
    return materialize(
        joined.select(
            F.monotonically_increasing_id().alias("id"),
            "rating",
            phrase,
            "n_tokens",
            "n_reviews",
        )
    )


def _filter_maximal_phrases(frequent: DataFrame) -> DataFrame:
    """Drop phrases contained in a longer one, joining on each phrase's first bigram to limit candidate pairs."""
    first_bigrams = frequent.select(
        "id", "rating", "n_tokens", F.substring_index("phrase", " ", 2).alias("bigram")
    )
    longer = frequent.toDF(
        "longer_id", "rating", "longer", "longer_tokens", "longer_reviews"
    )
    bigram_index = longer.select(
        "longer_id",
        "rating",
        "longer_tokens",
        F.explode(F.array_distinct(ngrams(F.split("longer", " ")))).alias("bigram"),
    )
    candidates = first_bigrams.join(bigram_index, ["rating", "bigram"]).filter(
        F.col("longer_tokens") > F.col("n_tokens")
    )
    text_pairs = candidates.join(frequent.select("id", "phrase"), "id").join(
        longer.select("longer_id", "longer"), "longer_id"
    )
    subphrases = text_pairs.filter(
        F.expr("contains(concat(' ', longer, ' '), concat(' ', phrase, ' '))")
    )
    return frequent.join(subphrases.select("id"), "id", "left_anti").drop("id")
