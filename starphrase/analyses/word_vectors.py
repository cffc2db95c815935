"""Word vectors learned from co-occurrence counts.

A word's vector holds its positive pointwise mutual information (PPMI) with its context words, which is the
matrix that word2vec approximates (Levy and Goldberg, 2014). The vectors are count-based, so they are
deterministic and the vocabulary does not have to fit on a single machine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starphrase.functions.text import sliding_window, tokenize
from starphrase.operators.graph import symmetrize_edges
from starphrase.operators.joins import broadcast_if_small, join_lookup
from starphrase.operators.phrases import extract_token_mentions, with_tokens
from starphrase.operators.ranking import top_n_per_group
from starphrase.operators.terms import TermSet
from starphrase.workspace import materialize, materialize_with_totals

# Smoothing exponent for context frequencies, which keeps rare contexts from dominating.
CONTEXT_SMOOTHING = 0.75


def learn_vectors(reviews: DataFrame, stop: TermSet, window: int = 2) -> DataFrame:
    """Build sparse, L2-normalized PPMI vectors, as rows of ``token``, ``context`` and ``weight``.

    Every token that co-occurs with another gets a vector and also serves as a context.

    Args:
        window: number of context tokens on each side of a token.
    """
    next_cols = [f"next_{offset}" for offset in range(window)]
    cooccurrences = (
        with_tokens(reviews, stop)
        .select(sliding_window("tokens", ["source", *next_cols]))
        .select("source", F.explode(F.array(*next_cols)).alias("target"))
        .filter(F.col("source") != F.col("target"))
    )
    pair_keys = [
        F.least("source", "target").alias("source"),
        F.greatest("source", "target").alias("target"),
    ]
    counts = materialize(cooccurrences.groupBy(*pair_keys).count())
    pairs = symmetrize_edges(counts).withColumnsRenamed(
        {"source": "token", "target": "context"}
    )
    smoothed = F.pow("total", CONTEXT_SMOOTHING)
    token_totals, corpus_totals = materialize_with_totals(
        pairs.groupBy("token").agg(F.sum("count").alias("total")), mass=F.sum(smoothed)
    )
    expected = (smoothed / F.lit(corpus_totals["mass"])).alias("expected")
    contexts = token_totals.select(
        F.col("token").alias("context"), F.col("total").alias("uses"), expected
    )
    pair_stats = join_lookup(
        join_lookup(pairs, contexts, ["context"], "uses"),
        token_totals,
        ["token"],
        "total",
    )
    weights = pair_stats.select(
        "token",
        "context",
        F.log(F.col("count") / F.col("total") / F.col("expected")).alias("weight"),
    )
    return materialize(_l2_normalize(weights.filter(F.col("weight") > 0), "token"))


def find_nearest_words(
    vectors: DataFrame, terms: DataFrame, stop: TermSet, n: int = 10
) -> DataFrame:
    """Find the top ``n`` words by cosine similarity to each term, whose vector is the sum of its token vectors.

    A term's own words are excluded, and a term with no in-vocabulary token produces no rows. The join key is
    the context, so a word is compared with a term only if they share one.
    """
    term_tokens = extract_token_mentions(
        terms.select("term").distinct(), stop, ["term"], text="term"
    )
    grouped = vectors.join(broadcast_if_small(term_tokens), "token").groupBy(
        "term", "context"
    )
    term_vectors = _l2_normalize(grouped.agg(F.sum("weight").alias("weight")), "term")
    similarities = (
        vectors.join(
            broadcast_if_small(term_vectors.withColumnRenamed("weight", "term_weight")),
            "context",
        )
        .groupBy("term", F.col("token").alias("word"))
        .agg(
            F.round(F.sum(F.col("weight") * F.col("term_weight")), 9).alias(
                "similarity"
            )
        )
        .filter(~F.array_contains(tokenize("term"), F.col("word")))
    )
    ranked = top_n_per_group(similarities, ["term"], [F.desc("similarity"), "word"], n)
    return ranked.select("term", "rank", "word", "similarity")


def _l2_normalize(vectors: DataFrame, key_col: str) -> DataFrame:
    """Scale each vector, identified by ``key_col``, to unit L2 norm."""
    vectors = materialize(vectors)
    norms = vectors.groupBy(key_col).agg(
        F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"), F.count("*").alias("n")
    )
    with_norms = join_lookup(vectors, norms, [key_col], "n")
    return with_norms.select(
        key_col, "context", (F.col("weight") / F.col("length")).alias("weight")
    )
