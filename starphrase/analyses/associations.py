"""Co-occurrence analyses: phrase pairs, phrase clusters, frequent word sets and TextRank keywords.

An itemset is never more frequent than any of its subsets (the Apriori property). Infrequent items can therefore
be pruned from each review before generating combinations, without affecting the result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starphrase.functions.ratings import EXTREME_RATINGS, NEGATIVE, STARS
from starphrase.functions.text import ngrams, tokenize
from starphrase.operators.graph import connected_components, weighted_centrality
from starphrase.operators.joins import (
    SizedTable,
    broadcast_if_small,
    join_lookup,
    materialize_with_size,
)
from starphrase.operators.phrases import (
    count_phrases,
    extract_token_mentions,
    with_tokens,
)
from starphrase.operators.products import count_pairs
from starphrase.operators.reviews import filter_complaints, with_rating
from starphrase.operators.support import SupportThreshold
from starphrase.operators.terms import TermSet
from starphrase.workspace import materialize

PAIR_SUPPORT = SupportThreshold(at_least=3, one_in=1000)
LINK_SUPPORT = SupportThreshold(at_least=3, one_in=2000)
WORD_SET_SUPPORT = SupportThreshold(at_least=5, one_in=100)


def find_cooccurring_phrases(
    reviews: DataFrame, stop: TermSet, support: SupportThreshold = PAIR_SUPPORT
) -> DataFrame:
    """Return bigram pairs that frequently co-occur in one-star reviews and share no token, with their lift."""
    complaints = filter_complaints(reviews)
    n_rows = complaints.count()
    _, pairs = _find_frequent_phrase_pairs(complaints, stop, support.rows_of(n_rows))
    shares_token = F.arrays_overlap(F.split("bigram_a", " "), F.split("bigram_b", " "))
    return pairs.filter(~shares_token).withColumn(
        "lift", F.col("n_both") / F.col("n_a") * n_rows / F.col("n_b")
    )


def cluster_phrases(
    reviews: DataFrame,
    stop: TermSet,
    support: SupportThreshold = LINK_SUPPORT,
    inverse_min_jaccard: int = 10,
) -> DataFrame:
    """Cluster one-star bigrams into connected components, each labelled with the member found in the most reviews.

    Two bigrams share an edge if their co-occurrence count meets ``support`` and the Jaccard similarity of
    their review sets is at least ``1 / inverse_min_jaccard``.
    """
    complaints = filter_complaints(reviews)
    phrases, pairs = _find_frequent_phrase_pairs(
        complaints, stop, support.rows_of(complaints.count())
    )
    union_size = F.col("n_a") + F.col("n_b") - F.col("n_both")
    edges = pairs.filter(inverse_min_jaccard * F.col("n_both") >= union_size)
    components = connected_components(
        edges.withColumnsRenamed({"bigram_a": "source", "bigram_b": "target"})
    )

    members = materialize(
        components.withColumnRenamed("node", "bigram").join(
            phrases.join_side(), "bigram"
        )
    )
    clusters = members.groupBy("component").agg(
        F.min_by("bigram", F.struct(-F.col("n_rows"), "bigram")).alias("cluster_label"),
        F.count("*").alias("cluster_size"),
    )
    labelled = join_lookup(members, clusters, ["component"], "cluster_size")
    return labelled.select("bigram", "n_rows", "cluster_label", "cluster_size")


def _find_frequent_phrase_pairs(
    reviews: DataFrame, stop: TermSet, min_support: int
) -> tuple[SizedTable, DataFrame]:
    """Return the bigrams and bigram pairs that appear in at least ``min_support`` reviews."""
    doc_freq = count_phrases(reviews, stop, [], once_per_row=True, out="n_rows")
    phrases = materialize_with_size(doc_freq.filter(F.col("n_rows") >= min_support))
    baskets = TermSet.from_table(phrases.rows, "bigram").keep(
        with_tokens(reviews, stop), ngrams("tokens"), "held"
    )
    pairs = (
        count_pairs(baskets, F.array_distinct("held"))
        .toDF("bigram_a", "bigram_b", "n_both")
        .filter(F.col("n_both") >= min_support)
        .join(phrases.join_side().toDF("bigram_a", "n_a"), "bigram_a")
        .join(phrases.join_side().toDF("bigram_b", "n_b"), "bigram_b")
    )
    return phrases, pairs.select("bigram_a", "bigram_b", "n_both", "n_a", "n_b")


def find_frequent_word_sets(
    reviews: DataFrame,
    stop: TermSet,
    support: SupportThreshold = WORD_SET_SUPPORT,
    max_tokens: int = 4,
) -> DataFrame:
    """Mine frequent token itemsets from one-star reviews.

    ``confidence`` is the one-star share of all rated reviews that contain the itemset.

    Reviews with the same frequent tokens are aggregated into one weighted basket. Frequent itemsets are then
    extended one token at a time in sorted order, using only tokens that form a frequent pair with the last one.
    """
    if max_tokens < 2:
        raise ValueError(f"max_tokens must be at least 2, not {max_tokens}")
    complaints = filter_complaints(reviews)
    min_support = support.rows_of(complaints.count())
    doc_freq = (
        extract_token_mentions(complaints, stop, [], once_per_row=True)
        .groupBy("token")
        .count()
    )
    vocabulary = TermSet.from_table(
        doc_freq.filter(F.col("count") >= min_support), "token"
    )
    baskets = materialize(
        vocabulary.keep(with_rating(reviews, STARS), tokenize("content"), "basket")
        .withColumn("basket", F.sort_array(F.array_distinct("basket")))
        .groupBy("basket")
        .agg(
            F.count_if(F.col("rating") == NEGATIVE).alias("n_negative"),
            F.count("*").alias("n_rated"),
        )
    )
    pairs = count_pairs(
        baskets.filter(F.col("n_negative") > 0), "basket", weight="n_negative"
    )
    pairs = pairs.filter(F.col("n_both") >= min_support)
    extensions = broadcast_if_small(
        pairs.select(F.col("item_a").alias("last"), F.col("item_b").alias("next"))
    )

    prefixes = baskets.withColumn("last", F.explode("basket")).withColumn(
        "word_set", F.col("last")
    )
    itemsets_by_size = []
    for n_tokens in range(2, max_tokens + 1):
        candidates = (
            prefixes.join(extensions, "last")
            .filter(F.array_contains("basket", F.col("next")))
            .withColumns(
                {
                    "word_set": F.concat_ws(" ", "word_set", "next"),
                    "last": F.col("next"),
                }
            )
            .drop("next")
        )
        candidate_counts = candidates.groupBy(
            "word_set", F.lit(n_tokens).alias("n_tokens")
        ).agg(
            F.sum("n_negative").alias("n_negative"), F.sum("n_rated").alias("n_rated")
        )
        frequent_itemsets = materialize_with_size(
            candidate_counts.filter(F.col("n_negative") >= min_support)
        )
        itemsets_by_size.append(frequent_itemsets.rows)
        if not frequent_itemsets.n_rows:
            break
        prefixes = candidates.join(
            frequent_itemsets.join_side(), "word_set", "left_semi"
        )
    return reduce(DataFrame.unionByName, itemsets_by_size).withColumn(
        "confidence", F.col("n_negative") / F.col("n_rated")
    )


def extract_textrank_keywords(
    reviews: DataFrame, stop: TermSet, iterations: int = 20
) -> DataFrame:
    """Score tokens in one-star and five-star reviews with TextRank, using bigram counts as edge weights."""
    counts = count_phrases(
        with_rating(reviews, EXTREME_RATINGS), stop, ["rating"], out="weight"
    )
    edges = counts.select(
        "rating",
        F.substring_index("bigram", " ", 1).alias("source"),
        F.substring_index("bigram", " ", -1).alias("target"),
        "weight",
    )
    non_loop_edges = edges.filter(F.col("source") != F.col("target"))
    return weighted_centrality(
        non_loop_edges, ["rating"], iterations
    ).withColumnRenamed("node", "token")
