"""Rating prediction from review text, using multinomial naive Bayes with Laplace (add-one) smoothing.

Training is an aggregation and scoring is a join, so the vocabulary is an ordinary DataFrame with no size limit.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starphrase.functions.ratings import (
    EXTREME_RATINGS,
    NEGATIVE,
    POSITIVE,
    STARS,
    is_valid_rating,
)
from starphrase.operators.joins import join_lookup
from starphrase.operators.phrases import extract_token_mentions, with_tokens
from starphrase.operators.reviews import with_rating
from starphrase.operators.terms import TermSet
from starphrase.workspace import materialize_with_totals

# Sentinel token for the class priors in a model table. Real tokens are never empty.
PRIOR_TOKEN = ""
N_FOLDS = 5
# Log-probabilities are quantized to multiples of this power of two. Their sums are then exact, so a text's
# score does not depend on summation order.
RESOLUTION = 2.0**-36


@dataclass(frozen=True)
class NaiveBayes:
    """A trained naive Bayes model. All state is in ``table``, so writing the table saves the model.

    Attributes:
        table: one row per ``token``, with its ``count`` and a ``log_p_<rating>`` for each class seen in training.
    """

    table: DataFrame

    @classmethod
    def train(cls, df: DataFrame, stop_words: TermSet) -> NaiveBayes:
        """Fit on rows with ``content`` and a non-null ``rating``."""
        class_sizes = dict(df.groupBy("rating").count().collect())
        class_aggs = {
            f"n{rating}": F.count_if(F.col("rating") == rating)
            for rating in class_sizes
        }
        counts, totals = materialize_with_totals(
            extract_token_mentions(df, stop_words, ["rating"])
            .groupBy("token")
            .agg(
                F.count("*").alias("count"),
                *[expr.alias(name) for name, expr in class_aggs.items()],
            ),
            vocabulary=F.count("*"),
            **{name: F.sum(name) for name in class_aggs},
        )
        n_rows = sum(class_sizes.values())
        log_likelihoods, log_priors = [], []
        for rating in sorted(class_sizes):
            smoothed_total = (totals[f"n{rating}"] or 0) + totals["vocabulary"]
            log_likelihoods.append(
                _quantized_log((F.col(f"n{rating}") + 1) / smoothed_total).alias(
                    f"log_p_{rating}"
                )
            )
            log_priors.append(_quantized_log(F.lit(class_sizes[rating] / n_rows)))
        prior_row = df.sparkSession.range(1, numPartitions=1).select(
            F.lit(PRIOR_TOKEN), F.lit(n_rows), *log_priors
        )
        return cls(counts.select("token", "count", *log_likelihoods).union(prior_row))

    @property
    def classes(self) -> list[int]:
        """The ratings that the model can predict, in ascending order."""
        return [
            int(name.removeprefix("log_p_"))
            for name in self.table.columns
            if name.startswith("log_p_")
        ]

    def posteriors(
        self, df: DataFrame, stop_words: TermSet, keys: list[str]
    ) -> DataFrame:
        """Return ``keys``, the ``n_known`` token count and a ``p_<rating>`` per class for each row with tokens.

        Out-of-vocabulary tokens are ignored. ``keys`` must uniquely identify a row.
        """
        tokens_with_prior = F.when(
            F.size("tokens") > 0, F.array_append("tokens", PRIOR_TOKEN)
        )
        mentions = with_tokens(df, stop_words).select(
            *keys, F.explode(tokens_with_prior).alias("token")
        )
        score_cols = [f"log_p_{rating}" for rating in self.classes]
        log_scores = (
            join_lookup(mentions, self.table, ["token"], "count")
            .groupBy(*keys)
            .agg(
                (F.count("*") - 1).alias("n_known"),
                *[F.sum(name).alias(name) for name in score_cols],
            )
        )
        # Exponentiate only score differences, so that a very long review cannot underflow every class.
        probabilities = [
            1 / sum(F.exp(F.col(other) - F.col(name)) for other in score_cols)
            for name in score_cols
        ]
        posterior_cols = [
            p.alias(f"p_{rating}") for p, rating in zip(probabilities, self.classes)
        ]
        return log_scores.select(*keys, "n_known", *posterior_cols)


def predict_missing_ratings(reviews: DataFrame, stop_words: TermSet) -> DataFrame:
    """Predict a rating, with its probability, for reviews that have an in-vocabulary token but no valid rating."""
    model = NaiveBayes.train(with_rating(reviews, STARS), stop_words)
    scored = model.posteriors(
        with_rating(reviews).filter(~is_valid_rating("rating")),
        stop_words,
        ["unique_id"],
    )
    probabilities = F.array(
        *[_get_class_probability(model, rating) for rating in STARS]
    )
    return scored.filter(F.col("n_known") > 0).select(
        "unique_id",
        F.array_position(probabilities, F.array_max(probabilities))
        .cast("int")
        .alias("predicted_rating"),
        F.array_max(probabilities).alias("probability"),
    )


def split_for_training(
    reviews: DataFrame, stop_words: TermSet
) -> tuple[DataFrame, DataFrame]:
    """Split one-star and five-star reviews with tokens into train and test sets, holding out one fold of five.

    Folds are assigned by ``review_id``, so duplicate rows of a review cannot leak across the split.
    """
    labeled = (
        with_tokens(_with_fold(reviews), stop_words)
        .filter(F.size("tokens") > 0)
        .drop("tokens")
    )
    return labeled.filter(F.col("fold") != 0), labeled.filter(F.col("fold") == 0)


def classify_polarity(
    model: NaiveBayes, df: DataFrame, stop_words: TermSet
) -> DataFrame:
    """Classify each review as one-star or five-star from its text alone, and return its one-star probability."""
    p_negative = _get_class_probability(model, NEGATIVE)
    return model.posteriors(df, stop_words, ["unique_id", "rating"]).select(
        "unique_id",
        "rating",
        p_negative.alias("p_negative"),
        F.when(p_negative >= 0.5, NEGATIVE)
        .otherwise(POSITIVE)
        .alias("predicted_rating"),
    )


def evaluate(predictions: DataFrame) -> DataFrame:
    """Return a single row with the prediction accuracy and the four confusion matrix counts."""
    actual = F.col("rating")
    predicted = F.col("predicted_rating")
    confusion_counts = [
        F.count_if((actual == true_label) & (predicted == pred_label)).alias(
            f"n{true_label}_as_{pred_label}"
        )
        for true_label in EXTREME_RATINGS
        for pred_label in EXTREME_RATINGS
    ]
    return predictions.agg(
        F.avg((actual == predicted).cast("int")).alias("accuracy"), *confusion_counts
    )


def find_rating_mismatches(
    reviews: DataFrame, stop_words: TermSet, min_probability: float = 0.99
) -> DataFrame:
    """Return one-star and five-star reviews whose text predicts the opposite rating with high probability.

    Predictions are out-of-fold: each fold is scored by a model trained on the other folds. Counts are additive,
    so all models are trained in one pass: a fold's model uses the total counts minus that fold's own.
    """
    labeled = _with_fold(reviews)
    fold_ratings = [
        (fold, rating) for fold in range(N_FOLDS) for rating in EXTREME_RATINGS
    ]
    out_of_fold_aggs = [
        F.count_if((F.col("fold") != fold) & (F.col("rating") == rating)).alias(
            f"n{fold}_{rating}"
        )
        for fold, rating in fold_ratings
    ]
    class_sizes = labeled.agg(*out_of_fold_aggs).first()
    in_vocabulary = [
        F.col(f"n{fold}_{NEGATIVE}") + F.col(f"n{fold}_{POSITIVE}") > 0
        for fold in range(N_FOLDS)
    ]
    mentions = extract_token_mentions(
        labeled, stop_words, ["unique_id", "app_name", "rating", "fold"]
    )
    counts, totals = materialize_with_totals(
        mentions.groupBy("token").agg(F.count("*").alias("count"), *out_of_fold_aggs),
        **{
            f"n{fold}_{rating}": F.sum(f"n{fold}_{rating}")
            for fold, rating in fold_ratings
        },
        **{
            f"vocabulary{fold}": F.count_if(in_vocabulary[fold])
            for fold in range(N_FOLDS)
        },
    )

    def compute_likelihood(fold: int, rating: int) -> Column:
        name = f"n{fold}_{rating}"
        return (F.col(name) + 1) / ((totals[name] or 0) + totals[f"vocabulary{fold}"])

    token_log_odds = [
        F.when(
            in_vocabulary[fold],
            _quantized_log(
                compute_likelihood(fold, NEGATIVE) / compute_likelihood(fold, POSITIVE)
            ),
        )
        for fold in range(N_FOLDS)
    ]
    prior_log_odds = [
        _log_ratio(
            class_sizes[f"n{fold}_{NEGATIVE}"], class_sizes[f"n{fold}_{POSITIVE}"]
        )
        for fold in range(N_FOLDS)
    ]
    models = counts.select("token", "count", F.array(*token_log_odds).alias("odds"))
    negative_log_odds = F.sum(F.get("odds", "fold")) + F.get(
        F.lit(prior_log_odds), "fold"
    )
    label_log_odds = F.when(F.col("rating") == NEGATIVE, negative_log_odds).otherwise(
        -negative_log_odds
    )
    return (
        join_lookup(mentions, models, ["token"], "count")
        .groupBy("unique_id", "app_name", "rating", "fold")
        .agg((1 / (1 + F.exp(label_log_odds))).alias("p_opposite"))
        .filter(F.col("p_opposite") >= min_probability)
        .drop("fold")
    )


def _with_fold(reviews: DataFrame) -> DataFrame:
    fold = F.pmod("review_id", F.lit(N_FOLDS)).cast("int")
    return with_rating(reviews, EXTREME_RATINGS, required=["review_id"]).withColumn(
        "fold", fold
    )


def _get_class_probability(model: NaiveBayes, rating: int) -> Column:
    return F.col(f"p_{rating}") if rating in model.classes else F.lit(0.0)


def _quantized_log(value: Column) -> Column:
    return F.rint(F.log(value) / RESOLUTION) * RESOLUTION


def _log_ratio(numerator: int, denominator: int) -> float:
    if not numerator or not denominator:
        return math.inf if numerator else -math.inf
    return math.log(numerator / denominator)
