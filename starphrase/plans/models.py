"""Queries that fit a model to the reviews."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from starphrase.analyses import effects, naive_bayes, segments, topics, word_vectors
from starphrase.analyses.naive_bayes import NaiveBayes
from starphrase.operators.terms import TermSet
from starphrase.sources.tables import Tables, replace_table
from starphrase.workspace import new_folder

log = logging.getLogger(__name__)


def train_polarity_model(reviews: DataFrame, stop: TermSet, output: str) -> DataFrame:
    """Train a one-star vs. five-star classifier and write its ``model``, held-out ``predictions`` and ``evaluation``.

    Returns the predictions, which are generated after reloading the saved model.
    """
    training, held_out = naive_bayes.split_for_training(reviews, stop)
    replace_table(NaiveBayes.train(training, stop).table, f"{output}/model")
    model = NaiveBayes(reviews.sparkSession.read.parquet(f"{output}/model"))
    predictions = replace_table(
        naive_bayes.classify_polarity(model, held_out, stop), f"{output}/predictions"
    )
    evaluation = replace_table(
        naive_bayes.evaluate(predictions), f"{output}/evaluation"
    )
    log.info("On held-out reviews: %s", evaluation.first().asDict())
    return predictions


def polarity_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a one-star vs. five-star text classifier and score held-out reviews."""
    tables = Tables(spark, data_dir)
    return train_polarity_model(
        tables.reviews(), tables.stop_words(), new_folder(spark, "polarity_classifier")
    )


def fill_missing_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ratings from text for reviews whose score is missing, unparsable or out of range."""
    tables = Tables(spark, data_dir)
    return naive_bayes.predict_missing_ratings(tables.reviews(), tables.stop_words())


def rating_text_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five-star reviews with negative text and one-star reviews with positive text."""
    tables = Tables(spark, data_dir)
    return naive_bayes.find_rating_mismatches(tables.reviews(), tables.stop_words())


def phrase_rating_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each common phrase's effect on the rating, controlling for the other phrases."""
    tables = Tables(spark, data_dir)
    return effects.estimate_rating_effects(tables.reviews(), tables.stop_words())


def app_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster apps into eight segments based on their complaints."""
    tables = Tables(spark, data_dir)
    return segments.segment_apps(tables.reviews(), tables.stop_words())


def complaint_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ten topics to one-star reviews and return each topic's top phrases and share per app."""
    tables = Tables(spark, data_dir)
    return topics.compute_topic_shares(tables.reviews(), tables.stop_words())


def related_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest words to each issue term, using word vectors trained on all review text."""
    tables = Tables(spark, data_dir)
    stop_words = tables.stop_words()
    vectors = word_vectors.learn_vectors(tables.reviews(), stop_words)
    return word_vectors.find_nearest_words(
        vectors, tables.read("issue_terms"), stop_words
    )
