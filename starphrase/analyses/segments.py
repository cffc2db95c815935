"""App segmentation by k-means clustering of complaint bigrams."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starphrase.functions import ColumnOrName
from starphrase.operators.joins import materialize_with_size
from starphrase.operators.phrases import count_phrases
from starphrase.operators.ranking import top_k
from starphrase.operators.reviews import filter_complaints
from starphrase.operators.terms import TermSet
from starphrase.workspace import materialize

APPS_PER_TASK = 50_000
MAX_ITERATIONS = 1000
MAX_STARTS = 20
# Convergence tolerance: centroid movement below this is only rounding error.
TOLERANCE = 1e-12


def segment_apps(
    reviews: DataFrame,
    stop_words: TermSet,
    k: int = 8,
    n_features: int = 100,
    seed: int = 0,
) -> DataFrame:
    """Cluster apps by k-means on their L2-normalized counts of the top ``n_features`` complaint bigrams.

    Produces ``k`` non-empty segments, unless there are fewer than ``k`` distinct profiles. ``distance``
    is the Euclidean distance from an app's profile to its segment's centroid.
    """
    profiles = _build_complaint_vectors(reviews, stop_words, n_features)
    distinct_profiles = [
        row[0]
        for row in top_k(
            profiles.select("profile").distinct(), ["profile"], k + 1
        ).collect()
    ]
    centroids = (
        distinct_profiles
        if len(distinct_profiles) <= k
        else _fit_centroids(profiles, k, seed)
    )

    centroid_array = F.from_json(F.lit(str(sorted(centroids))), "array<array<double>>")
    distances = F.transform(
        centroid_array,
        lambda centroid: _l2_norm(F.zip_with("profile", centroid, lambda a, b: a - b)),
    )
    return profiles.withColumn("distances", distances).select(
        "app_name",
        "n_mentions",
        F.array_position("distances", F.array_min("distances"))
        .cast("int")
        .alias("segment"),
        F.array_min("distances").alias("distance"),
    )


def _build_complaint_vectors(
    reviews: DataFrame, stop_words: TermSet, n_features: int
) -> DataFrame:
    """Build one unit vector per app, partitioned and sorted deterministically so a seeded fit is reproducible."""
    counts = materialize(
        count_phrases(
            filter_complaints(reviews, required=["app_name"]), stop_words, ["app_name"]
        )
    )
    totals = counts.groupBy("bigram").agg(F.sum("count").alias("total"))
    features = top_k(totals, [F.desc("total"), "bigram"], n_features, rank="feature")
    app_counts = materialize_with_size(
        counts.join(F.broadcast(features), "bigram")
        .groupBy("app_name")
        .agg(
            F.sum("count").alias("n_mentions"),
            F.map_from_entries(F.collect_list(F.struct("feature", "count"))).alias(
                "counts"
            ),
        )
    )
    # Convert counts to shares first, so apps with proportional counts get bitwise-identical vectors.
    shares = F.transform(
        F.sequence(F.lit(1), F.lit(n_features)),
        lambda feature: F.coalesce(F.try_element_at("counts", feature), F.lit(0))
        / F.col("n_mentions"),
    )
    n_partitions = max(1, math.ceil(app_counts.n_rows / APPS_PER_TASK))
    return materialize(
        app_counts.rows.repartition(n_partitions, "app_name")
        .sortWithinPartitions("app_name")
        .withColumn("shares", shares)
        .withColumn("lengths", F.array_repeat(_l2_norm("shares"), n_features))
        .select(
            "app_name",
            "n_mentions",
            F.zip_with("shares", "lengths", lambda a, b: a / b).alias("profile"),
        )
    )


def _fit_centroids(profiles: DataFrame, k: int, seed: int) -> list[list[float]]:
    """Fit k-means centroids, retrying with the next seed if a fit does not converge or leaves a cluster empty."""
    vectors = profiles.select(array_to_vector("profile").alias("features"))
    for attempt_seed in range(seed, seed + MAX_STARTS):
        model = KMeans(
            k=k, seed=attempt_seed, tol=TOLERANCE, maxIter=MAX_ITERATIONS
        ).fit(vectors)
        cluster_sizes = model.summary.clusterSizes
        if (
            len(cluster_sizes) == k
            and all(cluster_sizes)
            and model.summary.numIter < MAX_ITERATIONS
        ):
            return [centroid.tolist() for centroid in model.clusterCenters()]
    raise RuntimeError(
        f"k-means did not settle on {k} segments in any of {MAX_STARTS} starts; ask for fewer"
    )


def _l2_norm(vector: ColumnOrName) -> Column:
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x))
