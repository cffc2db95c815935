"""Select the latest version of each review.

Versions are ordered by ``posted_at``, with nulls treated as oldest. Ties prefer a fetched version over a
stored one, then the higher row id. The ordering is independent of arrival time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from starphrase.operators.joins import materialize_with_size
from starphrase.operators.ranking import first_per_group
from starphrase.operators.reviews import drop_incomplete

MANY_VERSIONS = 1000


def get_latest_stored_versions(
    reviews: DataFrame, columns: Sequence[str], keys: Sequence[str] = ("review_id",)
) -> DataFrame:
    """Return ``review_id``, ``recency`` and ``columns`` for the latest version of each stored review with an id.

    Args:
        keys: ``review_id``, plus any functionally dependent columns that the input is already partitioned by.
    """
    return _get_latest_versions(reviews, columns, keys, "unique_id", is_fetched=False)


def get_latest_fetched_versions(feed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``review_id``, ``recency`` and ``columns`` for the latest version of each review in the feed."""
    return _get_latest_versions(
        feed, columns, ["review_id"], "delivery_id", is_fetched=True
    )


def deduplicate_hot_ids(reviews: DataFrame) -> tuple[DataFrame, int]:
    """Drop rows without an id and keep only the latest version of hot keys, to avoid skew when shuffling by id.

    Also returns the total input row count, which hot key detection computes anyway.
    """
    observation = Observation()
    counts = (
        reviews.groupBy("review_id")
        .count()
        .observe(observation, F.coalesce(F.sum("count"), F.lit(0)).alias("n_rows"))
    )
    hot_ids = materialize_with_size(
        drop_incomplete(counts, ["review_id"])
        .filter(F.col("count") > MANY_VERSIONS)
        .select("review_id")
    )
    reviews = drop_incomplete(reviews, ["review_id"])
    if hot_ids.n_rows:
        unskewed, skewed = (
            reviews.join(hot_ids.join_side(), "review_id", how)
            for how in ("left_anti", "left_semi")
        )
        reviews = unskewed.unionByName(
            first_per_group(skewed, ["review_id"], _latest_first_order("unique_id"))
        )
    return reviews, observation.get["n_rows"]


def _get_latest_versions(
    df: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str],
    id_col: str,
    is_fetched: bool,
) -> DataFrame:
    recency = F.struct(
        "posted_at",
        F.lit(is_fetched).alias("is_fetched"),
        F.col(id_col).alias("row_id"),
    )
    latest = first_per_group(
        drop_incomplete(df, ["review_id"]), keys, _latest_first_order(id_col)
    )
    return latest.select("review_id", recency.alias("recency"), *columns)


def _latest_first_order(id_col: str) -> list[Column]:
    return [F.desc_nulls_last("posted_at"), F.desc(id_col)]
